"""Repayment analysis and projections for cohorts of accounts sold in the same period."""
