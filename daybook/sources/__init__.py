"""Read, load, clean and validate the lender's source tables."""
