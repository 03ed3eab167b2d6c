"""Portfolio reports: balances, delinquency, collections and forecasts."""
