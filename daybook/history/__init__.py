"""The daily history of every account, on which all models are built."""
