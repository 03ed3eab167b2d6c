"""Credit risk analytics for pay-as-you-go portfolios, written as Spark DataFrame jobs."""

__version__ = "0.1.0"
