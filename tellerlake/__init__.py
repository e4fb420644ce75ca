"""A Spark warehouse for a bank's ATM transactions: ingestion, CDC, fraud rules and reports."""

__version__ = "0.1.0"
