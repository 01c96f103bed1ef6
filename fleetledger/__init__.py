"""A car-rental data warehouse on Spark: from raw CRM responses to history, facts and reports."""

__version__ = "0.2.0"
