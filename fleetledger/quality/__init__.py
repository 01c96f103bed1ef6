"""Data quality checks for CRM source data and warehouse tables."""
