"""Data quality checks on the feeds that explain and quantify discrepancies in the reports."""
