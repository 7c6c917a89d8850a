"""Tillmart: a Spark warehouse for a cafe chain's receipts, pastry inventory and sales targets."""

__version__ = "0.1.0"
