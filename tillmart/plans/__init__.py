"""Warehouse load and maintenance jobs, and the pipeline that orchestrates them."""
