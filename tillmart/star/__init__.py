"""The star schema: five dimension tables and three fact tables, all derived from the feeds.

A dimension has one row per *version* of a key, and a fact row fans out to one row per combination
of matching dimension rows. The published reports are defined on these repeated rows.
The fan-out is multiplicative, so it is tracked as a ``copies`` count and exploded as late as
possible.
"""
