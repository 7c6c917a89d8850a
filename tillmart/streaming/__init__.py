"""Streaming jobs that update tables as files and notifications arrive.

Each job takes a streaming DataFrame and returns the started query. By default it processes the
available data and stops; with ``every="5 minutes"`` it keeps running. Progress is checkpointed
under the warehouse root, so a restart resumes without data loss or duplicates.

Outlets send receipts months late and resend them months later, so no watermark could safely
evict a line. A state store would have to hold the full history and load it on every start.
Deduplication state is stored in Parquet instead, and each batch reads only the affected dates.
"""
