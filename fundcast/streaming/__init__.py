"""Structured Streaming jobs over folders of incoming Parquet files.

Each job stores its checkpoint in ``_progress`` inside its output folder, which keeps the two in
sync. Jobs can be stopped and restarted without losing or duplicating rows.
"""
