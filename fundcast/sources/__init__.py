"""I/O for Parquet tables, CSV exports, versioned tables and the shared folder."""
