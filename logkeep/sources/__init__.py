"""Readers and sinks: Parquet tables, exporter lines, log folders and the backup folder."""
