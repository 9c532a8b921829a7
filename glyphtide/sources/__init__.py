"""Data sources and sinks: topics, Parquet tables, stream replays and shared scratch storage."""
