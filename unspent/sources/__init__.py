"""Data sources and sinks: Parquet, CSV, SQL databases and warehouse tables."""
