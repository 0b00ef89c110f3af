"""Sources and sinks: CSV and Parquet files, object-store reads, Kafka and file-backed topics."""
