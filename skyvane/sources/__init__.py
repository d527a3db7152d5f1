"""Sources and sinks: topic records from Kafka or Parquet, summary tables, topic publishing."""
