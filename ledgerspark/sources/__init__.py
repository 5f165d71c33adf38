"""Sources and sinks: incoming CSV files, taxonomy documents, Parquet tables and the store that holds them."""
