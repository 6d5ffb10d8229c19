"""Reading and writing topic records: Kafka, or a folder of parquet files with envelope columns."""
