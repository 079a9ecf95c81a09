"""Application queries. Each public function takes ``(spark, data_dir)``, where
``data_dir`` holds one parquet file per table, and returns a DataFrame. The
``*_from`` helpers take DataFrames instead, so the same plan runs over a
streaming source."""
