"""Reading tables, parsing raw CSV lines and converting captures to Parquet."""
