"""Writers: count tables as Parquet, ranked reports as ordered text files."""
