"""Writers: partitioned Parquet targets, atomic table swaps, CSV, clustered tables, JDBC."""
