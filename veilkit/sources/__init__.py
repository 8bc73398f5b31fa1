"""Where tables come from: Parquet folders and JDBC databases."""
