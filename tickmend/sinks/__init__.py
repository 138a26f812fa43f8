"""Writers for the Parquet warehouse, text exports and the relational database."""
