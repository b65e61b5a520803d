"""Transaction data sources: CSV exports, Parquet tables and landing directories."""
