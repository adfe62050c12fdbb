"""Input readers for Parquet tables and the raw files delivered by source systems."""
