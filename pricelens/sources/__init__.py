"""Readers: parquet tables of the warehouse and raw landed price-list bytes."""
