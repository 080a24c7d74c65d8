"""Readers for source tables delivered as Parquet, CSV or ZIP archives."""
