"""Readers: the Parquet tables of a data folder and raw CSV chart exports."""
