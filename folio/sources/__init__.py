"""Inputs and outputs: tables, landing drops, CSV hand-off files and the
versioned Parquet warehouse."""
