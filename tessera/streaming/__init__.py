"""Structured Streaming jobs. Each reads a folder of arriving Parquet files
with a declared schema, keeps its progress in a checkpoint folder so that a
restart resumes where it stopped, and writes idempotently."""
