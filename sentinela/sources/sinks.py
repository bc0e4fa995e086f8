"""Batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` as a new Parquet table; an existing target is an error,
    so a job never silently replaces or mixes into earlier output."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
