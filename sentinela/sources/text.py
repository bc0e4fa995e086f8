"""Line-oriented text files: reading log and word-list files, writing one
text file from an ordered set of lines."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line (``value``), with the file it came from (``file``)."""
    df = spark.read.text(paths)
    return df.select(F.col("_metadata.file_path").alias("file"), "value")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file, line_no, value`` for every line of the text files below
    ``folder``: the path within it, and the line's position from 1.

    Large files are read in blocks by several tasks.  Within a block the row
    ids follow the lines; a block's first line number is the number of lines
    in the blocks before it, so only one row per block is shuffled.
    """
    base = urlparse(folder).path.rstrip("/") + "/"
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.substring_index(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), base, -1).alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    blocks = lines.groupBy("file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "_block", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    numbered = lines.join(starts, ["file", "_block"])
    return numbered.select("file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "value")


def write_single_text_file(lines: DataFrame, order_by: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``value`` lines ordered by ``order_by`` as one text part file.

    One task sorts and writes all lines, which is what a single output file
    means.  Meant for word lists and lexicon files, not for large tables.
    """
    lines.repartition(1).sortWithinPartitions(order_by).select("value").write.mode(mode).text(path)
