"""Reading the stored input tables by name.

Every job reads its inputs from a folder of Parquet tables, one
``<name>.parquet`` per table, so that the scan prunes columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _status(spark: SparkSession, path: str):
    """Hadoop's status of ``path``, or None if nothing is there."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.getFileStatus(hadoop_path) if system.exists(hadoop_path) else None


def exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a job has written to ``path``; no rows if it had none to write."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def same_partitions(stored: DataFrame, fresh: DataFrame, column: str, max_listed: int = 1000) -> DataFrame:
    """The rows of ``stored`` in those partitions (by ``column``) that ``fresh``
    has rows for, so that a merge reads no others.  More than ``max_listed``
    distinct values are replaced by their range."""
    values = [r[0] for r in fresh.select(column).distinct().limit(max_listed + 1).collect()]
    if len(values) > max_listed:
        low, high = fresh.agg(F.min(column), F.max(column)).first()
        return stored.where(F.col(column).isNull() | F.col(column).between(low, high))
    known = [v for v in values if v is not None]
    keep = F.col(column).isin(known)
    return stored.where(keep | F.col(column).isNull() if None in values else keep)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, spread: bool = True, row_id: str | None = None
) -> DataFrame:
    """Batch read of table ``name`` below ``root``.

    Parquet splits by row group, so a small table stored as one row group is
    read by a single task, and every per-row step before the first shuffle
    (log parsing, tokenizing long texts) would run on one core.  With
    ``spread`` such a scan is redistributed round-robin over the cluster's
    default parallelism.  A large table already has more splits than that
    and is left as it is, so this never adds a shuffle at scale.

    ``row_id`` adds a unique per-row key taken at the scan, before any
    shuffle: it then depends only on the file splits, so every branch of a
    plan that reads the table sees the same key for the same row (an id
    assigned after a shuffle would depend on the order blocks are fetched).
    """
    df = spark.read.parquet(table_path(root, name))
    if row_id:
        df = df.withColumn(row_id, F.monotonically_increasing_id())
    return spread_if_narrow(df) if spread else df


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with a ``_row`` key.  A key that is already there is kept: only one
    taken at the scan (``read_table(..., row_id="_row")``) is the same in every
    branch of a plan and in every attempt of a task."""
    return df if "_row" in df.columns else df.withColumn("_row", F.monotonically_increasing_id())


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """``df`` redistributed round-robin over the default parallelism when it
    has fewer partitions than that (a small file, a one-file micro-batch);
    otherwise unchanged."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a lookup table (a lexicon or word list), as split.

    Lookup tables are joined by broadcast or collected after a bounded check,
    so spreading their scan would only add a shuffle.
    """
    return read_table(spark, root, name, spread=False)


def parquet_scan(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Read a stored Parquet table; with ``view``, also name it for SQL users
    (a temporary view of this session)."""
    df = spark.read.parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the Parquet files of table ``name`` below ``root``.

    A table stored as a folder of part files is watched itself, so files that
    land in it later are picked up.  A table stored as one file is watched
    through its parent folder with a file name filter, because a file stream
    source needs a folder.  The schema is declared, as stream sources require.
    """
    if is_folder(spark, table_path(root, name)):
        return stream_folder(spark, table_path(root, name), schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root)


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of every Parquet file landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_json_packets(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of packets landed as JSON-lines files in ``folder``
    (one object per packet, e.g. ``{"attributes": {...}}``), with a declared
    schema.  The landing folder is a replayable source, so a restarted query
    resumes from its checkpoint."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(folder)
