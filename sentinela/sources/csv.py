"""Typed CSV files: reading with a declared schema and converting to Parquet.

Columns are bound by position (file headers may use other names), an empty
field and a quoted empty field read as NULL, nothing is trimmed, and a value
that does not fit its declared type fails the job instead of silently
becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from sentinela.operators.guards import fail_unless, force_evaluation

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
    "enforceSchema": "true",
}

# A number as text: optional sign, digits with an optional fraction and exponent.
NUMBER = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def is_number(text: Column) -> Column:
    """Java also reads ``NaN`` and ``1f`` as numbers; this does not."""
    return text.rlike(NUMBER)


def as_text(schema: StructType) -> StructType:
    return StructType([StructField(field.name, StringType()) for field in schema.fields])


def with_types(records: DataFrame, schema: StructType) -> DataFrame:
    """Text ``records`` with the types that ``schema`` declares.  The job fails
    on a record with a numeric field that is neither NULL nor a number."""
    columns = {field.name: F.col(f"`{field.name}`") for field in schema.fields}
    ok = F.lit(True)
    for field in schema.fields:
        if isinstance(field.dataType, NumericType):
            ok = ok & (columns[field.name].isNull() | is_number(columns[field.name]))
    guarded = fail_unless(records, ok, F.concat(F.lit("Not a number in record: "), F.concat_ws(",", *columns.values())))
    return guarded.select(*[columns[field.name].cast(field.dataType).alias(field.name) for field in schema.fields])


def read_typed_csv(spark: SparkSession, path: str | list[str], schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header line and a declared schema.

    ``multi_line`` allows quoted fields spanning lines; such files cannot be
    split between tasks, so it is off by default.
    """
    reader = spark.read.schema(as_text(schema)).options(**CSV_OPTIONS)
    if multi_line:
        reader = reader.option("multiLine", "true")
    return with_types(reader.csv(path), schema)


def csv_to_parquet(spark: SparkSession, path: str | list[str], schema: StructType, target: str) -> DataFrame:
    """Convert typed CSV files into a Parquet table at ``target``.

    Every record is parsed before anything is written, so a malformed value
    leaves no partial table; an existing target is an error.  Returns the
    stored table.
    """
    parsed = read_typed_csv(spark, path, schema)
    force_evaluation(parsed)
    parsed.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
