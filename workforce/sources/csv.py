"""Bulk load of headed CSV extracts into the typed staging table.

Fields are taken by position under the declared schema (header names are
ignored and nothing is inferred). An unquoted empty field is NULL and a quoted
empty field is the empty string: Spark's reader turns only values equal to
``nullValue`` into NULL, so ``nullValue`` is set to a character that cannot
occur in an extract while empty unquoted fields still come back NULL. Blanks,
case and Unicode inside fields are kept. Any value that does not parse as its
type, or a line with the wrong number of fields, fails the load (``FAILFAST``).

``FAILFAST`` only sees the columns a query reads, so the loader always writes
all declared columns before anything else reads the rows; the write is the
validation.

Files with quoted line breaks can only be read whole, by one task each. A first pass over
all lines, which splits every file, finds these files; Spark then splits all others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce import schemas
from workforce.schemas import STAGING
from workforce.sources.tables import table_path

# A value no extract contains, so that no field is mistaken for NULL text.
NULL_SENTINEL = "\u0000"


def files_by_line_breaks(spark: SparkSession, paths: Sequence[str]) -> dict[bool, list[str]]:
    """The files under ``paths``, by whether a quoted field in them may hold a line break.

    A quoted line break leaves an odd number of quotes on the lines around it. Only the
    names of the files reach the driver.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(list(paths)).select(F.col("_metadata.file_path").alias("file"), (quotes % 2 == 1).alias("odd"))
    found: dict[bool, list[str]] = {True: [], False: []}
    for row in lines.groupBy("file").agg(F.bool_or("odd").alias("odd")).collect():
        found[row.odd].append(row.file)
    return found


def read_staging_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The staging rows of one or more headed CSV files (parse errors surface on action)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    parts = [_read(spark, files, multi_line) for multi_line, files in files_by_line_breaks(spark, paths).items() if files]
    return reduce(DataFrame.unionByName, parts) if parts else _read(spark, paths, False)


def _read(spark: SparkSession, paths: list[str], multi_line: bool) -> DataFrame:
    return (
        spark.read.schema(schemas.schema_of(STAGING))
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_SENTINEL)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )


def load_staging_csv(spark: SparkSession, paths: str | Sequence[str], target: str) -> DataFrame:
    """Load CSV extracts and persist them as ``<target>/staging_hr_employee.parquet``.

    The whole load fails, and no table is committed, if any field is
    malformed. Returns the persisted table.
    """
    out = table_path(target, STAGING)
    read_staging_csv(spark, paths).write.mode("errorifexists").parquet(out)
    return spark.read.schema(schemas.schema_of(STAGING)).parquet(out)


def write_staging_csv(df: DataFrame, path: str) -> None:
    """Write staging rows as headed CSV that ``read_staging_csv`` reads back exactly.

    NULL is written as an empty unquoted field and the empty string as ``""``;
    fields holding commas, quotes or line breaks are quoted.
    """
    (
        df.select(*schemas.columns_of(STAGING))
        .write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
