"""Stable 64-bit keys for the rows of one load.

A fact row of load ``L`` gets ``L * 2**32 + r``, where ``r`` is the row's rank
in a canonical order of the load's rows. The order depends only on row
content, so keying the same rows again gives the same ids whatever the input
partitioning, and a retried load reproduces its ids exactly. Ranges of
different loads never overlap: a load has up to 2**32 rows, and one with more fails.
Batch loads use the ids from 1 to 2,147,483,647, so dates such as 20250615 and epoch
seconds fit. Micro-batches of streams take the negative ones. The ids of load 0 belong
to rows stored before the first load.

The rank is computed without a global sort and without a window over raw rows:

1. identical rows are counted (partial aggregation absorbs any number of
   copies);
2. distinct rows are spread over hash buckets of their content, and a window
   per bucket gives each distinct row the number of rows before it in its
   bucket;
3. a running total over the (at most ``buckets``, a number to raise for very large loads) bucket sizes gives each
   bucket its offset; that small table is broadcast;
4. the copies of each distinct row are re-emitted with consecutive ranks. A
   row with more copies than ``chunk`` is first split into chunks that are
   spread across tasks, so no task emits a huge group of copies alone.

Identical rows are interchangeable, so which copy gets which of its ranks does
not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOAD_SHIFT = 32
MAX_LOAD_ID = (1 << (63 - LOAD_SHIFT)) - 1
DEFAULT_BUCKETS = 4096
DEFAULT_CHUNK = 100_000


def load_id_range(load_id: int) -> tuple[int, int]:
    """The first and the last id a load can give."""
    return load_id << LOAD_SHIFT, ((load_id + 1) << LOAD_SHIFT) - 1


def load_id_of(key: int) -> int:
    """The load that gave an id; 0 for ids below the first load's range."""
    return key >> LOAD_SHIFT


def assign_fact_keys(
    rows: DataFrame,
    load_id: int,
    key_name: str = "fact_id",
    buckets: int = DEFAULT_BUCKETS,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """``rows`` with a leading ``key_name`` column of unique, retry-stable ids."""
    if not 0 < abs(load_id) <= MAX_LOAD_ID:
        raise ValueError(f"load_id must be in 1..{MAX_LOAD_ID}, or negative for a stream, got {load_id}")
    cols = rows.columns
    ordering = [F.col(c).asc_nulls_first() for c in cols]

    counts = (
        rows.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    )
    before_in_bucket = Window.partitionBy("_bucket").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn(
        "_in_bucket", F.coalesce(F.sum("_copies").over(before_in_bucket), F.lit(0).cast("bigint"))
    )
    # Sizes come from the windowed table, so both consumers share its exchange.
    sizes = counts.groupBy("_bucket").agg(F.sum("_copies").alias("_size"))
    before_bucket = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(before_bucket), F.lit(0).cast("bigint")).alias("_offset")
    )
    starts = counts.join(F.broadcast(offsets), "_bucket").select(
        *cols, (F.col("_offset") + F.col("_in_bucket")).alias("_start"), "_copies"
    )

    base = F.lit(load_id << LOAD_SHIFT).cast("bigint")
    few = starts.where(F.col("_copies") <= chunk).select(
        *cols, "_start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)).alias("_k")
    )
    many = (
        starts.where(F.col("_copies") > chunk)
        .select(
            *cols,
            "_start",
            "_copies",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / chunk))).alias("_j"),
        )
        .repartition("_start", "_j")
        .select(
            *cols,
            "_start",
            F.explode(
                F.sequence(F.col("_j") * chunk, F.least(F.col("_copies"), (F.col("_j") + 1) * chunk) - 1)
            ).alias("_k"),
        )
    )
    keyed = few.unionByName(many)
    rank = F.col("_start") + F.col("_k")
    too_many = F.raise_error(F.lit(f"load {load_id} has more rows than the {1 << LOAD_SHIFT} ids of its range"))
    return keyed.select(F.when(rank < 1 << LOAD_SHIFT, base + rank).otherwise(too_many.cast("bigint")).alias(key_name), *cols)
