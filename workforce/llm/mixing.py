"""Mixing the sources of a corpus to target weights.

Words are counted per source. Every source's target, divided by its size, is its
repetition rate. A document is emitted floor(rate) times, plus once more with the
probability of the fraction, drawn from a hash of the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.storage import stored

#: Seeds tried for each source. The one whose draws come nearest to the target is used.
SEEDS = 16


def word_count() -> Column:
    """Words of ``text``; NULL has none."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _copies(seed: Column) -> Column:
    """How often the mix takes a document, given its source's ``rate``."""
    draw = F.pmod(F.xxhash64("doc_id", "size", seed), F.lit(1 << 53)) / float(1 << 53)
    whole = F.floor("rate")
    return whole + (draw < F.col("rate") - whole).cast("long")


def source_rates(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Targets and rates of the sources, from ``doc_id``, ``source`` and ``size`` of all documents.

    The sources, in code point order with NULL last, take the weights in turn and
    share ``share`` times the size of all documents. No target exceeds ``most``
    times its source's size; what is over goes to the others by weight.

    Returns one row per source: ``source``, ``source_size``, ``target``, ``rate``
    and ``seed``. Sources without words have the target and rate 0.
    """
    # One row per source from here on, so the windows over all of them are small.
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn % len(weights)))
    # Sources reach their limit in order of limit per weight. The level is what each unit of
    # weight gets once the sources before have stopped at theirs; it peaks at the final one.
    limit, everything = most * F.col("source_size"), Window.partitionBy()
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, 0)) - limit
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - stopped) / open_weight
    targets = weighed.withColumn("level", level).withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight")))
    rates = targets.select("source", "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"))
    rates = stored(rates, "source-rates")

    drawn = _with_source(sizes, rates)
    taken = drawn.groupBy("source").agg(*(F.sum(F.col("size") * _copies(F.lit(k))).alias(f"taken_{k}") for k in range(SEEDS)))
    off = [F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("off"), F.lit(k).alias("seed")) for k in range(SEEDS)]
    best = rates.join(taken, rates["source"].eqNullSafe(taken["source"])).select(rates["*"], F.array_min(F.array(*off))["seed"].alias("seed"))
    return stored(best, "source-rates")


def _with_source(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Join every document to its source's rate, NULL included."""
    rates = rates.withColumnRenamed("source", "rated_source")
    return docs.join(rates, F.col("source").eqNullSafe(F.col("rated_source"))).drop("rated_source")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    and ``copies``, one row for each row of ``docs``. Documents without words have
    the size 0; rows equal in id and size draw alike; reruns agree.
    """
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    planned = _with_source(sizes, source_rates(sizes, weights, share, most))
    return planned.select("doc_id", "source", "size", "source_size", "target", _copies(F.col("seed")).alias("copies"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: the documents, each as often as the mix takes it, with all their columns."""
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    rates = source_rates(sizes, weights, share, most).select(F.struct("source", "rate", "seed").alias("mix_rate"))
    document = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    rated = docs.select(document, "doc_id", "source", word_count().alias("size")).join(rates, F.col("source").eqNullSafe(F.col("mix_rate.source")))
    copies = rated.select("document", "doc_id", "size", F.col("mix_rate.rate").alias("rate"), F.col("mix_rate.seed").alias("seed"))
    copies = copies.select("document", F.explode(F.array_repeat(F.lit(0), _copies(F.col("seed")).cast("int"))))
    return copies.select("document.*")
