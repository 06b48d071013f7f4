"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Documents are sets of word shingles. Each set gets a signature of b-bit MinHash
values, split into chunks. Two signatures within the distance that the chunks
allow agree, in at least one chunk, on all but ``ERRORS`` values (pigeonhole), so
documents meet under the keys that leave out every choice of that many values.
Documents that meet are held to the exact similarity of their full sets.

Equal sets count as one node. First, each node is compared with only one other, the
nearest of those that meet many: variants of one text gather around the original. Of the nodes
that still meet others outside their component, all pairs are compared whose rarest
shared shingle and whose digests leave room for a link. Large groups of copies thus cost few
comparisons, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.components import connected_components
from workforce.llm.storage import stored
from workforce.llm.words import Ragged, mix, reduce_rows, shingle_sets, slices, word_hashes

#: Chunks of a signature, values in each, and how many of those may differ. At a
#: similarity of 0.75 a pair fails to meet with a probability of about 4 in 100,000. All
#: that differ in at most ``CHUNKS * (ERRORS + 1) - 1`` values meet for certain.
CHUNKS, WIDTH, ERRORS = 10, 5, 1
#: Times that nodes without a possible link are ruled out. Each time leaves fewer
#: shingles that the others can share.
PRUNINGS = 2
#: Numbers of 64 bits in the digest that bounds how much two sets can share.
DIGEST = 8
#: Bits kept of each MinHash value.
BITS = 16


def _signatures(shingle: int):
    factors = mix(np.arange(1, CHUNKS * WIDTH + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            sets = shingle_sets(word_hashes(batch.column("text")), shingle)
            keys = reduce_rows(np.add, Ragged(mix(sets.values), sets.starts))
            # The high half of h * factor orders the shingles anew for every factor.
            values = [reduce_rows(np.minimum, Ragged(sets.values * f, sets.starts)) for f in factors]
            low = np.stack([(mix(v) & np.uint64((1 << BITS) - 1)).astype(np.int32) for v in values], 1)
            lists = pa.ListArray.from_arrays(np.arange(0, low.size + 1, low.shape[1], dtype=np.int32), pa.array(low.ravel()))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sets.lengths()), pa.array(keys.view(np.int64)), lists],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return sign


def _meeting_keys() -> Column:
    """The keys under which a signature meets others: every chunk, less every choice of values that may differ."""
    keys = []
    for chunk in range(CHUNKS):
        for chosen in combinations(range(chunk * WIDTH, (chunk + 1) * WIDTH), WIDTH - ERRORS):
            keys.append(F.xxhash64(F.lit(len(keys)), *(F.col("signature")[i] for i in chosen)))
    return F.explode(F.array(*keys))


def _with_distance(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` with the ``distance`` of their signatures: in how many values they differ."""
    near = pairs.join(nodes.select(F.col("node").alias("a"), F.col("signature").alias("sa")), "a")
    near = near.join(nodes.select(F.col("node").alias("b"), F.col("signature").alias("sb")), "b")
    distance = reduce(add, ((F.col("sa")[i] != F.col("sb")[i]).cast("int") for i in range(CHUNKS * WIDTH)))
    return near.select("a", "b", distance.alias("distance"))


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are at least ``percent`` percent alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text_b")):
            a, b = (shingle_sets(word_hashes(batch.column(c)), shingle) for c in ("text_a", "text_b"))
            both = np.array([len(np.intersect1d(a.row(i), b.row(i), assume_unique=True)) for i in range(batch.num_rows)], np.int64)
            linked = 100 * both >= percent * (a.lengths() + b.lengths() - both)
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))

    with_b = pairs.select("a", "b").join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_both.mapInArrow(compare, pairs.select("a", "b").schema)


def _open_shingles(nodes: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """Every shingle of the nodes, with the node's component and the ``size`` of its set."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            sets = shingle_sets(word_hashes(batch.column("text")), shingle)
            sizes = sets.lengths()
            rows = pa.array(np.repeat(np.arange(batch.num_rows), sizes))
            columns = [batch.column("node"), batch.column("part"), pa.array(sizes)]
            yield pa.record_batch([*(c.take(rows) for c in columns), pa.array(sets.values.view(np.int64))], ["node", "part", "size", "shingle"])

    kind = nodes.schema["node"].dataType.simpleString()
    nodes = nodes.join(texts.select(F.col("doc_id").alias("node"), "text"), "node")
    return stored(nodes.mapInArrow(expand, f"node {kind}, part {kind}, size long, shingle long"), "open-shingles")


def _digests(held: DataFrame) -> DataFrame:
    """Each node's number of shingles, ``kept``, and their digest, ``d0`` and so on: bits that tell whether an odd number of shingles fell on them.

    A shingle that only one of two sets has changes one bit, so the sets differ in at least as many shingles as their digests do in bits.
    """
    place = F.pmod(F.xxhash64("shingle"), F.lit(64 * DIGEST)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place % 64)
    parts = [F.bit_xor(F.when(F.floor(place / 64) == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"d{i}") for i in range(DIGEST)]
    return held.groupBy("node").agg(F.count("*").alias("kept"), *parts)


def _possible_pairs(held: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes from different components whose sets may be ``percent`` percent alike.

    Only shingles found in several components can link them, so a node with fewer than
    ``percent`` percent of such shingles has no link to find. The others order these
    shingles from the rarest to the most common. The first one that two sets share
    has all the others behind it; a pair is possible only if enough are left there, and
    if the digests of both sets don't differ in too many bits.
    """
    for _ in range(PRUNINGS):
        spread = held.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("holders"))
        shared = held.drop("holders").join(spread.where("low != high").select("shingle", "holders"), "shingle")
        shared = shared.withColumn("left", F.count("*").over(Window.partitionBy("node")))
        held = stored(shared.where(100 * F.col("left") >= percent * F.col("size")).drop("left"), "open-shingles")

    common_first = Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("shingle"))
    ranked = held.withColumn("left", F.row_number().over(common_first)).where(100 * F.col("left") >= percent * F.col("size"))
    ranked = stored(ranked.drop("holders").join(_digests(held).hint("merge"), "node"), "open-prefixes")
    names = ("node", "part", "size", "left", "kept", *(f"d{i}" for i in range(DIGEST)))
    a, b = (ranked.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in names)) for side in "ab")
    differ = reduce(add, (F.bit_count(F.col(f"d{i}_a").bitwiseXOR(F.col(f"d{i}_b"))) for i in range(DIGEST)))

    def enough(shared: Column) -> Column:
        return 100 * shared >= percent * (F.col("size_a") + F.col("size_b") - shared)

    # The digests are compared last, as that takes longest.
    possible = enough(F.least("left_a", "left_b")) & enough(F.floor((F.col("kept_a") + F.col("kept_b") - differ) / 2))
    pairs = a.join(b, "shingle").where((F.col("part_a") < F.col("part_b")) & possible)
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _open_nodes(members: DataFrame, parts: DataFrame) -> DataFrame:
    """The nodes of groups that lie in several components, each with its component as ``part``."""
    placed = members.join(parts, "node", "left").select("key", "node", F.coalesce("component", "node").alias("part"))
    several = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    return placed.join(several.select("key"), "key", "left_semi").select("node", "part").distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 75) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` percent.

    A document's set holds its distinct ``shingle``-word sequences; a text with
    fewer words has its whole sequence as the only one.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links lead to, its own
    included) and ``kept`` (whether that is its own). NULL and blank texts have no
    shingle and link with nothing. Rows that share a ``doc_id`` are one document to
    the links. A row without an id has no component and is kept.
    """
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(_signatures(shingle), f"doc_id {kind}, n_shingles long, set_key long, signature array<int>"), "signatures")
    known = signed.where("n_shingles > 0 and doc_id is not null")
    nodes = stored(known.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "signature-nodes")

    entries = nodes.select("node", _meeting_keys().alias("key"))
    groups = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(entries.join(groups, "key"), "signature-groups")
    texts = texts.where("doc_id is not null")

    # Each group has a pivot, the node that meets the most others. Each node is compared
    # with the nearest pivot of its groups.
    meets = members.groupBy("node").agg(F.sum("n").alias("meets"))
    pivots = members.join(meets, "node").groupBy("key").agg(F.max_by("node", F.struct("meets", "node")).alias("a"))
    stars = members.join(pivots, "key").where("a != node").select("a", F.col("node").alias("b")).distinct()
    nearest = _with_distance(stars, nodes).groupBy("b").agg(F.min_by("a", F.struct("distance", "a")).alias("a"))
    links = stored(_confirmed(stored(nearest, "near-pairs"), texts, shingle, percent), "near-links")

    # Then every pair that can still lead from one component to another.
    still_open = _open_nodes(members, connected_components(links))
    across = _possible_pairs(_open_shingles(still_open, texts, shingle), percent)
    more = stored(_confirmed(stored(across, "near-pairs"), texts, shingle, percent), "near-links")
    whole = connected_components(links.unionByName(more))

    sets = nodes.join(whole, "node", "left").select("n_shingles", "set_key", F.coalesce("component", "node").alias("component_id"))
    own = signed.drop("signature").join(sets, ["n_shingles", "set_key"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return own.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 75) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    gone = stored(group_near_duplicates(docs, shingle, percent).where("not kept").select("doc_id"), "near-duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
