"""Removal of lines that repeat, exactly or nearly, across a corpus.

Lines are normalised to lower-case words. Equal ones form one node. Every node has
a MinHash sketch: the ``SKETCH`` smallest hashes of its grams, the short stretches of
text that begin at each word. Nodes that share a key, two close neighbours in the order
of their sketches, meet. Pairs that meet and aren't connected yet are verified by the edit
distance of the normalised lines, unless their lengths already differ by more, and each
connected group keeps its first occurrence.

Lines are normalised and sketched in Arrow batches, in one pass over the texts. After that,
only short rows are exchanged between tasks, and texts only of lines that meet others of
about their length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.components import connected_components
from workforce.llm.storage import stored
from workforce.llm.words import slices

#: Hashes in a sketch, and characters in a gram. In a simulation on lines of all lengths,
#: 99.8% met with one letter changed, all with one word changed, 96% with every twentieth
#: character changed at random, and 68% with every tenth, the most that a similarity of 0.9 allows.
SKETCH, GRAM = 8, 8
#: Scripts written without blanks. There, a shorter gram begins at every character,
#: and two characters count as a word.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
UNSPACED_GRAM = 4
#: Line keys that a task remembers, so that it sketches copies only once.
REMEMBERED = 1_000_000

_BLANK, _NEWLINE = 32, 10
_LAST = np.iinfo(np.int64).max


def _folded(codes: np.ndarray) -> np.ndarray:
    """Code points in lower case, with blanks for all that are no letters, marks or digits. Newlines stay."""
    present = np.flatnonzero(np.bincount(codes))
    folded = np.zeros(present[-1] + 1, np.uint32)
    folded[present] = [ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else _BLANK for c in map(chr, present.tolist())]
    folded[folded == ord("ς")] = ord("σ")
    folded[_NEWLINE] = _NEWLINE
    return folded[codes]


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text, 42)


def _hash_eight(values: np.ndarray) -> np.ndarray:
    """``_hash`` of texts of eight ASCII characters, each given as one 64-bit value."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))

    def turned(h: np.ndarray, bits: int) -> np.ndarray:
        return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))

    h = turned(values * p2, 31) * p1 ^ (p5 + np.uint64(42 + 8))
    h = turned(h, 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


def _normal_lines(texts: list[str]) -> tuple[np.ndarray, str]:
    """All lines of the texts, normalised and each ended by a newline: as code points and as one string."""
    codes = _folded(np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32))
    gap = codes <= _BLANK
    codes = codes[~((codes == _BLANK) & np.concatenate([[True], gap[:-1]]))]
    codes = codes[~((codes == _BLANK) & np.append(codes[1:] == _NEWLINE, False))]
    return codes, codes.tobytes().decode("utf-32-le")


def _gram_hashes(codes: np.ndarray, text: str, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The hash of each gram of ``text``, given its place and size."""
    short = np.append(codes, np.zeros(GRAM, np.uint32)).astype(np.uint8)
    hashes = _hash_eight(np.ndarray(len(codes), np.dtype("<u8"), short, strides=(1,))[at])
    wide = np.concatenate([[0], np.cumsum(codes > 127)])
    rest = np.flatnonzero((size != 8) | (wide[at + size] > wide[at]))
    hashes[rest] = np.fromiter((_hash(text[i : i + n]) for i, n in zip(at[rest].tolist(), size[rest].tolist(), strict=True)), np.uint64, len(rest))
    return hashes.view(np.int64)


def _smallest(hashes: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """The ``SKETCH`` smallest different hashes of each of ``n`` lines in order. ``owner`` has the line of each hash and ascends."""
    found = np.full((n, SKETCH), _LAST)
    if len(hashes):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        lengths = np.diff(np.append(starts, len(owner)))
        for i in range(SKETCH):
            least = np.minimum.reduceat(hashes, starts)
            found[owner[starts], i] = least
            hashes = np.where(hashes == np.repeat(least, lengths), _LAST, hashes)
    used = found != _LAST
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32), found[used])


def _sketched_lines(batch: pa.RecordBatch, min_words: int, seen: set[int]) -> pa.RecordBatch:
    """One row for each line of a batch of texts. Lines whose keys were seen before have no sketch."""
    texts = batch.column("text")
    codes, text = _normal_lines(pc.fill_null(texts, "").to_pylist())
    ends = np.flatnonzero(codes == _NEWLINE)
    starts = np.concatenate([[0], ends[:-1] + 1])
    chars = ends - starts
    normal = text.split("\n")[:-1]
    keys = np.fromiter(map(_hash, normal), np.uint64, len(normal))

    fresh = np.zeros(len(keys), bool)
    different, first = np.unique(keys, return_index=True)
    fresh[first] = [key not in seen for key in different.tolist()]
    if len(seen) > REMEMBERED:
        seen.clear()
    seen.update(different.tolist())

    normal = pa.array(normal, pa.string())
    unspaced = pc.match_substring_regex(normal, UNSPACED).to_numpy(zero_copy_only=False)
    n_words = np.add.reduceat(codes == _BLANK, starts, dtype=np.int64) + 1
    chosen = fresh & (chars > 0) & np.where(unspaced, chars >= 2 * min_words, n_words >= min_words)

    line = np.repeat(np.arange(len(chars)), chars + 1)
    begins = np.concatenate([[True], codes[:-1] <= _BLANK]) & (codes > _BLANK)
    at = np.flatnonzero(chosen[line] & (codes != _NEWLINE) & (begins | unspaced[line]))
    owner = line[at]
    size = np.minimum(np.where(unspaced[owner], UNSPACED_GRAM, GRAM), ends[owner] - at)

    counts = pc.add(pc.count_substring(pc.fill_null(texts, ""), "\n"), 1).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    columns = {
        "doc_id": batch.column("doc_id").take(pa.array(row)),
        "row": batch.column("row").take(pa.array(row)),
        "line": pa.array(number.astype(np.int32), mask=texts.is_null().to_numpy(zero_copy_only=False)[row]),
        "line_key": pa.array(keys.view(np.int64), mask=chars == 0),
        "normal": normal,
        "chars": pa.array(chars.astype(np.int32)),
        "sketch": _smallest(_gram_hashes(codes, text, at, size), owner, len(chars)),
    }
    return pa.RecordBatch.from_pydict(columns)


def _sketch_task(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        for part in slices(batch):
            yield _sketched_lines(part, min_words, seen)


def _within(a: str, b: str, most: int) -> bool:
    """Whether the edit distance of two texts is at most ``most``.

    A column of the table of distances is kept as two numbers, whose bits say where it
    rises and falls (Myers' algorithm). Texts that differ too much already in their
    first parts are given up there.
    """
    start = len(commonprefix((a, b)))
    a, b = a[start:][::-1], b[start:][::-1]
    start = len(commonprefix((a, b)))
    a, b = a[start:], b[start:]
    if not a or not b:
        return max(len(a), len(b)) <= most
    allowed = most + abs(len(a) - len(b))
    head = 2 * allowed + 20
    if 2 * head < min(len(a), len(b)) and not _within(a[:head], b[:head], allowed):
        return False
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    rises, falls = full, 0
    for j, c in enumerate(b, 1):
        same = places.get(c, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up = (falls | (full & ~(level | rises))) << 1 | 1
        down = (rises & level) << 1
        same |= falls
        rises, falls = full & (down | ~(same | up)), full & up & same
        if j % 16 == 0:
            first = (1 << min(j, len(a))) - 1
            if j + (rises & first).bit_count() - (falls & first).bit_count() > allowed + max(j - len(a), 0):
                return False
    return len(b) + rises.bit_count() - falls.bit_count() <= most


def _compare_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (batch.column(name).to_pylist() for name in ("normal_a", "normal_b", "most"))
        yield batch.select(["a", "b"]).filter(pa.array(map(_within, *texts), pa.bool_()))


def _meeting_keys() -> Column:
    """A key for every two values of the sketch that are neighbours, or have one value between them."""
    pairs = [(i, i + step) for step in (1, 2) for i in range(SKETCH - step)]
    keys = (F.when(F.size("sketch") > j, F.xxhash64(F.get("sketch", F.lit(i)), F.get("sketch", F.lit(j)))) for i, j in pairs)
    return F.explode(F.array_compact(F.array(*keys)))


def _most_edits(similarity: float) -> Column:
    """The largest edit distance at which lines of ``chars_a`` and ``chars_b`` are similar enough; the small addend makes up for rounding."""
    return F.floor((1 - similarity) * F.greatest("chars_a", "chars_b") + 1e-9).cast("int")


def _near(similarity: float) -> Column:
    """Whether the lengths of two lines, ``chars_a`` and ``chars_b``, allow that they are alike."""
    return F.abs(F.col("chars_a") - F.col("chars_b")) <= _most_edits(similarity)


def _side(nodes: DataFrame, side: str, *names: str) -> DataFrame:
    """The columns ``names`` with the side's suffix, and ``node`` under the side's name."""
    return nodes.select(*(c for c in nodes.columns if c == "key"), F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in names))


def _alike(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose normalised lines are similar enough: one minus edit distance by the longer length."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "line-wanted")
    texts = lines.where("size(sketch) > 0").select(F.col("line_key").alias("node"), "chars", "normal").join(wanted, "node", "left_semi")
    # Near copies take little room in a file but much in memory, so the file's size is no reason to broadcast them.
    texts = stored(texts.dropDuplicates(["node"]), "line-texts", compression="zstd").hint("merge")
    both = pairs.join(_side(texts, "a", "chars", "normal"), "a").join(_side(texts, "b", "chars", "normal"), "b")
    return both.select("a", "b", "normal_a", "normal_b", _most_edits(similarity).alias("most")).mapInArrow(_compare_task, "a bigint, b bigint")


def _open_pairs(members: DataFrame, parts: DataFrame, similarity: float) -> DataFrame:
    """All pairs of nodes from different components that share a key and may be alike."""
    placed = members.join(parts, "node", "left").select("key", "node", "chars", F.coalesce("component", "node").alias("part"))
    several = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    still_open = stored(placed.join(several.select("key"), "key", "left_semi").distinct(), "line-open")
    a, b = (_side(still_open, side, "part", "chars") for side in "ab")
    return a.join(b.hint("merge"), "key").where((F.col("part_a") < F.col("part_b")) & _near(similarity)).select("a", "b").distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.9, min_words: int = 5) -> DataFrame:
    """Which lines of each document repeat an earlier one of the corpus.

    Lines are alike from an edit ``similarity`` on; those with fewer than
    ``min_words`` words repeat only their exact copies. Case, punctuation and blanks
    don't count, and lines without a letter or digit always stay. Occurrences are
    ordered by ``doc_id`` and place.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_lines`` and
    ``repeated`` (the numbers of the lines to remove, from 0). NULL text has no
    lines; rows that share a ``doc_id`` are the same document and keep the same
    first lines.
    """
    texts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row bigint, line int, line_key bigint, "
        "normal string, chars int, sketch array<bigint>"
    )
    lines = stored(texts.mapInArrow(partial(_sketch_task, min_words=min_words), schema), "lines", compression="zstd")

    # Both uses of the keys read one exchange, and its groups are looked up without sorting it.
    entries = lines.select(F.col("line_key").alias("node"), "chars", _meeting_keys().alias("key")).repartition("key")
    groups = entries.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last"), F.min_by("chars", "node").alias("chars_a"))
    groups = groups.where("pivot != last").drop("last").hint("shuffle_hash")
    members = stored(entries.join(groups, "key"), "line-members")

    # Each node is compared with the pivots of its groups, then with the nodes that this left apart from it.
    met = members.withColumnRenamed("chars", "chars_b").where((F.col("node") != F.col("pivot")) & _near(similarity))
    pairs = stored(met.select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct(), "line-pairs")
    links = stored(_alike(pairs, lines, similarity), "line-links")
    across = stored(_open_pairs(members, connected_components(links), similarity), "line-pairs")
    whole = connected_components(links.unionByName(stored(_alike(across, lines, similarity), "line-links")))

    kinds = lines.where("line_key is not null").groupBy(F.col("line_key").alias("node"))
    kinds = kinds.agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "line")).alias("first"))
    # Only lines with a copy or a near copy can go. A component's smallest node is not among its ``node`` rows.
    whole = whole.unionByName(whole.select(F.col("component").alias("node"), "component").distinct())
    grouped = kinds.join(whole, "node", "left").where("copies > 1 or component is not null")
    grouped = stored(grouped.select(F.col("node").alias("line_key"), "first", F.coalesce("component", "node").alias("part")), "line-parts")
    firsts = grouped.groupBy("part").agg(F.min("first").alias("kept"))
    kept = stored(grouped.join(firsts, "part").select("line_key", "kept"), "line-firsts")
    again = lines.join(kept, "line_key").where(~F.struct("doc_id", "line").eqNullSafe(F.col("kept")))
    again = again.groupBy("row").agg(F.sort_array(F.collect_list("line")).alias("repeated"))
    counts = lines.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.count("line").alias("n_lines"))
    return counts.join(again, "row", "left").select("doc_id", "n_lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.9, min_words: int = 5) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``. Rows are matched by ``doc_id``, which must be unique."""
    found = repeated_lines(docs, similarity, min_words).where("size(repeated) > 0").select("doc_id", F.col("repeated").alias("_repeated"))
    rest = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains(F.coalesce("_repeated", F.array().cast("array<int>")), i))
    return docs.join(found, "doc_id", "left").withColumn("text", F.array_join(rest, "\n")).select(*docs.columns)
