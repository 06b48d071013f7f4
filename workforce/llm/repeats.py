"""Removal of long byte strings that occur more than once in a corpus.

A repeat is a string of ``length`` bytes that also starts at another place of the
corpus. Strings are judged on the texts as given and never cross from one text to
the next. Either every copy goes, or all but the first.

Repeats are found with longest-previous-factor arrays, built where repeats can be:
every window of ``length`` bytes elects the smallest hash of a short gram in it as
its anchor, so equal windows elect equal anchors. Neighbouring windows with one
anchor form a segment. A segment whose anchor occurs nowhere else is done with.
Segments that are equal as a whole repeat as a whole. One of each kind goes, sorted
by anchor, into suffix arrays: in suffix order, with equal strings in order of
position, the neighbours of an entry are its previous and next smaller positions,
which give its earlier and later matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import stored
from workforce.llm.words import mix, slices

#: Bytes hashed for an anchor.
GRAM = 32
#: A suffix array has at most 2 ** RANK_BITS positions, so that three of them fit into one sort key.
RANK_BITS = 21

_POSITION_BITS = np.uint64(26)


def _elect(b: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window, and where it lies; of equal ones the leftmost."""
    h, n, factor = mix(b.astype(np.uint64) + np.uint64(1)), 1, np.uint64(0x9E3779B97F4A7C15)
    gram = min(GRAM, length)
    while 2 * n <= gram:
        h, n = mix(h[:-n] * factor + h[n:]), 2 * n
    if n < gram:
        h = mix(h[: n - gram] * factor + h[gram - n :])
    least = (h >> _POSITION_BITS << _POSITION_BITS) | (np.arange(len(h), dtype=np.uint64) & np.uint64((1 << 26) - 1))
    span, n = length - gram + 1, 1
    while 2 * n <= span:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    if n < span:
        least = np.minimum(least[: n - span], least[span - n :])
    first = np.arange(len(least), dtype=np.int64)
    position = first + (((least & np.uint64((1 << 26) - 1)).astype(np.int64) - first) & ((1 << 26) - 1))
    return h[position], position


def _segments(length: int) -> Callable:
    """Rows (anchor, content hash, text, start, width, whether it may repeat in itself)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            parts = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                raw = text.encode()
                if len(raw) < length:
                    continue
                anchors, position = _elect(np.frombuffer(raw, np.uint8), length)
                starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
                ends = np.append(starts[1:], len(anchors))
                if (ends - starts).max() > length:
                    starts = np.concatenate([np.arange(s, e, length) for s, e in zip(starts, ends, strict=True)])
                    ends = np.append(starts[1:], len(anchors))
                inner = position[starts] != position[ends - 1]
                content = [xxhash.xxh3_64_intdigest(raw[s : e + length - 1]) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
                parts.append((anchors[starts], np.array(content, np.uint64), np.full(len(starts), row), starts, ends - starts, inner))
            if parts:
                anchor, content, row, start, width, inner = map(np.concatenate, zip(*parts, strict=True))
                yield pa.record_batch(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        batch.column("doc_id").take(pa.array(row)),
                        batch.column("key").take(pa.array(row)),
                        pa.array(start.astype(np.int32)),
                        pa.array(width.astype(np.int32)),
                        pa.array(inner),
                    ],
                    ["anchor", "content", "doc_id", "key", "start", "width", "inner"],
                )

    return cut


def suffix_matches(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the longest previous and the longest next factor at each start reach ``length`` bytes.

    ``starts`` rises, and every start has ``length`` bytes after it. The suffix
    order comes from doubling: the ranks by the first n bytes of a suffix and of
    the one n bytes on give its rank by 2n bytes.
    """
    n, bits, low = len(text), np.uint64(RANK_BITS), np.uint64((1 << RANK_BITS) - 1)
    place = np.arange(n, dtype=np.uint64)
    depth = min(5, length)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)]).astype(np.uint64)
    prefix = np.zeros(n, np.uint64)
    for k in range(depth):
        prefix = (prefix << np.uint64(8)) | padded[k : k + n]
    while True:
        key = np.sort((prefix << bits) | place)
        head = key >> bits
        rank = np.empty(n, np.uint64)
        rank[(key & low).astype(np.int64)] = np.concatenate([[0], np.cumsum(head[1:] != head[:-1])]).astype(np.uint64)
        if depth == length:
            break
        ahead = min(depth, length - depth)
        prefix = (rank << bits) | np.concatenate([rank[ahead:], np.zeros(min(ahead, n), np.uint64)])
        depth += ahead
    key = np.sort((rank[starts] << bits) | starts.astype(np.uint64))
    equal = (key[1:] >> bits) == (key[:-1] >> bits)
    entry = np.searchsorted(starts, (key & low).astype(np.int64))
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[entry] = np.concatenate([[False], equal])
    later[entry] = np.concatenate([equal, [False]])
    return earlier, later


def _factor_arrays(length: int, keep_first: bool) -> Callable:
    """The repeated windows of pieces that come sorted by anchor and, within it, by position."""

    def resolve(rows: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(r[-1]) for r in rows])
        widths, begins = sizes - length + 1, np.cumsum(sizes) - sizes
        firsts = np.cumsum(widths) - widths
        starts = np.arange(widths.sum()) + np.repeat(begins - firsts, widths)
        earlier, later = suffix_matches(np.frombuffer(b"".join(r[-1] for r in rows), np.uint8), starts, length)
        flags = earlier if keep_first else earlier | later
        # Runs of flagged windows, cut where a piece begins.
        owner = np.repeat(np.arange(len(rows)), widths)
        begin = flags & np.concatenate([[True], ~flags[:-1] | (owner[1:] != owner[:-1])])
        end = flags & np.concatenate([~flags[1:] | (owner[1:] != owner[:-1]), [True]])
        begin, end = np.flatnonzero(begin), np.flatnonzero(end)
        keys, at = np.array([r[2] for r in rows], np.int64), np.array([r[3] for r in rows], np.int64)
        start = at[owner[begin]] + begin - firsts[owner[begin]]
        columns = [keys[owner[begin]], start.astype(np.int32), (end - begin + 1).astype(np.int32)]
        return pa.record_batch([pa.array(c) for c in columns], ["key", "start", "run"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = whole = whole_size = 0  # whole: how many of the held rows belong to anchors that are complete
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "key", "start", "piece")), strict=True):
                if held and row[:4] == held[-1][:4]:
                    continue  # the same place of a repeated row
                if held and row[0] != held[-1][0]:
                    whole, whole_size = len(held), size
                if size + len(row[-1]) > 1 << RANK_BITS:
                    yield resolve(held[:whole])
                    held, size, whole = held[whole:], size - whole_size, 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield resolve(held)

    return match


def _window_hashes(length: int) -> Callable:
    """Every window of the pieces as a hash, with its place."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (start, piece) in enumerate(zip(batch.column("start").to_pylist(), batch.column("piece").to_pylist(), strict=True)):
                n = len(piece) - length + 1
                found = np.fromiter((xxhash.xxh3_64_intdigest(piece[s : s + length]) for s in range(n)), np.uint64, n)
                row = pa.array(np.full(n, k))
                yield pa.record_batch(
                    [pa.array(found.view(np.int64)), batch.column("doc_id").take(row), batch.column("key").take(row), pa.array(np.arange(start, start + n, dtype=np.int32))],
                    ["window", "doc_id", "key", "start"],
                )

    return hashes


def _cut_pieces(length: int) -> Callable:
    """Cut the wanted segments out of their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows, pieces = [], []
            for k, (text, wanted) in enumerate(zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist(), strict=True)):
                raw = text.encode()
                rows += [(k, w["anchor"], w["start"], w["crowded"]) for w in wanted]
                pieces += [raw[w["start"] : w["start"] + w["width"] + length - 1] for w in wanted]
            row, anchor, start, crowded = zip(*rows, strict=True)
            yield pa.record_batch(
                [
                    pa.array(anchor, pa.int64()),
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("key").take(pa.array(row)),
                    pa.array(start, pa.int32()),
                    pa.array(crowded, pa.bool_()),
                    pa.array(pieces, pa.binary()),
                ],
                ["anchor", "doc_id", "key", "start", "crowded", "piece"],
            )

    return cut


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (NULL as empty) and a ``key`` that rows share only if both are equal."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))


def repeated_windows(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Runs of windows to remove: ``key`` of the text, first ``start``, and how many follow (``run``).

    An anchor shared by more segments than one suffix array holds, such as the edge
    of a passage that very many texts quote, has its windows counted by hash
    instead, spread over all tasks.
    """
    keyed = _keyed(docs).where(F.octet_length("text") >= length)
    kind = docs.schema["doc_id"].dataType.simpleString()
    segments = keyed.mapInArrow(_segments(length), f"anchor long, content long, doc_id {kind}, key long, start int, width int, inner boolean")
    often = segments.groupBy("anchor").agg(F.count("*").alias("n"), F.max("inner").alias("inner")).where("n > 1 or inner").select("anchor")
    segments = stored(segments.join(often, "anchor", "left_semi"), "repeat-segments")

    place = F.min(F.struct("doc_id", "key", "start", "width")).alias("first")
    contents = stored(segments.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.max("inner").alias("inner"), place), "repeat-contents")
    copies = segments.join(contents.where("n > 1").select("anchor", "content", "first"), ["anchor", "content"])
    if keep_first:
        copies = copies.where("key != first.key or start != first.start")
    copies = copies.select("key", "start", F.col("width").alias("run"))

    crowd = (1 << RANK_BITS) // (2 * length)
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("inner").alias("any_inner")).where("kinds > 1 or any_inner")
    wanted = F.struct("anchor", "first.start", "first.width", (F.col("kinds") > crowd).alias("crowded"))
    wanted = contents.join(mixed, "anchor").groupBy("first.key").agg(F.collect_list(wanted).alias("wanted"))
    pieces = keyed.join(wanted, "key").select("doc_id", "key", "text", "wanted")
    pieces = stored(pieces.mapInArrow(_cut_pieces(length), f"anchor long, doc_id {kind}, key long, start int, crowded boolean, piece binary"), "repeat-pieces")

    order = ["anchor", "doc_id", "key", "start"]
    few = pieces.where("not crowded").select(*order, "piece").repartition("anchor").sortWithinPartitions(*order)
    matched = few.mapInArrow(_factor_arrays(length, keep_first), "key long, start int, run int")

    many = pieces.where("crowded").mapInArrow(_window_hashes(length), f"window long, doc_id {kind}, key long, start int").distinct()
    again = many.groupBy("window").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "key", "start")).alias("first")).where("n > 1")
    counted = many.join(again, "window")
    if keep_first:
        counted = counted.where("key != first.key or start != first.start")
    return copies.unionByName(matched).unionByName(counted.select("key", "start", F.lit(1).alias("run")))


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Take repeated ``length``-byte strings out of the texts.

    With ``keep_first``, the copy that comes first by ``doc_id`` and place stays;
    rows equal in id and text are one document and keep it alike. Without it,
    every copy goes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the bytes left; a cut may fall inside a character), one row
    for each row of ``docs``. NULL text counts as empty, a missing id is an id of
    its own, and other columns play no part.
    """
    runs = repeated_windows(docs, length, keep_first).groupBy("key").agg(F.collect_list(F.struct("start", "run")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                raw = text.encode()
                left, at, gone, n = [], 0, 0, 0
                for start, end in sorted((r["start"], r["start"] + r["run"] + length - 1) for r in found or ()):
                    if start > at or not n:
                        left.append(raw[at:start])
                        n, gone, at = n + 1, gone + end - start, end
                    elif end > at:
                        gone, at = gone + end - at, end
                left.append(raw[at:])
                sizes.append(len(raw))
                removed.append(gone)
                spans.append(n)
                kept.append(b"".join(left))
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    keyed = _keyed(docs)
    schema = keyed.select("doc_id").schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema = schema.add(name, kind)
    return keyed.join(runs, "key", "left").select("doc_id", "text", "runs").mapInArrow(remove, schema)
