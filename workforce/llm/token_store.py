"""Token ids in binary files, with a minimal perfect hash index for keyed access.

A store is a folder of shards. They hold the documents in ascending order of
``doc_id``, across and within shards, each as one little-endian record:

    doc_id  int64    0 if the document has none
    n       uint32   token ids, without the end id; the top bit marks a missing doc_id,
                     the next one a doc_id that the record before has too
    ids     n + 1    uint16 or uint32 each, the end id last

The ids are 2 bytes wide if the vocabulary fits, else 4. A shard ends before it grows
past a given size, so one shard always fits a task. Spark's writers commit the shards,
so a repeated or lost task leaves no partial file, and Spark's readers open them, on
any file system.

The index maps each ``doc_id`` to a place: a shard and a byte offset. Keys are
spread over blocks; each block has a minimal perfect hash (levels of bit arrays in which
keys without a collision take a bit, the others move on) and, in its order, a
fingerprint and the place of each key. A lookup reads a bounded number of entries, and
``read_at`` decodes the records at the places found.
"""

from __future__ import annotations

import os
import struct
import sys
import types
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.storage import stored
from workforce.llm.words import Ragged, mix, slices, split_words

#: Size that a shard reaches at most, unless a single document is larger.
SHARD_BYTES = 16 << 20
#: Keys in one block of the index, on average.
BLOCK_KEYS = 100_000
#: Word pieces whose ids a worker remembers.
REMEMBERED = 300_000

_HEADER = "<qI"
_NO_ID, _REPEATED = 1 << 31, 1 << 30
_COUNT = _REPEATED - 1
#: Files that one task can write at most, so that shard numbers keep their order.
_TASK_FILES = 1_000_000

#: What the index knows of a record: its shard, its first byte there, and the number of ids in all records before it.
PLACE = ("shard", "offset", "start")


@dataclass(frozen=True)
class TokenStore:
    """A written store: its folder, the width of an id in bytes, and the end id."""

    path: str
    id_bytes: int
    end_id: int


class WordTokenizer:
    """Encodes texts word by word, for tokenizers that never join text across white space.

    Each distinct word of a batch is looked up once; frequent ones are remembered
    between batches.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    @classmethod
    def of_worker(cls, path: str) -> WordTokenizer:
        """The worker process's own tokenizer, which outlives a task."""
        kept = sys.modules.setdefault("_word_tokenizers", types.ModuleType("_word_tokenizers"))
        if not hasattr(kept, "by_path"):
            kept.by_path = {}
        if path not in kept.by_path:
            kept.by_path[path] = cls(path)
        return kept.by_path[path]

    def encode(self, texts: pa.Array) -> Ragged:
        """The token ids of every text; NULL counts as empty."""
        codes, words = split_words(texts, lower=False)
        if not len(words):
            return Ragged(np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64))
        # Plain Latin words without apostrophes part at their marks, and letter case
        # doesn't matter to them; this leaves fewer pieces to encode.
        plain = pc.match_substring_regex(words, "^[!-&(-;=-~À-ÖØ-öø-ÿ]+$")
        parted = pc.replace_substring_regex(pc.ascii_lower(words), r"([^\p{L}\p{N}]+)", r" \1 ")
        pieces, vocabulary = split_words(pc.if_else(plain, parted, words), lower=False)
        sequence, sizes = _gather(pieces, codes.values)
        ids, lengths = _gather(self._ids(vocabulary.to_pylist()), sequence)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
        return Ragged(ids, ends[codes.starts])

    def _ids(self, pieces: list[str]) -> Ragged:
        missing = [p for p in pieces if p not in self.known]
        new = {}
        for k in range(0, len(missing), 20_000):
            part = missing[k : k + 20_000]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                new[piece] = np.array(found.ids, np.uint32).tobytes()
        if len(self.known) + len(new) <= REMEMBERED:
            self.known.update(new)
            new = self.known
        ids = [new[p] if p in new else self.known[p] for p in pieces]
        starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])
        return Ragged(np.frombuffer(b"".join(ids), np.uint32), starts.astype(np.int64))


def _gather(rows: Ragged, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows one after the other, and their lengths."""
    lengths = rows.lengths()[index]
    shift = rows.starts[index] - (np.cumsum(lengths) - lengths)
    return rows.values[np.arange(lengths.sum()) + np.repeat(shift, lengths)], lengths


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, shard_bytes: int = SHARD_BYTES) -> TokenStore:
    """Encode every whole text and write the ids, in ascending order of ``doc_id``.

    NULL and empty texts have the end id alone. Documents without an id come
    first; those that share one lie together. An empty table gives a store without
    records. The bytes of the end id must each be below 128.
    """
    vocabulary = WordTokenizer(tokenizer_file).tokenizer.get_vocab_size(with_added_tokens=True)
    width = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4
    end = end_id.to_bytes(width, "little")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        tokenizer, previous = WordTokenizer.of_worker(tokenizer_file), None
        for batch in (part for whole in batches for part in slices(whole)):
            ids = tokenizer.encode(batch.column("text"))
            raw, starts = ids.values.astype(f"<u{width}").tobytes(), (ids.starts * width).tolist()
            for doc, first, last in zip(batch.column("doc_id").to_pylist(), starts[:-1], starts[1:], strict=True):
                mark = _NO_ID if doc is None else _REPEATED if doc == previous else 0
                yield struct.pack(_HEADER, doc or 0, (last - first) // width | mark) + raw[first:last]
                previous = doc

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for record in records(batches):
            if shard and size + len(record) + width > shard_bytes:
                yield pa.record_batch([pa.array([end.join(shard)], pa.binary())], ["shard"])
                shard, size = [], 0
            shard.append(record)
            size += len(record) + width
        if shard:
            yield pa.record_batch([pa.array([end.join(shard)], pa.binary())], ["shard"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The text writer puts out the bytes of a string as they are, each in a file of its own; the end id ends the last record.
    shards = ordered.mapInArrow(encode, "shard binary").select(F.col("shard").cast("string"))
    shards.write.options(lineSep=end.decode("ascii"), compression="none", maxRecordsPerFile=1).text(path)
    return TokenStore(path, width, end_id)


def _shards(spark: SparkSession, store: TokenStore) -> DataFrame:
    """``shard``, a number that rises with the ``doc_id`` of its records, and ``content``."""
    task, file = (F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)", k).cast("long") for k in (1, 2))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(store.path)
    return files.select((task * _TASK_FILES + file).alias("shard"), "content")


def read_places(spark: SparkSession, store: TokenStore) -> DataFrame:
    """The place of every record, from the headers in the shards.

    Returns ``doc_id``, the columns of ``PLACE``, ``size`` (in bytes) and ``repeated``:
    whether the record before has the same id.
    """
    width, header = store.id_bytes, struct.calcsize(_HEADER)
    names = ["doc_id", *PLACE, "size", "repeated"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                data, rows, at, total = content.as_buffer(), [], 0, 0
                while at < len(data):
                    doc, n = struct.unpack_from(_HEADER, data, at)
                    count = (n & _COUNT) + 1
                    size = header + count * width
                    rows.append((None if n & _NO_ID else doc, shard, at, total, size, n & _REPEATED))
                    at, total = at + size, total + count
                if rows:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    found = _shards(spark, store).mapInArrow(scan, ", ".join(f"{name} long" for name in names))
    places = stored(found.withColumn("repeated", F.col("repeated") != 0), "token-places")
    # One row for each shard: where its ids begin in the whole store.
    sizes = places.groupBy("shard").agg(F.sum((F.col("size") - header) / width).cast("long").alias("tokens"))
    before = sizes.selectExpr("shard", "sum(tokens) over (order by shard) - tokens as before")
    return places.join(stored(before, "token-shards"), "shard").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_at(spark: SparkSession, store: TokenStore, places: DataFrame) -> DataFrame:
    """Read records at their places: ``doc_id``, ``start`` and ``ids`` (little-endian 32-bit integers, the end id last).

    ``places`` has ``doc_id`` and the columns of ``PLACE``. A place whose record has
    another ``doc_id`` gives no row. Few places are broadcast, so that no shard moves.
    """
    width, header = store.id_bytes, struct.calcsize(_HEADER)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch.column("content"), batch.column("places"), strict=True):
                data = content.as_buffer()
                for k in range(0, len(places.values), 1000):
                    part, rows = places.values[k : k + 1000], []
                    for doc, offset, start in zip(*(part.field(c).to_pylist() for c in ("doc_id", "offset", "start")), strict=True):
                        found, n = struct.unpack_from(_HEADER, data, offset)
                        if doc == (None if n & _NO_ID else found):
                            ids = np.frombuffer(data, f"<u{width}", (n & _COUNT) + 1, offset + header)
                            rows.append((doc, start, ids.astype("<u4").tobytes()))
                    columns = zip(*rows, strict=True) if rows else ([], [], [])
                    kinds = (pa.int64(), pa.int64(), pa.binary())
                    yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["doc_id", "start", "ids"])

    wanted = places.groupBy("shard").agg(F.collect_list(F.struct("doc_id", "offset", "start")).alias("places"))
    records = _shards(spark, store).join(wanted, "shard").select("content", "places")
    return records.mapInArrow(decode, "doc_id long, start long, ids binary")


def _slot_hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays, one a level, that give ``n`` distinct keys the numbers 0 to n - 1."""
    levels = []
    while len(keys):
        place = (_slot_hash(keys, len(levels)) % np.uint64(2 * len(keys))).astype(np.int64)
        alone = np.bincount(place, minlength=2 * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[place]]
    return levels


def slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The number of each key; -1, or that of another key, for one that was not among the keys."""
    out, rest, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        place = (_slot_hash(keys[rest], level) % np.uint64(len(bits))).astype(np.int64)
        hit = bits[place]
        out[rest[hit]] = before + (np.cumsum(bits) - 1)[place[hit]]
        rest, before = rest[~hit], before + int(bits.sum())
    return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_slot_hash(keys, 1000) >> np.uint64(32)).astype(np.uint32)


def build_index(places: DataFrame) -> DataFrame:
    """The index of a store: one row for each block of keys.

    It leads to the first record of each ``doc_id``; records without an id have no entry.
    """
    keyed = places.where("doc_id is not null and not repeated")
    blocks = max(1, -(-keyed.count() // BLOCK_KEYS))
    keyed = keyed.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id", *PLACE)

    def build(block: pd.DataFrame) -> pd.DataFrame:
        keys = block["doc_id"].to_numpy(np.int64)
        levels = perfect_hash(keys)
        order = np.argsort(slots(keys, levels))
        row = {
            "block": block["block"].iloc[0],
            "blocks": blocks,
            "level_bits": [len(level) for level in levels],
            "bits": np.packbits(np.concatenate(levels)).tobytes(),
            "fingerprints": _fingerprints(keys)[order].tobytes(),
            **{name: block[name].to_numpy(np.int64)[order].tobytes() for name in PLACE},
        }
        return pd.DataFrame([row])

    schema = "block long, blocks long, level_bits array<long>, bits binary, fingerprints binary, " + ", ".join(f"{name} binary" for name in PLACE)
    return stored(keyed.groupBy("block").applyInPandas(build, schema), "token-index")


def look_up(index: DataFrame, keys: DataFrame) -> DataFrame:
    """Where the documents of ``keys`` (``doc_id``) lie: ``doc_id`` and the columns of ``PLACE``.

    Repeated keys give one row; NULL and keys that the store lacks give none,
    except for one in four billion of the latter whose fingerprint agrees.
    """
    blocks = index.select("blocks").first()
    blocks = blocks["blocks"] if blocks else 1
    wanted = keys.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    def find(asked: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        keys = asked["doc_id"].to_numpy(np.int64)
        if not len(blocks) or not len(keys):
            return pd.DataFrame({name: [] for name in ("doc_id", *PLACE)}, dtype=np.int64)
        block = blocks.iloc[0]
        sizes = [int(n) for n in block["level_bits"]]
        bits = np.unpackbits(np.frombuffer(block["bits"], np.uint8), count=sum(sizes)).astype(bool)
        slot = slots(keys, np.split(bits, np.cumsum(sizes)[:-1]))
        known = slot >= 0
        known[known] = np.frombuffer(block["fingerprints"], np.uint32)[slot[known]] == _fingerprints(keys)[known]
        return pd.DataFrame({"doc_id": keys[known], **{name: np.frombuffer(block[name], np.int64)[slot[known]] for name in PLACE}})

    schema = ", ".join(f"{name} long" for name in ("doc_id", *PLACE))
    return wanted.groupBy("block").cogroup(index.groupBy("block")).applyInPandas(find, schema)


def read_back(spark: SparkSession, store: TokenStore, docs: DataFrame) -> DataFrame:
    """Read every document of ``docs`` at the place that a new index gives for it.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with
    the end id) and ``ids_crc32`` (of the ids as little-endian 32-bit integers), one row
    for each record. Records that the index doesn't lead to, those without an id and
    further ones of an id, are read at the places noted in the shards.
    """
    places = read_places(spark, store)
    found = stored(look_up(build_index(places), docs), "token-lookups")
    further = places.where("repeated").join(found.select("doc_id"), "doc_id")
    every = [part.select("doc_id", *PLACE) for part in (found, further, places.where("doc_id is null"))]
    ids = read_at(spark, store, every[0].unionAll(every[1]).unionAll(every[2]))
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
