"""Benchmark items that leaked into training documents.

The items form a BM25 index, and every passage of every document is a query
against it. Scores count as shares of what an item scores against itself, so one
threshold serves all items. Items lie in blocks with the greatest share that each
term reaches in the block; a passage whose terms can't reach the threshold together
skips the block (block-max WAND), and only the others are scored in full. Found
items are verified on the text: their question by word shingles, their answer by
its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.words import Ragged, hash_words, shingle_sets, slices, split_words

#: Items searched for in one pass over the documents; it bounds the index that goes to the tasks.
PASS_ITEMS = 20_000
#: Words of half a passage. Longer items are indexed in parts of that many words.
HALF = 64
#: Item parts in a block of the index.
BLOCK = 64
#: Passages scored at once.
SCORED = 1024
#: Words in a shingle. Items with fewer words are looked for as one sequence.
SHINGLE = 5
#: Items with fewer words are left out: any text may hold them.
SHORTEST = 3

_K1, _B = 1.2, 0.75


def questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Items with their last sentence as ``answer`` and what comes before as ``question``; a lone sentence is a question."""
    parts = r"(?s)^(.*[.!?])\s+(\S.*)$"
    question = F.regexp_extract("text", parts, 1)
    return benchmark.select(
        "item_id", F.when(question == "", F.col("text")).otherwise(question).alias("question"), F.regexp_extract("text", parts, 2).alias("answer")
    )


def _plain_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Words in lower case without the marks around them; words of marks alone become empty."""
    codes, words = split_words(texts, lower=False)
    plain = pc.utf8_lower(words) if len(words) else words.cast(pa.string())
    return codes, pc.replace_substring_regex(plain, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def _drop_empty(codes: Ragged, words: pa.Array) -> Ragged:
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[codes.values] if len(words) else np.zeros(0, bool)
    return Ragged(codes.values[real], np.concatenate([[0], np.cumsum(real)])[codes.starts])


class ItemIndex:
    """A BM25 index of some benchmark items, and the texts to verify them with."""

    def __init__(self, items: pa.Table):
        self.item_ids = items["item_id"].to_pylist()
        question, answer = (pc.fill_null(items[c].combine_chunks(), "") for c in ("question", "answer"))
        self.questions = self._hashes(question)
        self.shingles = shingle_sets(self.questions, SHINGLE)
        self.answers = self._hashes(answer)
        codes, words = _plain_words(pc.binary_join_element_wise(question, answer, " "))
        codes = _drop_empty(codes, words)
        self.terms = words.unique()
        term_of = pc.index_in(words, value_set=self.terms).to_numpy(zero_copy_only=False)
        self.whole = self._hashes(pc.binary_join_element_wise(question, answer, " "))
        long_enough = np.flatnonzero(codes.lengths() >= SHORTEST)
        parts = [(i, term_of[codes.row(i)[k : k + HALF]]) for i in long_enough for k in range(0, len(codes.row(i)), HALF)]
        self.part_items = np.array([i for i, _ in parts], np.int64)
        # A passage must have all words of a short item; rounding may take a little off the sum.
        self.part_least = np.where(codes.lengths()[self.part_items] < SHINGLE, 0.999, 0.0) if parts else np.zeros(0)
        average = np.mean([len(p) for _, p in parts]) if parts else 1
        counts = np.bincount(np.concatenate([np.unique(p) for _, p in parts]) if parts else [], minlength=len(self.terms))
        weight = np.log(1 + (len(parts) - counts + 0.5) / (counts + 0.5))
        self.blocks = []
        self.highest = np.zeros(len(self.terms) + 1, np.float32)  # of all blocks; the last value is for other words
        for k in range(0, len(parts), BLOCK):
            block = [np.unique(p, return_counts=True) for _, p in parts[k : k + BLOCK]]
            known = np.unique(np.concatenate([t for t, _ in block]))
            shares = np.zeros((len(known) + 1, len(block)), np.float32)  # the last row is for terms the block lacks
            for j, (terms, n) in enumerate(block):
                score = weight[terms] * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * n.sum() / average))
                shares[np.searchsorted(known, terms), j] = score / score.sum()
            self.highest[known] = np.maximum(self.highest[known], shares[:-1].max(1))
            self.blocks.append((k, known, shares))

    @staticmethod
    def _hashes(texts: pa.Array) -> Ragged:
        codes, words = _plain_words(texts)
        codes = _drop_empty(codes, words)
        return Ragged(hash_words(words)[codes.values] if len(words) else np.zeros(0, np.uint64), codes.starts)

    def search(self, texts: pa.Array, least: float) -> list[tuple[int, int, float]]:
        """(text, item, score) wherever a passage scores at least ``least`` of what the item does."""
        codes, words = _plain_words(texts)
        codes = _drop_empty(codes, words)
        if not len(codes.values) or not self.blocks:
            return []
        terms = pc.fill_null(pc.index_in(words, value_set=self.terms), -1).to_numpy(zero_copy_only=False)[codes.values]
        # Halves of passages, numbered through all texts; a text's last half is followed by one without words.
        halves = codes.lengths() // HALF + 2
        first_half = np.cumsum(halves) - halves
        text = np.repeat(np.arange(len(halves)), codes.lengths())
        half = first_half[text] + (np.arange(len(text)) - codes.starts[text]) // HALF
        total, text_of_half = int(halves.sum()), np.repeat(np.arange(len(halves)), halves)
        # Most passages can't reach the threshold in any block, even with every repeat of a term counted.
        reach = np.bincount(half, self.highest[terms], total)
        near = np.append(reach[:-1] + reach[1:] >= least, False)
        near[1:] |= near[:-1]
        known = near[half] & (terms >= 0)
        pairs = np.unique(half[known] * len(self.terms) + terms[known])
        half, terms = np.divmod(pairs, len(self.terms))
        begin = np.searchsorted(half, np.arange(total + 1))
        found: dict[tuple[int, int], float] = {}
        for first, own, shares in self.blocks:
            local = np.searchsorted(own, terms)
            local[own[np.minimum(local, len(own) - 1)] != terms] = len(own)
            reach = np.bincount(half, shares.max(1)[local], total)
            passages = np.flatnonzero((reach[:-1] + reach[1:] >= least) & (text_of_half[:-1] == text_of_half[1:]))
            for some in np.split(passages, range(SCORED, len(passages), SCORED)):
                held = np.zeros((len(some), len(own) + 1), np.float32)  # which terms each passage has
                for side in (some, some + 1):
                    n = begin[side + 1] - begin[side]
                    at = np.arange(n.sum()) + np.repeat(begin[side] - np.cumsum(n) + n, n)
                    held[np.repeat(np.arange(len(some)), n), local[at]] = 1
                scores = held @ shares
                for k, part in zip(*np.nonzero(scores >= np.maximum(least, self.part_least[first : first + len(shares[0])])), strict=True):
                    key = int(text_of_half[some[k]]), int(self.part_items[first + part])
                    found[key] = max(found.get(key, 0.0), float(scores[k, part]))
        return [(text, item, score) for (text, item), score in found.items()]

    def verified(self, texts: pa.Array, least: float, overlap: float) -> list[tuple]:
        """(text, item id, score, question overlap, answer overlap) of the items that the texts hold."""
        found = sorted(self.search(texts, least))
        rows = sorted({text for text, _, _ in found})
        if not rows:
            return []
        words = self._hashes(texts.take(pa.array(rows)))
        shingles = shingle_sets(words, SHINGLE)
        out = []
        for text, item, score in found:
            k = rows.index(text)
            question, answer, whole = self.questions.row(item), self.answers.row(item), self.whole.row(item)
            if len(whole) < SHINGLE:
                text_words = words.row(k)
                starts = np.ones(max(len(text_words) - len(whole) + 1, 0), bool)
                for i, word in enumerate(whole):
                    starts &= text_words[i : i + len(starts)] == word
                if starts.any():
                    out.append((text, self.item_ids[item], score, 1.0, 1.0))
                continue
            if len(question) >= SHINGLE:
                asked = np.isin(self.shingles.row(item), shingles.row(k)).mean()
            else:
                asked = np.isin(question, words.row(k)).mean() if len(question) else 1.0
            answered = np.isin(answer, words.row(k)).mean() if len(answer) else 1.0
            if asked >= overlap and answered >= overlap:
                out.append((text, self.item_ids[item], score, float(asked), float(answered)))
        return out


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of at most ``PASS_ITEMS`` items each, which together hold all items."""
    items = items.where("question is not null or answer is not null").select("item_id", "question", "answer")
    parts = max(1, -(-items.count() // PASS_ITEMS))
    spread = F.pmod(F.xxhash64("item_id", "question"), F.lit(parts))
    for k in range(parts):
        yield ItemIndex(items.where(spread == k).orderBy("item_id", "question").toArrow())


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5, overlap: float = 0.75) -> DataFrame:
    """The benchmark items in each document.

    ``items`` has ``item_id``, ``question`` and ``answer``. A passage retrieves the
    items that it scores at least the share ``least`` for; of a found item, at
    least the share ``overlap`` of the question's shingles and of the answer's
    words must be in the document. An item of three or four words must be there as one
    sequence; shorter ones are phrases of ordinary prose and are not searched for.

    Returns ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and
    ``answer_overlap``, one row for each document and item. NULL and empty texts
    hold nothing; equal rows and equal items each give their own rows; without
    items the result is empty.
    """
    schema = docs.select("doc_id").schema
    for name, kind in (("item_id", items.schema["item_id"].dataType), ("score", "double"), ("question_overlap", "double"), ("answer_overlap", "double")):
        schema = schema.add(name, kind)
    names = list(schema.names)
    found = None
    for index in _indexes(items):

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole)):
                if rows := index.verified(batch.column("text"), least, overlap):
                    text, *columns = zip(*rows, strict=True)
                    yield pa.record_batch([batch.column("doc_id").take(pa.array(text)), *map(pa.array, columns)], names)

        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5, overlap: float = 0.75) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; see ``find_leaks``."""
    for index in _indexes(items):

        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole)):
                keep = np.ones(batch.num_rows, bool)
                keep[[row[0] for row in index.verified(batch.column("text"), least, overlap)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
