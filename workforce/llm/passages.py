"""Removal of word passages that occur more than once in a corpus, by recompression.

Every text is compressed in rounds. A round first gives each run of one symbol a new
name, then each pair of neighbours whose first symbol falls on the left side of that
round and whose second falls on the right side. Names and sides are hashes of what
they stand for, so all tasks name alike without any exchange between them. A symbol is
the same wherever the words around it are: its *context* is the stretch of words that
settled it. Equal passages therefore agree in all symbols whose context they hold.

Every window of ``window`` words elects one such symbol of the highest round whose
context is short enough, and takes the words of its context as its *anchor*. Neighbouring windows with one
elected symbol form a segment. Segments whose anchor occurs once are done with; the
others are verified by the words they hold, as a whole first and by windows where
wholes differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import stored
from workforce.llm.words import hash_words, mix, slices, split_words

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Bits of an election key that hold the symbol's number; the others hold its hash.
_NUMBER_BITS = np.uint64(28)
_NOBODY = np.uint64(0xFFFFFFFFFFFFFFFF)
_FAR = 1 << 40
#: The longest context of an anchor, as a share of the window. Longer ones occur in fewer
#: places by chance, but fewer windows share one: at 1.0 there are three times as many segments.
CONTEXT = 0.3


class Symbols(NamedTuple):
    """The symbols of all texts after a round: their names and the words ``low`` to ``high`` that settle them."""

    name: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _before(values: np.ndarray, same_text: np.ndarray) -> np.ndarray:
    """The value of the symbol before each one, or far away where a text begins."""
    out = np.full(len(values), -_FAR)
    out[1:][same_text] = values[:-1][same_text]
    return out


def _after(values: np.ndarray, same_text: np.ndarray) -> np.ndarray:
    out = np.full(len(values), _FAR)
    out[:-1][same_text] = values[1:][same_text]
    return out


def _name_runs(s: Symbols) -> Symbols:
    """Each maximal run of one symbol becomes one symbol. Both neighbours settle where it ends."""
    same_text = s.text[1:] == s.text[:-1]
    heads = np.flatnonzero(np.concatenate([[True], ~((s.name[1:] == s.name[:-1]) & same_text)]))
    ends = np.append(heads[1:], len(s.name))
    size = (ends - heads).astype(np.uint64)
    name = np.where(size > 1, mix(s.name[heads] * _BASE + size), s.name[heads])
    return Symbols(name, s.text[heads], _before(s.low, same_text)[heads], _after(s.high, same_text)[ends - 1])


def _name_pairs(s: Symbols, number: int) -> Symbols:
    """Each left symbol followed by a right one becomes one symbol with it."""
    right = mix(s.name ^ np.uint64(number)) & np.uint64(1) == 1
    same_text = s.text[1:] == s.text[:-1]
    first = np.append(~right[:-1] & right[1:] & same_text, False)
    second = np.concatenate([[False], first[:-1]])
    # A symbol left alone is settled by the neighbour that it could have joined.
    low = np.where(right & ~second, _before(s.low, same_text), s.low)
    high = np.where(right & ~second, s.high, _after(s.high, same_text))
    name = s.name.copy()
    name[first] = mix(mix(s.name[first]) * _BASE + s.name[np.flatnonzero(first) + 1])
    return Symbols(name[~second], s.text[~second], low[~second], high[~second])


class _Hashes:
    """Hashes of any stretch of words, from running sums."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, _BASE)
        powers[0] = 1
        inverse = np.full(len(words) + 1, _BASE_INVERSE)
        inverse[0] = 1
        self._inverse = np.cumprod(inverse)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers)[:-1])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))


def _elect(keys: np.ndarray, first: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """The smallest key offered to each of ``n`` places, each key being offered to the places ``first`` to ``last``."""
    tall = np.frexp(last - first + 1)[1] - 1  # the power of two that fits into the stretch
    offers = np.full(n, _NOBODY)
    for k in range(int(tall.max(initial=0)), -1, -1):
        if k < int(tall.max(initial=0)):  # pass the offers to stretches of twice this length on
            offers[1 << k :] = np.minimum(offers[1 << k :], offers[: n - (1 << k)])
        chosen = tall == k
        np.minimum.at(offers, first[chosen], keys[chosen])
        np.minimum.at(offers, last[chosen] - (1 << k) + 1, keys[chosen])
    return offers


def elect_anchors(words: np.ndarray, starts: np.ndarray, window: int, context: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of the windows of all texts: ``first`` window, ``last`` window and ``anchor``.

    ``words`` holds the hashed words of all texts and ``starts`` where each text begins, and the end.
    Only symbols settled by at most ``context`` words can be elected.
    """
    n, lengths, hashes = len(words), np.diff(starts), _Hashes(words)
    place = np.arange(n)
    text = np.repeat(np.arange(len(lengths)), lengths)
    levels = [Symbols(words, text, place, place + 1)]
    while (levels[-1].high - levels[-1].low <= context).any():
        levels.append(_name_pairs(_name_runs(levels[-1]), len(levels)))

    is_window = place + window <= starts[1:][text]
    open_places = is_window.copy()
    elected, anchors = np.full(n, -1), np.zeros(n, np.uint64)
    for number, s in reversed(list(enumerate(levels))):
        fits = np.flatnonzero(s.high - s.low <= context)
        low, high = s.low[fits], s.high[fits]
        first = np.maximum(high - window, starts[:-1][s.text[fits]])
        last = np.minimum(low, starts[1:][s.text[fits]] - window)
        waiting = np.concatenate([[0], np.cumsum(open_places)])
        wanted = first <= last
        wanted[wanted] = waiting[last[wanted] + 1] > waiting[first[wanted]]
        if not wanted.any():
            continue
        low, high, first, last = low[wanted], high[wanted], first[wanted], last[wanted]
        names = hashes.of(low, high)
        keys = (names >> _NUMBER_BITS << _NUMBER_BITS) | np.arange(len(names), dtype=np.uint64)
        offers = _elect(keys, first, last, n)
        settled = open_places & (offers != _NOBODY)
        winner = (offers[settled] & np.uint64((1 << int(_NUMBER_BITS)) - 1)).astype(np.int64)
        elected[settled] = low[winner] * len(levels) + number
        anchors[settled] = names[winner]
        open_places &= ~settled

    windows = np.flatnonzero(is_window)
    cut = (np.diff(elected[windows]) != 0) | (np.diff(text[windows]) != 0)
    heads = np.concatenate([[True], cut]) if len(windows) else np.zeros(0, bool)
    tails = np.append(heads[1:], True) if len(windows) else heads
    return windows[heads], windows[tails], anchors[windows[heads]]


def _segments(window: int) -> Callable:
    """Rows (anchor, content hash, text, start, width) for the segments of every text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            codes, dictionary = split_words(batch.column("text"), lower=False)
            if len(codes.values) < window:
                continue
            words = hash_words(dictionary)[codes.values]
            first, last, anchor = elect_anchors(words, codes.starts, window, max(int(CONTEXT * window), 1))
            row = np.searchsorted(codes.starts, first, side="right") - 1
            columns = [anchor.view(np.int64), _Hashes(words).of(first, last + window).view(np.int64)]
            start, width = first - codes.starts[row], last - first + 1
            yield pa.record_batch(
                [*map(pa.array, columns), batch.column("key").take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(width.astype(np.int16))],
                ["anchor", "content", "key", "start", "width"],
            )

    return cut


def _windows(window: int) -> Callable:
    """The windows of the wanted segments of each text, as hashes."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            codes, dictionary = split_words(batch.column("text"), lower=False)
            wanted = batch.column("wanted")
            owner = pc.list_parent_indices(wanted).to_numpy()
            anchor, start, width, single = (c.to_numpy(zero_copy_only=False) for c in wanted.flatten().flatten())
            each = np.repeat(np.arange(len(owner)), width)
            place = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(width) - width, width)
            at = codes.starts[owner[each]] + place
            found = _Hashes(hash_words(dictionary)[codes.values]).of(at, at + window)
            columns = [anchor[each], found.view(np.int64)]
            yield pa.record_batch(
                [*map(pa.array, columns), batch.column("key").take(pa.array(owner[each])), pa.array(place.astype(np.int32)), pa.array(single[each])],
                ["anchor", "window", "key", "start", "single"],
            )

    return hashes


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a ``key`` that rows share only if both are equal."""
    return docs.select("doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))


def repeated_stretches(docs: DataFrame, window: int = 35) -> DataFrame:
    """Runs of windows that also start elsewhere: ``key`` of the text, first ``start``, and how many follow (``run``)."""
    keyed = _keyed(docs).where(F.length("text") >= 2 * window - 1)
    segments = stored(keyed.mapInArrow(_segments(window), "anchor long, content long, key long, start int, width short"), "passage-segments")
    often = segments.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    place = F.struct("key", "start")
    segments = stored(segments.join(often, "anchor", "left_semi"), "passage-candidates")
    kinds = segments.groupBy("anchor", "content").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.first("width").alias("width")
    )
    kinds = stored(kinds, "passage-kinds")

    # Segments with equal words repeat as a whole.
    copies = segments.join(kinds.where("first != last").select("anchor", "content"), ["anchor", "content"], "left_semi")
    copies = copies.select("key", "start", F.col("width").cast("int").alias("run"))

    # Where words around a shared anchor differ, single windows may still agree.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = F.struct("anchor", F.col("first.start").alias("start"), F.col("width").cast("int").alias("width"), (F.col("first") == F.col("last")).alias("single"))
    wanted = kinds.join(mixed, "anchor", "left_semi").select(F.col("first.key").alias("key"), wanted.alias("wanted"))
    wanted = wanted.groupBy("key").agg(F.collect_list("wanted").alias("wanted"))
    texts = keyed.join(wanted, "key").select("key", "text", "wanted")
    windows = texts.mapInArrow(_windows(window), "anchor long, window long, key long, start int, single boolean")
    windows = stored(windows, "passage-windows")
    again = windows.groupBy("anchor", "window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    alone = windows.where("single").join(again.select("anchor", "window"), ["anchor", "window"], "left_semi")
    return copies.unionByName(alone.select("key", "start", F.lit(1).alias("run")))


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Take every word out that lies in a ``window``-word passage found more than once.

    Words are runs of characters other than ASCII white space, compared as they are.
    All copies of a passage go, within a text as well as between texts, and passages
    are judged on the texts as given.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined
    by one blank), one row for each row of ``docs``. NULL and blank texts have no words.
    Rows equal in id and text are one document; a missing id is an id of its own. Other
    columns play no part.
    """
    runs = repeated_stretches(docs, window).groupBy("key").agg(F.collect_list(F.struct("start", "run")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            codes, dictionary = split_words(batch.column("text"), lower=False)
            owner = pc.list_parent_indices(batch.column("runs")).to_numpy()
            start, run = (c.to_numpy(zero_copy_only=False) for c in batch.column("runs").flatten().flatten())
            begin = codes.starts[owner] + start
            covers = np.zeros(len(codes.values) + 1, np.int64)
            np.add.at(covers, begin, 1)
            np.add.at(covers, begin + run + window - 1, -1)
            keep = np.cumsum(covers)[:-1] == 0
            left = np.concatenate([[0], np.cumsum(keep)])[codes.starts]
            words = dictionary.take(pa.array(codes.values[keep]))
            kept = pc.binary_join(pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words), " ")
            n = codes.lengths()
            yield pa.record_batch([batch.column("doc_id"), pa.array(n), pa.array(n - np.diff(left)), kept], ["doc_id", "n_words", "n_removed", "kept"])

    keyed = _keyed(docs)
    schema = keyed.select("doc_id").schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return keyed.join(runs, "key", "left").select("doc_id", "text", "runs").mapInArrow(remove, schema)
