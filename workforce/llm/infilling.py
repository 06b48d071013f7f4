"""Fill-in-the-middle training texts, cut with a wavelet matrix.

A text is cut twice, into prefix, middle and suffix, and the parts are put in an order
that makes a model write the middle last. Cuts fall between units: characters, words or
lines. Every byte of a text has a class that says whether a character, a word or a line
begins there. A wavelet matrix over the classes answers how many bytes of a class lie
before any place; the sum over the classes that begin a unit counts the units, and
bisection on these counts finds the place of a cut. The matrix serves all texts of an
Arrow batch at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Classes of bytes: inside a character, a character inside a word and line, and characters that begin a word, a line or both.
INSIDE, PLAIN, WORD, LINE, BOTH = range(5)
BEGINS = {"characters": (PLAIN, WORD, LINE, BOTH), "words": (WORD, BOTH), "lines": (LINE, BOTH)}


class WaveletMatrix:
    """Counts of each class before any place, in one step for each bit of a class."""

    def __init__(self, classes: np.ndarray, bits: int = 3):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (classes >> bit) & 1 == 1
            self._levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), len(classes) - np.count_nonzero(ones)))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, kind: int, place: np.ndarray) -> np.ndarray:
        """How many of the bytes before each place have the class ``kind``."""
        start = 0
        for bit, ones, zeros in self._levels:
            if kind >> bit & 1:
                start, place = zeros + ones[start], zeros + ones[place]
            else:
                start, place = start - ones[start], place - ones[place]
        return place - start


def classify(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 texts that lie end to end; ``starts`` has where each begins, and the end."""
    begins = (raw & 0xC0) != 0x80
    blank = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
    after_blank, after_break = np.ones(len(raw), bool), np.ones(len(raw), bool)
    after_blank[1:], after_break[1:] = blank[:-1], raw[:-1] == 0x0A
    edges = starts[:-1][starts[:-1] < len(raw)]
    after_blank[edges] = after_break[edges] = True
    return np.where(begins, PLAIN + (after_blank & ~blank) + 2 * after_break, INSIDE).astype(np.uint8)


def _cut(units: str) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch.column("text").cast(pa.large_binary())
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            text = b"".join(texts.to_pylist())
            matrix = WaveletMatrix(classify(np.frombuffer(text, np.uint8), starts))

            def count(place: np.ndarray) -> np.ndarray:
                return sum(matrix.rank(kind, place).astype(np.int64) for kind in BEGINS[units])

            before = count(starts)
            n = np.diff(before)
            draws = [batch.column(c).to_numpy(zero_copy_only=False) % (n + 1) for c in ("draw_a", "draw_b")]
            cuts = []
            for units_before in (np.minimum(*draws), np.maximum(*draws)):
                # The last place with no more than the wanted units before it: where the next unit begins.
                low, high = starts[:-1].copy(), starts[1:].copy()
                while (low < high).any():
                    middle = (low + high + 1) // 2
                    fits = count(middle) - before[:-1] <= units_before
                    low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
                cuts.append(low)
            outputs = []
            for form, start, a, b, end in zip(batch.column("form").to_pylist(), starts[:-1].tolist(), *(c.tolist() for c in cuts), starts[1:].tolist(), strict=True):
                prefix, middle, suffix = text[start:a], text[a:b], text[b:end]
                if form == "psm":
                    outputs.append(b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle]))
                elif form == "spm":
                    outputs.append(b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle]))
                else:
                    outputs.append(text[start:end])
            plain = pc.equal(batch.column("form"), "plain")
            sizes = [pc.if_else(plain, None, pa.array(x)) for x in (np.minimum(*draws), np.abs(draws[0] - draws[1]))]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n), batch.column("form"), *sizes, pa.array(outputs, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_units", "middle_units", "output"],
            )

    return cut


def _draw(number: int, seed: int) -> Column:
    """The ``number``-th of the random numbers below 2^32 that belong to a document."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, units: str = "characters", plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Turn every text into a fill-in-the-middle example.

    Both cuts are drawn from the ``seed`` and the ``doc_id``, so runs agree. Of the
    texts, ``plain_percent`` percent stay as they are, and of the others
    ``suffix_first_percent`` percent put the suffix first. A text that is empty or
    contains one of the three marks also stays as it is, so that marks are never
    mistaken. ``units`` are ``characters``, ``words`` or ``lines``; a cut falls where a
    unit begins or at the end.

    Returns, for each row of ``docs``: ``doc_id``, ``n`` (units of the text), ``form``
    (``plain``, ``psm`` or ``spm``), ``prefix_units`` and ``middle_units`` (NULL if
    plain) and ``output``. NULL text counts as empty; a missing id draws as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (_draw(3, seed) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(_draw(4, seed) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select("doc_id", text.alias("text"), form.alias("form"), _draw(1, seed).alias("draw_a"), _draw(2, seed).alias("draw_b"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_cut(units), f"doc_id {kind}, n long, form string, prefix_units long, middle_units long, output string")


def restored() -> Column:
    """The text that an ``output`` of some ``form`` was made from."""
    parts = F.split("output", "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(F.col("form") == "psm", F.concat(first, middle, second)).when(
        F.col("form") == "spm", F.concat(second, middle, first)
    ).otherwise(F.col("output"))
