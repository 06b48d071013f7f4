"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One linear classifier on hashed character
n-grams predicts each bit; decoding picks the language whose codeword loses
least, every bit weighed by how reliably its classifier treats that language.
A text that lies almost as near to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.linear import fit_logistic, margins
from workforce.llm.words import slices

#: Hashed n-gram features of a text.
FEATURES = 4096
#: Prediction for a text without any letter.
UNDETERMINED = "und"

_NOT_LETTERS = bytes(range(0x41)) + b"[\\]^_`{|}~\x7f"
_BLANKED = bytes(32 if b in _NOT_LETTERS else b for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, each 1 or -1
    reliability: np.ndarray  # languages x bits; every row has the mean 1
    coefficients: np.ndarray  # of the classifier of each bit

    def predict(self, profiles: np.ndarray) -> np.ndarray:
        """The probability of every language for every profile."""
        if len(self.languages) < 2:
            return np.ones((len(profiles), len(self.languages)))
        bits = margins(profiles, self.coefficients)
        losses = np.logaddexp(0, -self.codes[None] * bits[:, None])
        total = (self.reliability[None] * losses).sum(2)
        odds = np.exp(total.min(1, keepdims=True) - total)
        return odds / odds.sum(1, keepdims=True)


def profile(text: str) -> np.ndarray:
    """Square roots of the shares of the text's hashed 3-byte grams, digits and ASCII marks as blanks."""
    b = np.frombuffer(text.lower().encode("utf-8", "replace").translate(_BLANKED), np.uint8).astype(np.uint32)
    if len(b) < 3:
        b = np.concatenate([b, np.full(3 - len(b), 32, np.uint32)])
    gram = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    counts = np.bincount((gram * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Codewords for ``n`` classes: every split of up to seven classes in two, else the best of some random codes."""
    if n <= 7:
        splits = np.arange(1, 2 ** max(n - 1, 0))
        bits = (splits[None] >> np.arange(n)[:, None]) & 1
        return np.where(bits == 1, 1, -1)
    rng, width = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    tries = [rng.choice([-1, 1], (n, width)) for _ in range(50)]
    return max(tries, key=lambda c: -(c @ c.T - 2 * width * np.eye(n)).max())


def fit(labelled: DataFrame, sample_docs: int = 3000, least_docs: int = 10) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of a sample spread over all languages.

    The sample has about ``sample_docs`` texts, or ``least_docs`` for each language if
    that is more, so the driver's memory grows only with the number of languages. Rows
    without text or language teach nothing. Without any row there is no model.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").count().collect()  # one row for each language
    if not counts:
        return None
    sample_docs = max(sample_docs, least_docs * len(counts))
    each = sample_docs / len(counts)
    shares = labelled.sparkSession.createDataFrame([(row["lang"], min(1.0, 1.5 * each / row["count"])) for row in counts], "lang string, share double")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    labelled, share = labelled.join(F.broadcast(shares), "lang"), F.col("share")
    sample = labelled.where(draw < share).mapInArrow(_profiles, "lang string, profile binary").limit(2 * sample_docs)
    table = sample.toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    x = np.frombuffer(b"".join(table["profile"].to_pylist()), np.float32).reshape(-1, FEATURES)
    y = np.array([languages.index(v) for v in table["lang"].to_pylist()], int)
    if not languages:  # so few rows that the draw left none
        languages = sorted(row["lang"] for row in counts)[:1]
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, codes, codes)
    # The languages count alike in every classifier, however many texts each has.
    weight = (1 / np.bincount(y, minlength=len(languages)))[y]
    kept_out = np.arange(len(y)) % 5 == 0
    trial = fit_logistic(x[~kept_out], codes[y[~kept_out]] > 0, weight[~kept_out])
    right = margins(x[kept_out], trial) * codes[y[kept_out]] > 0
    reliability = np.ones(codes.shape)
    for k in range(len(languages)):
        own = right[y[kept_out] == k]
        reliability[k] = (own.sum(0) + 1) / (len(own) + 1)
    reliability /= reliability.mean(1, keepdims=True)
    return LanguageModel(languages, codes, reliability, fit_logistic(x, codes[y] > 0, weight))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        profiles = [profile(t).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("lang").cast(pa.string()), pa.array(profiles, pa.binary())], ["lang", "profile"])


def identify(docs: DataFrame, model: LanguageModel | None, margin: float = 0.2, keep: dict[str, Column] | None = None) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, the columns in ``keep``, ``lang_pred``, ``score`` (the
    probability of that language) and ``ambiguous`` (a second language comes
    within ``margin``). A text that is NULL or has no letter, and every text if
    there is no model, gives ``und`` with the score 0. Repeated rows each get
    their own equal result; other columns of ``docs`` play no part.
    """
    keep = keep or {}
    rows = docs.select("doc_id", *(c.alias(name) for name, c in keep.items()), "text")
    fields = rows.drop("text").schema
    names = list(fields.names)  # the schema grows below

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch.column("text").to_pylist()
            readable = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
            best, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            ambiguous = np.zeros(len(texts), bool)
            for part in (readable[k : k + 1000] for k in range(0, len(readable), 1000)):
                p = model.predict(np.stack([profile(texts[i]) for i in part]))
                top = np.sort(p, 1)
                score[part] = top[:, -1]
                ambiguous[part] = top[:, -1] - (top[:, -2] if p.shape[1] > 1 else 0) < margin
                for i, k in zip(part, p.argmax(1), strict=True):
                    best[i] = model.languages[k]
            yield pa.record_batch(
                [*(batch.column(n) for n in names), pa.array(best, pa.string()), pa.array(score), pa.array(ambiguous)],
                [*names, "lang_pred", "score", "ambiguous"],
            )

    schema = fields.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return rows.mapInArrow(judge, schema)
