"""Toxic documents, found with a classifier chain.

Each category has a linear model on the words and word beginnings of a text. The
models form a chain: a later one also sees the probabilities of the earlier
categories. So that it learns how far to trust them, they come from models that
did not see the row (out-of-fold predictions) while the chain is trained.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.linear import fit_logistic, margins, probability
from workforce.llm.storage import stored
from workforce.llm.words import Ragged, slices, split_words

#: Word beginnings that count as features, beside whole words. They catch inflected words.
PREFIXES = (4, 5, 6)


def _features(texts: pa.Array) -> tuple[Ragged, list[pa.Array]]:
    """Letter-only lower-case words of each text as codes; what each code stands for as a word and by its beginnings."""
    codes, words = split_words(texts, lower=False)
    if not len(words):
        return codes, [pa.array([], pa.string())]
    pieces, letters = split_words(pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}]+", " "), lower=False)
    counts = pieces.lengths()[codes.values]
    shift = pieces.starts[codes.values] - (np.cumsum(counts) - counts)
    values = pieces.values[np.arange(counts.sum()) + np.repeat(shift, counts)]
    starts = np.concatenate([[0], np.cumsum(counts)])[codes.starts]
    beginnings = [
        pc.if_else(pc.greater_equal(pc.utf8_length(letters), n), pc.binary_join_element_wise(pc.utf8_slice_codeunits(letters, 0, n), "*", ""), None)
        for n in PREFIXES
    ]
    return Ragged(values, starts), [letters, *beginnings]


def _present(texts: pa.Array, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) wherever a text has one of ``features``, each pair once."""
    codes, kinds = _features(texts)
    text = np.repeat(np.arange(len(texts)), codes.lengths())
    pairs = []
    for kind in kinds:
        index = pc.fill_null(pc.index_in(kind, value_set=features, skip_nulls=True), -1).to_numpy(zero_copy_only=False)
        hit = index[codes.values] if len(index) else np.zeros(0, int)
        pairs.append(text[hit >= 0] * len(features) + hit[hit >= 0])
    return np.divmod(np.unique(np.concatenate(pairs)), max(len(features), 1))


@dataclass(frozen=True)
class ToxicityModel:
    features: list[str]
    categories: list[str]
    chain: list[np.ndarray]  # coefficients, category by category

    def predict(self, texts: pa.Array) -> np.ndarray:
        """The probability of each category for each text."""
        text, feature = _present(texts, pa.array(self.features, pa.string()))
        hit, row = np.unique(text, return_inverse=True)
        # The last row stands for all texts without any of the features.
        x = np.zeros((len(hit) + 1, len(self.features)), np.float32)
        x[row, feature] = 1
        for coefficients in self.chain:
            x = np.hstack([x, probability(margins(x, coefficients))])
        out = np.repeat(x[-1:, len(self.features) :], len(texts), 0)
        out[hit] = x[:-1, len(self.features) :]
        return out


def fit(
    docs: DataFrame, labels: DataFrame, seeds: Mapping[str, Sequence[str]], sample_docs: int = 4000, n_features: int = 400
) -> ToxicityModel | None:
    """Learn the chain from ``labels``, with ``doc_id`` and ``toxic`` (0 or 1).

    The chain has a category for each entry of ``seeds``, which a toxic text
    belongs to if it has a word that begins with one of the entry's, and ends with
    ``toxic`` itself. ``sample_docs`` bounds the rows learned from, half of them
    toxic, and ``n_features`` the features; both bound the driver's memory. Rows
    with a missing id or label teach nothing. There is no model unless some rows are
    toxic and some are not.
    """
    final, categories = "toxic", [*seeds, "toxic"]
    known = labels.select("doc_id", F.col(final).cast("int").alias(final)).dropna()
    counts = {row[final]: row["count"] for row in known.groupBy(final).count().collect()}
    if len(counts) < 2:
        return None
    share = {k: min(1.0, sample_docs / 2 / n) for k, n in counts.items()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(draw < F.when(F.col(final) == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))).limit(2 * sample_docs)
    sample = docs.select("doc_id", "text").where("text is not null").join(stored(chosen, "toxicity-labels"), "doc_id")
    marked = {kind: (F.lower("text").rlike(rf"\b({'|'.join(words)})") & (F.col(final) == 1)).cast("int") for kind, words in seeds.items()}
    sample = stored(sample.withColumns(marked), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            codes, kinds = _features(batch.column("text"))
            text = np.repeat(np.arange(batch.num_rows), codes.lengths())
            toxic = batch.column(final).to_numpy(zero_copy_only=False)
            for kind in kinds:
                distinct = kind.dictionary_encode()
                index = pc.fill_null(distinct.indices, -1).to_numpy(zero_copy_only=False)
                hit = index[codes.values] if len(index) else np.zeros(0, int)
                who, what = np.divmod(np.unique(text[hit >= 0] * max(len(distinct.dictionary), 1) + hit[hit >= 0]), max(len(distinct.dictionary), 1))
                with_it, all_of = (np.bincount(what, w, len(distinct.dictionary)).astype(np.int64) for w in (toxic[who], None))
                yield pa.record_batch([distinct.dictionary.cast(pa.string()), pa.array(with_it), pa.array(all_of)], ["feature", "toxic", "n"])

    sizes = sample.agg(F.count("*"), F.sum(final)).first()
    total, positive = sizes[0], sizes[1] or 0
    if not 0 < positive < total:
        return None
    seen = sample.select("text", final).mapInArrow(count, "feature string, toxic long, n long")
    seen = seen.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where("n > 2")
    # How many standard deviations the share of toxic texts with the feature lies off the overall share.
    p = positive / total
    surprise = F.abs(F.col("toxic") - F.col("n") * p) / F.sqrt(F.col("n") * p * (1 - p))
    features = [r["feature"] for r in seen.orderBy(surprise.desc(), "feature").limit(n_features).select("feature").collect()]

    def matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            text, feature = _present(batch.column("text"), pa.array(features, pa.string()))
            x = np.zeros((batch.num_rows, len(features)), bool)
            x[text, feature] = True
            yield pa.record_batch([*(batch.column(c) for c in categories), pa.array([r.tobytes() for r in np.packbits(x, 1)], pa.binary())], [*categories, "x"])

    schema = sample.select(*categories).schema.add("x", "binary")
    rows = sample.orderBy("doc_id").select(*categories, "text").mapInArrow(matrix, schema).toArrow()
    packed = np.frombuffer(b"".join(rows["x"].to_pylist()), np.uint8).reshape(len(rows), -1)
    x = np.unpackbits(packed, axis=1, count=len(features)).astype(np.float32)
    y = np.stack([rows[c].to_numpy() for c in categories], 1)
    weight = np.where(y[:, -1] == 1, 1 / share.get(1, 1.0), 1 / share.get(0, 1.0))
    return ToxicityModel(features, categories, _fit_chain(x, y, weight))


def _fit_chain(x: np.ndarray, y: np.ndarray, weight: np.ndarray, folds: int = 5) -> list[np.ndarray]:
    chain, fold = [], np.random.default_rng(3).integers(0, folds, len(x))
    for k in range(y.shape[1]):
        chain.append(fit_logistic(x, y[:, k], weight))
        unseen = np.zeros((len(x), 1), np.float32)
        for f in range(folds):
            out = fold == f
            if out.any() and not out.all():
                unseen[out] = probability(margins(x[out], fit_logistic(x[~out], y[~out, k], weight[~out])))
        x = np.hstack([x, unseen])
    return chain


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The probability of every category for every document: ``doc_id`` and ``p_<category>``.

    NULL and empty texts count as texts without any known word; without a model
    every probability is 0. Repeated rows give equal results.
    """
    schema = docs.select("doc_id").schema
    for category in model.categories if model else ["toxic"]:
        schema = schema.add(f"p_{category}", "double")
    names = list(schema.names)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            p = model.predict(batch.column("text")) if model else np.zeros((batch.num_rows, 1))
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c.astype(float)) for c in p.T)], names)

    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """The documents whose last category is less likely than ``threshold``, with all their columns."""
    if model is None:
        return docs

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            yield batch.filter(pa.array(model.predict(batch.column("text"))[:, -1] < threshold))

    return docs.mapInArrow(clean, docs.schema)
