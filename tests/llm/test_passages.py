"""Repeated word passages against a plain search of all windows. All texts are made up."""

from __future__ import annotations

import random

import plain
import pytest

from workforce.llm import passages


def without(spark, rows, window):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, passages.remove_repeated_passages(docs, window).collect()), key=str)


@pytest.mark.parametrize("window", [1, 7, 35])
def test_odd_documents(docs, rows, window):
    found = passages.remove_repeated_passages(docs, window).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain.without_passages([r[:2] for r in rows], window), key=str)


def test_few_different_words(spark):
    """Long runs of one word, short periods and chance repeats, at the ends of texts and inside."""
    rng = random.Random(5)
    made = []
    for i in range(120):
        parts = [rng.choice((["a"] * rng.randrange(30), ["a", "b"] * rng.randrange(12), [rng.choice("abc") for _ in range(rng.randrange(25))])) for _ in range(4)]
        made.append((i, " ".join(w for p in parts for w in p)))
    for window in (9, 12):
        assert without(spark, made, window) == sorted(plain.without_passages(made, window), key=str)


def test_passages_quoted_by_many_documents(spark, words):
    quoted = words(60, 11).split()
    made = [(i, " ".join([*words(20 + i % 50, 100 + i).split(), *quoted[i % 20 : 60 - i % 7], *words(30, 500 + i).split()])) for i in range(150)]
    got = without(spark, made, 35)
    assert got == sorted(plain.without_passages(made, 35), key=str)
    assert sum(r[2] for r in got) > 3000


def test_empty_table(spark):
    assert without(spark, [], 35) == []
