"""Rows that the tests of this folder share. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def words():
    """``words(n, seed)`` gives a text of n invented words."""

    def make(n: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdehilmnorstuéü") for _ in range(rng.randint(2, 8))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def rows(words):
    """(doc_id, text, lang, source): copies, near copies, personal data, odd and empty texts."""
    base = words(120, 1)
    near = [" ".join(w if i % 60 != k else "zz" for i, w in enumerate(base.split())) for k in range(4)]
    texts = [
        *near, base, base, base.upper(), words(3000, 2), words(30, 3), words(30, 3) + " more", words(4, 4), words(4, 4), "", None, " \n\t ", "!!! 123 ???",
        "write to a.b@mail.example.com or c@d.e_f@g.h, +1 (555) 010-2030, 8.8.4.4 and 1.2.3.999",
        "cards 4111 1111 1111 1111 and 4111111111111111 4111111111111111 é 4111-1111-1111-1111.",
        "same line here again\n" * 30, "one two three four five six seven eight " * 6, "<|endoftext|> it's THE end's... “x”", "a" * 5000, "12" * 3000,
        "call +4  9  1  5  1  2  3  4  5  6  7 or +1(2)3(4)5(6)7(8)9(0)1",
    ]
    out = [(i, t, ("en", "de", None)[i % 3], ("s1", "s2", None, "é")[i % 4]) for i, t in enumerate(texts)]
    return [*out, (None, base, None, "s1"), (None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as documents, with extra columns whose names operators use inside."""
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.selectExpr("*", "1 as key", "'x' as size", "2 as row", "3 as node").checkpoint()


@pytest.fixture(scope="session", autouse=True)
def shared_folder(spark):
    from workforce.session import checkpoint_root

    return checkpoint_root(spark)
