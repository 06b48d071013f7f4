"""Fill-in-the-middle examples: exact round trips, and cuts where units begin."""

from __future__ import annotations

import re

import pytest

from workforce.llm import infilling

BEGINS = {"characters": r"(?s:.)", "words": r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]", "lines": r"(?<![^\n])(?s:.)"}


def parts(row) -> tuple[str, str, str]:
    _, first, second, middle = re.split("<[PSM]>", row.output)
    return (first, middle, second) if row.form == "psm" else (second, middle, first)


@pytest.mark.parametrize("units", ["characters", "words", "lines"])
def test_round_trip_and_cuts(docs, rows, units):
    found = infilling.fill_in_middle(docs, units, plain_percent=0).withColumn("restored", infilling.restored()).collect()
    assert sorted((r.doc_id, r.restored) for r in found if r.doc_id is not None) == sorted((d, t or "") for d, t, *_ in rows if d is not None)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        starts = [m.start() for m in re.finditer(BEGINS[units], r.restored)]
        assert r.n == len(starts)
        if r.form == "plain":
            assert r.restored == "" and r.prefix_units is None and r.middle_units is None
            continue
        prefix, middle, _ = parts(r)
        edges = [*starts, len(r.restored)]
        assert len(prefix) == edges[r.prefix_units]
        assert len(prefix + middle) == edges[r.prefix_units + r.middle_units]


def test_marked_texts_stay_and_shares_are_kept(spark):
    made = [(i, f"text {i} <M> é" if i % 10 == 0 else f"text {i} é\n") for i in range(3000)]
    found = infilling.fill_in_middle(spark.createDataFrame(made, "doc_id long, text string"), plain_percent=30, suffix_first_percent=50).collect()
    assert all(r.form == "plain" and r.output == f"text {r.doc_id} <M> é" for r in found if r.doc_id % 10 == 0)
    free = [r.form for r in found if r.doc_id % 10]
    assert abs(free.count("plain") / len(free) - 0.3) < 0.04 and abs(free.count("spm") / len(free) - 0.35) < 0.04


def test_empty_table(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
