"""The corpus jobs over a folder of tables, column by column, and the whole pipeline. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import zlib

import plain
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from workforce.llm import queries
from workforce.session import scratch_path


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(rows, words):
    """The shared rows with an id, some ordinary prose, toxic texts and a leaked benchmark item."""
    prose = [f"{words(60, 3000 + i)}. " + ("You idiot, how stupid!" if i % 4 == 0 else "") for i in range(80)]
    prose.append(f"{words(50, 77)}. {words(25, 5000)}. {words(3, 5001)}. {words(50, 78)}.")
    return {**{d: t for d, t, *_ in rows if d is not None}, **{1000 + i: t for i, t in enumerate(prose)}}


@pytest.fixture(scope="module")
def root(spark, texts, words):
    folder = scratch_path(spark, "corpus")
    made = [(d, t, "en" if d % 2 else "de", "ab"[d % 2], len(t or "")) for d, t in texts.items()]
    tables = {
        "documents": (made, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(d, 1, int("idiot" in (t or ""))) for d, t in texts.items() if d >= 1000], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, f"{words(25, 5000)}. {words(3, 5001)}.")], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def results(job, spark, root) -> dict:
    found = job(spark, root).collect()
    assert len({r.doc_id for r in found}) == len(found)
    return {r.doc_id: r for r in found}


def test_languages(spark, root, texts):
    found = results(queries.document_languages, spark, root)
    assert {d: r.held_out for d, r in found.items()} == {d: zlib.crc32(str(d).encode()) % 4 == 2 for d in texts}
    assert all(r.lang_pred in ("en", "de", "und") and 0 <= r.score <= 1 for r in found.values())


def test_repeats(spark, root, texts):
    found = results(queries.repeated_passages, spark, root)
    assert {d: tuple(r[1:]) for d, r in found.items()} == {d: (*r, sha(kept)) for d, *r, kept in plain.without_repeats(list(texts.items()), 200)}
    found = results(queries.repeated_word_passages, spark, root)
    assert {d: tuple(r[1:]) for d, r in found.items()} == {d: (*r, sha(kept)) for d, *r, kept in plain.without_passages(list(texts.items()), 35)}


def test_personal_data(spark, root, texts):
    for d, r in results(queries.personal_data_spans, spark, root).items():
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in plain.personal_data(texts[d])]
        assert r.base_sha256 == sha(",".join(base)) and set(base) <= set(r.spans.split(",")) | {""}
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b.startswith(k) for b in base) for k in plain.KINDS]


def test_mix_quality_and_groups(spark, root, texts):
    mixed = results(queries.source_mix, spark, root)
    sizes = {d: len(plain.WORD.findall(t or "")) for d, t in texts.items()}
    assert all(r["size"] == sizes[d] and 0 <= r.taken <= 2 * sizes[d] for d, r in mixed.items())
    judged = results(queries.quality_verdicts, spark, root)
    assert {d: tuple(r[1:7]) for d, r in judged.items()} == {d: plain.quality(t) for d, t in texts.items()}
    prose = [r.kept for d, r in judged.items() if d >= 1000]
    assert sum(prose) / len(prose) > 0.9 and not any(r.kept for r in judged.values() if r.base_failed)
    groups = results(queries.near_duplicate_groups, spark, root)
    assert {d: tuple(r[1:]) for d, r in groups.items()} == plain.near_duplicates(sorted(texts.items()))


def test_tokens(spark, root, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = sorted(map(tuple, results(queries.stored_tokens, spark, root).values()))
    assert found == sorted(plain.stored_tokens(list(texts.items()), Tokenizer.from_file(file)))


def test_infilling(spark, root, texts):
    found = results(queries.infilling_examples, spark, root)
    assert {d: (r.n, r.restored_sha256) for d, r in found.items()} == {d: (len(t or ""), sha(t or "")) for d, t in texts.items()}


def test_pipeline(spark, root, texts):
    """Each stage is judged on its own input; what the last one writes are the tokens of the mixed documents."""
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, root).checkpoint()
        kept[name] = {r.doc_id for r in out.select("doc_id").collect()}
        if name != "token files":
            assert out.columns == docs.columns
            docs = out
    toxic = {d for d, t in texts.items() if "idiot" in (t or "")}
    assert kept["toxicity"] == set(texts) - toxic
    assert kept["near duplicates"] == {d for d, r in plain.near_duplicates(sorted((d, texts[d]) for d in kept["toxicity"])).items() if r[2]}
    assert kept["near duplicates"] - kept["decontamination"] == {1080}
    assert kept["token files"] == kept["source mix"] <= kept["decontamination"]
    assert out.count() == docs.count() and out.agg(F.min("n_tokens")).first()[0] >= 1


def test_pipeline_on_an_empty_table(spark, root):
    folder = scratch_path(spark, "corpus")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
