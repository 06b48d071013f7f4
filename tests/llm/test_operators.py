"""Every operator against a plain version of itself, an exact round trip, or held-out accuracy."""

from __future__ import annotations

import os
import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from workforce.llm import contamination, language, lines, mixing, near_duplicates, personal_data, quality, repeats, storage, token_store, toxicity
from workforce.session import scratch_path


def known(rows):
    return [(d, t) for d, t, *_ in rows if d is not None]


def test_near_duplicates(docs, rows):
    out = near_duplicates.group_near_duplicates(docs).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out if r.doc_id is not None} == plain.near_duplicates(known(rows))
    assert all(r.kept and r.component_id is None for r in out if r.doc_id is None)


def test_variants_of_one_text_are_grouped_like_all_pairs(spark, words):
    """Many variants, near enough to meet but often not to be linked, some of them variants of others."""
    rng, texts = random.Random(7), [words(150, 90).split()]
    for _ in range(250):
        text = list(texts[0] if rng.random() < 0.7 else rng.choice(texts))
        for _ in range(rng.randrange(12)):
            text[rng.randrange(len(text))] = rng.choice(("the", "of", f"w{rng.randrange(10**6)}"))
        texts.append(text[: rng.choice((150, 150, 130))])
    made = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rng.shuffle(made)
    out = near_duplicates.group_near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == plain.near_duplicates(sorted(made))


def test_alike_texts_with_distant_signatures_are_grouped(spark):
    """Sets exactly 75 percent alike whose signatures differ in 23 of 50 values, far more than the 12 or 13 expected."""
    data = [(10 * k + n % 2, " ".join(f"w{k}n{i}" for i in range(n))) for k in (47, 2146) for n in (104, 79)]
    out = near_duplicates.group_near_duplicates(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in out} == {470: 470, 471: 470, 21460: 21460, 21461: 21460}


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats(docs, rows, keep_first):
    found = repeats.remove_repeats(docs.where("doc_id is not null"), 60, keep_first).collect()
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found)
    assert got == plain.without_repeats(known(rows), 60, keep_first)


def test_crowded_anchors_give_the_same_repeats(docs, rows, monkeypatch):
    monkeypatch.setattr(repeats, "RANK_BITS", 8)  # so small that every anchor with company is crowded
    found = repeats.remove_repeats(docs.where("doc_id between 7 and 12"), 200, keep_first=False).collect()
    expected = plain.without_repeats([r for r in known(rows) if 7 <= r[0] <= 12], 200)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected


def test_personal_data(docs, rows):
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert [(s["start"], s["kind"], s["end"]) for s in r.base] == [(s, k, e) for s, _, k, e in plain.personal_data(rows[r.doc_id][1])]


def test_reliable_labelers_outvote_a_random_one():
    rng, counts = random.Random(5), {}
    for _ in range(4000):
        truth = rng.random() < 0.5
        votes = tuple(int(truth if rng.random() < right else not truth) for right in (0.95, 0.9, 0.55))
        counts[votes] = counts.get(votes, 0) + 1
    belief = personal_data.estimate_reliability(sorted(counts.items()))
    assert belief[1, 1, 0] > 0.9 and belief[0, 0, 1] < 0.1


def test_quality_measures(docs, rows):
    for r in quality.judge(docs.where("doc_id is not null")).collect():
        expected = plain.quality(rows[r.doc_id][1])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected
        assert not (r.base_failed and r.kept)


def test_mix_reaches_its_targets(spark, docs, rows):
    plan = mixing.plan_mix(docs).collect()
    sizes = {}
    for r in plan:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        assert 0 <= r.copies <= 2
    targets = plain.target_sizes(sizes)
    assert len(plan) == len(rows) and all(r.target == pytest.approx(targets[r.source]) for r in plan)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    many = spark.range(4000).selectExpr("id as doc_id", "repeat('w ', int(id % 90)) as text", "string(id % 3) as source")
    for r in mixing.plan_mix(many).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.02)


def test_cheap_rules_come_first(spark, words):
    docs = spark.createDataFrame([(i, words(300, i)) for i in range(300)], "doc_id long, text string")
    slow = "length(regexp_replace(text, '[^\\\\p{L}]+', '')) > 0"
    rules = {"slow": slow, "useless": "n_words < 0", "cheap": "n_words > 0"}
    for _ in range(3):
        assert quality.order_rules(docs, rules) == ["cheap", "slow", "useless"]


def test_token_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    store = token_store.write_store(docs, scratch_path(spark, "tokens"), file)
    got = [tuple(r) for r in token_store.read_back(spark, store, docs).collect()]
    expected = plain.stored_tokens([(d, t) for d, t, *_ in rows], Tokenizer.from_file(file))
    assert sorted(got, key=lambda r: r[1]) == expected
    index = token_store.build_index(token_store.read_places(spark, store))
    assert token_store.look_up(index, spark.range(10**6, 10**6 + 50).toDF("doc_id")).count() == 0


def test_keyed_reads_from_small_shards(spark, words):
    """Many shards, a document larger than a shard, repeated and missing ids; single documents are decoded at their offset."""
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(i // 3 if i < 60 else None if i < 65 else i, words(i % 9 * 10, i)) for i in range(200)] + [(500, words(4000, 1))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    store = token_store.write_store(docs, scratch_path(spark, "tokens"), file, shard_bytes=1000)
    places = token_store.read_places(spark, store).checkpoint()
    assert places.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).where("bytes > 1000 and n > 1").count() == 0
    assert places.select("shard").distinct().count() > 2 * 8  # the tasks that write, each more than one shard
    tokenizer = Tokenizer.from_file(file)
    got = [tuple(r) for r in token_store.read_back(spark, store, docs).collect()]
    assert sorted(got, key=lambda r: r[1]) == plain.stored_tokens(texts, tokenizer)
    asked = spark.createDataFrame([(500,), (70,), (70,), (-1,), (None,)], "doc_id long")
    found = token_store.read_at(spark, store, token_store.look_up(token_store.build_index(places), asked)).collect()
    decoded = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in found}
    assert decoded == {d: [*tokenizer.encode(dict(texts)[d], add_special_tokens=False).ids, 1] for d in (70, 500)}
    wrong = places.where("doc_id = 70").withColumn("doc_id", F.lit(71).cast("long"))
    assert token_store.read_at(spark, store, wrong).count() == 0


def test_half_alike_texts_make_no_pairs_to_compare(spark, words):
    """Variants of one made-up text that are each 59 percent alike; one of them has a near copy."""
    base = words(200, 1).split()
    texts = [" ".join(f"new{k}" if i % 40 == k else w for i, w in enumerate(base)) for k in range(0, 40, 5)]
    texts.append(texts[3] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    nodes = docs.selectExpr("doc_id as node", "doc_id as part")
    pairs = near_duplicates._possible_pairs(near_duplicates._open_shingles(nodes, docs, 5), 75)
    assert [tuple(r) for r in pairs.collect()] == [(3, 8)]


def test_fuzzy_lines(spark, words):
    line = words(100, 9)
    near = line.replace(line.split()[50], line.split()[50] + "s", 1)
    data = [(1, f"{line}\nshort line"), (2, f"{near}\nshort line"), (3, f"{line.upper()}!\n{words(100, 10)}"), (4, None), (5, "")]
    got = {r.doc_id: r.repeated for r in lines.repeated_lines(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [0, 1], 3: [0], 4: [], 5: []}


def test_lines_exchange_no_texts_that_meet_no_others(spark, words, monkeypatch):
    data = [(i, "\n".join(words(60, 5000 + 10 * i + k) for k in range(10))) for i in range(20)]
    sizes = {}

    def noted(df, label, **options):
        table = storage.stored(df, label, **options)
        sizes[label] = sizes.get(label, 0) + (table.count() if "normal" in table.columns else 0)
        return table

    monkeypatch.setattr(lines, "stored", noted)
    got = lines.repeated_lines(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert [r.repeated for r in got] == [[]] * 20
    assert sum(sizes.values()) == 200


def test_edit_distance_of_lines(words):
    line = words(40, 77)
    for a, b, distance in ((line, line, 0), (line, line[3:], 3), (line, f"xyz{line[:50]}{line[52:]}", 5), ("kitten", "sitting", 3), ("", "abc", 3)):
        assert lines._within(a, b, distance) and lines._within(b, a, distance)
        assert distance == 0 or not lines._within(a, b, distance - 1)
    assert not lines._within(line, words(40, 78), len(line) // 10)


def test_lines_with_one_changed_word_are_found(spark, words):
    data = []
    for n in range(8, 61):
        line = words(n, 1000 + n).split()
        place = max(range(n), key=lambda i: (len(line[i]) > 3, i * 7 % n))
        data += [(n, " ".join(line)), (100 + n, " ".join([*line[:place], line[place][:-1] + "7", *line[place + 1 :]]))]
    got = {r.doc_id: r.repeated for r in lines.repeated_lines(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert got == {d: [0] if d > 100 else [] for d, _ in data}


def test_near_copies_behind_a_common_opening_are_found(spark, words):
    """Lines made up for the test: all begin alike, and each has a copy with the last letters of eight words changed."""
    data = []
    for i in range(60):
        line = f"{words(4, 1)} {words(16, 100 + i)}".split()
        near = [w[:-1] + "x" if 5 <= k < 13 else w for k, w in enumerate(line)]
        data += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(near))]
    got = {r.doc_id: r.repeated for r in lines.repeated_lines(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert got == {i: [0] * (i % 2) for i in range(120)}


def test_short_and_unspaced_lines_are_found(spark):
    # Invented menu entries and sentences.
    first = "Home\n---\n第一章介绍了这个城市的历史和文化以及它的人民\nกิน\n7"
    again = "home!\n---\n第二章介绍了这个城市的历史和文化以及它的人民\nกัน\n8"
    docs = spark.createDataFrame([(1, first), (2, again), (3, first)], "doc_id long, text string")
    assert {r.doc_id: r.repeated for r in lines.repeated_lines(docs).collect()} == {1: [], 2: [0, 2], 3: [0, 2, 3, 4]}


def test_language_of_held_out_texts(spark):
    letters = {"aa": "etaoinshr", "bb": "ächüßgtrn", "cc": "óñlaiqcen"}  # invented languages
    rng = random.Random(2)
    data = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang) for i in range(200) for lang in letters]
    data += [(1000, None, "aa"), (1001, "12 !", "aa"), (1002, "", None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    out = language.identify(docs.where("doc_id % 4 = 0"), language.fit(docs.where("doc_id % 4 != 0")), keep={"lang": F.col("lang")})
    right = [r.lang == r.lang_pred for r in out.where("doc_id < 1000").collect()]
    assert sum(right) / len(right) > 0.97
    assert {r.lang_pred for r in language.identify(docs.where("doc_id > 999"), None).collect()} == {"und"}


def test_toxic_texts_are_found(spark, words):
    # Invented insults stand for toxic language.
    data = [(i, words(40, i) + (" idiot and stupid" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    docs = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id < 200"), {"insult": ("idiot",), "belittling": ("stupid",)})
    assert sorted(r.doc_id for r in toxicity.drop_toxic(docs, model).collect()) == [i for i in range(300) if i % 5]
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "x", 0)], docs.schema)
    assert toxicity.drop_toxic(odd, model).count() == 3
    assert toxicity.fit(docs, docs.where("toxic = 0"), {}) is None


def test_leaked_items_are_found(spark, words):
    items = [(i, f"{words(20, 100 + i)}. {words(8, 200 + i)}.") for i in range(30)] + [(30, None), (31, "the")]
    held = {3: 4, 7: 29, 9: 0}
    data = [(i, f"{words(300, i)} {items[held[i]][1].upper() if i in held else ''} {words(90, 50 + i)}") for i in range(12)]
    docs = spark.createDataFrame([*data, (12, None), (13, "the")], "doc_id long, text string")
    known_items = contamination.questions_and_answers(spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in contamination.find_leaks(docs, known_items).collect()} == set(held.items())
    assert contamination.drop_leaks(docs, known_items).count() == 14 - len(held)
    assert contamination.find_leaks(docs, known_items.limit(0)).count() == 0


def test_short_items_are_found_as_one_sequence(spark, words):
    # An invented question of three words.
    items = spark.createDataFrame([(1, "Who wrote Faustulus?"), (2, f"{words(30, 1)}. Yes.")], "item_id long, text string")
    filler = words(200, 2)
    data = [(1, f"{filler} who wrote Faustulus {filler}"), (2, f"{filler} Faustulus wrote {filler} who"), (3, "Who wrote\nfaustulus"), (4, "who wrote")]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    found = contamination.find_leaks(docs, contamination.questions_and_answers(items)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (3, 1)]


def test_every_language_is_learned(spark):
    """More languages than one might expect; each is invented and has a word of its own."""
    data = [(20 * k + i, f"zu{k:03d}ra bo{k:03d}ni " * 12, f"l{k:03d}") for k in range(320) for i in range(3)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    assert len(language.fit(docs).languages) == 320


def test_empty_tables(docs):
    none = docs.limit(0)
    for out in (
        near_duplicates.group_near_duplicates(none), repeats.remove_repeats(none), personal_data.find_personal_data(none), mixing.mix(none),
        lines.repeated_lines(none), quality.judge(none), language.identify(none, language.fit(none)),
    ):
        assert out.count() == 0
