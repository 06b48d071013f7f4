"""One job per operator, over a folder of tables: ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm import (
    contamination,
    infilling,
    language,
    lines,
    mixing,
    near_duplicates,
    passages,
    personal_data,
    quality,
    repeats,
    token_store,
    toxicity,
)
from workforce.llm.storage import read_table
from workforce.session import scratch_path

#: Seed words that tell apart the kinds of toxicity in labelled texts: names for people, and words that belittle.
TOXIC_KINDS = {
    "insult": ("idiot", "moron", "loser", "clown", "scum", "trash"),
    "belittling": ("stupid", "pathetic", "worthless", "disgusting"),
}


def held_out() -> Column:
    """Whether a document is kept from training: the CRC-32 of its id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, root, "documents")
    model = language.fit(docs.where("doc_id is not null").where(~held_out()))
    return language.identify(docs, model, keep={"held_out": held_out()})


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without any copy of the 200-byte strings that occur more than once."""
    kept = repeats.remove_repeats(read_table(spark, root, "documents"), 200, keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and a list of the spans of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    counts = [personal_data.count_kind("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    digest = F.sha2(personal_data.span_list(F.col("base")).cast("binary"), 256)
    every = personal_data.span_list(F.sort_array(F.concat("base", "added")))
    return found.select("doc_id", *counts, digest.alias("base_sha256"), every.alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the target mix of sources takes."""
    plan = mixing.plan_mix(read_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every document that repeat, exactly or nearly, an earlier line of the corpus."""
    return lines.repeated_lines(read_table(spark, root, "documents"))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel | None:
    """The chain of toxicity models, trained on the labelled documents."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return toxicity.fit(docs, labels, TOXIC_KINDS)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents judged toxic, with the probability of each kind of toxicity."""
    scores = toxicity.score(read_table(spark, root, "documents"), toxicity_model(spark, root))
    return scores.where("p_toxic >= 0.5")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.group_near_duplicates(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold items of the benchmark, and which."""
    items = contamination.questions_and_answers(read_table(spark, root, "benchmark"))
    return contamination.find_leaks(read_table(spark, root, "documents"), items)


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents, and read every document back through the index."""
    docs = read_table(spark, root, "documents")
    store = token_store.write_store(docs, scratch_path(spark, "tokens"), tokenizer_file())
    return token_store.read_back(spark, store, docs)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality measures of every document, and whether the rules keep it."""
    return quality.judge(read_table(spark, root, "documents"))


def repeated_word_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without any copy of the 35-word passages that occur more than once."""
    kept = passages.remove_repeated_passages(read_table(spark, root, "documents"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """The fill-in-the-middle form of every document, and digests of it and of the text restored from it."""
    examples = infilling.fill_in_middle(read_table(spark, root, "documents"))
    digests = (F.sha2(text, 256).alias(name) for text, name in ((F.col("output"), "output_sha256"), (infilling.restored(), "restored_sha256")))
    sizes = (F.col(f"{part}_units").alias(f"{part}_chars") for part in ("prefix", "middle"))
    return examples.select("doc_id", "n", "form", *sizes, *digests)
