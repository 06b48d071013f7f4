"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the documents that the one before it kept. They are written as
Parquet on shared storage in between, so a lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.llm import contamination, mixing, near_duplicates, queries, toxicity
from workforce.llm.storage import read_table, stored
from workforce.llm.token_store import read_back, write_store
from workforce.session import scratch_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity chain, trained on the labelled ones, doesn't reject."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without items of the benchmark."""
    return contamination.drop_leaks(docs, contamination.questions_and_answers(read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, each as often as its source's target weight asks for."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mixed documents, with the place of every document in them."""
    store = write_store(docs, scratch_path(spark, "corpus-tokens"), queries.tokenizer_file())
    return read_back(spark, store, docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
