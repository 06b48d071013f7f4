"""Rule-based quality filter that asks the most useful rules first.

Every rule is a SQL condition that rejects a document. The cost of each and the
share it rejects are estimated on a sample; the rules then run in order of
rejection per cost, and a document that one of them rejects is not shown to the
later ones. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import stored

#: Rules on the text and the measures of ``measure``. Each is lenient: clean prose and short texts pass.
RULES = {
    "mostly marks": "n_symbols > 0.1 * word_chars",
    "repeated lines": "n_dup_lines > 5 and n_dup_lines > 0.3 * size(split(text, '\\n', -1))",
    "endless words": "word_chars > 40 * n_words",
    "hardly a letter": "length(regexp_replace(text, '[^\\\\p{L}]+', '')) < 0.5 * word_chars",
    "all capitals": "length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > 0.6 * word_chars",
    "shouted words": "regexp_count(text, '!!') > 0.5 * n_words",
    "table cells": "regexp_count(text, ' [|]') > 0.3 * n_words",
}

_BLANK = r"\x20\x09-\x0D"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, window: int) -> Column:
    """How many words lie in a ``window``-word sequence that the text has at least twice."""

    def covered(places: Column) -> Column:
        # Each place covers its window, less what the next place covers too.
        step = F.transform(places, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - p, F.lit(window))))
        return F.aggregate(step, F.lit(0), lambda total, n: total + n)

    def repeated(entries: Column) -> Column:
        same = F.filter(
            entries,
            lambda e, i: (e["hash"] == F.get(entries, i - 1)["hash"]) | (e["hash"] == F.get(entries, i + 1)["hash"]),
        )
        return let(F.sort_array(F.transform(same, lambda e: e["place"])), covered)

    def search(hashes: Column) -> Column:
        mixed = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window)))
        entries = F.transform(F.sequence(F.lit(0), F.size(hashes) - window), lambda i: F.struct(mixed(i).alias("hash"), i.alias("place")))
        return let(F.sort_array(entries), repeated)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > window, let(hashes, search)).otherwise(0)


def measure(docs: DataFrame, window: int = 8) -> DataFrame:
    """``docs`` with ``text`` (NULL as empty) and the measures that the rules use.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line) and
    ``n_repeat_words`` (words in ``window``-word sequences found at least twice).
    """
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(f"[^{_BLANK}]"))
    measured = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("words", F.regexp_extract_all("text", F.lit(f"[^{_BLANK}]+"), 0))
    measured = measured.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.regexp_replace("text", f"[{_BLANK}]+", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("words"), window).cast("long"),
        }
    )
    return measured.drop("words")


def _seconds(sample: DataFrame, rule: str) -> tuple[float, float]:
    """How long one job takes to apply a rule to all rows, the faster of two runs, and the share it rejects."""
    runs = []
    for _ in range(2):
        began = time.perf_counter()
        share = sample.agg(F.avg(F.expr(rule).cast("int"))).first()[0] or 0.0
        runs.append(time.perf_counter() - began)
    return min(runs), share


def order_rules(docs: DataFrame, rules: Mapping[str, str], sample_docs: int = 1000, repeats: int = 5) -> list[str]:
    """The rules' names by rejected share per second, best first, as estimated on at most ``sample_docs`` documents.

    A rule's cost is the time of a job that applies it ``repeats`` times to each
    document, less that of a job whose rule looks at nothing. Costs below a fifth of
    the latter can't be told apart and count as equal.
    """
    sample = stored(measure(docs.limit(sample_docs)), "quality-sample")
    sample = sample.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    idle, _ = _seconds(sample, "length(text) < 0")
    worth = {}
    for name, rule in rules.items():
        took, share = _seconds(sample, rule)
        worth[name] = share / max(took - idle, idle / 5)
    return sorted(rules, key=lambda name: -worth[name])


def judge(docs: DataFrame, rules: Mapping[str, str] = RULES, min_words: int = 20, repeat_percent: int = 30) -> DataFrame:
    """Apply the cascade to every document.

    A document fails the base check if it has fewer than ``min_words`` words or more
    than ``repeat_percent`` percent of them in repeated sequences. The rest go
    through ``rules``.

    Returns ``doc_id``, the measures, ``base_failed`` and ``kept``. NULL text counts
    as empty, and a rule that gives NULL doesn't reject; repeated rows give equal
    results; an empty table gives an empty one.
    """
    measured = measure(docs.select("doc_id", "text"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    order = order_rules(docs.select("doc_id", "text"), rules)
    verdict = reduce(lambda chain, name: chain.when(F.expr(rules[name]), False), order, F.when(F.col("base_failed"), False))
    return measured.withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(True)).drop("text")
