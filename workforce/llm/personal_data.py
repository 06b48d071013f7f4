"""Personal data in texts: fixed patterns, and more spans found by weak supervision.

Every kind has a base pattern whose valid matches are always reported. Wider
patterns propose more candidates. Labelers vote on each candidate: its shape, a
gazetteer of known prefixes, and the words around it. Expectation-maximisation
estimates how reliable each labeler is from how the votes agree, without any
labelled data, and gives every pattern of votes a probability; a logistic
regression on properties of the span, trained on those probabilities, makes the
final decision.

Only DataFrame operations and Spark ML are used; nothing runs in Python workers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.quality import let
from workforce.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

# The base patterns. Possessive quantifiers and the look-behinds leave out only attempts
# that can't match, so that long runs of digits or letters take linear time.
_LOCAL = "A-Za-z0-9._%+-"
BASE = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Wider patterns: obfuscated addresses, IPv6, single card numbers in longer runs of digits, phone numbers without a plus sign.
WIDER = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9._-]{2,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{2,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z]{2,20}){1,3}",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13})(?![0-9])",
    "phone": r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}

#: How known values of a kind begin or end: domains, local networks, card issuers, area codes.
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|de|fr|es|uk|eu|io)$",
    "ip": r"(?i)^(2[0-9a-f]{3}|fe80|fd[0-9a-f]{2}):",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\(?[2-9][0-9]{2}",
}

#: Words before a value that speak for its kind, and signs that it is something else.
CUES = {
    "email": r"(?i)(e-?mail|contact|write to|courriel|correo)\W*$",
    "ip": r"(?i)(ip|host|server|address|adresse|client)\W*$",
    "card": r"(?i)(card|visa|master|amex|credit|karte|carte|tarjeta)\W*(no\.?|number)?\W*$",
    "phone": r"(?i)(phone|tel|call|fax|mobile|telefon|t[ée]l[ée]phone|tel[ée]fono)\.?\W*$",
}
_AGAINST = r"(?i)(isbn|order|invoice|version|serial|part|sku|id|no|nr|#|\$|€)\W*$"

_LABELERS = ("shape", "known", "context")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _by_kind(choices: dict[str, Column]) -> Column:
    return reduce(lambda chain, kind: chain.when(F.col("kind") == kind, choices[kind]), choices, F.when(F.lit(False), None))


def _base_valid() -> Column:
    """Whether a match of a base pattern counts."""
    n = F.length(_digits(F.col("value")))
    parts = F.transform(F.split("value", r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    return _by_kind({"email": F.lit(True), "ip": small, "card": n.between(14, 19) & F.call_function("luhn_check", _digits(F.col("value"))), "phone": n.between(10, 15)})


def _matches(kind: str, pattern: str, base: bool) -> Column:
    """The matches of a pattern in ``text``, each with the length of the gap before it and some text around it."""

    def with_gaps(found: Column) -> Column:
        def each(gaps: Column) -> Column:
            return F.transform(
                found,
                lambda value, i: F.struct(
                    F.lit(kind).alias("kind"),
                    F.lit(base).alias("base"),
                    i.alias("i"),
                    F.length(F.get(gaps, i)).alias("gap"),
                    value.alias("value"),
                    F.substring(F.get(gaps, i), -30, 30).alias("before"),
                ),
            )

        return let(F.split("text", pattern, -1), each)

    return let(F.regexp_extract_all("text", F.lit(pattern), 0), with_gaps)


def _scan(docs: DataFrame) -> DataFrame:
    """Every match of every pattern with its place; a row without a match for texts that have none."""
    patterns = [(kind, pattern, base) for base, group in ((True, BASE), (False, WIDER)) for kind, pattern in group.items()]
    found = F.concat(*(_matches(*p) for p in patterns))
    # Most texts have no digit pair and no sign that a match needs, and so no match.
    found = F.when(F.col("text").rlike(r"@|\+[0-9]|[0-9][\x20.-]?[0-9]|[(\[]at[)\]]|:[0-9A-Fa-f]+:"), found)
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    matches = stored(texts.select("doc_id", "row", F.explode_outer(found).alias("m")).select("doc_id", "row", "m.*"), "pii-matches")
    before = Window.partitionBy("row", "kind", "base").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(before)
    return matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).drop("i", "gap")


def _vote(agrees: Column, disagrees: Column) -> Column:
    return F.when(agrees, 1).when(disagrees, 0).otherwise(-1)


def _with_votes(spans: DataFrame) -> DataFrame:
    """Each labeler's vote on each span: 1, 0, or -1 for none."""
    n = F.length(_digits(F.col("value")))
    shape = {
        "email": F.lit(True),
        "ip": F.lit(True),
        "card": F.call_function("luhn_check", _digits(F.col("value"))),
        "phone": n.between(10, 15),
    }
    known = _by_kind({k: F.regexp_replace("value", r"^\+[0-9]+ ", "").rlike(p) for k, p in GAZETTEER.items()})
    cue = _by_kind({k: F.col("before").rlike(p) for k, p in CUES.items()})
    return spans.withColumns(
        {
            "shape": _vote(_by_kind(shape), ~_by_kind(shape)),
            "known": _vote(known, ~known),
            "context": _vote(cue, F.col("before").rlike(_AGAINST)),
        }
    )


def estimate_reliability(counts: list[tuple[tuple[int, ...], int]], steps: int = 50) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation over patterns of votes and how often each occurs.

    Every labeler has one rate of agreeing when a span is personal data and one
    when it isn't. Returns the probability that a span with the pattern is.
    """
    width = len(counts[0][0]) if counts else 0
    prior, rates = 0.5, [(0.8, 0.2)] * width
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(steps):
        for votes, _n in counts:
            yes, no = prior, 1 - prior
            for vote, (if_yes, if_no) in zip(votes, rates, strict=True):
                if vote >= 0:
                    yes *= if_yes if vote else 1 - if_yes
                    no *= if_no if vote else 1 - if_no
            belief[votes] = yes / (yes + no)
        total = sum(n for _, n in counts)
        prior = min(0.99, max(0.01, sum(n * belief[v] for v, n in counts) / total)) if total else prior
        for k in range(width):
            # Two imagined votes for each rate keep it off 0 and 1.
            cast = [(v[k], n * belief[v], n * (1 - belief[v])) for v, n in counts if v[k] >= 0]
            if_yes = (1.6 + sum(p for vote, p, _ in cast if vote)) / (2 + sum(p for _, p, _ in cast))
            if_no = (0.4 + sum(q for vote, _, q in cast if vote)) / (2 + sum(q for _, _, q in cast))
            rates[k] = (if_yes, if_no)
    return belief


def _classified(spans: DataFrame) -> DataFrame:
    """``spans`` with ``p``, the final classifier's probability."""
    # At most three votes to the power of the number of labelers.
    patterns = spans.groupBy(*_LABELERS).count().collect()
    belief = estimate_reliability([(tuple(row[c] for c in _LABELERS), row["count"]) for row in patterns])
    if not belief:
        return spans.withColumn("p", F.lit(0.0))
    votes = F.concat_ws(",", *_LABELERS)
    soft = reduce(lambda chain, v: chain.when(votes == ",".join(map(str, v)), belief[v]), belief, F.when(F.lit(False), 0.0))
    features = {f"is_{k}": (F.col("kind") == k).cast("double") for k in KINDS}
    features |= {c: F.col(c).cast("double") for c in _LABELERS}
    features["spaced"] = F.col("value").contains(" ").cast("double")
    described = spans.withColumn("soft", soft).withColumns({f"f_{k}": v for k, v in features.items()})
    columns = [f"f_{k}" for k in features]
    # Equal descriptions count once, weighed by how many spans have them, for and against.
    kinds = described.groupBy(*columns).agg(F.sum("soft").alias("yes"), F.sum(1 - F.col("soft")).alias("no"))
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("yes").alias("weight")), F.struct(F.lit(0.0).alias("label"), F.col("no").alias("weight"))))
    kinds = stored(kinds.select(*columns, sides.alias("side")).select(*columns, "side.*"), "pii-kinds")
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30).fit(assembler.transform(kinds))
    judged = model.transform(assembler.transform(described))
    return judged.withColumn("p", vector_to_array("probability")[1]).select(*spans.columns, "p")


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The spans of personal data in every whole text.

    Returns one row for each row of ``docs``: ``doc_id``, ``base`` (the valid
    matches of the base patterns) and ``added`` (the candidates that the classifier
    accepts and that overlap no base span or earlier candidate), both arrays of
    ``start``, ``kind`` and ``end`` in order. Places count code points, the end
    excluded. NULL text counts as empty; repeated rows give equal results.
    """
    spans = _scan(docs)
    # A failing match leaves a row without a kind, so that its text keeps a row.
    failed = F.col("base") & ~_base_valid()
    spans = spans.withColumns({c: F.when(~failed, F.col(c)) for c in ("kind", "base")})
    spans = stored(_with_votes(spans), "pii-spans")
    places = [F.col("start"), F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("rank"), "kind", F.col("end")]
    accepted = _classified(spans.where("kind is not null")).where(~F.col("base") & (F.col("p") >= threshold) & (F.col("shape") == 1))
    rows = spans.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.when(F.col("base"), F.struct(*places)))).alias("base"))
    extra = accepted.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(*places))).alias("extra"))
    both = rows.join(extra, "row", "left")
    clear = F.filter(
        F.coalesce("extra", F.expr("filter(base, x -> false)")),
        lambda e, i: ~F.exists("base", lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"]))
        & ~F.exists(F.slice("extra", 1, i), lambda b: e["start"] < b["end"]),
    )
    return both.select("doc_id", "base", clear.alias("added"))


def count_kind(spans: str, kind: str) -> Column:
    """How many spans of a column are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
