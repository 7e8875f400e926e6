r"""Finds personal data: strict formats by rule, looser ones by weak supervision.

Strict formats are always reported. Looser candidates (a mail address written with "(at)", a
phone number without a country code, a card number with a wrong check digit) are judged from
three labelers: the format, gazetteers of domains, issuers and address ranges, and words nearby.
Expectation maximisation estimates how reliable each labeler is for each kind from how they agree,
and the resulting label probabilities train a logistic span classifier.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.llm.spans import after, before, find_spans
from signalgrid.llm.storage import stored
from signalgrid.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Matches of these are personal data if they pass the check of their kind (_valid).
STRICT = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Further candidates, for the classifier to judge.
LOOSE = {
    "email": rf"(?i)(?<![{LOCAL}])[{LOCAL}]{{1,64}}+ ?[\[(]at[\])] ?[A-Z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
# What the gazetteers hold: common top-level domains, networks that name no person, card issuers, North American area codes.
GAZETTEER = {
    "email": r"(?i)\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|169\.254\.|22[4-9]|2[3-5][0-9])",
    "card": r"^(?:4|5[1-5]|3[47]|35|6011|65|2[2-7])",
    "phone": r"^\+|^\(?[2-9][0-9]{2}",
}
NEARBY = {
    "email": r"(?i)\b(?:e-?mail|contact|write|reach)",
    "ip": r"(?i)\b(?:ip|address|host|server|login)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|cell|fax|whatsapp)\b",
}
UNLIKELY = r"(?i)\b(?:version|release|isbn|order|invoice|serial|section|figure|id|no)\W*$"
FEATURES = ("strict", "listed", "near", "unlike", "digits", "marks")
CONTEXT = 40
EM_ROUNDS = 50


def _digits(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", ""))


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.rlike(text, F.lit(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
    if kind == "card":
        return _digits(text).between(13, 19) & F.call_function("luhn_check", F.regexp_replace(text, "[^0-9]", ""))
    if kind == "phone":
        return _digits(text).between(9, 15)
    return F.lit(True)


def _scan(text: Column, kind: str) -> Column:
    """Candidates of one kind: (kind, start, end, base) and the features of the classifier."""

    def describe(base: bool):
        def one(x: Column) -> Column:
            near = F.concat(before(text, x["start"], CONTEXT), F.lit(" "), after(text, x["end"], CONTEXT))
            strict = _valid(kind, x["text"]) if base else F.lit(False)
            flag = lambda c, name: c.cast("int").alias(name)
            return F.struct(
                F.lit(KINDS.index(kind)).alias("kind"),
                x["start"].alias("start"),
                x["end"].alias("end"),
                flag(strict, "strict"),
                flag(F.rlike(x["text"], F.lit(GAZETTEER[kind])), "listed"),
                flag(F.rlike(near, F.lit(NEARBY[kind])), "near"),
                flag(F.rlike(before(text, x["start"], CONTEXT), F.lit(UNLIKELY)), "unlike"),
                F.least(_digits(x["text"]), F.lit(20)).alias("digits"),
                F.least(F.length(F.regexp_replace(x["text"], "[A-Za-z0-9]", "")), F.lit(8)).alias("marks"),
            )

        return one

    found = F.transform(find_spans(text, STRICT[kind]), describe(True))
    if kind not in LOOSE:
        return found
    return F.concat(found, F.transform(find_spans(text, LOOSE[kind]), describe(False)))


def _label_chances(rows: list) -> dict[tuple, float]:
    """Probability that a candidate with given votes is personal data, by kind and votes.

    Each labeler votes yes, no or not at all. Classes and reliabilities (how often each class
    gets each vote) are estimated in turn, from a start where the majority is right.
    """
    out = {}
    for kind in {r.kind for r in rows}:
        counts = defaultdict(int)
        for r in rows:
            if r.kind == kind:
                counts[(r.strict, r.listed, 1 if r.near else 0 if r.unlike else None)] += r.n
        chance = {v: (0.5 + sum(x is not None and x for x in v)) / (1 + sum(x is not None for x in v)) for v in counts}
        for _ in range(EM_ROUNDS):
            total = sum(counts.values())
            share = (sum(counts[v] * chance[v] for v in counts) + 1) / (total + 2)
            vote = {}
            for place in range(3):
                for value in (0, 1, None):
                    yes = sum(counts[v] * chance[v] for v in counts if v[place] == value)
                    no = sum(counts[v] * (1 - chance[v]) for v in counts if v[place] == value)
                    # Prior counts hold that a labeler is right more often than not.
                    vote[place, value] = ((yes + 1 + 2 * (value == 1)) / (share * total + 5), (no + 1 + 2 * (value == 0)) / ((1 - share) * total + 5))
            for v in counts:
                odds = math.log(share / (1 - share)) + sum(math.log(vote[i, x][0] / vote[i, x][1]) for i, x in enumerate(v))
                chance[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        out |= {(kind, *v): chance[v] for v in counts}
    return out


def _classifier(spark: SparkSession, scanned: DataFrame) -> tuple[list[float], list[float]] | None:
    """(weights, intercept by kind) of the span classifier; None if there is no candidate.

    Candidates are summed by kind and features, all of which take few values, so the table the
    classifier is trained on does not grow with the corpus.
    """
    spans = scanned.select(F.explode("spans").alias("x")).groupBy("x.kind", *[f"x.{f}" for f in FEATURES]).agg(F.count("*").alias("n"))
    rows = spans.collect()
    if not rows:
        return None
    chances = _label_chances(rows)
    training = []
    for r in rows:
        p = chances[(r.kind, r.strict, r.listed, 1 if r.near else 0 if r.unlike else None)]
        values = [float(r[f]) for f in FEATURES] + [float(r.kind == k) for k in range(len(KINDS))]
        training += [(*values, 1.0, r.n * p), (*values, 0.0, r.n * (1 - p))]
    names = [f"f{i}" for i in range(len(FEATURES) + len(KINDS))]
    table = spark.createDataFrame(training, [*names, "label", "weight"])
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(table)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(vectors)
    weights = [float(w) for w in model.coefficients]
    return weights[: len(FEATURES)], [w + model.intercept for w in weights[len(FEATURES) :]]


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, base, added; both are arrays of (kind, start, end).

    ``base`` holds the strict finds, ``added`` further ones that the classifier accepts and that
    overlap no strict one. Both are sorted by kind (email, ip, card, phone) and start, in code
    points with exclusive ends.

    - Whole texts are searched; null counts as empty. Repeated rows repeat their result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scanned = stored(rows.select("id", F.concat(*[_scan(text, kind) for kind in KINDS]).alias("spans")), "personal-data")
    model = _classifier(docs.sparkSession, scanned)
    span = lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    base = F.filter("spans", lambda x: x["strict"] == 1)
    found = scanned.withColumn("base", F.array_sort(F.transform(base, span)))
    if model is None:
        return found.select(F.col("id").alias(id_col), "base", F.slice("base", 1, 0).alias("added"))
    weights, starts = model

    def accepted(x: Column) -> Column:
        score = F.element_at(F.array(*map(F.lit, starts)), x["kind"] + 1)
        for weight, name in zip(weights, FEATURES):
            score = score + x[name] * weight
        clear = ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
        return (x["strict"] == 0) & (score > 0) & clear

    added = F.array_distinct(F.array_sort(F.transform(F.filter("spans", accepted), span)))
    return found.select(F.col("id").alias(id_col), "base", added.alias("added"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(kind, x["kind"] + 1), x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``: strict finds by kind, their digest, and all spans."""
    found = personal_spans(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    everything = F.array_sort(F.concat("base", "added"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(everything).alias("spans"))
