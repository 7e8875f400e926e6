"""Secret scan: broad patterns find candidates, a random forest removes the false positives.

Candidates are long runs of token characters wherever they stand, whatever is assigned to a
telling name, and passwords in URLs.

The forest judges a candidate by its length, how often its characters change class, how much of
it dictionary words cover, how it begins, the path of the text, and the words in front of it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrid.llm.spans import before, find_spans

TOKEN = "A-Za-z0-9+/_-"
# Runs of 16 or more token characters with both a letter and a digit, and the padding at their end.
KEY = rf"(?<![{TOKEN}])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[{TOKEN}]{{16,}}+(?:={{1,2}}(?![={TOKEN}]))?+"
# A name such as DB_PASSWORD or "accessToken", and what stands between it and its value.
TELLING = r"(?i:secret|token|passw|passphrase|pwd|api.?key|access.?key|credential|private|auth(?!or(?!i)))"
NAME = rf"(?<![{TOKEN}])[{TOKEN}]*?{TELLING}[\w.-]{{0,40}}+[\"'`\])]{{0,3}}[ \t]*+"
ASSIGN = r"(?::[ \t]*+[A-Za-z][\w.<>|\[\]]{0,30}[ \t]++=|:=|=>|={1,3}|[:>])(?!=)[ \t]*+(?:(?i:bearer|basic)[ \t]++)?+"
# Values in quotes end at the quote or before a key of their own; others at a space or the next assignment.
QUOTED = r"{0}(?:[^{0}\\\s]++|\\.|[ \t](?!{1})){{1,200}}+"
STOPS = r"&,;()\[\]{}"
PLAIN = rf"(?:[^\s\"'`<>{STOPS}]++|[{STOPS}](?![\w.-]+[=:])){{1,200}}(?<![{STOPS}])"
VALUE = rf"(?![\"'`]?[A-Za-z][\w+.-]*+://)(?:{QUOTED.format('"', KEY)}|{QUOTED.format("'", KEY)}|{QUOTED.format('`', KEY)}|{PLAIN})"
LOGIN = r"://[^\s/:@\"'<>]*+:"
CANDIDATE = rf"{LOGIN}[^\s/\"'<>]+(?=@)|{NAME}{ASSIGN}{VALUE}|{KEY}"
# What a match holds in front of the value.
LEAD = rf"^(?:{LOGIN}|{NAME}{ASSIGN}[\"'`]?+)(?=.)"
# How keys of widely used services begin.
KEY_BEGINNINGS = r"^(?:A[KS]IA[0-9A-Z]|gh[pousr]_|github_pat_|glpat-|[sr]k_(?:live|test)_|sk-|xox[abprs]-|AIza|npm_|hf_|eyJ)"
DICTIONARY = (
    "access account admin and api auth build change changeme client code config data default docs env environ example false file for from "
    "function get getenv goes here host image int input invalid "
    "index key label local main model name none null number object option os page password path placeholder private public release request required sample secret section "
    "self server service settings source str string subsection table test text the this token true type undefined update user value version with your"
).split()
SECRET_WORDS = r"(?i)(?:secret|token|passw|pwd|api.?key|auth|credential|private)[^\n]{0,20}$|://[^\s/:@]*:$"
HARMLESS_WORDS = r"(?i)(?:commit|revision|sha|md5|checksum|digest|hash|uuid|guid|etag|version|section)[^\n]{0,20}$"
HARMLESS_PATHS = r"(?i)(?:test|example|sample|fixture|mock|docs?/)"
FEATURES = ("chars", "transitions", "variety", "coverage", "harmless_path", "secret_words", "harmless_words", "assigned", "key_beginning", "equals", "digits", "symbols", "vowels")
CONTEXT = 40
FIT_ROWS = 20_000
TREES = 20
DEPTH = 6
SEED = 7


def _describe(candidate: Column, text: Column, path: Column) -> list[Column]:
    near = before(text, candidate["start"], CONTEXT)
    token = candidate["text"]
    chars = F.length(token)
    changes = F.regexp_count(token, F.lit(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"))
    rest = F.length(F.regexp_replace(F.lower(token), "|".join(sorted(DICTIONARY, key=lambda w: (-len(w), w))), ""))
    flag = lambda value, pattern: F.coalesce(F.rlike(value, F.lit(pattern)), F.lit(False)).cast("double")
    values = [
        F.least(chars, F.lit(500)).cast("double"),
        changes / chars,
        F.size(F.array_distinct(F.split(token, ""))) / F.least(chars, F.lit(64)),
        1 - rest / chars,
        flag(path, HARMLESS_PATHS),
        flag(near, SECRET_WORDS),
        flag(near, HARMLESS_WORDS),
        flag(near, r"""(?i)[=:>]\s*(?:(?:bearer|basic)\s+)?["'`]?$"""),
        flag(token, KEY_BEGINNINGS),
        flag(near, r"""=\s*["'`]?$"""),
        F.regexp_count(token, F.lit("[0-9]")) / chars,
        F.regexp_count(token, F.lit("[^A-Za-z0-9]")) / chars,
        F.regexp_count(token, F.lit("(?i)[aeiou]")) / chars,
    ]
    return [v.alias(n) for v, n in zip(values, FEATURES)]


def _value(match: Column) -> Column:
    """The match without the name or URL in front of its value."""
    lead = F.length(F.regexp_extract(match["text"], LEAD, 0))
    return F.struct((match["start"] + lead).alias("start"), match["end"].alias("end"), F.substring(match["text"], lead + 1, F.length(match["text"])).alias("text"))


def secret_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """(id, start, end, finding) and the forest's features for every candidate in the whole texts."""
    text, path = F.col("text"), F.col("path")
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), (F.col(path_col) if path_col else F.lit(None).cast("string")).alias("path")
    )
    near = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["text"].alias("text"), F.struct(*_describe(x, text, path)).alias("features"))
    found = rows.select("id", F.explode(F.transform(F.transform(find_spans(text, CANDIDATE), _value), near)).alias("x"))
    return found.select("id", "x.start", "x.end", F.col("x.text").alias("finding"), "x.features.*")


def _vectors(candidates: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates)


def fit_secret_forest(findings: DataFrame) -> RandomForestClassificationModel:
    """Train on labelled findings: (finding_id, text, path, finding, secret).

    ``secret`` tells whether ``finding``, a candidate in ``text``, is a real secret. At most
    FIT_ROWS findings are used, drawn by a hash of their id.
    """
    drawn = findings.dropna(subset=["finding_id", "text", "finding", "secret"]).orderBy(F.xxhash64("finding_id"), "finding").limit(FIT_ROWS)
    labels = drawn.select(F.col("finding_id").alias("id"), "finding", F.col("secret").cast("double").alias("label"))
    candidates = secret_candidates(drawn, "finding_id", "text", "path").join(labels, ["id", "finding"])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    return forest.fit(_vectors(candidates).select("features", "label"))


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every candidate that the forest takes for a secret: id, start, end, probability, finding_sha256.

    Positions are code points of the text, with exclusive ends. The secret itself is not copied
    to the result.

    - Null and empty texts hold nothing; a null path tells nothing.
    - Repeated rows repeat their findings, and so do secrets that occur again.
    """
    judged = forest.transform(_vectors(secret_candidates(docs, id_col, text_col, path_col)))
    chance = vector_to_array("probability")[1]
    return judged.where(F.col("prediction") == 1).select(
        F.col("id").alias(id_col), "start", "end", chance.alias("probability"), F.sha2("finding", 256).alias("finding_sha256")
    )
