"""Dictionary matching of short texts (titles) against a list of terms.

Two exact ways to do the same thing, chosen by the size of the dictionary:

* **inline** — the terms are few (checked with a count before anything is collected), so they
  become literal expressions evaluated on each row in the JVM: ``instr`` for substrings, one
  bounded regular expression per group for whole words. No join and no shuffle.
* **join** — for a large dictionary, each text is cut into its substrings of the lengths that
  occur among the terms (for whole words only those that start and end at a word boundary),
  and these are equi-joined with the terms. Every step is a plain distributed operator, so the
  dictionary may be as large as a table.

Both return input rows with the matching term, or the group the term belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dictionaries up to this many terms are matched by inline expressions.
INLINE_TERMS = 512

# A letter or decimal digit; whole-word matches must not touch one on either side.
WORD_CHAR = r"[\p{L}\p{Nd}]"

SUBSTRING = "substring"
WORD = "word"


def _java_regex_literal(term: str) -> str:
    return "".join("\\" + ch if not (ch.isalnum() or ch == " ") else ch for ch in term)


def word_pattern(terms: list[str]) -> str:
    """A regex matching any of ``terms`` as a whole word or phrase."""
    alts = "|".join(_java_regex_literal(t) for t in sorted(set(terms), key=lambda t: (-len(t), t)))
    return f"(?<!{WORD_CHAR})(?:{alts})(?!{WORD_CHAR})"


def match_terms(
    docs: DataFrame,
    text: str,
    terms: DataFrame,
    term: str,
    mode: str = SUBSTRING,
    group: str | None = None,
    inline_limit: int = INLINE_TERMS,
) -> DataFrame:
    """Rows of ``docs`` joined to the terms found in column ``text``.

    Each input row comes out once for each term or group it matches, repeated rows included. Only
    a stream matched against a large dictionary may repeat a row for several terms of a group.

    ``mode`` is ``substring`` (the term anywhere) or ``word`` (bounded by the text's ends or by
    characters that are neither letters nor digits). Texts and terms are compared as given;
    fold them first. With ``group`` the output has one row per matching group value instead of
    per term (for example a category whose terms match). NULL or empty texts and empty terms
    match nothing.
    """
    key = group or term
    terms = terms.filter(F.col(term).isNotNull() & (F.length(term) > 0)).select(term, *([group] if group else [])).distinct()
    size = terms.count()
    if size == 0:
        return docs.limit(0).withColumn(key, F.lit(None).cast("string"))
    if size <= inline_limit:
        return _inline(docs, text, terms.collect(), term, mode, group)
    return _joined(docs, text, terms, term, mode, group)


def _inline(docs: DataFrame, text: str, rows, term: str, mode: str, group: str | None) -> DataFrame:
    key = group or term
    t = F.col(text)
    if mode == SUBSTRING:
        hits = [F.when(F.instr(t, F.lit(r[term])) > 0, F.lit(r[key])) for r in rows]
    else:
        by_group: dict[str, list[str]] = {}
        for r in rows:
            by_group.setdefault(r[key], []).append(r[term])
        hits = [F.when(t.rlike(word_pattern(by_group[g])), F.lit(g)) for g in sorted(by_group)]
    found = F.array_distinct(F.array_compact(F.array(*hits)))
    return docs.filter(t.isNotNull() & (F.length(t) > 0)).select("*", F.explode(found).alias(key))


def _is_word_char(c: Column) -> Column:
    return c.rlike(f"^{WORD_CHAR}$")


def _joined(docs: DataFrame, text: str, terms: DataFrame, term: str, mode: str, group: str | None) -> DataFrame:
    key = group or term
    cols = docs.columns
    lengths = sorted(int(r[0]) for r in terms.select(F.length(term)).distinct().collect())
    t = F.col(text)

    def free(start: Column, length: Column) -> Column:
        if mode == SUBSTRING:
            return F.lit(True)
        end = start + length
        before = (start > 1) & _is_word_char(F.substring(t, start - 1, F.lit(1)))
        after = (end <= F.length(t)) & _is_word_char(F.substring(t, end, F.lit(1)))
        return ~before & ~after

    def cut(length: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.length(t) - length + 1), lambda p: free(p, length))
        return F.transform(starts, lambda p: F.substring(t, p, length))

    fitting = F.filter(F.array(*[F.lit(x) for x in lengths]), lambda n: n <= F.length(t))
    pieces = F.array_distinct(F.flatten(F.transform(fitting, cut)))
    rows = docs.filter(t.isNotNull() & (F.length(t) > 0))
    if group and not docs.isStreaming:
        rows = rows.withColumn("_row", F.monotonically_increasing_id())
    found = rows.withColumn("_piece", F.explode(pieces)).join(terms.withColumnRenamed(term, "_piece"), "_piece")
    if not group:
        return found.select(*cols, F.col("_piece").alias(term))
    if not docs.isStreaming:
        found = found.dropDuplicates(["_row", group])
    return found.select(*cols, group)
