"""Mixes documents of possibly overlapping sources to target weights, repeating texts as evenly as it can.

Documents are summed by membership pattern (the set of sources they belong to). A min-cost
flow routes the patterns' words to the sources' quotas, where each further pass over a pattern
costs more. Which documents a partly used pass takes is drawn by a seeded hash of the id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from signalgrid.llm.min_cost_flow import route
from signalgrid.llm.storage import stored
from signalgrid.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
PASSES = 2
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"
MAX_PATTERNS = 20_000
# The draw is a number of 62 bits; it is narrowed down 12 bits at a time, then exactly.
DRAW_STEPS = (50, 38, 0)


def quotas(sizes: Sequence[float], weights: Sequence[float], total: float, passes: int = PASSES) -> list[float]:
    """Share ``total`` by weight, with no source above ``passes`` times its size; the rest is reshared."""
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > passes * sizes[i]}
        for i in full or open_:
            out[i] = float(passes * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def _measures(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> tuple[Column, Column, Column]:
    """Size, membership pattern and draw of a row."""
    source = F.col(source_col)
    if isinstance(docs.schema[source_col].dataType, ArrayType):
        pattern = F.array_sort(F.array_distinct(source))
        pattern = F.when(F.size(pattern) > 0, pattern).otherwise(F.array(F.lit(None).cast("string")))
    else:
        pattern = F.array(source.cast("string"))
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    return size, pattern, F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col(id_col)), 2)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """(id, pattern, size, draw) of every row."""
    size, pattern, draw = _measures(docs, id_col, text_col, source_col)
    return docs.select(F.col(id_col).alias("id"), pattern.alias("pattern"), size.alias("size"), draw.alias("draw"))


def _cut(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """(pattern, passes, draw_at, part): texts drawn below ``draw_at`` get one more pass, those at it ``part`` of one.

    Sizes are summed by leading bits of the draw, the bin where the wanted words run out is
    found from the running sum, and its texts are summed by the next bits, down to one draw.
    """
    state = plan.select("pattern", "full", F.col("rest").alias("left"), F.lit(0).cast("long").alias("prefix"))
    above = 62
    for shift in DRAW_STEPS:
        inside = sized.join(F.broadcast(state), "pattern").where(F.shiftright("draw", above) == F.col("prefix"))
        bins = inside.groupBy("pattern", "full", "left", F.shiftright("draw", shift).alias("bin")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("pattern").orderBy("bin"))
        over = bins.withColumn("sum", running).where(F.col("sum") > F.col("left"))
        state = over.groupBy("pattern", "full").agg(F.min_by(F.struct("bin", "words", F.expr("left - (sum - words)").alias("left")), "bin").alias("at"))
        state = stored(state.select("pattern", "full", F.col("at.bin").alias("prefix"), F.col("at.left").alias("left"), F.col("at.words").alias("words")), "mix-cut")
        above = shift
    return state.select("pattern", F.col("prefix").alias("draw_at"), (F.col("left") / F.col("words")).alias("part"))


def _taken(size: Column, draw: Column) -> Column:
    """Words to use of a text, from the columns of its pattern's plan."""
    edge = F.when(draw < F.col("draw_at"), size).when(draw == F.col("draw_at"), F.round(size * F.col("part")).cast("long"))
    return size * F.coalesce("full", F.lit(0)) + F.coalesce(edge, F.lit(0))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    passes: int = PASSES,
) -> DataFrame:
    """One row per input row: id, size (words of the text), source_size, target, taken.

    ``source_col`` is a string, or an array of strings for documents that several sources
    hold. Sources in code point order, null last, have the ``weights`` in turn; together they
    want ``share`` of all words. ``taken`` is the number of words to use, repeats counted: a
    whole number of passes over the text, but for the text at the edge of a quota, of which
    part of a pass is used, so that quotas are met to a few words.

    - Null texts have no words and nothing is taken of them.
    - source_size and target are those of the row's source, or sums over its sources.
    - Rows that share an id are drawn together. The same rows give the same mix in any order.
    """
    sized = stored(_sized(docs, id_col, text_col, source_col), "sizes")
    plan = mix_plan(sized, weights, share, passes)
    mixed = sized.join(F.broadcast(plan), "pattern")
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", _taken(F.col("size"), F.col("draw")).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix uses, with ``taken_words``: how many words to use, repeats counted."""
    plan = mix_plan(stored(_sized(docs, id_col, text_col, source_col), "sizes"))
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    size, pattern, draw = _measures(docs, id_col, text_col, source_col)
    rows = docs.select(row.alias("row"), size.alias("size"), pattern.alias("pattern"), draw.alias("draw"))
    mixed = rows.join(F.broadcast(plan), "pattern").withColumn("taken_words", _taken(F.col("size"), F.col("draw"))).where("taken_words > 0")
    return mixed.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)], "taken_words")


def mix_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """(pattern, source_size, target, full, draw_at, part) of every membership pattern."""
    rows = sized.groupBy("pattern").agg(F.sum("size").alias("words")).limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} different sets of sources")
    rows = sorted(rows, key=lambda r: [(s is None, s or "") for s in r.pattern])
    names = sorted({s for r in rows for s in r.pattern}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    members = [[place[s] for s in r.pattern] for r in rows]
    sizes = [0] * len(names)
    for r, own in zip(rows, members):
        for i in own:
            sizes[i] += r.words
    targets = quotas(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(r.words for r in rows), passes)
    flows = route([r.words for r in rows], members, targets, passes)
    plan = [
        (r.pattern, sum(sizes[i] for i in own), float(sum(targets[i] for i in own)), int(flow // r.words) if r.words else 0, float(flow % r.words) if r.words else 0.0)
        for r, own, flow in zip(rows, members, flows)
    ]
    spark = sized.sparkSession
    table = stored(spark.createDataFrame(plan, "pattern array<string>, source_size long, target double, full int, rest double"), "mix-plan")
    return table.join(_cut(sized, table), "pattern", "left")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of ``documents`` by source."""
    return mix_sources(read_table(spark, data_dir, "documents"))
