"""Phrases whose words occur together far more often than apart, from exact counts of all phrases.

Texts are first coded in blocks, each with a word list of its own. The words get ids that hold for
the whole corpus, and every block learns those of its own list, so no task needs the whole
vocabulary. Tasks count phrases of ids in quotient filters, which are merged part by part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalgrid.llm.quotient_filter import Layout, count_keys, decode, encode, layout, pack, permute, unpack
from signalgrid.llm.storage import stored
from signalgrid.llm.text_hashes import mix, slices, utf8_bytes
from signalgrid.sources.tables import read_table

UNKNOWN = "und"
MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
# A phrase is part of a longer one that makes up at least this share of its occurrences, in percent.
PART_SHARE = 100
BLOCK_BYTES = 1 << 22
# Word ids are dealt out in so many groups at once.
ID_GROUPS = 1024
# Phrases that a task counts in one filter, and those expected in one merged part.
FILTER_SIZE, PART_SIZE = 1 << 20, 1 << 20
# Bits for each frequent pair in the bitmap that rules out longer phrases, and bits in all. With more
# pairs than that more phrases are counted in vain; counts stay exact.
PAIR_BITS, MAX_PAIR_BITS = 16, 1 << 30

SPREAD = np.uint64(0x9E3779B97F4A7C15)
BREAK, BLANK = 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = BREAK
_KIND[[*b" \t"]] = BLANK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

BLOCKS = "lang string, total long, words array<string>, uses array<long>, width int, codes binary"
PARTS = "size int, part long, filled binary, remainders binary, counts binary, bits long"


def _coded(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct words, uses of each, the words in order as places in that list from 1 on, 0 at breaks)."""
    data, _ = utf8_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), "\n", ""))
    kind = _KIND[data]
    edge = np.diff((kind == 0).astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    bounds = np.concatenate([np.stack([starts, ends], axis=1).ravel(), [len(data)]]).astype(np.int32)
    spans = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(_LOWER[data]))
    coded = spans.take(pa.array(np.arange(0, len(spans), 2))).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    piece = np.cumsum(kind == BREAK)[starts]
    uses = np.bincount(codes, minlength=len(coded.dictionary) + 1)[1:]
    return coded.dictionary, uses, np.insert(codes, np.flatnonzero(np.diff(piece)) + 1, 0)


def _code_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow function: (lang, text) to coded blocks of one language each."""
    for batch in batches:
        for first, texts in slices(batch.column(1), BLOCK_BYTES):
            lang = batch.column(0).slice(first, len(texts))
            for name in lang.unique().to_pylist():
                words, uses, codes = _coded(texts.filter(pc.equal(lang, name)))
                if not len(words):
                    continue
                width = np.min_scalar_type(len(words))
                whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                columns = [pa.array([name]), pa.array([int(uses.sum())]), whole(words), whole(pa.array(uses)), pa.array([width.itemsize], pa.int32()), pa.array([codes.astype(width).tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "total", "words", "uses", "width", "codes"])


def _pair_slots(ids: np.ndarray) -> np.ndarray:
    """A hash of each word and the next."""
    return mix(ids[:-1].astype(np.uint64) * SPREAD + ids[1:].astype(np.uint64))


def _phrase_keys(ids: np.ndarray, shapes: list[Layout], pairs: np.ndarray | None) -> Iterator[tuple[Layout, np.ndarray]]:
    """Keys of all phrases of each layout's length whose pairs are in the bitmap ``pairs``; ids of 0 are in none."""
    good = (ids[:-1] > 0) & (ids[1:] > 0)
    if pairs is not None:
        slot = _pair_slots(ids) % np.uint64(len(pairs) * 64)
        good &= pairs[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
    bad = np.cumsum(np.append(0, ~good))
    for shape in shapes:
        inner = shape.words - 1
        at = np.flatnonzero(bad[inner:] == bad[:-inner])
        yield shape, pack([ids[at + i] for i in range(shape.words)], shape)


def _count_phrases(shapes: list[Layout], part_bits: int, pairs: np.ndarray | None):
    """mapInArrow function: (width, codes, known) to parts of quotient filters.

    ``known`` gives the ids of the block's words that are frequent enough to be in a phrase.
    """

    def rows(shape: Layout, keys: list[np.ndarray]) -> pa.RecordBatch:
        parts = encode(*count_keys(permute(np.concatenate(keys), shape)), shape, part_bits)
        size = pa.array([shape.words] * len(parts), pa.int32())
        return pa.RecordBatch.from_arrays([size, *map(pa.array, zip(*parts))], ["size", "part", "filled", "remainders", "counts", "bits"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = {shape: [] for shape in shapes}
        for batch in batches:
            for i in range(batch.num_rows):
                codes = np.frombuffer(batch["codes"][i].as_buffer(), dtype=f"u{batch['width'][i].as_py()}")
                known = batch["known"][i].values
                ids = np.zeros(int(codes.max()) + 1, dtype=np.int64)
                ids[known.field("place").to_numpy()] = known.field("id").to_numpy()
                for shape, keys in _phrase_keys(ids[codes], shapes, pairs):
                    for start in range(0, len(keys), FILTER_SIZE):
                        waiting[shape].append(keys[start : start + FILTER_SIZE])
                        if sum(map(len, waiting[shape])) >= FILTER_SIZE:
                            yield rows(shape, waiting[shape])
                            waiting[shape] = []
        for shape, keys in waiting.items():
            if keys:
                yield rows(shape, keys)

    return count


def _merge_parts(shapes: list[Layout], part_bits: int, min_count: int):
    """applyInArrow function: all filters' rows of one size and part to (ids, a, slot) of the frequent phrases."""

    def merge(table: pa.Table) -> pa.Table:
        shape = next(s for s in shapes if s.words == table["size"][0].as_py())
        found = [decode(*(table[c][i].as_py() for c in ("part", "filled", "remainders", "counts", "bits")), shape, part_bits) for i in range(len(table))]
        keys, counts = count_keys(np.concatenate([k for k, _ in found]), np.concatenate([c for _, c in found]))
        often = counts >= min_count
        ids = unpack(permute(keys[often], shape, back=True), shape)
        ends = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * shape.words)
        slots = pa.array(_pair_slots(ids[:, :2].T)[0].view(np.int64))
        return pa.table({"ids": pa.ListArray.from_arrays(ends, pa.array(ids.ravel())), "a": pa.array(counts[often].astype(np.int64)), "slot": slots})

    return merge


def _pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """Bits at the slots of all ``pairs``, joined in Spark to whole 64-bit words."""
    bits = min(MAX_PAIR_BITS, 1 << max(6, (PAIR_BITS * pairs.count()).bit_length()))
    at = F.col("slot").bitwiseAND(F.lit(bits - 1))
    one = F.expr("shiftleft(1L, cast(slot & 63 AS int))")
    words = pairs.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts of all words and phrases with at least ``min_count`` occurrences in their language.

    Returns the totals (lang, n), the words (id, lang, word, n) and the phrases (ids, a) of 2 to
    ``words`` words. Phrases stay within pieces, which end at ``.,;:!?`` and line ends.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    blocks = stored(texts.mapInArrow(_code_blocks, BLOCKS).withColumn("block", F.monotonically_increasing_id()), "phrase-blocks")
    totals = blocks.groupBy("lang").agg(F.sum("total").alias("n"))
    # The lists of all blocks are dealt out once; a group adds up its words' uses and numbers the frequent ones.
    groups = max(ID_GROUPS, blocks.count())
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "uses")).alias("place", "used"))
    listed = listed.select("block", "lang", (F.col("place") + 1).alias("place"), F.col("used.words").alias("word"), F.col("used.uses").alias("uses"))
    group = Window.partitionBy("group")
    often = listed.withColumn("group", F.pmod(F.xxhash64("lang", "word"), F.lit(groups))).withColumn("n", F.sum("uses").over(Window.partitionBy("group", "lang", "word")))
    number = (F.dense_rank().over(group.orderBy("lang", "word")).cast("long") - 1) * groups + F.col("group") + 1
    often = stored(often.where(F.col("n") >= min_count).select(number.alias("id"), "lang", "word", "n", "block", "place"), "phrase-words")
    known = stored(often.select("id", "lang", "word", "n").distinct(), "phrase-ids")
    size = known.agg(F.max("id").alias("id"), F.sum("n").alias("n")).first()
    part_bits = min(30, ((size["n"] or 0) // PART_SIZE).bit_length())
    lists = often.groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    ready = stored(blocks.select("block", "width", "codes").join(lists, "block").select("width", "codes", "known"), "phrase-ids-by-block")

    def frequent(lengths: range, pairs: np.ndarray | None = None) -> DataFrame:
        shapes = [layout(size["id"] or 1, length) for length in lengths]
        filters = ready.mapInArrow(_count_phrases(shapes, part_bits, pairs), PARTS).groupBy("size", "part")
        return stored(filters.applyInArrow(_merge_parts(shapes, part_bits, min_count), "ids array<long>, a long, slot long"), "phrases")

    pairs = frequent(range(2, 3))
    return totals, known, pairs.union(frequent(range(3, words + 1), _pair_bitmap(pairs))).select("ids", "a")


def _exact(*factors: str | int) -> Column:
    """Product of whole numbers that may pass 64 bits."""
    first, *rest = [F.lit(f) if isinstance(f, int) else F.col(f) for f in factors]
    out = first.cast("decimal(38,0)")
    for factor in rest:
        out = (out * factor.cast("decimal(19,0)")).cast("decimal(38,0)")
    return out


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", words: int = MAX_WORDS, min_count: int = MIN_COUNT, share: int = PART_SHARE, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``words`` words that occurs a >= ``min_count`` times is cut in two parts with
    l and r occurrences; its score is 1000 a n / (l r), rounded down, of the cut where that is
    lowest (the first on ties), with n the words of the language. Phrases that lie in a longer one
    with at least ``share`` percent of their occurrences are dropped.

    - Words are runs without spaces and tabs inside a piece, A-Z in small letters.
    - Null texts have no words; a null language is ``und``; repeated rows count each time.
    - An empty table gives no rows. Other columns are ignored.
    """
    totals, known, phrases = phrase_counts(docs, text_col, lang_col, words, min_count)
    counts = phrases.union(known.select(F.array("id"), "n"))
    part = lambda name: counts.select(F.col("ids").alias(f"{name}_ids"), F.col("a").alias(name))
    length = F.size("ids")

    longer = phrases.where(length > 2).select("a", F.explode(F.array(F.slice("ids", F.lit(1), length - 1), F.slice("ids", F.lit(2), length - 1))).alias("ids"))
    longer = longer.groupBy("ids").agg(F.max("a").alias("longer"))
    own = phrases.join(longer, "ids", "left").where(F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * share).drop("longer")

    names = own.select("ids", F.posexplode("ids").alias("place", "id")).join(known.select("id", "lang", "word"), "id")
    names = names.groupBy("ids").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("named"))
    named = own.join(names, "ids").join(totals, "lang").withColumn("phrase", F.array_join("named.word", " "))

    cuts = named.select("ids", "lang", "phrase", "a", "n", F.explode(F.sequence(F.lit(1), length - 1)).alias("cut"))
    cuts = cuts.withColumn("l_ids", F.slice("ids", F.lit(1), F.col("cut"))).withColumn("r_ids", F.slice("ids", F.col("cut") + 1, length - F.col("cut")))
    cuts = cuts.join(part("l"), "l_ids").join(part("r"), "r_ids").withColumn("up", _exact(1000, "a", "n")).withColumn("down", _exact("l", "r"))
    lowest = F.min(F.struct(F.expr("up div down").alias("score"), "cut", "l", "r")).alias("low")
    scored = cuts.groupBy("ids", "lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
