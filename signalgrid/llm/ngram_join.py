"""Near-duplicate join: MinHash bands find candidates, full n-gram sets decide.

Copies are collapsed first, so only different texts are compared. Texts that share a band are
put in one candidate group; a group's texts are then compared in blocks of bounded size, and
only link counts and labels leave a block, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.llm.bloom import blocks_for, key_filter, mark_possible, without
from signalgrid.llm.components import connected_components
from signalgrid.llm.storage import stored
from signalgrid.llm.text_hashes import mix, shingle_hashes, slices
from signalgrid.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 64
BLOCK_TEXTS = 256
BLOCK_CHARS = 4_000_000


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds pairs of ``similarity`` with ``recall``.

    A band of r rows agrees with probability s**r, so b bands miss a pair with (1 - s**r)**b.
    """
    best = (1, 1)
    for rows in range(1, max_hashes + 1):
        agree = similarity**rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-agree))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def _signer(words: int, bands: int, rows: int):
    """mapInArrow function: (id, text) to (id, set key, chars, band hashes)."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                hashes, offsets = shingle_hashes(texts, words)
                full = np.flatnonzero(np.diff(offsets))
                ids = batch.column(0).slice(first, len(texts)).take(pa.array(full))
                if not len(full):
                    continue
                starts = offsets[:-1][full]
                out = np.empty((len(full), bands), dtype=np.uint64)
                for band in range(bands):
                    key = np.full(len(full), band, dtype=np.uint64)
                    for factor in factors[band * rows : (band + 1) * rows]:
                        key = mix(key + np.minimum.reduceat(hashes * factor, starts))
                    out[:, band] = key
                length = np.diff(offsets)[full]
                place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(starts, length).astype(np.uint64)
                keys = [np.add.reduceat(mix(hashes + place * factor), starts).view(np.int64) for factor in factors[:2]]
                lists = pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * bands, out.reshape(-1).view(np.int64))
                chars = pa.compute.utf8_length(texts).take(pa.array(full)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, keys), chars, lists], ["id", "k1", "k2", "chars", "bands"])

    return sign


def _labels(linked: np.ndarray) -> np.ndarray:
    """Least position reachable from each one in a symmetric boolean matrix."""
    label = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        low = np.where(reach, label[None, :], len(linked)).min(axis=1)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _shared(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of hashes that each pair of n owners has in common; (owner, hash) pairs are unique."""
    _, code, count = np.unique(hashes, return_inverse=True, return_counts=True)
    several = count > 1
    column = np.cumsum(several) - 1
    here = several[code]
    column, owner = column[code[here]], owner[here]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((n, n), dtype=np.float32)
    width = max(1, 4_000_000 // n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        block = np.zeros((n, min(width, int(column[-1]) + 1 - start)), dtype=np.float32)
        block[owner[low:high], column[low:high] - start] = 1
        total += block @ block.T
    return total


def _verifier(words: int, similarity: float):
    """applyInArrow function: compares the texts of each candidate group of one block pair."""

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by([("grp", "ascending"), ("id", "ascending")])
        get = lambda name: table[name].combine_chunks().to_numpy(zero_copy_only=False)
        grp, ids, copies, block, left, right = map(get, ("grp", "id", "copies", "block", "left", "right"))
        parts, owners = [], []
        for first, texts in slices(table["text"].combine_chunks()):
            hashes, offsets = shingle_hashes(texts, words)
            owner = np.repeat(np.arange(first, first + len(texts)), np.diff(offsets))
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            parts.append(hashes[new])
            owners.append(owner[new])
        hashes, owner = np.concatenate(parts), np.concatenate(owners)
        links = np.zeros(len(ids), dtype=np.int64)
        label = ids.copy()
        starts = np.flatnonzero(np.diff(grp, prepend=grp[0] - 1))
        for low, high in zip(starts, [*starts[1:], len(grp)]):
            a, b = np.searchsorted(owner, [low, high])
            both = _shared(hashes[a:b], owner[a:b] - low, high - low)
            size = np.bincount(owner[a:b] - low, minlength=high - low)
            linked = both >= similarity * (size[:, None] + size[None, :] - both) - 1e-6
            np.fill_diagonal(linked, False)
            if left[low] != right[low]:  # pairs within one block are compared where it meets itself
                linked &= block[low:high, None] != block[None, low:high]
            links[low:high] = linked @ copies[low:high]
            label[low:high] = ids[low + _labels(linked)]
        return pa.table({"id": ids, "links": links, "label": label})

    return verify


def _candidate_groups(texts: DataFrame) -> DataFrame:
    """(id, grp): texts joined by chains of shared bands; texts that share none are left out."""
    bands = texts.select("id", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("band", "hub")
    near = bands.join(hubs, "band").groupBy("id").agg(F.min("hub").alias("near"), F.collect_set("hub").alias("hubs"))
    # A text is tied to one hub only, and that hub to the text's others, which a group's texts have in common.
    ties = near.select(F.explode("hubs").alias("a"), F.col("near").alias("b")).distinct()
    edges = near.select(F.col("id").alias("a"), F.col("near").alias("b")).union(ties)
    return connected_components(edges).select(F.col("node").alias("id"), F.col("component").alias("grp"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """One row per input row: id, class_id, links.

    Two texts are linked when the Jaccard similarity of their sets of ``words``-word shingles
    is at least ``similarity``. ``links`` counts the other rows a row is linked to, copies
    included. ``class_id`` is the least id that chains of links lead to.

    - Words are split at white space and compared in lower case; a text of fewer words has one
      shingle of all of them.
    - Null texts and texts without words are linked to nothing: their own id, 0 links.
    - Ids are integers, and an id names one text. Rows that repeat an id and its text count as copies; rows with a null
      id are returned with a null class and 0 links.
    - Only a pair that shares no band is missed: one in 1,000 at ``similarity``, fewer above.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bands, rows = choose_bands(similarity, recall)
    schema = "id long, k1 long, k2 long, chars long, bands array<long>"
    signed = stored(docs.where("id is not null").mapInArrow(_signer(words, bands, rows), schema), "signatures")
    classes = stored(signed.groupBy("k1", "k2").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "classes")
    firsts = classes.select(F.col("first").alias("id"), "k1", "k2", "copies")
    texts = signed.join(firsts, ["id", "k1", "k2"]).dropDuplicates(["id", "k1", "k2"])
    groups = _candidate_groups(texts)

    members = stored(groups.join(signed.join(firsts, ["id", "k1", "k2"]).select("id", "copies", "chars").dropDuplicates(["id"]), "id"), "members")
    sizes = members.groupBy("grp").agg(F.count("*").alias("texts"), F.sum("chars").alias("all_chars"))
    parts = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("all_chars") / BLOCK_CHARS)).cast("int")
    sizes = sizes.select("grp", parts.alias("parts"))
    packs = max(1, members.agg(F.sum("chars")).first()[0] or 0) // BLOCK_CHARS + 1

    filter_blocks = blocks_for(members.count())
    wanted = key_filter(members, F.col("id"), filter_blocks)
    likely = mark_possible(docs, F.col("id"), wanted, filter_blocks, "_likely").where("_likely").select("id", "text")
    placed = members.join(sizes, "grp").withColumn("block", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    pairs = (
        placed.join(likely.dropDuplicates(["id"]), "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .withColumn("pack", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("grp"), F.lit(packs))).otherwise(-1 - F.col("grp")))
        .select("pack", "left", "right", "grp", "id", "copies", "block", "text")
    )
    compared = stored(
        pairs.groupBy("pack", "left", "right").applyInArrow(_verifier(words, similarity), "id long, links long, label long"), "links"
    )
    found = connected_components(compared.where("id <> label").select(F.col("id").alias("a"), F.col("label").alias("b")))
    linked = compared.groupBy("id").agg(F.sum("links").alias("near"))
    heads = (
        classes.join(linked.withColumnRenamed("id", "first"), "first", "left")
        .join(found.withColumnRenamed("node", "first"), "first", "left")
        .select("k1", "k2", F.coalesce("component", "first").alias("class_id"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    worded = signed.join(heads, ["k1", "k2"]).select("id", "class_id", "links")
    wordless = docs.where(F.col("id").isNull() | ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x00-\x20]"))
    rest = wordless.select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return worded.unionByName(rest).withColumnRenamed("id", id_col)


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near duplicates: the one with the least id."""
    classes = near_duplicates(docs, id_col, text_col)
    return without(docs, id_col, stored(classes.where(F.col(id_col) != F.col("class_id")).select(id_col).distinct(), "copies"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every row of ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
