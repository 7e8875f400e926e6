"""Finds passages of benchmark items in documents, allowing for small edits.

The q-gram lemma: w letters that occur in a text with k changed letters share at least
w + 1 - q * (k + 1) of their q-grams with it; a replaced word costs fewer q-grams than as many
scattered letters. All of them lie within a band of diagonals (text position minus item
position). Shared q-grams are counted by item and band wherever they lie in the item; each
stretch of WINDOW letters with enough of them is aligned with the text letter by letter.

Only letters and digits are compared, without case, so spacing, line breaks and punctuation
do not hide a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.llm.bloom import without
from signalgrid.llm.storage import stored
from signalgrid.llm.text_hashes import slices, utf8_bytes
from signalgrid.sources.tables import read_table

GRAM = 10
WINDOW = 60
SCATTERED = 3  # changed letters in WINDOW that never hide a passage, wherever they are
EDITS = 12  # edits allowed in WINDOW: a replaced word
MIN_LETTERS = 40
ITEMS_CHARS = 2_000_000
SLOT_BITS = 22
ALIGNED_AT_ONCE = 4096

# Letters and digits stay, capitals become small, every other ASCII byte is dropped (0).
FOLD = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(128)] + [*range(128, 256)], dtype=np.uint8)


class Letters(NamedTuple):
    codes: np.ndarray  # folded letters of all texts in a row
    offsets: np.ndarray  # first letter of each text
    places: np.ndarray  # byte position of each letter in the column
    data: np.ndarray  # the column's bytes
    starts: np.ndarray  # first byte of each text


def letters(texts: pa.Array) -> Letters:
    data, offsets = utf8_bytes(texts)
    codes = FOLD[data]
    # Capital accented Latin letters are C3 80 to C3 9E in UTF-8, small ones C3 A0 to C3 BE.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    codes[accented] += 32
    places = np.flatnonzero(codes)
    return Letters(codes[places], np.searchsorted(places, offsets), places, data, offsets[:-1])


def grams(codes: np.ndarray) -> np.ndarray:
    """Hash of the GRAM letters from each position on."""
    n = len(codes) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eights = np.ascontiguousarray(np.lib.stride_tricks.as_strided(codes, (len(codes) - 7, 8), (1, 1))).view(np.uint64).ravel()
    head = eights[:n] * np.uint64(0x9E3779B97F4A7C15)
    head ^= head >> np.uint64(32)
    return (head + eights[GRAM - 8 : n + GRAM - 8]) * np.uint64(0xD6E8FEB86659FD93)


class Index(NamedTuple):
    """Letters of the benchmark items and their q-grams."""

    codes: np.ndarray  # folded letters of all items in a row
    offsets: np.ndarray  # first letter of each item
    shared: np.ndarray  # q-grams that WINDOW letters of each item share at least with a match
    hashes: np.ndarray  # sorted q-grams of all items
    at: np.ndarray  # position of each q-gram in ``codes``
    item: np.ndarray  # item of each q-gram
    slots: np.ndarray  # True where some q-gram's leading bits point


def build_index(texts: pa.Array) -> Index | None:
    """Every q-gram of the items that have MIN_LETTERS letters; None without such items."""
    x = letters(texts)
    sizes = np.diff(x.offsets)
    count = np.where(sizes >= MIN_LETTERS, sizes - GRAM + 1, 0)
    if not count.any():
        return None
    item = np.repeat(np.arange(len(sizes)), count)
    at = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count) + x.offsets[item]
    hashes = grams(x.codes)[at]
    order = np.argsort(hashes, kind="stable")
    slots = np.zeros(1 << SLOT_BITS, dtype=bool)
    slots[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] = True
    size = np.minimum(sizes, WINDOW)
    return Index(x.codes, x.offsets, size + 1 - GRAM * (size * SCATTERED // WINDOW + 1), hashes[order], at[order], item[order], slots)


def _dense(hits: np.ndarray, index: Index) -> np.ndarray:
    """Positions of hits that lie in some stretch with enough hits for a match of any item."""
    span = WINDOW + EDITS
    total = np.concatenate([[0], np.cumsum(hits)])
    ends = np.minimum(np.arange(len(hits)) + span, len(hits))
    enough = total[ends] - total[:-1] >= index.shared[index.item].min()
    cover = np.zeros(len(hits) + 1, dtype=np.int32)
    starts = np.flatnonzero(enough)
    np.add.at(cover, starts, 1)
    np.add.at(cover, ends[starts], -1)
    return np.flatnonzero(hits & (np.cumsum(cover[:-1]) > 0))


class Windows(NamedTuple):
    """Stretches of up to WINDOW letters of items, each with the part of a text that may hold it."""

    text: np.ndarray
    item: np.ndarray
    start: np.ndarray  # first letter in the items
    size: np.ndarray
    low: np.ndarray  # letters of the text to search
    high: np.ndarray


def _candidates(x: Letters, index: Index) -> Windows:
    """Every stretch of an item that shares enough q-grams with a text within one band."""
    codes = grams(x.codes)
    at = _dense(index.slots[(codes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)], index)
    text = np.searchsorted(x.offsets, at, "right") - 1
    whole = at + GRAM <= x.offsets[text + 1]
    at, text = at[whole], text[whole]
    first = np.searchsorted(index.hashes, codes[at], "left")
    count = np.searchsorted(index.hashes, codes[at], "right") - first
    gram = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    at, text, item = np.repeat(at, count), np.repeat(text, count), index.item[gram]
    # Gaps between items and between texts keep q-grams of different ones apart.
    place = index.at[gram] + item * WINDOW
    row = len(index.codes) + len(index.offsets) * WINDOW
    width = EDITS + 1
    diagonal = at + text * 2 * WINDOW - place + row + width
    # Bands are two widths wide and start one width apart, so a match lies whole in one of them.
    band = np.concatenate([diagonal // width, diagonal // width - 1])
    key, one = np.unique(band * (row + WINDOW) + np.tile(place, 2), return_index=True)
    band, one = band[one], one % max(len(place), 1)
    text, item, letter = text[one], item[one], index.at[gram][one]
    last = np.arange(len(key)) + index.shared[item] - 1
    near = last < len(key)
    last = np.minimum(last, len(key) - 1)
    near &= key[last] - key <= WINDOW - GRAM
    band, text, item, letter, last = band[near], text[near], item[near], letter[near], letter[last[near]]
    # All stretches that hold these q-grams, without those that the q-gram before gave already.
    begin, end = index.offsets[item], index.offsets[item + 1]
    size = np.minimum(end - begin, WINDOW)
    low, high = np.maximum(last + GRAM - WINDOW, begin), np.minimum(letter, end - size)
    again = np.flatnonzero((band[1:] == band[:-1]) & (item[1:] == item[:-1]) & (text[1:] == text[:-1])) + 1
    low[again] = np.maximum(low[again], high[again - 1] + 1)
    count = np.maximum(high - low + 1, 0)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    band, text, item, size = (np.repeat(v, count) for v in (band, text, item, size))
    near = band * width - row - width + start + item * WINDOW - text * 2 * WINDOW
    return Windows(text, item, start, size, np.maximum(near - EDITS, x.offsets[text]), np.minimum(near + 2 * width + size + EDITS, x.offsets[text + 1]))


def _align(x: Letters, w: Windows, index: Index, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits of each stretch anywhere in its part of the text, and the letter after that match.

    With ``back``, both are read from their ends, and the match's first letter is returned.
    The alignment's columns are kept as bits (Myers' algorithm), one 64-bit word a stretch.
    """
    fewest, found = w.size.copy(), np.where(back, w.high, w.low)
    one = np.uint64(1)
    for first in range(0, len(w.start), ALIGNED_AT_ONCE):
        part = slice(first, first + ALIGNED_AT_ONCE)
        start, size, low, high = w.start[part], w.size[part], w.low[part], w.high[part]
        rows = np.arange(len(start))
        same = np.zeros((len(start), 256), dtype=np.uint64)
        for i in range(int(size.max())):
            at = np.where(back, start + size - 1 - i, start + i)
            same[rows, index.codes[np.clip(at, 0, len(index.codes) - 1)]] |= np.where(i < size, one << np.uint64(i), np.uint64(0))
        top = (size - 1).astype(np.uint64)
        up, down = np.full(len(start), ~np.uint64(0)), np.zeros(len(start), dtype=np.uint64)
        edits = size.copy()
        for i in range(int((high - low).max())):
            at = np.where(back, high - 1 - i, low + i)
            equal = same[rows, x.codes[np.clip(at, 0, len(x.codes) - 1)]]
            across = (((equal & up) + up) ^ up) | equal
            more, less = down | ~(across | up), up & across
            edits += ((more >> top) & one).astype(np.int64) - ((less >> top) & one).astype(np.int64)
            more, less, equal = more << one, less << one, equal | down
            up, down = less | ~(equal | more), more & equal
            better = (edits < fewest[part]) & (i < high - low)
            fewest[part][better] = edits[better]
            found[part][better] = (at + (not back))[better]
    return fewest, found


def _finder(index: Index, item_ids: np.ndarray):
    """mapInArrow function: (id, text) to (id, item_id, start, end, edits)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                x = letters(texts)
                near = _candidates(x, index)
                edits, end = _align(x, near, index)
                good = edits <= near.size * EDITS // WINDOW
                near, edits, end = Windows(*(v[good] for v in near)), edits[good], end[good]
                start = _align(x, near._replace(high=end), index, back=True)[1]
                key, group = np.unique(near.text * len(item_ids) + near.item, return_inverse=True)
                if not len(key):
                    continue
                ends = np.zeros(len(key), dtype=np.int64)
                starts = np.full(len(key), len(x.codes))
                fewest = np.full(len(key), 999)
                np.maximum.at(ends, group, end)
                np.minimum.at(starts, group, start)
                np.minimum.at(fewest, group, edits)
                owner, item = np.divmod(key, len(item_ids))
                points = np.concatenate([[0], np.cumsum((x.data & 0xC0) != 0x80)])
                origin = points[x.starts[owner]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)).take(pa.array(owner)),
                        pa.array(item_ids[item]),
                        pa.array(points[x.places[starts]] - origin),
                        pa.array(points[x.places[ends - 1] + 1] - origin),
                        pa.array(fewest),
                    ],
                    ["id", "item_id", "start", "end", "edits"],
                )

    return find


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Every document and benchmark item that share a passage: id, item_id, start, end, edits.

    A passage is any WINDOW letters of an item (all of it, if shorter) that occur in the
    document with up to SCATTERED changed letters or one replaced word of up to EDITS letters.
    Other edits, at most EDITS in WINDOW, are allowed where as many q-grams remain. ``start``
    and ``end`` span all passages of the item in the document, in code points of the text;
    ``edits`` are those of the best one.

    - Whole texts are searched; null and empty ones hold nothing.
    - Items under MIN_LETTERS letters are too short to tell a leak from chance and are skipped;
      so are null items and null item ids.
    - Repeated documents each give their rows; repeated items give one.
    - The benchmark reaches the tasks in blocks of bounded size, each searched in one pass over
      the documents, so its length is not limited.
    """
    items = stored(
        benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("body")).dropna().distinct(), "benchmark"
    )
    blocks = (items.agg(F.sum(F.length("body"))).first()[0] or 0) // ITEMS_CHARS + 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, item_id long, start long, end long, edits long"
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow().sort_by("item")
        index = build_index(part["body"].combine_chunks())
        if index is not None:
            rows = texts.mapInArrow(_finder(index, part["item"].to_numpy()), schema)
            found = rows if found is None else found.unionByName(rows)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark."""
    hits = stored(benchmark_passages(docs, benchmark, id_col, text_col).select(id_col).distinct(), "contaminated")
    return without(docs, id_col, hits)


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` found in ``documents``."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
