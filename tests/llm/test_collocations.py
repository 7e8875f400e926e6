"""Collocations against counting all phrases in plain Python, and quotient filters round trip."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from signalgrid.llm import collocations as phrases
from signalgrid.llm.quotient_filter import count_keys, decode, encode, layout, pack, permute, unpack


@pytest.mark.parametrize("words", [2, 4, 5])
@pytest.mark.parametrize("largest", [3, 60_000, 1 << 33, 1 << 60])
def test_filters_lose_nothing(largest, words):
    rng = np.random.default_rng(1)
    ids = [rng.integers(1, largest + 1, 5000) for _ in range(words)]
    shape = layout(largest, words)
    keys, counts = count_keys(permute(pack(ids, shape), shape))
    parts = [decode(*row, shape, 4) for row in encode(keys, counts * np.uint64(300), shape, 4)]
    keys, counts = map(np.concatenate, zip(*parts))
    found = Counter()
    for phrase, n in zip(unpack(permute(keys, shape, back=True), shape).tolist(), counts.tolist()):
        found[tuple(phrase)] += n
    assert found == {phrase: 300 * n for phrase, n in Counter(zip(*map(np.ndarray.tolist, ids))).items()}


def expected_rows(rows, min_count, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    f = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            f[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        n = sum(c for p, c in count.items() if len(p) == 1)
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= count[p[i:j]]}
        best = []
        for p, a in often.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p), l, r))
        out += [(lang, i, p, -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def test_collocations_match_plain_counting(spark, monkeypatch):
    # Made-up texts over few words, with phrases that repeat, odd white space and line ends.
    random.seed(4)
    fixed = ["New York city hall", "a priori", "x y z x y", "été à la plage"]
    texts = []
    for _ in range(400):
        words = random.choices(["the", "The", "of", "a", "b", "é", "\x0b", "no\xa0break", *fixed], k=random.randint(0, 60))
        texts.append("".join(w + random.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for w in words))
    rows = [(random.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("en", ""), ("zz", "one"), ("fr", "la la " * 9000)]
    docs = spark.createDataFrame([(lang, t, 1) for lang, t in rows], "lang string, text string, word int")
    for size in (1 << 21, 500):  # also with many small filters to merge
        monkeypatch.setattr(phrases, "FILTER_SIZE", size)
        monkeypatch.setattr(phrases, "PART_SIZE", size)
        found = phrases.collocations(docs, min_count=5, top=40).collect()
        assert sorted(map(tuple, found)) == expected_rows(rows, 5, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    row = spark.createDataFrame([(10**15, 4 * 10**17, 3 * 10**15, 7 * 10**14)], "a long, n long, l long, r long")
    score = row.select(phrases._exact(1000, "a", "n").alias("up"), phrases._exact("l", "r").alias("down")).selectExpr("up div down").first()[0]
    assert score == 1000 * 10**15 * 4 * 10**17 // (3 * 10**15 * 7 * 10**14)
