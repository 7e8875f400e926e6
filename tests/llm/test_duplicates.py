"""Exact and near-duplicate removal against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from signalgrid.llm import exact_dedup, ngram_join
from signalgrid.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None) for i, t in texts], SCHEMA)


def made_up_texts(seed=3):
    """Made-up prose: 12 base texts with copies and variants of them, short and empty texts, and a repeated row."""
    random.seed(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = random.choices(words, k=120)
        texts += [" ".join(base)] * random.randint(1, 4)
        for edits in (1, 2, 3, 8, 40):
            other = list(base)
            for place in random.sample(range(120), edits):
                other[place] = random.choice(words)
            texts.append("  ".join(other).upper() if edits == 2 else " ".join(other))
    texts += ["", None, " \n ", "one two", "One  two", "a " * 5000]
    return [*enumerate(texts), (0, texts[0])]


def test_exact_groups_match_brute_force(spark):
    rows = made_up_texts()
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    out = exact_dedup.exact_groups(frame(spark, rows)).collect()
    assert len(out) == len(rows)
    by_id = dict(rows)
    for r in out:
        text = by_id[r["doc_id"]] or ""
        assert (r["keep_id"], r["group_size"]) == (max(groups[text]), len(groups[text]))
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert sum(r["kept"] for r in out) == len(groups)
    kept = exact_dedup.drop_exact_copies(frame(spark, rows))
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(g) for g in groups.values())


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rows = made_up_texts()
    sets = [(i, shingles(t)) for i, t in rows]
    links, label = defaultdict(int), {i: i for i, _ in rows}
    pairs = [(a, b) for a in range(len(sets)) for b in range(len(sets)) if a != b and sets[a][1] and len(sets[a][1] & sets[b][1]) >= 0.8 * len(sets[a][1] | sets[b][1])]
    for a, _ in pairs:
        links[a] += 1
    for _ in rows:
        for a, b in pairs:
            label[sets[a][0]] = min(label[sets[a][0]], label[sets[b][0]])
    expected = sorted((i, label[i], links[n]) for n, (i, _) in enumerate(rows))
    for block in (256, 3):  # also with groups cut into several blocks
        ngram_join.BLOCK_TEXTS, before = block, ngram_join.BLOCK_TEXTS
        try:
            found = sorted(tuple(r) for r in ngram_join.near_duplicates(frame(spark, rows)).collect())
        finally:
            ngram_join.BLOCK_TEXTS = before
        assert found == expected


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert exact_dedup.exact_groups(docs).count() == 0
    assert exact_dedup.drop_exact_copies(docs).count() == 0
    assert ngram_join.near_duplicates(docs).count() == 0
    assert ngram_join.drop_near_copies(docs).count() == 0


def test_bands_reach_the_target_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.999, 64)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 64


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 101)], "a long, b long"))
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_a_text_is_tied_to_one_hub_however_many_bands_it_shares(spark, monkeypatch):
    edges = []
    monkeypatch.setattr(ngram_join, "connected_components", lambda e: edges.append(e) or connected_components(e))
    # Made-up bands: 300 texts in one group, each sharing four bands with others, and two texts apart.
    bands = [(i, [i % 2, 10 + i % 3, 20 + i % 5, 30 + i % 7]) for i in range(300)] + [(900, [40]), (901, [40]), (902, [41])]
    groups = {r["id"]: r["grp"] for r in ngram_join._candidate_groups(spark.createDataFrame(bands, "id long, bands array<long>")).collect()}
    assert groups == dict.fromkeys(range(300), 0) | {900: 900, 901: 900}
    assert edges[0].where("a <> b").distinct().count() < 350
