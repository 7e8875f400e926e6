"""Boosted trees for many groups: exact sums, own models, and continued training."""

from __future__ import annotations

import math
import os
import tracemalloc
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalgrid.operators import boosting
from signalgrid.operators.boosting import Boosting, Settings, Shared, saved_scores
from signalgrid.sources.files import save_stage

ALL = Settings(classes=3, rate=0.3, depth=3)


@pytest.fixture(scope="module")
def store(scratch_dir):
    taken = iter(range(1000))
    return lambda df, name: save_stage(df, os.path.join(scratch_dir, f"boosting_{next(taken)}_{name}"))


def made_up(spark, groups=("a", "b"), n=400):
    # Made-up rows: the class follows another feature in each group, with some exceptions.
    value = lambda i, f: float(i * (7, 11, 13)[f] % (8, 5, 3)[f])
    rows = []
    for at, g in enumerate(groups):
        for i in range(n):
            features = [value(i, f) for f in range(3)]
            rows.append((g, i, "test" if i >= n * 0.85 else "train", int(features[at % 2] + (i % 17 == 0)) % 3, features))
    return spark.createDataFrame(rows, "ticker string, hour int, split string, class int, features array<double>")


def node_of(nodes, features):
    at = 1
    while nodes[at]["feature"] is not None:
        at = 2 * at + (features[nodes[at]["feature"]] > nodes[at]["threshold"])
    return at


@pytest.mark.parametrize("classes", [1, 3])
def test_nodes_hold_the_sums_of_their_rows(spark, store, classes):
    settings = Settings(classes, rate=0.3, depth=3, row_share=1.0, feature_share=0.7, penalty=2.0, min_gain=0.5)
    rows = made_up(spark).withColumn("class", F.least("class", F.lit(max(1, classes - 1))))
    model = Boosting(rows, ["ticker", "hour"], settings, store, "ticker")
    model.fit(2)
    model.fit(1)
    trees = defaultdict(dict)
    for r in model.trees().collect():
        trees[r["round"], r["grp"], r["class"]][r["node"]] = r
    assert len(trees) == 3 * 2 * classes
    margins = defaultdict(float)
    data = rows.collect()
    for turn in (1, 2, 3):
        sums = defaultdict(lambda: [0, 0.0, 0.0])
        new = {}
        for r in data:
            grp = "ab".index(r["ticker"])
            m = [margins[r["ticker"], r["hour"], k] for k in range(classes)]
            p = [1 / (1 + math.exp(-m[0]))] if classes == 1 else [math.exp(x) / sum(map(math.exp, m)) for x in m]
            for k in range(classes):
                nodes = trees[turn, grp, k]
                leaf = node_of(nodes, r["features"])
                new[r["ticker"], r["hour"], k] = m[k] + nodes[leaf]["value"]
                at = leaf
                while at and r["split"] == "train":
                    cell = sums[grp, k, at]
                    cell[0] += 1
                    cell[1] += p[k] - (r["class"] == (1 if classes == 1 else k))
                    cell[2] += p[k] * (1 - p[k])
                    at //= 2
        margins.update(new)
        for k in range(classes):
            for grp in (0, 1):
                nodes = trees[turn, grp, k]
                for at, node in nodes.items():
                    assert [node["rows"], node["g"], node["h"]] == pytest.approx(sums[grp, k, at])
                    if node["feature"] is None:
                        assert node["value"] == pytest.approx(-0.3 * node["g"] / (node["h"] + 2))
                    else:
                        score = lambda n: nodes[n]["g"] ** 2 / (nodes[n]["h"] + 2)
                        assert score(2 * at) + score(2 * at + 1) - score(at) >= 0.5 - 1e-9
    for r in model.scores().collect():
        m = [margins[r["ticker"], r["hour"], k] for k in range(classes)]
        expected = 1 / (1 + math.exp(-m[0])) if classes == 1 else math.exp(m[1]) / sum(map(math.exp, m))
        assert r["probs"][1] == pytest.approx(expected) and sum(r["probs"]) == pytest.approx(1, abs=1e-9)


def plain(model, grp=0):
    return sorted(tuple(r)[1:] for r in model.trees().where(F.col("grp") == grp).collect())


def test_each_group_gets_the_model_it_would_get_alone(spark, store):
    rows = made_up(spark)
    both = Boosting(rows, ["ticker", "hour"], ALL, store, "ticker")
    both.fit(2)
    for grp, name in enumerate("ab"):
        alone = Boosting(rows.where(F.col("ticker") == name), ["ticker", "hour"], ALL, store)
        alone.fit(2)
        for x, y in zip(plain(both, grp), plain(alone), strict=True):
            assert x == pytest.approx(y)
    wrong = {r["split"]: r["errors"] / r["rows"] for r in both.errors().where("round = 2").collect()}
    assert wrong["train"] < 0.1 and wrong["test"] < 0.15


def test_continued_training_equals_one_long_fit(spark, store):
    settings = ALL._replace(row_share=0.5, feature_share=0.7)
    once, twice = (Boosting(made_up(spark), ["ticker", "hour"], settings, store) for _ in range(2))
    once.fit(4)
    twice.fit(1)
    twice.fit(3)
    for x, y in zip(plain(once), plain(twice), strict=True):
        assert x == pytest.approx(y)
    assert sorted(map(tuple, twice.errors().collect())) == sorted(map(tuple, once.errors().where("round > 1").collect()))


@pytest.mark.parametrize("group", [None, "ticker"])
def test_features_kept_once_a_moment_give_the_same_trees(spark, store, group):
    settings = ALL._replace(row_share=0.5, feature_share=0.7)
    rows = made_up(spark)
    whole = Boosting(rows, ["ticker", "hour"], settings, store, group)
    at = F.col("hour").alias("at")
    table = rows.where("ticker = 'a'").select(at, F.array(F.col("features")[0], F.col("features")[2]).alias("features"))
    own = rows.select("ticker", "hour", "split", "class", at, F.array(F.col("features")[1]).alias("features"))
    parts = Boosting(own, ["ticker", "hour"], settings, store, group, shared=Shared(table, [0, 2]))
    for model in (whole, parts):
        model.fit(2)
        model.fit(1)
    for grp in range(2 if group else 1):
        for x, y in zip(plain(whole, grp), plain(parts, grp), strict=True):
            assert x == pytest.approx(y)
    probs = lambda model: {(r["ticker"], r["hour"]): r["probs"] for r in model.scores().collect()}
    found = probs(parts)
    assert all(p == pytest.approx(found[key]) for key, p in probs(whole).items())


@pytest.mark.parametrize("group", [None, "ticker"])
def test_nodes_split_by_all_tasks_and_grown_in_one_are_alike(spark, store, monkeypatch, group):
    settings = ALL._replace(row_share=0.5, feature_share=0.7)
    rows = made_up(spark).withColumn("at", F.col("hour"))
    table = rows.where("ticker = 'a'").select("at", F.slice("features", 2, 2).alias("features"))
    own = rows.withColumn("features", F.slice("features", 1, 1))
    found = []
    for cells in (0, 150, boosting.NODE_CELLS):
        monkeypatch.setattr(boosting, "NODE_CELLS", cells)
        model = Boosting(own, ["ticker", "hour"], settings, store, group, shared=Shared(table, [1, 2]))
        model.fit(3)
        found.append([node for grp in range(2 if group else 1) for node in plain(model, grp)])
    for other in found[1:]:
        for x, y in zip(found[0], other, strict=True):
            assert x == pytest.approx(y)


def test_lags_of_shared_signals_are_those_of_their_moment(spark, store):
    # Made-up signal: the class of an hour is the signal's value two hours before.
    value = lambda i: float(i * i % 7 % 3) if i >= 0 else 0.0
    rows = spark.createDataFrame([("a", i, "train", int(value(i - 2)), i, [0.0]) for i in range(300)], "ticker string, hour int, split string, class int, at int, features array<double>")
    table = spark.createDataFrame([(i, [value(i)]) for i in range(300)], "at int, features array<double>")
    model = Boosting(rows, ["ticker", "hour"], ALL, store, shared=Shared(table, [1, 2, 3], (1, 2, 3)))
    model.fit(2)
    assert {r["feature"] for r in model.trees().where("node = 1").collect()} == {2}
    assert {(r["errors"], r["rows"]) for r in model.errors().collect()} == {(0, 300)}


def test_memory_to_split_a_node_does_not_grow_with_its_signals():
    # Made-up signals: 500, each with 24 lags, of which the first tells the gradient's sign.
    moments, signals, lags = 2000, 500, np.arange(1, 25)
    bins = np.random.default_rng(1).integers(0, boosting.BINS, (moments + 24, signals), dtype=np.uint8)
    at = np.arange(moments)
    g = np.where(bins[at + 23, 0] > 15, 1.0, -1.0)
    same = lambda x, kind: pa.array(np.full(moments, x), kind)
    columns = [*[same(x, pa.int32()) for x in (0, 0, 0, 1)], pa.array(at), same(1, pa.int32()), pa.array(at, pa.int32()), pa.array(g), same(1.0, pa.float64()), pa.array([b""] * moments)]
    none, chosen = [np.zeros(0, np.int64)], [np.arange(signals * 24)]
    grow = boosting._grow_nodes(ALL._replace(classes=1, depth=1), 0, none, chosen, chosen, SimpleNamespace(value=boosting.Seen(bins, lags)))
    tracemalloc.start()
    nodes = pa.Table.from_batches(grow([pa.RecordBatch.from_arrays(columns, boosting.NODE_ROWS)])).to_pydict()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (nodes["column"], nodes["cut"][0]) == ([-2, -1, -1], 15)
    assert peak < 100e6


def test_a_row_that_stands_for_several_counts_as_each(spark, store):
    settings = ALL._replace(classes=1, row_share=0.5)
    rows = made_up(spark).withColumn("class", F.least("class", F.lit(1)))
    copies = rows.withColumn("copy", F.explode(F.array(*map(F.lit, range(3)))))
    each = copies.withColumn("draws", F.array(F.xxhash64("ticker", "hour", "copy")))
    packed = each.groupBy("ticker", "hour", "split", "class", "features").agg(F.flatten(F.collect_list("draws")).alias("draws"))
    models = [Boosting(each, ["ticker", "hour", "copy"], settings, store), Boosting(packed, ["ticker", "hour"], settings, store)]
    for model in models:
        model.fit(2)
    for x, y in zip(plain(models[0]), plain(models[1]), strict=True):
        assert x == pytest.approx(y)


def test_odd_rows(spark, store):
    rows = made_up(spark).withColumn("class", F.when(F.col("hour") > 5, F.col("class")))
    model = Boosting(rows, ["ticker", "hour"], ALL, store)
    model.fit(1)
    assert model.scores().count() == rows.count()
    empty = Boosting(rows.limit(0), ["ticker", "hour"], ALL, store, "ticker")
    empty.fit(1)
    assert empty.trees().count() == empty.scores().count() == 0


def test_saved_trees_score_like_the_model(spark, store):
    rows = made_up(spark)
    model = Boosting(rows, ["ticker", "hour"], ALL, store, "ticker")
    model.fit(3)
    numbered = rows.join(model.group_names().withColumnRenamed("name", "ticker"), "ticker")
    found = {(r["ticker"], r["hour"]): r["probs"] for r in saved_scores(numbered, store(model.trees(), "saved"), ALL).collect()}
    for r in model.scores().collect():
        assert r["probs"] == pytest.approx(found[r["ticker"], r["hour"]])
