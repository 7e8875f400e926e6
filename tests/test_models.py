"""The event and movement models on made-up rows with a planted signal."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from signalgrid.plans.common import Run
from signalgrid.plans.models import EventModel, MovementModel, movement_reports, rank_features


def test_event_model_stops_early_and_scores_again_when_loaded(spark, scratch_dir):
    # Made-up rows for the test: large moves follow a high first feature, with some exceptions.
    hours = [(i, "train" if i < 340 else "test", int((i * 7 % 10 > 6) ^ (i % 17 == 0)), [float(i * 7 % 10), float(i % 3)]) for i in range(400)]
    design = spark.createDataFrame(hours, "hour int, split string, label int, features array<double>")
    tickers = spark.createDataFrame([("EURUSD",), ("GBPUSD",)], "ticker string")
    run = Run(spark, "", "planted_event_model", os.path.join(scratch_dir, "planted_event"))
    labels, lags = design.drop("features").crossJoin(tickers), design.select("hour", "features")
    model = EventModel(run, labels, lags)
    model.train(patience=3, max_rounds=12)
    fitted = {(r["ticker"], r["hour"]): r["event_probability"] for r in model.scored().collect()}
    assert len(fitted) == 800 and model.trees.agg(F.max("round")).first()[0] == min(model.stop, 50)
    curve = model.curve_frame().collect()
    assert model.stop - model.best == 3 or model.stop == 12
    assert len(curve) == 2 * model.stop and {r["round"] for r in curve if r["is_best"]} == {model.best}
    assert max(r["auc"] for r in curve if r["split"] == "test") > 0.8

    again = EventModel(Run(spark, "", "reloaded_event_model"), labels, lags)
    again.load(run.path("event_model"))
    assert {(r["ticker"], r["hour"]): r["event_probability"] for r in again.scored().collect()} == fitted


def movement_rows(spark, classes):
    # Made-up rows for the test: the direction follows the first feature, with some exceptions.
    label = lambda i: classes[(i * 7 % 9 // 3 + (i % 13 == 0)) % len(classes)]
    rows = [("EURUSD", i, label(i), [float(i * 7 % 9), float(i % 4)]) for i in range(300)]
    return spark.createDataFrame(rows, "ticker string, hour int, label int, features array<double>")


def test_movement_model_finds_the_planted_signal(spark):
    model = MovementModel(Run(spark, "", "planted_movement"), movement_rows(spark, [0, 1, -1]))
    model.train(4)
    scored = model.scored().persist()
    assert all(abs(r["p_steady"] + r["p_up"] + r["p_down"] - 1) < 1e-9 for r in scored.collect())
    right = {r["split"]: r["n"] for r in scored.groupBy("split").agg(F.count_if(F.col("prediction") == F.col("class")).alias("n")).collect()}
    assert right["train"] > 0.85 * 255 and right["test"] > 0.85 * 45

    movement_reports(model, scored)
    assert {r["split"]: r["correct"] for r in spark.read.parquet(model.run.path("accuracy")).collect()} == right
    top = rank_features(model.importance(["level", "noise"]), 1).first()
    assert top["feature"] == "level" and top["rank"] == 1


def test_movement_model_of_one_class_always_predicts_it(spark):
    model = MovementModel(Run(spark, "", "steady_movement"), movement_rows(spark, [0]))
    model.train(2)
    assert {(r["prediction"], r["p_steady"]) for r in model.scored().collect()} == {(0, 1.0)}
    assert model.importance(["level", "noise"]).count() == 0
