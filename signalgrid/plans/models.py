"""Model jobs: the event model, the stacked movement model and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.functions.values import argmax_class, event_target, movement_class
from signalgrid.operators import metrics
from signalgrid.operators.boosting import BATCH, EVENT, MOVEMENT, Boosting, Settings, Shared, saved_scores, split_counts
from signalgrid.operators.features import movement_feature_names
from signalgrid.operators.models import MAX_ROUNDS, PATIENCE, SCORING_ROUNDS, best_round, stop_round
from signalgrid.operators.prices import GRID_END
from signalgrid.operators.timeseries import chronological_split
from signalgrid.plans import interest
from signalgrid.plans.common import Run
from signalgrid.plans.features import event_labels, event_lags, movement_design

SPLIT = ["split"]
MOVEMENT_START = "2025-04-01 00:00:00"
TOP_FEATURES = 50
CLASS_NAMES = ("p_steady", "p_up", "p_down")


def event_targets(labels: DataFrame) -> DataFrame:
    """(ticker, hour, split, target): whether each ticker moves in the next hour."""
    return labels.select("ticker", "hour", "split", event_target("label").alias("target"))


def event_rows(targets: DataFrame, lags: DataFrame) -> DataFrame:
    """Split, class and lagged keyword counts per hour, each row standing for all tickers alike.

    All tickers see the same news, so those with the same target at an hour differ in nothing; a
    row keeps one hash for each of them.
    """
    alike = targets.groupBy("hour", "split", F.col("target").alias("class")).agg(F.array_sort(F.collect_list(F.xxhash64("ticker", "hour"))).alias("draws"))
    return alike.join(lags, "hour")


class EventModel:
    """The event model of one run: targets per ticker and hour, the lags of each hour, and the fitted trees.

    All tickers see the same news, so an hour's lags are stored, trained on and scored once, while
    every ticker's row is drawn and counted by itself.
    """

    def __init__(self, run: Run, labels: DataFrame, lags: DataFrame, settings: Settings = EVENT, name: str = "event"):
        """``labels`` has ticker, hour, split and label; ``lags`` has hour and features."""
        self.run = run
        self.name = name
        self.rows = run.save(event_targets(labels), f"{name}_rows")
        self.lags = run.save(lags, f"{name}_lags")
        self.settings = settings

    def _boosting(self) -> Boosting:
        return Boosting(event_rows(self.rows, self.lags), ["hour"], self.settings, lambda df, table: self.run.save(df, f"{self.name}_fit_{table}"))

    def fit(self, rounds: int = SCORING_ROUNDS) -> None:
        """Fits and saves just ``rounds`` rounds."""
        self._keep(self._boosting().fit_to(rounds), rounds)

    def _keep(self, model: Boosting, rounds: int) -> None:
        self.path = self.run.path(f"{self.name}_model")
        self.trees = self.run.save(model.trees(rounds), f"{self.name}_model")

    def train(self, patience: int = PATIENCE, max_rounds: int = MAX_ROUNDS) -> None:
        """Fits up to ``max_rounds`` rounds, stopping ``patience`` rounds after the best test AUC.

        The model that is saved has just the rounds that score. No round is fitted twice.
        """
        model, curve, stop = self._boosting(), [], None
        while stop is None and model.rounds < max_rounds:
            model.fit(min(BATCH, max_rounds - model.rounds))
            curve += self._round_aucs(model).collect()
            test = {r["round"]: r["auc"] for r in curve if r["split"] == "test"}
            test_auc = [test.get(r) for r in range(1, model.rounds + 1)]
            stop = stop_round(test_auc, patience)
        self.stop = stop or model.rounds
        self._keep(model, min(SCORING_ROUNDS, self.stop))
        self.best = best_round(test_auc[: self.stop])
        self.curve = [r for r in curve if r["round"] <= self.stop]

    def _round_aucs(self, model: Boosting) -> DataFrame:
        count = lambda target: F.sum(F.when(F.col("class") == target, F.col("rows")).otherwise(0).cast("long"))
        counts = model.steps().groupBy("round", "split", F.col("margin").alias("score")).agg(count(1).alias("pos"), count(0).alias("neg"))
        return metrics.roc_auc_of_counts(counts, ["round", "split"]).select("round", "split", "auc")

    def load(self, path: str) -> None:
        """Scores with a model saved by an earlier run instead of training one."""
        self.path, self.trees = path, self.run.spark.read.parquet(path)

    def scored(self) -> DataFrame:
        """Every row with the probability of a move."""
        judged = saved_scores(self.lags, self.trees, self.settings)
        chances = judged.select("hour", F.col("probs")[1].alias("event_probability"))
        return self.rows.join(chances, "hour").select("ticker", "hour", "split", "target", "event_probability")

    def curve_frame(self) -> DataFrame:
        """Train and test AUC per round up to the stopping round, with the best round marked."""
        rows = [(int(r["round"]), r["split"], r["auc"], int(r["round"]) == self.best) for r in self.curve]
        schema = "round int, split string, auc double, is_best boolean"
        return self.run.spark.createDataFrame(rows, schema)


def _event_model(run: Run) -> EventModel:
    return EventModel(run, event_labels(run), event_lags(run))


def detect_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits the event model on lagged keyword counts and scores every ticker and hour.

    Saves the model, and the train and test AUC of the probabilities as a table.
    """
    run = Run(spark, data_dir, "detect_events", out_dir)
    model = _event_model(run)
    model.train()
    scored = run.save(model.scored(), "event_scores")
    run.save(metrics.roc_auc(scored, "target", "event_probability", SPLIT), "event_auc")
    return scored


def validation_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and test AUC of the event model after each round, up to early stopping."""
    run = Run(spark, data_dir, "validation_curve", out_dir)
    model = _event_model(run)
    model.train()
    return run.save(model.curve_frame(), "validation_curve")


def stack_event_score(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Event probabilities of every hour, written as a stage table and read back.

    ``model_path`` is the ``event_model`` folder of an earlier run; without it a model is fitted.
    """
    run = Run(spark, data_dir, "stack_event_score", out_dir)
    model = _event_model(run)
    if model_path:
        model.load(model_path)
    else:
        model.train()
    return run.save(model.scored().select("ticker", "hour", "event_probability"), "event_probability")


class MovementModel:
    """A three-class boosted-tree model over the movement matrix of one run."""

    def __init__(
        self, run: Run, design: DataFrame, settings: Settings = MOVEMENT, name: str = "movement", fit_ticker: str | None = None, shared: Shared | None = None
    ):
        """``design`` has ticker, hour, label and features; without a ``split``, the last hours are test.

        With ``shared`` features it also has ``at``, the hour's number.

        The model is fitted on the training rows of ``fit_ticker``, or of all tickers.
        """
        if "split" not in design.columns:
            design = chronological_split(design, ["ticker"])
        rows = design.select("ticker", "hour", "split", movement_class("label").alias("class"), *(["at"] if shared else []), "features")
        self.run = run
        self.name = name
        self.rows = run.save(rows, f"{name}_rows")
        self.shared = shared
        self.settings = settings
        own = F.lit(True) if fit_ticker is None else F.col("ticker") == fit_ticker
        self.fitted = (F.col("split") == "train") & own
        self.fit_rows = self.rows.where(self.fitted)

    def train(self, rounds: int = SCORING_ROUNDS) -> None:
        """Fits and saves the model."""
        store = lambda df, table: self.run.save(df, f"{self.name}_fit_{table}")
        self.model = Boosting(self.rows, ["ticker", "hour"], self.settings, store, fitted=self.fitted, shared=self.shared).fit_to(rounds)
        self.trees = self.run.save(self.model.trees(), f"{self.name}_model")

    def scored(self) -> DataFrame:
        shares = [F.col("probs")[k].alias(name) for k, name in enumerate(CLASS_NAMES)]
        return self.model.scores().select("ticker", "hour", "split", "class", *shares, argmax_class("probs").alias("prediction"), "probs")

    def importance(self, names: list[str]) -> DataFrame:
        """Splits per named feature over all trees of the model."""
        named = self.run.spark.createDataFrame(list(enumerate(names)), "index int, feature string")
        return split_counts(self.trees).join(named, "index").select("feature", F.col("splits").cast("bigint"))


def series_names(run: Run) -> list[tuple[str, str]]:
    """The interest series in code-point order; one row per series."""
    rows = interest.scores(run).select("keyword", "geo").distinct().orderBy("keyword", "geo").collect()
    return [(r["keyword"], r["geo"]) for r in rows]


def movement_reports(model: MovementModel, scored: DataFrame) -> None:
    """Writes per-class AUC, micro AUC and accuracy for train and test."""
    run = model.run
    run.save(metrics.per_class_auc(scored, "probs", "class", SPLIT), "per_class_auc")
    run.save(metrics.micro_auc(scored, "probs", "class", SPLIT), "micro_auc")
    run.save(metrics.accuracy(scored, "prediction", "class", SPLIT), "accuracy")


def _movement(run: Run) -> MovementModel:
    signals = movement_design(run)
    model = MovementModel(run, signals.rows, shared=signals.shared)
    model.train()
    return model


def predict_movement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits the three-class movement model and scores every ticker and hour."""
    run = Run(spark, data_dir, "predict_movement", out_dir)
    model = _movement(run)
    scored = run.save(model.scored(), "movement_scores")
    movement_reports(model, scored)
    return scored.drop("probs")


def feature_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Splits per lagged signal over all trees of the fitted movement model."""
    run = Run(spark, data_dir, "feature_importance", out_dir)
    model = _movement(run)
    return model.importance(movement_feature_names(series_names(run)))


def top_features(spark: SparkSession, data_dir: str, k: int = TOP_FEATURES, out_dir: str | None = None) -> DataFrame:
    """The ``k`` signals used in most splits, ranked, ties by name."""
    return rank_features(feature_importance(spark, data_dir, out_dir), k)


def rank_features(importance: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """Top ``k`` rows by splits then feature name, with a gap-free rank."""
    from pyspark.sql import Window

    w = Window.orderBy(F.col("splits").desc(), F.col("feature").asc())
    return importance.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "rank", "feature", "splits"
    )


def forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end: event model on the full grid stacked into the movement model on its window.

    Saves both models, the event probabilities as a stage table, the event AUC, per-class
    AUC, micro AUC, accuracy and the most used features.
    """
    run = Run(spark, data_dir, "forecast", out_dir)
    event = _event_model(run)
    event.train()
    stage = run.save(event.scored().select("ticker", "hour", "split", "target", "event_probability"), "event_probability")
    run.save(metrics.roc_auc(stage, "target", "event_probability", SPLIT), "event_auc")
    extra = stage.select("ticker", "hour", "event_probability")
    signals = movement_design(run, MOVEMENT_START, GRID_END, extra=extra)
    model = MovementModel(run, signals.rows, shared=signals.shared)
    model.train()
    scored = run.save(model.scored(), "movement_scores")
    movement_reports(model, scored)
    names = movement_feature_names(series_names(run), ["event_probability"])
    run.save(rank_features(model.importance(names)), "top_features")
    out = scored.join(extra, ["ticker", "hour"], "left")
    return out.select(
        "ticker", "hour", "split", "class", "event_probability", "p_steady", "p_up", "p_down", "prediction"
    )
