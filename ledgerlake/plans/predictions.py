"""The bank's four prediction models: evaluated on held-out rows, applied each night.

The models are trained side by side.  Boosted trees run hundreds of short jobs
one after another, which leave most of a cluster idle; the other models use it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import features, ml
from ledgerlake.operators.evaluation import evaluate_models
from ledgerlake.plans.common import Layers
from ledgerlake.plans.gold import build_customer_360
from ledgerlake.session import scratch_path
from ledgerlake.sources.stored import StoredTables
from ledgerlake.sources.tables import path_exists

log = logging.getLogger(__name__)


CUSTOMER_COLUMNS = sorted({"customer_id", "defaulted_loans", "account_status",
                           *features.CREDIT_NUMERIC, *features.CHURN_NUMERIC,
                           *features.CHURN_CATEGORICAL})


class ModelInputs(Layers):
    """Silver tables, and what the customer models read of customer 360, computed once."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=None):
        super().__init__(spark, source_dir, as_of)
        self._lock = Lock()
        self._customer_360: DataFrame | None = None

    @property
    def customer_360(self) -> DataFrame:
        with self._lock:
            if self._customer_360 is None:
                self._customer_360 = build_customer_360(self).select(
                    *CUSTOMER_COLUMNS).checkpoint()
            return self._customer_360


class PredictionModel(NamedTuple):
    rows: Callable[[ModelInputs], DataFrame]
    key: str
    numeric: list[str]
    categorical: list[str]
    spec: ml.ModelSpec


MODELS = {
    "fraud_model": PredictionModel(
        lambda tables: features.fraud_features(tables.transactions), "transaction_id",
        features.FRAUD_NUMERIC, features.FRAUD_CATEGORICAL, ml.FRAUD_SPEC),
    "credit_risk_model": PredictionModel(
        lambda tables: features.credit_risk_features(tables.customer_360), "customer_id",
        features.CREDIT_NUMERIC, [], ml.CREDIT_SPEC),
    "churn_model": PredictionModel(
        lambda tables: features.churn_features(tables.customer_360), "customer_id",
        features.CHURN_NUMERIC, features.CHURN_CATEGORICAL, ml.CHURN_SPEC),
    "loan_default_model": PredictionModel(
        lambda tables: features.loan_default_features(tables.loans, tables.customers,
                                                      keep_status=True), "loan_id",
        features.LOAN_NUMERIC, features.LOAN_CATEGORICAL, ml.LOAN_SPEC),
}
MEASURES = ["roc_auc", "pr_auc", "accuracy", "weighted_precision", "weighted_recall",
            "weighted_f1"]


def _fit(model: PredictionModel, rows: DataFrame, path: str) -> PipelineModel:
    return ml.save_and_reload(ml.fit(rows, model.numeric, model.categorical, model.spec), path)


def _side_by_side(spark: SparkSession, job: Callable[[str], object]) -> dict:
    """What ``job`` returns for the name of each model; the jobs run at the same time."""
    with ThreadPoolExecutor(len(MODELS)) as pool:
        # Each thread gets local properties of its own, as Spark notes the running query there.
        running = {name: pool.submit(inheritable_thread_target(spark)(job), name)
                   for name in MODELS}
        return {name: done.result() for name, done in running.items()}


def model_evaluation(spark: SparkSession, source_dir: str, as_of=None,
                     folder: str | None = None) -> DataFrame:
    """Train the four models and measure each on the fifth of its rows that it never saw.

    The measures and each model's feature importances, largest first, are
    added to the histories model_metrics and feature_importance in ``folder``
    (by default a new one under the shared checkpoint folder), where the
    models are stored as well.  Measures are null without held-out rows.
    """
    stored = StoredTables(spark, folder or scratch_path(spark, f"models-{uuid4().hex}"))
    run = F.lit(f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H-%M-%S} {uuid4().hex[:8]}")
    tables = ModelInputs(spark, source_dir, as_of)

    def train(name: str) -> tuple[DataFrame, PipelineModel]:
        model = MODELS[name]
        rows = ml.split(model.rows(tables), model.key).checkpoint()
        return rows, _fit(model, rows, stored.path(f"models/{name}"))

    scored, sizes, importances = [], [], []
    for name, (rows, fitted) in _side_by_side(spark, train).items():
        model = MODELS[name]
        held_out = ml.score(fitted, rows.where("is_holdout"), model.key)
        scored.append(held_out.select(F.lit(name).alias("model"), "label",
                                      F.col("probability_1").alias("probability")))
        sizes.append(rows.agg(F.lit(name).alias("model"), F.count("*").alias("labelled_rows"),
                              F.count_if(F.col("label") == 1).alias("positive_rows")))
        importances.append(ml.feature_importance(fitted, model.numeric, model.categorical)
                           .select(F.lit(name).alias("model"), "feature", "importance"))
    measures = evaluate_models(reduce(DataFrame.unionAll, scored))
    counts = ["holdout_rows", "true_positives", "false_positives", "true_negatives",
              "false_negatives"]
    report = reduce(DataFrame.unionAll, sizes).join(measures, "model", "left").select(
        "model", "labelled_rows", "positive_rows",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], *MEASURES).checkpoint()
    stored.add_run("model_metrics", report.withColumn("run", run))
    stored.add_run("feature_importance", reduce(DataFrame.unionAll, importances)
                   .orderBy("model", F.desc("importance")).withColumn("run", run))
    return report


def nightly_predictions(spark: SparkSession, source_dir: str, as_of=None,
                        folder: str | None = None) -> DataFrame:
    """Score every row with the stored models and report how many are flagged.

    A model is trained only when ``folder`` has none.  Each model's
    predictions replace those of the last run; a model that fails is logged,
    keeps its old predictions and doesn't stop the others.
    """
    stored = StoredTables(spark, folder or scratch_path(spark, f"models-{uuid4().hex}"))
    tables = ModelInputs(spark, source_dir, as_of)

    def apply(name: str) -> None:
        model = MODELS[name]
        try:
            rows = ml.split(model.rows(tables), model.key).checkpoint()
            path = stored.path(f"models/{name}")
            fitted = PipelineModel.load(path) if path_exists(spark, f"{path}/metadata/_SUCCESS") \
                else _fit(model, rows, path)
            if name == "loan_default_model":
                rows = rows.where(F.col("loan_status_clean").isin("Active", "Delinquent"))
            found = ml.score(fitted, rows, model.key).select(
                model.key, F.col("probability_1").alias("probability"))
            stored.write(f"{name}_predictions", found)
        except Exception:
            log.exception("%s has failed", name)

    _side_by_side(spark, apply)
    reports = []
    for name in MODELS:
        if stored.has(f"{name}_predictions"):
            reports.append(stored.read(f"{name}_predictions").agg(
                F.lit(name).alias("model"), F.count("*").alias("scored_rows"),
                F.count_if(F.col("probability") > 0.5).alias("flagged_rows"),
                F.avg("probability").alias("mean_probability")))
    if not reports:
        raise RuntimeError("none of the prediction models could be applied")
    return reduce(DataFrame.unionAll, reports)
