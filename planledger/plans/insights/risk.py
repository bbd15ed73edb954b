"""Rollback risk prediction for builds."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.changes import is_at_level
from planledger.model import CLIENT_LEVELS, NO_VALUE
from planledger.operators.keyed import with_counts
from planledger.sources.scratch import materialize
from planledger.sources.store import open_tables, publish_table
from planledger.sources.tables import Tables

log = logging.getLogger(__name__)

# Builds whose id is a multiple of this are held out of training.
_HOLDOUT_MODULUS = 5
# Feature hashing keeps the model size fixed regardless of the number of authors.
_NUM_HASH_FEATURES = 4096
_FEATURES = [
    "added_by",
    "environment",
    "has_ticket",
    "on_weekend",
    "log_size",
    "client_share",
    "removal_share",
]


def rollback_risk_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each build's rollback probability from features known at creation time.

    Trains a logistic regression on 80% of the builds that have ever been deployed. The ROC AUC
    on the holdout set is logged and stored as ``risk_model_report``.
    """
    builds = materialize(_build_model_dataset(open_tables(spark, data_dir)))
    scored = materialize(
        _with_risk_score(builds).select("build_id", "data_split", "label", "risk")
    )

    test_df = scored.where("data_split = 'test'")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    roc_auc = evaluator.evaluate(test_df) if 0 < _rollback_rate(test_df) < 1 else None
    report = test_df.agg(
        F.count("*").alias("test_builds"),
        F.lit(roc_auc).cast("double").alias("roc_area"),
    )
    log.info(
        "Risk model: %s", publish_table(report, "risk_model_report", store_dir).first()
    )
    return scored.selectExpr(
        "build_id", "data_split", "label = 1 AS was_rolled_back", "risk"
    )


def _build_model_dataset(tables: Tables) -> DataFrame:
    builds_with_counts = with_counts(
        tables.builds,
        tables.build_details,
        ["build_id"],
        size=F.lit(True),
        on_clients=is_at_level(*CLIENT_LEVELS),
        removals=F.isnull(F.nullif("value_new", F.lit(NO_VALUE))),
    )
    was_deployed = F.isnotnull("date_last_deployed")
    split = F.when(~was_deployed, "score").when(
        F.col("build_id") % _HOLDOUT_MODULUS == 0, "test"
    )
    return builds_with_counts.select(
        "build_id",
        split.otherwise("train").alias("data_split"),
        F.when(was_deployed, F.isnotnull("date_last_rolled_back").cast("double")).alias(
            "label"
        ),
        "added_by",
        "environment",
        F.isnotnull("ticket").alias("has_ticket"),
        (F.weekday("date_added") >= 5).alias("on_weekend"),
        F.log1p("size").alias("log_size"),
        F.expr("on_clients / greatest(size, 1)").alias("client_share"),
        F.expr("removals / greatest(size, 1)").alias("removal_share"),
    )


def _rollback_rate(builds: DataFrame) -> float:
    return builds.agg(F.avg("label")).first()[0] or 0.0


def _with_risk_score(builds: DataFrame) -> DataFrame:
    is_training = F.col("data_split") == "train"
    base_rate = _rollback_rate(builds.where(is_training))
    if base_rate in (0, 1):
        return builds.withColumn("risk", F.lit(base_rate))
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=_FEATURES, outputCol="features"
    )
    features = hasher.transform(builds)
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(features.where(is_training))
    return model.transform(features).withColumn(
        "risk", F.round(vector_to_array("probability")[1], 6)
    )
