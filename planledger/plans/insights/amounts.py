"""Jobs that estimate percentiles of incentive amounts and predict tier prices."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.changes import is_at_level
from planledger.functions.numbers import MONEY_TYPE
from planledger.model import PLAN_TREATMENT
from planledger.operators.catalog import procedure_catalog
from planledger.operators.entities import get_active_entities
from planledger.operators.inheritance import with_client
from planledger.operators.keyed import lookup
from planledger.operators.live import live_amounts, live_tiers
from planledger.operators.price_model import PriceModel
from planledger.sources.scratch import materialize
from planledger.sources.store import open_tables, publish_table
from planledger.sources.tables import Tables

log = logging.getLogger(__name__)

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error of about 0.1 percent.
_SKETCH_SIZE = 4096
# Plans whose id is a multiple of this are held out of training.
_HOLDOUT_MODULUS = 5


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of live amounts per treatment category and tier.

    The sketch stores integer cents, so every estimate is an amount present in the data.
    """
    tables = open_tables(spark, data_dir)
    cents = (F.col("amount") * 100).cast("bigint")
    sketches = (
        _with_category(live_amounts(tables), tables)
        .groupBy("category_code", "setting_name")
        .agg(
            F.count("*").alias("amount_count"),
            F.kll_sketch_agg_bigint(cents, _SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
            "decimal(18,0)"
        )
        for name, rank in _QUANTILES.items()
    }
    amounts = {
        name: (estimate / 100).cast(MONEY_TYPE) for name, estimate in estimates.items()
    }
    return sketches.withColumns(amounts).drop("sketch")


def tier_amount_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a tier amount model on 80% of the plans, and predict amounts for the holdout set.

    The holdout mean absolute error is logged and stored as ``price_model_report``, along with
    that of a baseline that always predicts the training median.
    """
    tables = open_tables(spark, data_dir)
    dataset = _build_model_dataset(tables)
    is_held_out = F.col("entity_id") % _HOLDOUT_MODULUS == 0
    train_df = dataset.where(~is_held_out)
    predictions = PriceModel.fit(train_df).predict(dataset.where(is_held_out))

    median = train_df.agg(
        F.percentile_approx(F.col("amount").cast("double"), 0.5)
    ).scalar()
    report = predictions.withColumn("median", median).selectExpr(
        "count(*) AS held_out",
        "avg(abs(amount - predicted_amount)) AS mean_absolute_error",
        "avg(abs(amount - median)) AS error_of_median",
    )
    log.info(
        "Price model: %s",
        publish_table(report, "price_model_report", store_dir).first(),
    )
    return predictions.selectExpr(
        "entity_id AS plan_id",
        "procedure_id",
        "setting_name",
        "amount AS actual_amount",
        "predicted_amount",
    )


def proposed_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose amounts per covered treatment and live tier for active plans with no positive amount.

    Uses the same model as :func:`tier_amount_model`, fitted to all plans.
    """
    tables = open_tables(spark, data_dir)
    dataset = _build_model_dataset(tables)
    treatments = get_active_entities(tables).where(is_at_level(PLAN_TREATMENT))
    unused_tiers = live_tiers(tables).join(
        dataset.select("entity_id").distinct(), "entity_id", "anti"
    )
    targets = _with_category(
        lookup(treatments, unused_tiers, ["entity_id"], "inner"), tables
    )
    return (
        PriceModel.fit(dataset)
        .predict(targets)
        .select(
            F.col("entity_id").alias("plan_id"),
            "procedure_id",
            "setting_name",
            F.col("predicted_amount").try_cast(MONEY_TYPE).alias("proposed_amount"),
        )
    )


def _build_model_dataset(tables: Tables) -> DataFrame:
    positive_amounts = live_amounts(tables).where("amount > 0")
    return materialize(with_client(_with_category(positive_amounts, tables), tables))


def _with_category(df: DataFrame, tables: Tables) -> DataFrame:
    categories = procedure_catalog(tables).select("procedure_id", "category_code")
    return lookup(df, categories, ["procedure_id"]).fillna("UNKNOWN", ["category_code"])
