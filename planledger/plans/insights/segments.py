"""Segment plans into the standard plan designs in use."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.changes import is_at_level
from planledger.model import PLAN_TREATMENT
from planledger.operators.audit import TYPE_LABELS, audit_report
from planledger.operators.clusters import cluster_of
from planledger.sources.scratch import materialize
from planledger.sources.store import open_tables, publish_table

log = logging.getLogger(__name__)

_TYPE_BY_SHARE_COLUMN = {
    f"{label}_share": type_id for label, type_id in TYPE_LABELS.items()
}


def plan_segments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, segments: int = 6
) -> DataFrame:
    """Cluster plans by the distribution of incentive types across their treatments.

    Each segment's size and mean shares are logged and stored as ``segment_report``.
    """
    share_exprs = (
        (F.count_if(F.col("incentive_type") == type_id) / F.count("*")).alias(name)
        for name, type_id in _TYPE_BY_SHARE_COLUMN.items()
    )
    treatments = audit_report(open_tables(spark, data_dir)).where(
        is_at_level(PLAN_TREATMENT)
    )
    plans = materialize(
        treatments.groupBy(F.col("entity_id").alias("plan_id")).agg(*share_exprs)
    )
    segmented = plans.withColumn(
        "segment", cluster_of(plans, list(_TYPE_BY_SHARE_COLUMN), segments)
    )

    report = segmented.groupBy("segment").agg(
        F.count("*").alias("plans"),
        *(F.avg(name).alias(name) for name in _TYPE_BY_SHARE_COLUMN),
    )
    log.info(
        "Segments: %s",
        publish_table(report, "segment_report", store_dir).take(segments),
    )
    return segmented
