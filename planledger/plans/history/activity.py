"""Jobs that report change activity by month and ticket."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planledger.functions.changes import build_state
from planledger.functions.times import month_start, seconds_between
from planledger.model import TARGET_KEY, UNKNOWN_ENVIRONMENT
from planledger.operators.changes import get_build_changes, get_deployed_changes
from planledger.operators.keyed import lookup, with_counts
from planledger.operators.ordered import lower_median
from planledger.sources.store import open_tables

# A sketch with 2^14 registers estimates distinct counts with a standard error below 1 percent.
_HLL_LG_CONFIG_K = 14


def ticket_trail_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions and deployed builds of each ticket in the amounts' ``modified_reason``."""
    tables = open_tables(spark, data_dir)

    def normalize_ticket(ticket: Column | str) -> Column:
        return F.lower(F.trim(ticket))

    trail = F.array_remove(
        F.transform(F.split("modified_reason", ";"), normalize_ticket), ""
    )
    metric_arrays = {
        "mentions": F.col("trail"),
        "amount_rows": F.array_distinct("trail"),
        "latest_on": F.slice("trail", -1, 1),
    }
    tickets = (
        tables.incentive_amounts.select(trail.alias("trail"))
        .select(F.posexplode(F.array(*metric_arrays.values())).alias("view", "tickets"))
        .select("view", F.explode("tickets").alias("ticket"))
        .groupBy("ticket")
        .agg(
            *(
                F.count_if(F.col("view") == i).alias(name)
                for i, name in enumerate(metric_arrays)
            )
        )
    )
    deployed = tables.builds.where("is_deployed").select(
        normalize_ticket("ticket").alias("ticket")
    )
    return with_counts(tickets, deployed, ["ticket"], deployed_builds=F.lit(True))


def build_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize builds by creation month and environment.

    Reports build counts by state, the number of changes and the median time to deploy.
    """
    tables = open_tables(spark, data_dir)
    group_keys = ["month_start", "environment"]
    builds = tables.builds.fillna(UNKNOWN_ENVIRONMENT, ["environment"]).withColumns(
        {
            "month_start": month_start("date_added"),
            "wait": seconds_between("date_added", "date_last_deployed"),
        }
    )
    states = ("deployed", "rolled_back", "pending")
    report = builds.groupBy(*group_keys).agg(
        F.count("*").alias("build_count"),
        *(F.count_if(build_state() == state).alias(state) for state in states),
    )
    report = with_counts(
        report,
        get_build_changes(builds, tables, group_keys),
        group_keys,
        changes=F.lit(True),
    )
    median_waits = lower_median(builds, group_keys, "wait").selectExpr(
        *group_keys, "median AS median_wait_seconds"
    )
    return lookup(report, median_waits, group_keys)


def approx_targets_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct targets changed by deploys.

    The changes are scanned once into a small HyperLogLog sketch per month, so the unpartitioned
    window for the cumulative count processes only one row per calendar month.
    """
    changes = get_deployed_changes(open_tables(spark, data_dir)).where(
        "date_last_deployed IS NOT NULL"
    )
    monthly_sketches = changes.groupBy(
        month_start("date_last_deployed").alias("month_start")
    ).agg(
        F.count("*").alias("changes"),
        F.hll_sketch_agg(F.xxhash64(*TARGET_KEY), _HLL_LG_CONFIG_K).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "changes",
        F.hll_sketch_estimate("sketch").alias("targets"),
        F.hll_sketch_estimate(cumulative_sketch).alias("targets_to_date"),
    )
