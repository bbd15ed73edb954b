"""Decode stored build details into change records."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import (
    is_configuration,
    is_pending,
    is_tier,
    is_at_level,
    operation,
)
from planledger.functions.numbers import (
    MAX_ENCODABLE_PROCEDURE_ID,
    amount_text,
    is_number_or_null,
)
from planledger.functions.text import differs_normalized, is_true, equals_normalized
from planledger.model import (
    CLIENT,
    LEVELS,
    NO_VALUE,
    PLAN,
    PLAN_TREATMENT,
    TARGET_KEY,
    TREATMENT_LEVELS,
)
from planledger.operators.keyed import (
    keep_latest_per_key,
    lookup,
    only,
    with_counts,
    filter_to_id_range,
)
from planledger.operators.live import live_values, with_own_value
from planledger.sources.tables import Tables, get_column_types

CHANGE_COLUMNS = [
    "detail_id",
    "build_id",
    *TARGET_KEY,
    "new_value",
    "old_value",
    "operation",
]


def filter_to_builds(tables: Tables, build_ids: Collection[int] | None) -> Tables:
    """Filter builds and their details to ``build_ids``. ``None`` applies no filter."""
    if build_ids is None:
        return tables
    return tables.replacing(
        builds=only(tables.builds, "build_id", build_ids),
        build_details=only(tables.build_details, "build_id", build_ids),
    )


def prune_to_build_range(tables: Tables, builds: DataFrame) -> Tables:
    """Prune the build details to the id range of the given builds."""
    build_ids = builds.select("build_id")
    return tables.replacing(
        build_details=filter_to_id_range(tables.build_details, "build_id", build_ids)
    )


def decode_details(tables: Tables) -> DataFrame:
    """Decode each detail's target, values and operation, setting ``problem`` on invalid rows.

    Details encode "no value" and "no procedure" either as nulls or as sentinel values. Both
    decode to nulls. The raw ``value_new`` and ``value_old`` are kept alongside the decoded values.
    """
    known_builds = tables.builds.select("build_id", F.lit(True).alias("_known"))
    details = lookup(tables.build_details, known_builds, ["build_id"])
    return _decode_detail_rows(details, tables, F.isnotnull("_known")).drop("_known")


def get_build_details(
    builds: DataFrame, tables: Tables, build_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the decoded details of ``builds``, valid or not, with their ``build_columns``."""
    details = lookup(
        tables.build_details,
        builds.select("build_id", *build_columns),
        ["build_id"],
        "inner",
    )
    return _decode_detail_rows(details, tables, F.lit(True))


def filter_valid_changes(details: DataFrame) -> DataFrame:
    """Return the decoded details that passed validation, without the raw columns."""
    return details.where("problem IS NULL").drop(
        "problem", "value_new", "value_old", "stored_procedure_id"
    )


def unusable(details: DataFrame) -> DataFrame:
    """Return the details that failed validation, in their raw form and with their ``problem``."""
    raw_details = details.withColumn("procedure_id", F.col("stored_procedure_id"))
    return raw_details.where("problem IS NOT NULL").select(
        *get_column_types("build_details"), "problem"
    )


def flag_settings_without_code(details: DataFrame) -> DataFrame:
    """Flag as ``no_code`` the settings that are dropped because their procedure can't be encoded."""
    is_unencodable = ~is_tier() & (F.col("procedure_id") > MAX_ENCODABLE_PROCEDURE_ID)
    return details.withColumn(
        "problem", F.coalesce("problem", F.when(is_unencodable, "no_code"))
    )


def get_build_changes(
    builds: DataFrame, tables: Tables, build_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the valid changes of ``builds``, with their ``build_columns``."""
    return filter_valid_changes(get_build_details(builds, tables, build_columns))


def get_pending_changes(tables: Tables, build_columns: Sequence[str] = ()) -> DataFrame:
    """Return the changes pending deployment."""
    return get_build_changes(tables.builds.where(is_pending()), tables, build_columns)


def get_deployed_changes(tables: Tables) -> DataFrame:
    """Return the changes of deployed builds, with their ``date_last_deployed``."""
    return get_build_changes(
        tables.builds.where("is_deployed"), tables, ["date_last_deployed"]
    )


def get_latest_changes_per_build(
    changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest change for each build and target."""
    key = ["build_id", *TARGET_KEY]
    latest = keep_latest_per_key(
        changes.select(*key, "detail_id", *columns), key, "detail_id"
    )
    return latest.drop("detail_id")


def invert(changes: DataFrame, condition: Column | None = None) -> DataFrame:
    """Invert the changes matching ``condition`` (all by default) by swapping old and new values."""
    condition = F.lit(True) if condition is None else condition
    swapped = changes.withColumns(
        {
            "new_value": F.when(condition, F.col("old_value")).otherwise(
                F.col("new_value")
            ),
            "old_value": F.when(condition, F.col("new_value")).otherwise(
                F.col("old_value")
            ),
        }
    )
    return swapped.withColumn("operation", operation("new_value", "old_value"))


def has_drifted(written: Column | str, live: Column | str) -> Column:
    """Check whether the live value differs from the one a build wrote. False if either is null."""
    return F.isnotnull(written) & F.isnotnull(live) & differs_normalized(written, live)


def check_drift(builds: DataFrame, changes: DataFrame, tables: Tables) -> DataFrame:
    """Add drift counts and rollback flags to ``builds`` by comparing ``changes`` to live values."""
    drifted = has_drifted("new_value", "live_value")
    counts = with_counts(
        builds,
        with_own_value(changes, live_values(tables), "live_value"),
        ["build_id"],
        changes=F.lit(True),
        config_drift=drifted & ~is_tier(),
        amount_drift=drifted & is_tier(),
        one_sided=F.isnull("new_value") != F.isnull("live_value"),
    )
    return counts.selectExpr(
        "*",
        "config_drift + amount_drift = 0 AS may_roll_back",
        "config_drift + amount_drift + one_sided = 0 AS may_roll_back_strict",
    )


def _decode_detail_rows(
    details: DataFrame, tables: Tables, build_is_known: Column
) -> DataFrame:
    settings = tables.setting_definitions.select(
        "setting_id",
        "setting_name",
        (is_tier() | is_configuration()).alias("_deployable"),
    )
    is_tier_setting = is_tier()
    new, old = (
        F.nullif(column, F.lit(NO_VALUE)) for column in ("value_new", "value_old")
    )
    procedure = F.col("procedure_id")
    decoded = (
        details.drop("setting_name")
        .join(settings, "setting_id", "left")
        .withColumns(
            {
                "stored_procedure_id": procedure,
                "procedure_id": F.when(
                    ~is_at_level(CLIENT, PLAN) & (procedure >= 0), procedure
                ),
                "new_value": F.coalesce(
                    F.when(is_tier_setting, amount_text("value_new")), new
                ),
                "old_value": F.coalesce(
                    F.when(is_tier_setting, amount_text("value_old")), old
                ),
            }
        )
    )
    has_valid_amounts = is_number_or_null(new) & is_number_or_null(old)
    problem = (
        F.when(~build_is_known, "unknown_build")
        .when(~is_true("_deployable"), "unsupported_setting")
        .when(
            ~is_at_level(*LEVELS) | (is_tier_setting & ~is_at_level(PLAN_TREATMENT)),
            "unsupported_level",
        )
        .when(is_at_level(*TREATMENT_LEVELS) & procedure.isNull(), "no_procedure")
        .when(is_tier_setting & ~has_valid_amounts, "bad_amount")
        .when(equals_normalized("new_value", "old_value"), "no_change")
    )
    return (
        decoded.withColumn("problem", problem)
        .withColumn(
            "operation",
            F.when(F.isnull("problem"), operation("new_value", "old_value")),
        )
        .drop("_deployable")
    )
