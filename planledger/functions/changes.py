"""Column expressions for builds and their changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from planledger.model import NO_PROCEDURE, NO_VALUE, TIER_SETTINGS


def is_at_level(*levels: int) -> Column:
    """Check whether the row's entity is at one of the given hierarchy levels."""
    return F.col("entity_type").isin(*levels)


def is_tier(setting_name: Column | None = None) -> Column:
    """Check whether a setting is a static tier. Defaults to the ``setting_name`` column."""
    return (F.col("setting_name") if setting_name is None else setting_name).isin(
        TIER_SETTINGS
    )


def is_configuration() -> Column:
    """Check whether a setting is in the configuration group and is not a tier."""
    return (F.col("setting_group") == "configuration") & ~is_tier()


def is_pending() -> Column:
    """Check whether a build is pending: not deployed and never rolled back."""
    return ~F.col("is_deployed") & F.isnull("date_last_rolled_back")


def build_state() -> Column:
    """Return the build's state: deployed, rolled_back or pending."""
    return (
        F.when(F.col("is_deployed"), "deployed")
        .when(is_pending(), "pending")
        .otherwise("rolled_back")
    )


def operation(new_value: Column | str, old_value: Column | str) -> Column:
    """Classify a change as a delete, insert or update. Assumes the two values differ."""
    return (
        F.when(F.isnull(new_value), "delete")
        .when(F.isnull(old_value), "insert")
        .otherwise("update")
    )


def encode_null_value(value: Column | str) -> Column:
    """Replace null with the ``NO_VALUE`` sentinel used by builds with inherited old values."""
    return F.coalesce(value, F.lit(NO_VALUE))


def decode_null_value(value: Column | str) -> Column:
    """Convert the ``NO_VALUE`` sentinel back to null. Inverse of :func:`encode_null_value`."""
    return F.nullif(value, F.lit(NO_VALUE))


def encode_null_procedure(procedure: Column | str) -> Column:
    """Replace a null procedure ID with the sentinel used by builds with inherited old values."""
    return F.coalesce(procedure, F.lit(NO_PROCEDURE))


def deploy_order() -> Column:
    """Return a sort key that orders deployed changes by when they took effect."""
    return F.struct("date_last_deployed", "build_id", "detail_id")
