"""A multiplicative model of tier amounts, with one factor each for tier, treatment and client."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.operators.keyed import lookup
from planledger.sources.scratch import materialize

# Ordered from coarse to fine, so that an unseen procedure falls back to its category's price.
_FEATURE_COLUMNS = ["setting_name", "category_code", "procedure_id", "client_id"]
# Sum logarithms as decimals so that the fit does not depend on row order.
_LOG_DECIMAL_TYPE = "decimal(8,6)"


@dataclass(frozen=True)
class PriceModel:
    """The mean log amount, plus a lookup table per feature with the additive effect of each value.

    The tables are joined rather than collected, so the model scales to any number of clients.
    """

    base: float | None
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, training_data: DataFrame) -> "PriceModel":
        """Fit each feature to the residuals of the previous ones. ``amount`` must be positive."""
        base = training_data.agg(
            F.avg(F.log("amount").cast(_LOG_DECIMAL_TYPE)).cast("double")
        ).first()[0]
        model = cls(base, {})
        for feature in _FEATURE_COLUMNS:
            residual = F.log(F.col("amount") / F.col("predicted_amount")).try_cast(
                _LOG_DECIMAL_TYPE
            )
            effect = F.avg(residual).cast("double").alias("effect")
            feature_effects = materialize(
                model.predict(training_data).groupBy(feature).agg(effect)
            )
            model = cls(base, {**model.effects, feature: feature_effects})
        return model

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_amount``, which is null only if the model had no training data."""
        rows = rows.withColumn("_logarithm", F.lit(self.base).cast("double"))
        for feature, feature_effects in self.effects.items():
            rows = lookup(rows, feature_effects, [feature])
            rows = rows.withColumn(
                "_logarithm", F.expr("_logarithm + coalesce(effect, 0)")
            )
            rows = rows.drop("effect")
        return rows.withColumn("predicted_amount", F.exp("_logarithm")).drop(
            "_logarithm"
        )
