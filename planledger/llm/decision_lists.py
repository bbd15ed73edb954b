"""Learn decision lists (ordered threshold rules) from labelled features by sequential covering.

As in IREP (Fürnkranz and Widmer, "Incremental Reduced Error Pruning", 1994), each rule is grown on
two thirds of the examples and pruned on the rest. Covered examples are removed before the next rule
is learned. Aggregation runs in Spark; each step collects only the best condition and a few totals
to the driver.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planledger.llm.subsets import is_in_sample
from planledger.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 1_000_000

# Candidate thresholds lie between log-scale bins, which widen with magnitude from 1e-5 upward.
_MIN_BIN_WIDTH = 1e-5
_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on a feature: ``>`` if ``above``, otherwise ``<=``. False for null."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        predicate = value > self.threshold if self.above else value <= self.threshold
        return F.coalesce(predicate, F.lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. A row that satisfies all of them is rejected."""

    conditions: tuple[Condition, ...] = ()

    def column(self) -> Column:
        return reduce(
            operator.and_, map(Condition.column, self.conditions), F.lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.column(), str(rule))
    return case_expr


@scratch_scope()
def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_conditions: int = 3,
    min_precision: float = 0.75,
    min_support: float = 0.002,
) -> list[Rule]:
    """Learn rules that predict the ``bad`` label from examples with ``doc_id`` and feature columns.

    Inputs over ``max_examples`` rows are downsampled by ID to about that size. Training stops at
    the first rule with smoothed precision below ``min_precision``, more false than true positives
    on the pruning set, or fewer true positives than a ``min_support`` fraction of all examples.
    Returns no rules unless both classes are present. Rows with a null label are ignored.
    """
    examples = examples.where(F.isnotnull("bad"))
    n_examples = examples.count()
    in_growing_set = F.pmod(F.xxhash64("doc_id"), 3) > 0
    sampled_df = examples.where(is_in_sample(max_examples / max(n_examples, 1)))
    remaining_df = materialize(
        sampled_df.select("bad", in_growing_set.alias("grows"), *features).hint(
            "rebalance"
        )
    )
    min_true_positives = min_support * min(n_examples, max_examples)

    rules: list[Rule] = []
    while (
        grown_rule := _grow_rule(remaining_df.where("grows"), features, max_conditions)
    ).conditions:
        rule = _prune_rule(grown_rule, remaining_df, min_precision, min_true_positives)
        if rule is None:
            break
        rules.append(rule)
        remaining_df = remaining_df.where(~rule.column())
    return rules


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add up to ``max_conditions`` by FOIL gain, stopping once no good row is covered."""
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        candidates_df = _score_candidate_conditions(
            examples.where(rule.column()), features
        ).where("gain > 0")
        best = candidates_df.sort(
            F.desc("gain"), F.desc("gap"), "feature", "above", "threshold"
        ).first()
        if best is None:
            break
        rule = Rule(
            (*rule.conditions, Condition(best.feature, best.above, best.threshold))
        )
        if best.good == 0:
            break
    return rule


def _score_candidate_conditions(
    examples: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the FOIL ``gain`` for both sides of each split between adjacent non-empty bins."""
    numeric_df = examples.select(
        "bad", *(F.col(name).cast("double") for name in features)
    )
    values_df = numeric_df.unpivot("bad", list(features), "feature", "value").dropna()
    log_value = F.signum("value") * F.log2(1 + F.abs("value") / _MIN_BIN_WIDTH)
    bins_df = values_df.groupBy(
        "feature", F.ceil(log_value * _BINS_PER_DOUBLING).alias("bin")
    ).agg(
        F.count_if("bad").alias("bad"),
        F.count_if(~F.col("bad")).alias("good"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("bin")
    splits_df = bins_df.select(
        "feature",
        ((F.col("greatest") + F.lead("least").over(ordered_window)) / 2).alias(
            "threshold"
        ),
        (F.lead("bin").over(ordered_window) - F.col("bin")).alias("gap"),
        *(
            F.sum(label).over(ordered_window).alias(f"{label}_below")
            for label in ("bad", "good")
        ),
        *(
            F.sum(label).over(feature_window).alias(f"all_{label}")
            for label in ("bad", "good")
        ),
    ).dropna()
    candidates_df = splits_df.selectExpr(
        "*",
        "stack(2, false, bad_below, good_below, true, all_bad - bad_below, all_good - good_below)"
        " AS (above, bad, good)",
    )
    gain = F.expr(
        "bad * (log2(bad / (bad + good)) - log2(all_bad / (all_bad + all_good)))"
    )
    return candidates_df.withColumn("gain", gain)


def _prune_rule(
    grown_rule: Rule,
    examples: DataFrame,
    min_precision: float,
    min_true_positives: float,
) -> Rule | None:
    """Return the shortest eligible rule prefix with the fewest pruning-set errors, or None."""
    prefixes = [
        Rule(grown_rule.conditions[: i + 1]) for i in range(len(grown_rule.conditions))
    ]
    covered_df = examples.select(
        "bad",
        "grows",
        F.posexplode(F.array(*map(Rule.column, prefixes))).alias("rule", "covers"),
    ).where("covers")
    metrics_df = covered_df.groupBy("rule").agg(
        F.count_if("bad").alias("found"),
        F.expr("(count_if(bad) + 1) / (count(*) + 2)").alias("precision"),
        F.expr("count_if(bad AND NOT grows) - count_if(NOT bad AND NOT grows)").alias(
            "worth"
        ),
    )
    eligible_df = metrics_df.where(
        (F.col("precision") >= min_precision)
        & (F.col("found") >= min_true_positives)
        & F.expr("worth >= 0")
    )
    best = eligible_df.orderBy(F.desc("worth"), "rule").first()
    return None if best is None else prefixes[best.rule]
