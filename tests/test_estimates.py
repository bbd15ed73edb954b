"""Validate sketches, sampling and models against exact results and holdout data."""

from collections import Counter, defaultdict
from decimal import Decimal
from statistics import fmean, median

import numpy as np
import pyarrow.parquet as pq
import pytest

from planledger.model import ENTITY_KEY
from planledger.plans.directory import discover_jobs
from planledger.sources.tables import SCHEMAS
from tests.support.shop import BASE_TABLES
from tests.support.tables import (
    DAY,
    to_multiset,
    run_concurrently,
    to_records,
    run_statement,
    write_tables,
)

JOBS = discover_jobs()
SKETCH_JOBS = ["approx_amount_percentiles", "approx_targets_changed"]
MODEL_JOBS = ["rollback_risk_model", "tier_amount_model"]
GROUPING_JOBS = ["plan_segments", "qa_review_sample"]
SHARE_COLUMNS = ["cto_share", "static_share", "dynamic_share", "inconsistent_share"]


def perturb_holdout_labels(folder):
    """Reverse each table's rows and alter holdout labels and amounts, which training must not use."""
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()[::-1]
        for name in SCHEMAS
    }
    for build in tables["builds"]:
        if build["build_id"] % 5 == 0:
            build["date_last_rolled_back"] = (
                None if build["date_last_rolled_back"] else DAY
            )
    holdout_tier_ids = {
        tier["tier_id"]
        for tier in tables["incentive_tiers"]
        if (tier["plan_id"] or 1) % 5 == 0
    }
    for row in tables["incentive_amounts"]:
        if row["tier_id"] in holdout_tier_ids and row["amount"]:
            row["amount"] *= 3
    return tables


@pytest.fixture(scope="module")
def folders(samples, odd_dir, tmp_path_factory):
    larger_dir = str(samples / "sf0.01")
    untrainable_tables = BASE_TABLES | {
        "builds": [{"date_last_deployed": DAY}] * 6,
        "incentive_tiers": [(1, 5, 1, True)],
        "incentive_amounts": [
            {"tier_id": 1, "procedure_id": 1, "amount": "9999999999999999.99"}
        ],
    }
    return {
        "larger": larger_dir,
        "odd": odd_dir,
        "altered": write_tables(
            tmp_path_factory.mktemp("altered"), **perturb_holdout_labels(larger_dir)
        ),
        "untrainable": write_tables(
            tmp_path_factory.mktemp("untrainable"), **untrainable_tables
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def result(spark, folders):
    cases = [
        *(
            (job, dataset)
            for job in SKETCH_JOBS + MODEL_JOBS + GROUPING_JOBS
            for dataset in ("larger", "odd", "empty")
        ),
        *((job, "altered") for job in MODEL_JOBS + GROUPING_JOBS),
        *(
            (job, "untrainable")
            for job in [*MODEL_JOBS, "approx_amount_percentiles", "plan_segments"]
        ),
    ]
    futures = run_concurrently(
        lambda case: to_records(JOBS[case[0]](spark, folders[case[1]])), cases
    )
    return lambda *case: futures[case].result()


@pytest.mark.parametrize("job", SKETCH_JOBS + MODEL_JOBS + GROUPING_JOBS)
def test_empty_input_returns_no_rows(result, job):
    assert result(job, "empty") == []


@pytest.mark.parametrize("tables", ["larger", "odd", "untrainable"])
def test_approx_percentiles_are_within_rank_tolerance(result, folders, tables):
    catalog = run_statement("procedure_catalog", folders[tables]).to_pylist()
    categories = {entry["procedure_id"]: entry["category_code"] for entry in catalog}
    amounts_by_group = defaultdict(list)
    for row in run_statement("live_amounts", folders[tables]).to_pylist():
        category = categories.get(row["procedure_id"]) or "UNKNOWN"
        amounts_by_group[category, row["setting_name"]].append(row["amount"])

    rows = result("approx_amount_percentiles", tables)
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row["category_code"], row["setting_name"]]
        assert (
            row["amount_count"] == len(amounts)
            and row["p50"] <= row["p90"] <= row["p99"]
        )
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in amounts
            assert fmean(amount < row[name] for amount in amounts) <= quantile + 0.005
            assert fmean(amount <= row[name] for amount in amounts) >= quantile - 0.005


@pytest.mark.parametrize("tables", ["larger", "odd"])
def test_approx_distinct_target_counts_are_within_five_percent(result, folders, tables):
    targets_by_month = defaultdict(list)
    for change in run_statement("changes", folders[tables]).to_pylist():
        if change["is_deployed"] and change["date_last_deployed"]:
            targets_by_month[change["date_last_deployed"].date().replace(day=1)].append(
                change["target"]
            )

    rows = sorted(
        result("approx_targets_changed", tables), key=lambda row: row["month_start"]
    )
    assert [row["month_start"] for row in rows] == sorted(targets_by_month)
    cumulative_targets = set()
    for row in rows:
        targets = targets_by_month[row["month_start"]]
        cumulative_targets.update(targets)
        assert row["changes"] == len(targets)
        assert row["targets"] == pytest.approx(len(set(targets)), rel=0.05, abs=2)
        assert row["targets_to_date"] == pytest.approx(
            len(cumulative_targets), rel=0.05, abs=2
        )


def test_rollback_risk_model_meets_holdout_auc_threshold(result):
    holdout_rows = [
        row
        for row in result("rollback_risk_model", "larger")
        if row["data_split"] == "test"
    ]
    positive_scores = [row["risk"] for row in holdout_rows if row["was_rolled_back"]]
    negative_scores = [
        row["risk"] for row in holdout_rows if not row["was_rolled_back"]
    ]
    assert all(row["build_id"] % 5 == 0 for row in holdout_rows)
    assert (
        fmean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.75
    )


def test_tier_amount_model_mae_beats_median_baseline(result, folders):
    amounts = [
        row
        for row in run_statement("live_amounts", folders["larger"]).to_pylist()
        if row["amount"] > 0
    ]
    train_median = median(row["amount"] for row in amounts if row["entity_id"] % 5)
    rows = result("tier_amount_model", "larger")
    assert len(rows) == sum(row["entity_id"] % 5 == 0 for row in amounts)
    mae = fmean(
        abs(float(row["actual_amount"]) - row["predicted_amount"]) for row in rows
    )
    assert mae <= 0.4 * fmean(abs(row["actual_amount"] - train_median) for row in rows)


def test_proposed_prices_for_new_plan_match_existing_client_prices(spark, tmp_path):
    # Client 2 pays twice as much as client 1, and tier 2 pays half as much as tier 1.
    amounts_by_tier = {11: "100.00", 12: "50.00", 21: "200.00", 22: "100.00"}
    folder = write_tables(
        tmp_path,
        client_accounts=[(1, "Acme", True), (2, "Birch", True)],
        benefit_plans=[(1, 1, "Gold", True), (2, 2, "Gold", True), (3, 2, "New", True)],
        covered_treatments=[(2, 5, "7001", True)],
        incentive_tiers=[
            (tier_id, *divmod(tier_id, 10), True)
            for tier_id in [*amounts_by_tier, 31, 32]
        ],
        incentive_amounts=[
            (tier_id, tier_id, 7001, amount)
            for tier_id, amount in amounts_by_tier.items()
        ],
    )
    assert set(to_multiset(JOBS["proposed_price_lists"](spark, folder))) == {
        (3, 7001, "static_tier_1", 200),
        (3, 7001, "static_tier_2", 100),
    }


def test_models_handle_edge_cases_and_insufficient_training_data(result):
    risks = [row["risk"] for row in result("rollback_risk_model", "odd")]
    assert len(risks) == 70 and all(0 <= risk <= 1 for risk in risks)
    assert all(
        row["predicted_amount"] > 0 for row in result("tier_amount_model", "odd")
    )
    assert {row["risk"] for row in result("rollback_risk_model", "untrainable")} == {0}
    (row,) = result("tier_amount_model", "untrainable")
    assert (row["actual_amount"], row["predicted_amount"]) == (
        Decimal("9999999999999999.99"),
        None,
    )


@pytest.mark.parametrize("job", MODEL_JOBS + GROUPING_JOBS)
def test_estimates_are_independent_of_row_order_and_holdout_labels(result, job):
    def get_estimates(dataset):
        label_columns = ("was_rolled_back", "actual_amount")
        rows = result(job, dataset)
        return Counter(
            tuple(row[name] for name in row if name not in label_columns)
            for row in rows
        )

    assert get_estimates("altered") == get_estimates("larger")


@pytest.mark.parametrize("tables", ["larger", "odd"])
def test_segments_have_low_within_cluster_variance(result, folders, tables):
    types_by_plan = defaultdict(list)
    for row in run_statement("incentive_type_qa", folders[tables]).to_pylist():
        if row["entity_type"] == 6:
            types_by_plan[row["entity_id"]].append(row["incentive_type"])
    rows = result("plan_segments", tables)
    assert {row["plan_id"]: [row[name] for name in SHARE_COLUMNS] for row in rows} == {
        plan_id: [
            types.count(incentive_type) / len(types) for incentive_type in (1, 2, 3, 0)
        ]
        for plan_id, types in types_by_plan.items()
    }

    def sum_squared_distances(members):
        points = np.array([[row[name] for name in SHARE_COLUMNS] for row in members])
        return ((points - points.mean(axis=0)) ** 2).sum()

    segments = {row["segment"] for row in rows}
    inertia = sum(
        sum_squared_distances([row for row in rows if row["segment"] == segment])
        for segment in segments
    )
    assert segments <= set(range(6)) and inertia <= 0.2 * sum_squared_distances(rows)


def test_single_plan_forms_one_segment(result):
    assert [row["segment"] for row in result("plan_segments", "untrainable")] == [0]


def test_stratified_sample_draws_up_to_three_rows_per_group_uniformly(result, folders):
    groups = defaultdict(list)
    for row in run_statement("audited_entities", folders["larger"]).to_pylist():
        groups[row["client_id"], row["incentive_type"]].append(
            tuple(row[name] for name in ENTITY_KEY)
        )

    sample_counts, relative_ranks = Counter(), []
    for row in result("qa_review_sample", "larger"):
        group = row["client_id"], row["incentive_type"]
        members = sorted(groups[group])
        assert row["group_size"] == len(members)
        sample_counts[group] += 1
        relative_ranks.append(
            (members.index(tuple(row[name] for name in ENTITY_KEY)) + 0.5)
            / len(members)
        )
    assert sample_counts == {
        group: min(3, len(members)) for group, members in groups.items()
    }
    assert 0.45 < fmean(relative_ranks) < 0.55
