"""Test proposals by storing them as builds, deploying them and checking the resulting tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from planledger.model import DEFAULT_RUN_CONTEXT, ENTITY_KEY
from planledger.operators.audit import REPORT_VALUES, audit_report
from planledger.operators.live import get_live_settings
from planledger.plans.audits.proposals import (
    minimise_overrides,
    repair_inconsistent_entities,
)
from planledger.sources.store import Store
from planledger.workflows.deploy import deploy
from tests.support.sequential import ReferenceLedger, fold, get_target_key
from tests.support.shop import PROCEDURE_ID, BASE_TABLES, stored
from tests.support.tables import (
    to_multiset,
    run_concurrently,
    to_records,
    run_duckdb_query,
    run_statement,
    write_tables,
)


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir):
    return {"sample": sample_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def deployed(spark, folders):
    def deploy_proposal(case):
        job, dataset = case
        store = Store(spark)
        proposal = to_records(job(spark, folders[dataset], store.root))
        build_id = store.snapshot().read("builds").agg(F.max("build_id")).first()[0]
        return proposal, deploy(store, DEFAULT_RUN_CONTEXT, [build_id]).tables

    jobs = repair_inconsistent_entities, minimise_overrides
    return run_concurrently(
        deploy_proposal, [(job, dataset) for job in jobs for dataset in folders]
    )


def index_by_entity(rows):
    return {tuple(row[column] for column in ENTITY_KEY): row for row in rows}


class Hierarchy:
    def __init__(self, folder):
        def query_as_dict(sql):
            return dict(to_multiset(run_duckdb_query(sql, folder)).keys())

        self.clients = query_as_dict("SELECT plan_id, client_id FROM benefit_plans")
        self.defaults = query_as_dict(
            "SELECT setting_name, default_value FROM setting_definitions "
            "WHERE setting_group = 'configuration'"
        )

    def effective(self, values, entities):
        result = {}
        for level, entity, procedure in entities:
            client = entity if level in (1, 5) else self.clients.get(entity)
            lookup_order = [(level, entity, procedure), (1, client, None)]
            if level == 6:
                lookup_order[1:1] = [(5, client, procedure), (2, entity, None)]
            for name, default in self.defaults.items():
                matches = (
                    values[*key, name] for key in lookup_order if (*key, name) in values
                )
                result[level, entity, procedure, name] = next(matches, default)
        return result


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_repair_resolves_all_findings_and_preserves_consistent_entities(
    deployed, folders, tables
):
    changes, repaired = deployed[repair_inconsistent_entities, tables].result()
    before = index_by_entity(
        run_statement("incentive_type_qa", folders[tables]).to_pylist()
    )
    after = index_by_entity(to_records(audit_report(repaired)))

    def normalize_values(row):
        return [
            fold(row[name]) if isinstance(row[name], str) else row[name]
            for name in REPORT_VALUES
        ]

    assert changes and before.keys() == after.keys()
    for entity, row in after.items():
        assert row["incentive_type"] != 0
        assert before[entity]["incentive_type"] == 0 or normalize_values(
            row
        ) == normalize_values(before[entity])
    for entity, change in index_by_entity(changes).items():
        assert change["type_after"] == after[entity]["incentive_type"]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_minimise_overrides_preserves_effective_values(deployed, folders, tables):
    rows, rewritten = deployed[minimise_overrides, tables].result()
    hierarchy = Hierarchy(folders[tables])
    before = {
        t: v
        for t, v in ReferenceLedger(folders[tables]).values.items()
        if t[3] in hierarchy.defaults
    }
    after = {get_target_key(row): row["value"] for row in rows}
    entities = {
        *to_multiset(run_statement("entity_universe", folders[tables]), *ENTITY_KEY),
        *(t[:3] for t in before),
    }

    assert len(rows) == len(after) < len(before)
    assert hierarchy.effective(after, entities) == hierarchy.effective(before, entities)
    live_values = {
        get_target_key(row): fold(row["value"])
        for row in to_records(get_live_settings(rewritten))
    }
    assert live_values == {target: fold(value) for target, value in after.items()}


def test_override_count_is_minimal_for_active_entities(spark, sample_dir):
    hierarchy = Hierarchy(sample_dir)
    entities = set(
        to_multiset(run_statement("entity_universe", sample_dir), *ENTITY_KEY)
    )
    expected = hierarchy.effective(ReferenceLedger(sample_dir).values, entities)
    rows = to_records(minimise_overrides(spark, sample_dir, active_only=True))
    assert (
        hierarchy.effective(
            {get_target_key(row): row["value"] for row in rows}, entities
        )
        == expected
    )

    min_overrides, families = 0, defaultdict(list)
    for (level, entity, procedure, name), value in expected.items():
        client = entity if level in (1, 5) else hierarchy.clients[entity]
        parent = (2, entity) if level == 6 else (1, client)
        inherited = (
            hierarchy.defaults[name] if level == 1 else expected[*parent, None, name]
        )
        if level in (1, 2):
            min_overrides += value != inherited
        else:
            families[client, procedure, name].append((level, value, inherited))
    for members in families.values():
        costs = []
        for candidate in {None, *(value for _, value, _ in members)}:
            overrides = [
                (lv, v)
                for lv, v, fallback in members
                if v != (fallback if candidate is None else candidate)
            ]
            if all(level == 6 and value is not None for level, value in overrides):
                costs.append(len(overrides) + (candidate is not None))
        min_overrides += min(costs)
    assert len(rows) == min_overrides


def test_majority_plan_value_is_promoted_to_client_treatment_level(spark, tmp_path):
    plans = {"benefit_plans": [(plan_id, 1, "Gold", True) for plan_id in (7, 8, 9, 10)]}
    overrides = [
        stored(6, "show_incentives", "false") | {"entity_id": plan}
        for plan in (7, 8, 9)
    ]
    treatments = {
        "covered_treatments": [(plan_id, 6, "00421", True) for plan_id in (7, 8, 9, 10)]
    }
    folder = write_tables(
        tmp_path, **BASE_TABLES | plans | treatments, setting_values=overrides
    )
    assert set(to_multiset(minimise_overrides(spark, folder))) == {
        (5, 1, PROCEDURE_ID, "show_incentives", "false"),
        (6, 10, PROCEDURE_ID, "show_incentives", "true"),
    }
