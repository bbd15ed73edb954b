"""Build reviews and incentive type histories match a reference audit run after each build."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from re import fullmatch

import pytest

from planledger.model import DYNAMIC_PARAMETERS, ENTITY_KEY, TIER_SETTINGS
from planledger.operators.live import live_values
from planledger.plans.audits.integrity import archive_dead_rows
from planledger.plans.builds.contents import review_builds
from planledger.plans.history.values import incentive_type_history
from planledger.sources.store import Store, open_store
from planledger.workflows.archive import ARCHIVE_ID_COLUMNS
from tests.support.sequential import ReferenceLedger, fold
from tests.support.shop import BASE_TABLES, detail, stored
from tests.support.tables import (
    to_multiset,
    run_duckdb_query,
    run_statement,
    write_tables,
)

NOT_IN_FORCE_SQL = """
SELECT plan_id, procedure_id FROM incentive_amounts a JOIN incentive_tiers t USING (tier_id)
WHERE (a.is_active AND amount IS NOT NULL AND tier_id IN (
    SELECT max(tier_id) FROM incentive_tiers WHERE is_active AND tier_number IN (1, 2, 3)
    GROUP BY plan_id, tier_number
)) IS NOT TRUE
"""


def is_set(text):
    if not fullmatch(r" *[+-]?([0-9]{1,15}(\.[0-9]*)?|\.[0-9]+) *", text or ""):
        return False
    number = int(Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP))
    return number != 0 and -(2**15) <= number < 2**15


class ReferenceAuditor(ReferenceLedger):
    def __init__(self, folder):
        super().__init__(folder)
        self.entities = list(
            to_multiset(
                run_statement("entity_universe", folder), *ENTITY_KEY, "client_id"
            )
        )
        self.leftovers = set(to_multiset(run_duckdb_query(NOT_IN_FORCE_SQL, folder)))
        definitions = run_duckdb_query("FROM setting_definitions", folder)
        self.defaults = dict(
            list(to_multiset(definitions, "setting_name", "default_value"))
        )

    def types(self):
        return {entity[:3]: self.type_of(*entity) for entity in self.entities}

    def type_of(self, level, owner_id, procedure_id, client_id):
        scopes = [
            (6, owner_id, procedure_id),
            (5, client_id, procedure_id),
            (2, owner_id, None),
            (1, client_id, None),
        ]
        scopes = [scope for scope in scopes if level == 6 or scope[0] in (level, 1)]

        def resolve_setting(name):
            overrides = (
                self.values[*scope, name]
                for scope in scopes
                if (*scope, name) in self.values
            )
            return next(overrides, self.defaults[name])

        has_live_amounts = any(
            (6, owner_id, procedure_id, tier) in self.values for tier in TIER_SETTINGS
        )
        has_amounts = level == 6 and (
            has_live_amounts or (owner_id, procedure_id) in self.leftovers
        )
        has_parameters = all(
            is_set(resolve_setting(name)) for name in DYNAMIC_PARAMETERS
        )
        match fold(resolve_setting("provider_type")[:12]), fold(
            resolve_setting("show_incentives")[:6]
        ):
            case "standard", "false" if not has_amounts:
                return 1
            case "standard", "true" if has_amounts or level != 6:
                return 2
            case "dynamic", "true" if not has_amounts and has_parameters:
                return 3
        return 0


@pytest.fixture(params=["odd_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_incentive_type_history_matches_sequential_rollback(spark, folder):
    auditor = ReferenceAuditor(folder)
    versions = defaultdict(list)
    builds_by_id = {build["build_id"]: build for build in auditor.builds}
    before = auditor.types()
    for build_id in auditor.newest_first():
        auditor.undo(build_id)
        before, after, build = auditor.types(), before, builds_by_id[build_id]
        metadata = build_id, build["date_last_deployed"], build["ticket"]
        for entity, old_type in before.items() - after.items():
            versions[entity].insert(
                0, (*metadata, old_type, after[entity], not versions[entity])
            )
    expected = [
        (*e, n, *row) for e, rows in versions.items() for n, row in enumerate(rows, 1)
    ]
    assert expected and to_multiset(incentive_type_history(spark, folder)) == Counter(
        expected
    )


def test_review_of_selected_builds_reports_verdicts_and_rollback_plans(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        **BASE_TABLES,
        setting_values=[stored(6, "welcome_banner", "Edited")],
        builds=[{"is_deployed": True}, {}, {}, {}, {}, {}],
        build_details=[
            detail(1, "welcome_banner", "Second", "First"),
            detail(1, "welcome_banner", None, "Second"),
            detail(2, "welcome_banner", "Third", "Second"),
            detail(3, "provider_type", "unheard of", None, level=2),
            detail(4, "static_tier_1", "5", None),
        ],
    )
    report_store = Store(spark)
    assert set(
        to_multiset(review_builds(spark, folder, report_store.root, range(1, 6)))
    ) == {
        (1, "rollback", 2, 1, 0, 0, 0, "refused"),
        (2, "deploy", 1, 1, 0, 0, 0, "stale"),
        (3, "deploy", 1, 0, 1, 0, 0, "breaking"),
        (4, "deploy", 1, 0, 0, 1, 0, "clear"),
        (5, "deploy", 0, 0, 0, 0, 0, "empty"),
    }
    rollback_df = report_store.snapshot().read("review_settings").where("build_id = 1")
    assert to_multiset(rollback_df, "step", "new_value") == {
        (1, "Second"): 1,
        (2, "First"): 1,
    }


def test_archiving_preserves_all_rows_and_live_values(spark, odd_dir):
    store = open_store(spark, odd_dir)
    before = store.snapshot()
    archive_dead_rows(spark, store.root, store.root)
    assert archive_dead_rows(spark, store.root, store.root).isEmpty()
    after = store.snapshot()
    assert to_multiset(live_values(after.tables)) == to_multiset(
        live_values(before.tables)
    )
    for table in ARCHIVE_ID_COLUMNS:
        archived = to_multiset(
            after.read(f"archived_{table}"), *before.read(table).columns
        )
        assert archived and archived + to_multiset(after.read(table)) == to_multiset(
            before.read(table)
        )
