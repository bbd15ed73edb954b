import random
from collections import Counter

import pytest

from planledger.operators.ordered import MAX_GROUP_ROWS_SETTING
from planledger.plans.deploys.undoing import rollback_cascade
from tests.support.sequential import ReferenceLedger
from tests.support.shop import detail, stored
from tests.support.tables import to_multiset, run_concurrently, write_tables

BLOCK_ROWS = {
    **dict.fromkeys(["sample", "odd", "chain", "tangle"]),
    "tangle_in_blocks": 8,
    "refused_elsewhere": 3,
}


def chain():
    """Return tables for 400 builds that update one target in sequence, with one manual edit."""
    old_values = {build_id: f"v{build_id - 1}" for build_id in range(1, 401)} | {
        150: "by hand"
    }
    return {
        "builds": [{"is_deployed": True} for _ in old_values],
        "build_details": [
            detail(n, "welcome_banner", f"v{n}", old_values[n]) for n in old_values
        ],
        "setting_values": [stored(6, "welcome_banner", "V400 ")],
    }


def tangle():
    """Return tables for 60 plans, each with 12 builds that overlap on a few targets and values."""
    rng = random.Random(3)
    settings = [
        "static_tier_1",
        "static_tier_2",
        "percentage_of_savings",
        "welcome_banner",
    ]
    plan_ids = range(1, 61)
    values = ["1.00", "2.00", "3.00", None]

    def make_random_change(plan_id):
        build_id = plan_id + len(plan_ids) * rng.randrange(12)
        row = detail(build_id, rng.choice(settings), *rng.sample(values, 2))
        return row | {"entity_id": plan_id, "procedure_id": rng.randint(1, 2)}

    return {
        "builds": [{"is_deployed": True}] * (12 * len(plan_ids)),
        "build_details": [
            make_random_change(plan_id) for plan_id in plan_ids for _ in range(28)
        ],
        "incentive_tiers": [(plan_id, plan_id, 1, True) for plan_id in plan_ids],
        "incentive_amounts": [(plan_id, plan_id, 1, "1.00") for plan_id in plan_ids],
    }


def refused_elsewhere():
    """Return tables where builds 1 and 2 share a block and 2 is refused on a cross-block target."""
    settings = ["welcome_banner", "provider_type"]
    return {
        "builds": [{"is_deployed": True}] * 5,
        "build_details": [
            *(
                detail(build_id, settings[0], f"v{build_id}", f"v{build_id - 1}")
                for build_id in (5, 4, 3)
            ),
            detail(2, settings[0], "something else", "v1"),
            detail(2, settings[1], "b", "a"),
            detail(1, settings[1], "a", None),
        ],
        "setting_values": [stored(6, settings[0], "v5"), stored(6, settings[1], "b")],
    }


@pytest.fixture(scope="module")
def outcomes(spark, sample_dir, odd_dir, tmp_path_factory):
    overlapping_dir = write_tables(tmp_path_factory.mktemp("tangle"), **tangle())
    folders = {
        "sample": sample_dir,
        "odd": odd_dir,
        "chain": write_tables(tmp_path_factory.mktemp("chain"), **chain()),
        "tangle": overlapping_dir,
        "tangle_in_blocks": overlapping_dir,
        "refused_elsewhere": write_tables(
            tmp_path_factory.mktemp("few"), **refused_elsewhere()
        ),
    }

    def run_case(case):
        session = spark.newSession()
        if BLOCK_ROWS[case]:
            session.conf.set(MAX_GROUP_ROWS_SETTING, BLOCK_ROWS[case])
        return (
            to_multiset(rollback_cascade(session, folders[case])),
            ReferenceLedger(folders[case]).cascade(),
        )

    return run_concurrently(run_case, BLOCK_ROWS)


@pytest.mark.parametrize("case", BLOCK_ROWS)
def test_cascade_matches_sequential_reference(outcomes, case):
    actual, expected = outcomes[case].result()
    assert actual == Counter(expected)
    assert {outcome for _, outcome, _, _ in expected} == {"rolled_back", "refused"}
