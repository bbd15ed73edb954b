import random
from itertools import combinations, product

import pyarrow as pa

from planledger.operators.similarity import (
    find_candidate_name_pairs,
    fuzzy_match_names,
    find_candidate_set_pairs,
    find_similar_sets,
)
from planledger.plans.audits.overlap import similar_plan_schedules
from planledger.plans.sheets.review import (
    client_name_suggestions,
    plan_name_suggestions,
)
from tests.support.shop import sheet_row
from tests.support.tables import to_multiset, run_statement, write_tables

LETTERS = "abé 😀"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def misspell(name, rng):
    for _ in range(rng.randint(1, 3)):
        start = rng.randint(0, len(name))
        replacement = rng.choice(["", "", *LETTERS])
        end = start + rng.randint(0, 1)
        name = name[:start] + replacement + name[end:]
    return name


def test_fuzzy_match_finds_all_pairs_within_max_edit_distance(spark):
    rng = random.Random(0)
    known_names = {
        "".join(rng.choices(LETTERS, k=length)) for length in [*range(22), 47] * 2
    }
    input_names = {
        misspell(name, rng) for name in sorted(known_names) for _ in range(25)
    }
    expected = {
        (left, right, distance)
        for left in input_names
        for right in known_names
        if abs(len(left) - len(right)) <= 2
        and (distance := edit_distance(left, right)) <= 2
    }
    matches_df = fuzzy_match_names(
        spark.createDataFrame(pa.table({"typed_name": sorted(input_names)})),
        spark.createDataFrame(pa.table({"known_name": sorted(known_names)})),
    )
    assert set(to_multiset(matches_df)) == expected


def test_blocking_prunes_numbered_name_pairs_without_losing_matches(spark):
    rng = random.Random(0)
    numbers = [f"{number:06d}" for number in rng.sample(range(10**6), 3040)]
    input_df, known_df = (
        spark.createDataFrame(
            pa.table({column: [f"regional benefit fund {n}" for n in suffixes]})
        )
        for column, suffixes in (
            ("typed_name", numbers[:40]),
            ("known_name", numbers[40:]),
        )
    )
    candidates = {
        (left[-6:], right[-6:])
        for left, right in to_multiset(find_candidate_name_pairs(input_df, known_df))
    }
    expected = {
        pair
        for pair in product(numbers[:40], numbers[40:])
        if edit_distance(*pair) <= 2
    }
    assert expected and expected <= candidates and len(candidates) < 0.05 * 40 * 3000


def test_suggests_closest_active_client_breaking_ties_by_lowest_id(spark, tmp_path):
    # The misspellings are synthetic test data.
    input_names = [
        "Acme",
        "Acne ",
        "ACNE",
        "Sante",
        "Dormant",
        "Dormunt",
        "Acme Holdings",
        None,
    ]
    folder = write_tables(
        tmp_path,
        client_accounts=[
            (1, "Acorn", True),
            (2, "Acre", True),
            (3, "Acme", True),
            (4, "Santé", True),
            (5, "Dormant", False),
            (6, None, True),
        ],
        import_rows=[
            *(sheet_row(client_name=name) for name in input_names),
            sheet_row(client_name="Blank", modify_type=None),
        ],
    )
    assert sorted(to_multiset(client_name_suggestions(spark, folder)).elements()) == [
        ("acme holdings", 1, None, None),
        ("acne", 2, 2, 1),
        ("dormunt", 1, None, None),
        ("sante", 1, 4, 1),
    ]


def test_plan_suggestions_are_scoped_to_client(spark, tmp_path):
    # The misspellings are synthetic test data.
    input_names = [
        ("Acme", "Gold"),
        ("Acme", "Glod"),
        ("ACME", "Silver"),
        ("Nobody", "Glod"),
    ]
    folder = write_tables(
        tmp_path,
        client_accounts=[(1, "Acme", True), (2, "Birch", True)],
        benefit_plans=[
            (5, 2, "Glod", True),
            (6, 2, "Silver", True),
            (7, 1, "Gold", True),
        ],
        import_rows=[
            *(
                sheet_row(client_name=client, plan_name=plan)
                for client, plan in input_names
            ),
            sheet_row(hierarchy="Client", plan_name="Ignored"),
        ],
    )
    assert sorted(to_multiset(plan_name_suggestions(spark, folder)).elements()) == [
        ("acme", "glod", 1, 7, 2),
        ("acme", "silver", 1, None, None),
    ]


def test_similar_sets_finds_all_exact_duplicates_and_most_near_duplicates(spark):
    rng = random.Random(0)
    sets = []
    for size in [8, 10, 12, 15, 20, 25, 40] * 3:
        template = rng.sample(range(400), size)
        sets += [set(template)] * rng.choice([1, 3])
        for _ in range(6):
            shared_items = rng.sample(template, size - rng.randint(0, size // 5))
            sets.append({*shared_items, *rng.sample(range(400), rng.randint(0, 2))})
    rng.shuffle(sets)
    expected = {
        (left_id, right_id, len(a & b), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 10 and 5 * len(a & b) >= 4 * len(a | b)
    }
    entries = [
        {"set_id": set_id, "item": item}
        for set_id, items in enumerate(sets)
        for item in items
    ]
    entries_df = spark.createDataFrame(pa.Table.from_pylist(entries))

    actual = to_multiset(find_similar_sets(entries_df, "set_id", ["item"], min_size=10))
    missed = expected - actual.keys()
    assert set(actual.values()) == {1} and actual.keys() <= expected
    assert len(missed) <= 0.05 * len(expected) and all(pair[3] < 1 for pair in missed)


def test_sets_sharing_only_frequent_items_are_not_candidates(spark):
    entries_df = spark.range(500 * 20).selectExpr(
        "struct(20L AS size, id DIV 20 AS owner) AS kind",
        "if(id % 20 < 14, -(id % 20), id) AS entry",
    )
    assert find_candidate_set_pairs(entries_df).isEmpty()


def test_similar_schedules_match_reference_sql_on_sample_data(spark, sample_dir):
    expected = to_multiset(run_statement("all_similar_schedules", sample_dir))
    assert (
        expected and to_multiset(similar_plan_schedules(spark, sample_dir)) == expected
    )
