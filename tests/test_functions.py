import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from planledger.functions import numbers
from planledger.functions.aggregates import set_fingerprint
from planledger.functions.text import append_to_reason_trail, fold, equals_normalized
from planledger.functions.times import (
    hour_start,
    month_start,
    seconds_between,
    timestamp_literal,
)

INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "+",
    "$5",
    "1,000",
    "1e3",
    "1.2.3",
    "- 5",
    "\t5",
    "5\n",
    "٣",
    "1" * 16,
]

EXPECTED = {
    fold: {
        "ÉTOILE  ": "étoile",
        " A": " a",
        "A\t": "a\t",
        "A\u00a0": "a\u00a0",
        "": "",
        None: None,
    },
    numbers.procedure_id: {
        "00421": 900421,
        "900421": 900421,
        "00421  ": 900421,
        "0421": 421,
        "000421": 421,
        "9" * 18: int("9" * 18),
        **dict.fromkeys(["", " 00421", "J0585", "-421", "421\n", "1" * 19, None]),
    },
    numbers.amount_text: {
        "12": "12.00",
        "12.345": "12.35",
        "-12.345": "-12.35",
        " +.5 ": "0.50",
        "5.": "5.00",
        "-0.001": "0.00",
        "0.004" + "9" * 50: "0.00",
        "9" * 15 + ".995": "1000000000000000.00",
        **dict.fromkeys([*INVALID_NUMBERS, None]),
    },
    numbers.whole_number: {
        "007": 7,
        " +15 ": 15,
        "-2147483648": -2147483648,
        **dict.fromkeys([*INVALID_NUMBERS, "2147483648", "25.0", "25.", None]),
    },
    numbers.small_integer: {
        "49.99": 49,
        "49.995": 50,
        "-0.99": 0,
        "-32768.99": -32768,
        **dict.fromkeys(["32767.995", "40000", "n/a", None]),
    },
    numbers.is_below_zero: {
        "-0.001": True,
        " -3": True,
        "-0": False,
        "-0.000": False,
        "4": False,
    },
}


def text(value):
    return F.lit(value).cast("string")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", EXPECTED, ids=lambda function: function.__name__)
def test_string_parsers_return_expected_values(spark, function, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    input_df = session.range(1).select(
        F.explode(F.lit(list(EXPECTED[function]))).alias("text")
    )
    assert (
        dict(input_df.select("text", function("text")).collect()) == EXPECTED[function]
    )


def test_amount_text_matches_reference_parser_on_random_input(spark):
    def parse_amount(cell):
        trimmed = cell.strip(" ")
        integer_part, _, fraction = (
            trimmed[1:] if trimmed[:1] in "+-" else trimmed
        ).partition(".")
        digits = integer_part + fraction
        if not (digits.isascii() and digits.isdigit() and len(integer_part) <= 15):
            return None
        return str(Decimal(trimmed).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0)

    rng = random.Random(0)
    symbols = "0059" * 6 + "..  +-e,\n"
    cells = {"".join(rng.choices(symbols, k=rng.randint(0, 19))) for _ in range(20_000)}
    input_df = spark.createDataFrame(pa.table({"text": sorted(cells)}))
    amounts = dict(input_df.select("text", numbers.amount_text("text")).collect())
    assert amounts == {cell: parse_amount(cell) for cell in cells}


def test_procedure_id_round_trips_through_code(spark):
    ids_df = spark.range(1).select(
        F.explode(F.lit([0, 421, 54321, 900421, 10**17])).alias("id")
    )
    round_trip_id = numbers.procedure_id(numbers.procedure_id_to_code("id"))
    assert ids_df.where(~round_trip_id.eqNullSafe(ids_df.id)).isEmpty()


def test_equals_normalized_is_null_safe(spark):
    cases = {
        ("True ", "true"): True,
        (None, None): True,
        ("", None): False,
        ("50", "50.00"): False,
    }
    row = (
        spark.range(1)
        .select(*(equals_normalized(text(left), text(right)) for left, right in cases))
        .first()
    )
    assert list(row) == list(cases.values())


def test_reason_trail_skips_nulls_but_keeps_empty_strings(spark):
    cases = {
        ("A", "B"): "A; B",
        (None, "B"): "B",
        ("A", None): "A",
        (None, None): None,
        ("", ""): "; ",
    }
    trails = (
        append_to_reason_trail(text(trail), F.array(text(ticket)))
        for trail, ticket in cases
    )
    assert list(spark.range(1).select(*trails).first()) == list(cases.values())


def test_time_functions_ignore_dst_in_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    timestamps_df = session.range(1).select(
        timestamp_literal(datetime(2024, 3, 10, 2, 30, 0, 1)).alias("skipped"),
        timestamp_literal(datetime(2024, 3, 10, 1, 30)).alias("earlier"),
    )
    row = timestamps_df.select(
        hour_start("skipped"),
        month_start("skipped"),
        seconds_between("skipped", "earlier"),
    ).first()
    assert tuple(row) == (datetime(2024, 3, 10, 2), date(2024, 3, 1), -3601)


def test_set_fingerprint_ignores_row_order_but_not_null_position(spark):
    df = spark.sql(
        """SELECT * FROM VALUES ('a', 1, NULL), ('a', 2, 2), ('b', 2, 2), ('b', 1, NULL),
        ('c', NULL, 1), ('c', 2, 2) AS rows (owner, x, y)"""
    )
    fingerprints = dict(df.groupBy("owner").agg(set_fingerprint("x", "y")).collect())
    assert fingerprints["a"] == fingerprints["b"] != fingerprints["c"]
