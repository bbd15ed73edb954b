"""Parse numbers and treatment codes from strings. Unparseable input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# Treatment codes have at most 18 digits.
MAX_ENCODABLE_PROCEDURE_ID = 10**18 - 1

# Stricter than a cast: no exponents, separators, currency signs or whitespace other than spaces.
_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]{1,15}(?:\.[0-9]*)?|\.[0-9]+) *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]{1,15} *\z"
_NEGATIVE_PATTERN = r"^ *-[0.]*[1-9]"
_NUMERIC_CODE_PATTERN = r"^[0-9]{1,18} *\z"

# A five-digit treatment code maps to its procedure ID by prefixing a 9.
_SHORT_CODE_LENGTH = 5
_SHORT_CODE_OFFSET = 900_000


def is_number(text: Column | str) -> Column:
    """Check whether the text is a plain decimal number. Returns null for null input."""
    return F.regexp_like(text, F.lit(_NUMBER_PATTERN))


def is_number_or_null(text: Column | str) -> Column:
    """Check whether the text is a plain decimal number or null."""
    return F.coalesce(is_number(text), F.lit(True))


def is_below_zero(number: Column | str) -> Column:
    """Check whether a numeric string is negative before rounding: '-0.001' is, '-0' is not."""
    return F.regexp_like(number, F.lit(_NEGATIVE_PATTERN))


def whole_number(text: Column | str) -> Column:
    """Parse a 32-bit integer. Text with a decimal point yields null."""
    return F.when(
        F.regexp_like(text, F.lit(_INTEGER_PATTERN)), F.trim(text).try_cast("int")
    )


def amount(text: Column | str) -> Column:
    """Parse a monetary amount, rounding half away from zero."""
    return F.when(is_number(text), F.trim(text).try_cast(MONEY_TYPE))


def amount_text(text: Column | str) -> Column:
    """Normalize a numeric string to two decimal places: '12' becomes '12.00'."""
    return amount(text).cast("string")


def small_integer(text: Column | str) -> Column:
    """Round a number to cents, then truncate toward zero. Returns null outside the 16-bit range."""
    return amount(text).try_cast("smallint")


def procedure_id(code: Column | str) -> Column:
    """Convert a treatment code to a procedure ID: '00421' and '900421' both map to 900421."""
    digits = F.rtrim(code)
    offset = F.when(
        F.length(digits) == _SHORT_CODE_LENGTH, _SHORT_CODE_OFFSET
    ).otherwise(0)
    return F.when(
        F.regexp_like(code, F.lit(_NUMERIC_CODE_PATTERN)),
        digits.try_cast("bigint") + offset,
    )


def procedure_id_to_code(procedure: Column | str) -> Column:
    """Format an uncatalogued procedure ID, zero-padded so it isn't parsed as a short code."""
    return F.format_string(f"%0{_SHORT_CODE_LENGTH + 1}d", procedure)
