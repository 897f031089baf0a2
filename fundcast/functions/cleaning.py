"""Row-level cleaning rules for parsing and normalizing raw export values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundcast.settings import OUTCOMES

# Sentinel values for missing numbers and strings.
MISSING_NUMBER = -1
MISSING_TEXT = "unknown"

# Value of the country field when a row is shifted one column to the right.
SHIFTED_FLAG = "False"

CURRENCY_CODE_LENGTH = 3
SECONDS_PER_HOUR = 3600.0
SECONDS_PER_DAY = 86400.0

_PLAIN_DECIMAL = r"\A\s*[+-]?[0-9]+(?:\.[0-9]*)?\s*\z"


def parse_int_or_null(text: Column) -> Column:
    """Parse a plain decimal string as a 32-bit integer, truncating any fraction; null if invalid.

    Neither built-in cast is suitable: ``cast`` raises on malformed input in ANSI mode, and
    ``try_cast`` rejects values such as ``5000.0``. This behaves the same with ANSI mode on or off.
    """
    return F.when(
        text.rlike(_PLAIN_DECIMAL), F.substring_index(text, ".", 1).try_cast("int")
    )


def is_valid_label(final_status: Column) -> Column:
    """Check whether a numeric status is a valid label. Never returns null."""
    return F.coalesce(final_status.isin(*OUTCOMES), F.lit(False))


def is_shifted(country: Column) -> Column:
    """Check whether the country field contains the previous column's flag. Never returns null."""
    return country.eqNullSafe(SHIFTED_FLAG)


def repair_country(country: Column, currency: Column) -> Column:
    """Return the country, recovering it from the raw currency field for shifted rows."""
    return F.when(is_shifted(country), currency).otherwise(country)


def valid_currency_or_null(currency: Column) -> Column:
    """Return the currency if it has the length of a currency code, otherwise null."""
    return F.when(F.length(currency) == CURRENCY_CODE_LENGTH, currency)


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days between two Unix timestamps, or null if either is null."""
    return (end.cast("bigint") - start) / SECONDS_PER_DAY


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours between two Unix timestamps to three decimals, or null if either is null.

    Ties round towards positive infinity in double arithmetic. Spark's ``round`` rounds them away
    from zero using the decimal representation, which would change stored features.
    """
    hours = (end.cast("bigint") - start) / SECONDS_PER_HOUR
    return F.floor(hours * 1000.0 + 0.5) / 1000.0


def concat_lowercase(first_col: Column, *other_cols: Column) -> Column:
    """Lowercase the columns and join them with single spaces; null if any input is null."""
    remaining_parts = [
        part for col in other_cols for part in (F.lit(" "), F.lower(col))
    ]
    return F.concat(F.lower(first_col), *remaining_parts)
