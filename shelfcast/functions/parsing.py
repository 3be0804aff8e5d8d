"""Lenient parsing of the raw point-of-sale text.

The feed marks missing values with many spellings, writes dates day-first
in several layouts, and puts junk into numeric fields. These expressions
turn such text into typed values, giving null for anything that is not a
valid value instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no value" in any text column, matched exactly
# (case as listed, no trimming). Null and empty text are missing too.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "NaN", "nan", "n/a", "<NA>", "#N/A")

# A plain decimal: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Day-first date with one separator used twice (d/M/yyyy or d-M-yyyy),
# or an ISO-ordered yyyy-M-d date; either may carry " H:mm" or " H:mm:ss".
_TIME = r"( [0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?)?\z"
DAY_FIRST_DATE = r"^([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{4})" + _TIME
YEAR_FIRST_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + _TIME


def missing_to_null(col: Column) -> Column:
    """Null when the text is null, empty or one of :data:`MISSING_TOKENS`."""
    return F.when(~col.isin(*MISSING_TOKENS), col)


def parse_number(col: Column) -> Column:
    """Double from a plain decimal text; null for anything else, missing values included."""
    return F.when(col.rlike(PLAIN_NUMBER), col.try_cast("double"))


def parse_sale_timestamp(col: Column) -> Column:
    """Timestamp (no zone) from a day-first or year-first date text.

    Impossible dates and times (31/02, 25:00) and any other layout give null.
    The value depends on the text alone, never on the session time zone.

    The expression is kept short: filters repeat it in the generated code, and
    the JVM only interprets methods of more than 8,000 bytes.
    """
    year_first = F.regexp_replace(col, DAY_FIRST_DATE, "$4-$3-$1$5")
    return F.when(col.rlike(f"{DAY_FIRST_DATE}|{YEAR_FIRST_DATE}"), year_first.try_cast("timestamp_ntz"))
