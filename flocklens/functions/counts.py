"""The four numeric readings of the free-text bird count.

The export types the count as text: digits, ``X`` for "present, not
counted", and free-form junk.  Each view reads it its own way:

* ``count_int``: totals in rollups and drill-downs.  ``X`` is 1, a number is
  rounded half away from zero when it fits a 32-bit int, anything else is 1.
* ``count_double``: flock means in density grids.  ``X`` is 1.0, a number is
  itself, anything else is 1.0.
* ``weight``: birds in abundance maps and period bars.  A number other than
  zero is itself, anything else (zero included) weighs 1.
* ``sort_key``: the table's count sort.  A number is itself, anything else 0.

A number is text that, after trimming ASCII spaces, is an optional sign,
ASCII digits, an optional fraction and an optional exponent.  ``NaN``,
words, ``12+``, full-width digits and empty text are not numbers.  All four
are plain Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent; nothing else.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

# Enough integer digits for any 32-bit value, and enough fraction digits
# that rounding half away from zero sees the digits that decide it.
_EXACT = "decimal(38,27)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(raw) -> Column:
    """True when the text is a plain decimal number (never null)."""
    return F.coalesce(F.trim(_col(raw)).rlike(NUMBER_PATTERN), F.lit(False))


def number_value(raw) -> Column:
    """The number as a double, null when the text is not a number or too large for one."""
    value = F.trim(_col(raw)).try_cast("double")
    return F.when(is_number(raw) & (F.abs(value) < F.lit(float("inf"))), value)


def count_int(raw) -> Column:
    """Integer reading: 'X' is 1; numbers rounded half away from zero; else 1."""
    raw = _col(raw)
    rounded = F.round(F.trim(raw).try_cast(_EXACT), 0).try_cast("int")
    return (F.when(raw == F.lit("X"), F.lit(1))
            .otherwise(F.coalesce(F.when(is_number(raw), rounded), F.lit(1)))
            .cast("int"))


def count_double(raw) -> Column:
    """Flock reading: 'X' is 1.0, a number is itself, anything else 1.0."""
    raw = _col(raw)
    return (F.when(raw == F.lit("X"), F.lit(1.0))
            .otherwise(F.coalesce(number_value(raw), F.lit(1.0))))


def weight(raw) -> Column:
    """Bird weight: a non-zero number is itself; zero and non-numbers weigh 1."""
    value = number_value(_col(raw))
    return F.when(value.isNotNull() & (value != F.lit(0.0)), value).otherwise(F.lit(1.0))


def sort_key(raw) -> Column:
    """Sort reading: a number is itself, anything else (X and null too) is 0."""
    return F.coalesce(number_value(_col(raw)), F.lit(0.0))


# The same readings as DuckDB SQL text, used by the tests' reference queries.
# ``{c}`` is the raw text column.
SQL_IS_NUMBER = ("coalesce(regexp_full_match(trim({c}, ' '), "
                 "'[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?'), false)")
SQL_NUMBER = "(CASE WHEN " + SQL_IS_NUMBER + " THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END)"
SQL_COUNT_INT = ("(CASE WHEN {c} = 'X' THEN 1 WHEN " + SQL_IS_NUMBER + " THEN coalesce("
                 "TRY_CAST(round(TRY_CAST(trim({c}, ' ') AS DOUBLE)) AS INTEGER), 1) "
                 "ELSE 1 END)")
SQL_COUNT_DOUBLE = ("(CASE WHEN {c} = 'X' THEN 1.0::DOUBLE ELSE coalesce("
                    + SQL_NUMBER + ", 1.0::DOUBLE) END)")
SQL_WEIGHT = ("(CASE WHEN " + SQL_NUMBER + " IS NOT NULL AND " + SQL_NUMBER
              + " <> 0 THEN " + SQL_NUMBER + " ELSE 1.0::DOUBLE END)")
SQL_SORT_KEY = "coalesce(" + SQL_NUMBER + ", 0.0::DOUBLE)"


def sql(template: str, column: str) -> str:
    """Fill a reading's SQL template with a column expression."""
    return template.replace("{c}", column)


COUNT_RULES_SQL = ("SELECT obs_id, observation_count AS count_raw, "
                   + sql(SQL_COUNT_INT, "observation_count") + "::INTEGER AS count_int, "
                   + sql(SQL_COUNT_DOUBLE, "observation_count") + " AS count_double, "
                   + sql(SQL_WEIGHT, "observation_count") + " AS weight, "
                   + sql(SQL_SORT_KEY, "observation_count") + " AS sort_key FROM sightings")
