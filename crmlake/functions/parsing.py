"""Parsers that turn raw extract text into typed values.

Every raw CRM column arrives as nullable text. These parsers are built-in
expressions, so they stay inside whole-stage code generation and never depend
on the session's ANSI setting: a value that does not parse becomes NULL rather
than failing the job. Outer spaces are ignored everywhere. Each rule is SQL text
over an expression; the functions that give Columns take a column's name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmlake.functions._util import as_column, quote_name, sql_string

# Accepted spellings of a flag, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "y", "yes", "1")
FALSE_WORDS = ("false", "f", "n", "no", "0")

# Time text starts with a four-digit year; a time of day alone is none.
_DATED_TEXT = r"^[0-9]{4}(-|$)"
# An offset or zone name, behind a date and the letter T.
_ZONE_TEXT = r"[A-Za-z+-]"
# A whole number with an optional fraction that is cut off: "3", "-3.7", "4.".
_INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
# A floating-point literal as Java reads it, optional f/d suffix included.
_FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?$"
# The values of a float that are no finite number.
_SPECIAL_TEXT = r"(?i)^(nan|[+-]?infinity)$"


def timestamp_sql(text: str) -> str:
    """SQL of :func:`parse_timestamp` applied to the SQL expression ``text``."""
    t = f"trim({text})"
    time = f"try_cast({t} AS timestamp)"
    return (
        f"CASE WHEN NOT {t} RLIKE {sql_string(_DATED_TEXT)} THEN NULL "
        f"WHEN substr({t}, 12) RLIKE {sql_string(_ZONE_TEXT)} THEN {time} "
        # Without an offset the cast reads the session's wall clock; this reads the same clock as UTC.
        f"ELSE from_utc_timestamp({time}, current_timezone()) END"
    )


def flag_sql(text: str) -> str:
    """SQL of :func:`parse_flag` applied to the SQL expression ``text``."""
    t = f"lower(trim({text}))"
    yes = ", ".join(sql_string(w) for w in TRUE_WORDS)
    no = ", ".join(sql_string(w) for w in FALSE_WORDS)
    return f"CASE WHEN {t} IN ({yes}) THEN true WHEN {t} IN ({no}) THEN false END"


def whole_number_sql(text: str, sql_type: str = "int") -> str:
    """SQL of :func:`parse_int` (or the 64-bit form) applied to ``text``."""
    return f"try_cast(regexp_extract(trim({text}), {sql_string(_INTEGER_TEXT)}, 1) AS {sql_type})"


def number_sql(text: str, sql_type: str = "float", also: str | None = None) -> str:
    """SQL of :func:`parse_float` (or the double form) applied to ``text``; ``also`` is a pattern of more valid text."""
    t = f"trim({text})"
    more = f" OR {t} RLIKE {sql_string(also)}" if also else ""
    return f"try_cast(CASE WHEN {t} RLIKE {sql_string(_FLOAT_TEXT)}{more} THEN {t} END AS {sql_type})"


def amount_sql(text: str, places: int = 2) -> str:
    """SQL of :func:`round_amount` applied to ``text``."""
    return f"round({number_sql(text, also=_SPECIAL_TEXT)}, {places})"


def trim_text(col) -> Column:
    """Strip outer spaces; tabs and newlines are kept."""
    return F.trim(as_column(col))


def normalize_identifier(name: str) -> Column:
    """Trim and upper-case an identifier such as a GUID."""
    return F.expr(f"upper(trim({quote_name(name)}))")


def parse_timestamp(name: str) -> Column:
    """Parse time text: a year, then optionally month, day and time of day.

    Missing parts take their first value. The time is UTC unless the text
    gives an offset, whatever the session time zone (one that shifts its clocks
    moves the wall times it skips; the jobs run in UTC). Anything else,
    including a time of day alone, gives NULL.
    """
    return F.expr(timestamp_sql(quote_name(name)))


def parse_flag(name: str) -> Column:
    """Parse a flag: true/t/y/yes/1 and false/f/n/no/0 in any case, else NULL."""
    return F.expr(flag_sql(quote_name(name)))


def parse_int(name: str) -> Column:
    """Parse a 32-bit integer, cutting off any fraction; out of range gives NULL."""
    return F.expr(whole_number_sql(quote_name(name)))


def parse_long(name: str) -> Column:
    """Parse a 64-bit integer, cutting off any fraction; out of range gives NULL."""
    return F.expr(whole_number_sql(quote_name(name), "bigint"))


def parse_float(name: str) -> Column:
    """Parse single precision; text that is no number (NaN, 1,234.50) gives NULL."""
    return F.expr(number_sql(quote_name(name)))


def parse_double(name: str) -> Column:
    """Parse double precision; text that is no number gives NULL."""
    return F.expr(number_sql(quote_name(name), "double"))


def parse_date(col) -> Column:
    """Parse a date such as 2024-05-01; 2024-05 is its first day, a time after a full date is ignored."""
    text = F.trim(as_column(col))
    day = F.regexp_extract(text, r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ].*)?$", 1)
    month = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2})$", 1)
    return F.coalesce(F.try_to_date(day, "yyyy-MM-dd"), F.try_to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd"))


def round_amount(name: str, places: int = 2) -> Column:
    """Parse money as a single-precision float, then round half up; NaN and Infinity are valid.

    The float is rounded, not the text, so 2.675 becomes 2.67.
    """
    return F.expr(amount_sql(quote_name(name), places))


def parse_decimal(col, precision: int = 20, scale: int = 2) -> Column:
    """Read a plain decimal number exactly, rounded half away from zero.

    Only an optional sign, digits and an optional point with digits are
    accepted; exponents, suffixes and grouping commas give NULL.
    """
    text = F.trim(as_column(col))
    plain = F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text)
    # Half-up rounding only looks at the first dropped digit, so cutting the
    # text there keeps the result exact for any number of decimals.
    kept = F.regexp_extract(plain, rf"^([+-]?[0-9]*(\.[0-9]{{0,{scale + 1}}})?)", 1)
    exact = kept.try_cast(f"decimal(38,{scale + 1})")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")
