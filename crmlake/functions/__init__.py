"""Column-level functions: parsing, time and text normalisation."""

from crmlake.functions.parsing import (
    normalize_identifier,
    parse_date,
    parse_decimal,
    parse_double,
    parse_flag,
    parse_float,
    parse_int,
    parse_long,
    parse_timestamp,
    round_amount,
    trim_text,
)
from crmlake.functions.text import normalize_keyword, word_set
from crmlake.functions.time import (
    REPORTING_ZONE,
    hit_timestamp,
    hours_between,
    instant_day,
    local_date,
    month_start,
    utc_to_local,
    week_start,
)

__all__ = [
    "REPORTING_ZONE",
    "hit_timestamp",
    "hours_between",
    "instant_day",
    "local_date",
    "month_start",
    "normalize_identifier",
    "normalize_keyword",
    "parse_date",
    "parse_decimal",
    "parse_double",
    "parse_flag",
    "parse_float",
    "parse_int",
    "parse_long",
    "parse_timestamp",
    "round_amount",
    "trim_text",
    "utc_to_local",
    "week_start",
    "word_set",
]
