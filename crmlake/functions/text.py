"""Text normalisation for search keywords and case descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmlake.functions._util import as_column

# (?U) makes \s match every Unicode white-space character, not only ASCII.
_WHITE_RUN = r"(?U)\s+"
_OUTER_WHITE = r"(?U)^\s+|\s+$"


def normalize_keyword(col) -> Column:
    """Trim white space, collapse inner runs to one space and lower-case.

    Empty results become NULL so that they drop out of counts.
    """
    text = F.regexp_replace(as_column(col), _OUTER_WHITE, "")
    text = F.lower(F.regexp_replace(text, _WHITE_RUN, " "))
    return F.when(F.length(text) > 0, text)


def word_set(col) -> Column:
    """Distinct lower-cased words of a text, split on white space."""
    words = F.split(F.lower(as_column(col)), _WHITE_RUN)
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 0))
