"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    like,
    lit,
    lower,
    regexp_replace,
    substring,
    when,
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` leaves tabs and no-break spaces."""
    return regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def truncate_text(column: str, length: int) -> Column:
    """Truncate text longer than ``length`` code points to that length and append ``...``."""
    truncated = concat(substring(column, 1, length), lit("..."))
    return when(F.length(column) > length, truncated).otherwise(col(column))


def contains_term(text: Column | str, term: str) -> Column:
    """Check whether text contains the term, ignoring case. Only ``%`` and ``_`` are wildcards."""
    pattern = "%" + term.replace("\\", "\\\\") + "%"
    return like(lower(text), lower(lit(pattern)))
