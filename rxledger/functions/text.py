"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


def or_unknown(name: Column | str) -> Column:
    """Replace a null or unmatched name with the `UNKNOWN` label."""
    return F.coalesce(name, F.lit(UNKNOWN))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches the regular expression `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")
