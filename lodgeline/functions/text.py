"""String cleaning that treats every Unicode space, tab and line break as whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"


def has_text(text: Column) -> Column:
    """Return true unless the text is null, empty or whitespace-only."""
    return text.isNotNull() & text.rlike(_NOT_SPACE)


def is_blank(text: Column) -> Column:
    """Return true if the text is non-null but empty or whitespace-only."""
    return text.isNotNull() & ~text.rlike(_NOT_SPACE)


def stripped(text: Column) -> Column:
    """Trim leading and trailing whitespace; return null if the result is empty."""
    return F.nullif(
        F.regexp_extract(text, rf"(?s){_NOT_SPACE}(.*{_NOT_SPACE})?", 0), F.lit("")
    )


def label_key(label: Column) -> Column:
    """Normalize a label for comparison: lowercase, trim and collapse whitespace. Return null if blank."""
    single_spaced = F.trim(F.regexp_replace(label, f"{_SPACE}+", " "))
    # Under the default collation, `lower` follows the JVM's locale for non-ASCII text.
    lowercased = F.collate(F.lower(F.collate(single_spaced, "UNICODE")), "UTF8_BINARY")
    return F.nullif(lowercased.cast("string"), F.lit(""))


def parse_flag(flag: Column) -> Column:
    """Parse a Y/N flag as a boolean, ignoring case and surrounding whitespace; return null for anything else."""
    return (
        F.when(flag.isin("Y", "N"), flag == "Y")
        .when(flag.rlike(rf"\A{_SPACE}*[Yy]{_SPACE}*\z"), True)
        .when(flag.rlike(rf"\A{_SPACE}*[Nn]{_SPACE}*\z"), False)
    )
