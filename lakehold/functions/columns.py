"""Scalar column expressions.  All are JVM-side Spark functions, so they stay inside
whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-first timestamps as written by the user exports and the change feeds.
MDY_FORMAT = "MM-dd-yyyy HH:mm:ss"

# Text that is a decimal number whose fraction is absent or all zeros, e.g. 12, -3, 321396.0
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def try_cast(col: Column | str, data_type: str) -> Column:
    """Cast that gives NULL instead of failing (ANSI mode stays on)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(data_type)


def parse_mdy_utc(col: Column | str) -> Column:
    """Parse ``MM-dd-yyyy HH:mm:ss`` text as a UTC instant; any other shape gives NULL.

    The explicit ``+0000`` offset makes the result independent of the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(MDY_FORMAT + " xx"))


def utc_date(spark_tz: str, col: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    if spark_tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return F.to_date(c)
    return F.to_date(F.to_utc_timestamp(c, spark_tz))


def title_case(col: Column | str) -> Column:
    """Lower-case, then upper-case the first character and every character after a space.

    Hyphens and apostrophes do not start a word: ``mARY-ann o'neil`` -> ``Mary-ann O'neil``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(c)


def pseudonymize(col: Column | str) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes; NULL stays NULL.

    Unsalted SHA-1 is a pseudonym, not anonymization: equal inputs give equal outputs.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sha1(c.cast("binary"))


def whole_number_text(col: Column | str) -> Column:
    """TRUE when trimmed text is a decimal number with no fraction or an all-zero fraction."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).rlike(_WHOLE_NUMBER)


def hint_int(col: Column | str) -> Column:
    """An ``int`` type hint: ``12``, `` 12.0 `` -> 12; empty, NULL or anything else -> NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        whole_number_text(c),
        try_cast(try_cast(F.trim(c), "decimal(38,9)"), "int"),
    )


def hint_int_rescued(col: Column | str) -> Column:
    """TRUE when the text holds a value the ``int`` hint cannot place (so it must be rescued)."""
    c = F.col(col) if isinstance(col, str) else col
    blank = c.isNull() | (F.trim(c) == "")
    return ~blank & hint_int(c).isNull()
