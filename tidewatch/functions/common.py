"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default reference time of the operational queries.
DEFAULT_AS_OF = "2026-07-01T00:00:00Z"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A date, or a date and a time of day with an optional UTC offset.
ISO_TIMESTAMP = (r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|UTC|[+-]\d{2}(:?\d{2})?)?)?\s*$")


def parse_ts(c: str | Column) -> Column:
    """ISO-8601 text (offset, ``Z``, naive = UTC, or date only) to TIMESTAMP; anything else NULL.

    Relies on ``spark.sql.session.timeZone = UTC`` for naive values.
    """
    text = col_or(c)
    return F.when(text.cast("string").rlike(ISO_TIMESTAMP), text.try_cast("timestamp"))


def as_of_ts(as_of: str | datetime | None = None) -> Column:
    """A literal TIMESTAMP for the reference time of an operational query."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=timezone.utc)
        return F.lit(as_of.astimezone(timezone.utc).isoformat()).cast("timestamp")
    return F.lit(as_of).cast("timestamp")


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact difference in hours (microsecond precision) as DOUBLE."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3.6e9)


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """num/den rounded half-up to ``digits`` decimals, computed in integers
    so exact ties never depend on binary rounding; NULL when den is 0."""
    scale = 10 ** digits
    n = num.cast("long")
    d = den.cast("long")
    q = F.floor((n * F.lit(2 * scale) + d) / (d * F.lit(2)))
    # floor of a double quotient is exact while |n*2*scale| < 2^53.
    return F.when(d > 0, q.cast("double") / F.lit(float(scale)))


def iso_utc_text(ts: Column) -> Column:
    """TIMESTAMP as ISO text in UTC with ``+00:00``, as the store writes it
    (fraction of a second only when it is not zero)."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNotNull(), F.concat(
        whole, F.when(micros == "000000", F.lit("")).otherwise(F.concat(F.lit("."), micros)),
        F.lit("+00:00")))


def blank(c: Column) -> Column:
    """True when NULL or only white space."""
    return c.isNull() | (F.trim(c) == "")


def band_rank(band: Column) -> Column:
    """Risk order of a band (trimmed, case-insensitive): Critical 4 .. Low 1, other 0."""
    b = F.lower(F.trim(band))
    return (F.when(b == "critical", 4).when(b == "high", 3).when(b == "medium", 2)
            .when(b == "low", 1).otherwise(0))


def band_rank_exact(band: Column) -> Column:
    """Risk order of a band as stored: Critical 4 .. Low 1, other 0."""
    return (F.when(band == "Critical", 4).when(band == "High", 3).when(band == "Medium", 2)
            .when(band == "Low", 1).otherwise(0))
