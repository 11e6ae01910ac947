"""Column expressions shared by the jobs; all are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

GRAINS = ("day", "week", "month")


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null unless it is a real calendar day."""
    t = col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def is_number(c: str | Column) -> Column:
    """True when the value is present and not NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def number_or_null(c: str | Column) -> Column:
    """The value, with NaN turned into null."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round the decimal value half away from zero (Spark's HALF_UP)."""
    return F.round(col(c), digits)


def period_start(date: str | Column, grain: str) -> Column:
    """First day of the day, ISO week (Monday) or month holding ``date``."""
    d = col(date)
    if grain == "day":
        return d
    if grain == "week":
        return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
    if grain == "month":
        return F.trunc(d, "month")
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"),
                      F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def monday_of(date: str | Column) -> Column:
    """The Monday on or before ``date``."""
    return period_start(date, "week")


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation that is null, not an error, for a constant side.

    Rows with a null on either side are skipped by the ``regr_*`` family;
    callers turn NaN into null first.
    """
    y, x = col(y), col(x)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pair_count(y: str | Column, x: str | Column) -> Column:
    """Number of rows where both sides are non-null."""
    return F.regr_count(col(y), col(x))


def is_json_object(text: Column | str) -> Column:
    """Whether the whole text is one JSON object, with nothing but blanks around it.

    Spark's JSON functions read one value and ignore what follows it. So the text is also
    tried inside an array and inside an object: no rest fits both. Null gives false.
    """
    text = col(text)
    alone = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & (F.size(F.json_object_keys(F.concat(F.lit('{"text":'), text, F.lit("}")))) == 1))
    return F.coalesce(F.json_object_keys(text).isNotNull() & F.try_parse_json(text).isNotNull() & alone, F.lit(False))
