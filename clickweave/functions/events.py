"""Column expressions for cleaning click events.

Every function returns a ``Column`` built from Spark's built-in functions, so the work stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.schemas import CATEGORICAL_COLUMNS, WEEKDAY_NAMES

# Event time text, exactly "yyyy-MM-dd HH:mm:ss", from year 1 on and without leap seconds.
_TIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d\z"

# Literal tokens that mean "missing" in CSV exports.
MISSING_TOKENS = ["", "NA", "null", "NaN"]

# A plain decimal number: optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into a zone-free timestamp.

    Null, empty, malformed or impossible times (such as ``0000-00-00 00:00:00``) give null.
    The text is checked against the fixed layout and then read as a whole; this never consults
    the session time zone and never raises under ANSI mode.
    """
    c = _col(c)
    return F.when(c.rlike(_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def weekday_number(ts: str | Column) -> Column:
    """Weekday with Monday as 0 and Sunday as 6."""
    return F.weekday(_col(ts)).cast("int")


def weekday_name(ts: str | Column) -> Column:
    """English short weekday name, Mon to Sun; independent of locale settings."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    day = weekday_number(ts)
    # Guard the lookup: a null index must give a null name.
    return F.when(day.isNotNull(), F.element_at(names, day + 1))


def weekend_flag(day_of_week: str | Column) -> Column:
    """1 on Saturday and Sunday (weekday 5 or 6), else 0; 0 when the weekday is unknown."""
    return F.when(_col(day_of_week) >= 5, 1).otherwise(0).cast("int")


def lowercase(c: str | Column) -> Column:
    """Unicode lower-casing without trimming; null stays null."""
    return F.lower(_col(c))


def page_domain(url: str | Column) -> Column:
    """First path segment of a URL path: the run of non-'/' characters after a leading '/'.

    Query text inside that run is kept (``/cart?x=1`` gives ``cart?x=1``). ``/``, a URL not
    starting with '/', and null give null.
    """
    return F.nullif(F.regexp_extract(_col(url), r"^/([^/]+)", 1), F.lit(""))


def flag(cond: Column) -> Column:
    """Integer 0/1 flag; a null condition counts as 0."""
    return F.when(cond, 1).otherwise(0).cast("int")


def purchase_flag(event_type: str | Column) -> Column:
    """1 when the lower-cased event type is exactly ``purchase``."""
    return flag(F.lower(_col(event_type)) == "purchase")


def clean_double(c: str | Column) -> Column:
    """Double with NaN turned into null, so averages skip it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def null_token(c: str | Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """Null when the text is one of the missing-value tokens, else the text unchanged."""
    c = _col(c)
    return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def decimal_or_null(c: str | Column) -> Column:
    """Text read as a double when it is a plain decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """End minus start in fractional minutes, exact to the microsecond.

    The difference of two zone-free timestamps is a day-time interval, which casts to exact
    decimal seconds without consulting any time zone (a wall time inside a daylight-saving gap
    of the session zone is not shifted).
    """
    seconds = (_col(end) - _col(start)).cast("decimal(38,6)")
    micros = (seconds * F.lit(1_000_000)).cast("bigint")
    return (micros.cast("double") / F.lit(60_000_000.0)).cast("double")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, with no zone lookup."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return ((_col(ts) - epoch).cast("decimal(38,6)") * F.lit(1_000_000)).cast("bigint")


def wall_time_instant(ts: str | Column) -> Column:
    """A zone-free wall time as the instant with that wall time in UTC (for APIs such as
    watermarks that need an instant); independent of the session time zone."""
    return F.timestamp_micros(epoch_micros(ts))


def instant_wall_time(ts: str | Column) -> Column:
    """Inverse of ``wall_time_instant``: the UTC wall time of an instant, zone-free."""
    micros = F.unix_micros(_col(ts))
    seconds = (micros.cast("decimal(38,6)") / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def lowercase_categoricals(df: DataFrame, cols: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Lower-case the categorical columns that are present; other columns are untouched."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: lowercase(c) for c in present})


def fill_missing(df: DataFrame, number: float = 0, text: str = "unknown", integers: bool = False) -> DataFrame:
    """Fill nulls by column type: floating columns (also NaN) with ``number``, strings with
    ``text``, and integer columns too when ``integers`` is set. Timestamps, dates and other
    types are left as they are."""
    exprs = {}
    for field in df.schema.fields:
        name = field.name
        dt = field.dataType
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            exprs[name] = F.coalesce(F.nanvl(F.col(name), F.lit(None).cast(dt)), F.lit(number).cast(dt))
        elif integers and isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)):
            exprs[name] = F.coalesce(F.col(name), F.lit(number).cast(dt))
        elif isinstance(dt, T.StringType):
            exprs[name] = F.coalesce(F.col(name), F.lit(text))
    return df.withColumns(exprs)


def fill_columns(df: DataFrame, numeric: list[str], text: list[str], number: float = 0, filler: str = "unknown") -> DataFrame:
    """Fill named numeric columns (null and NaN) with ``number`` and named text columns with
    ``filler``; other columns are untouched."""
    exprs = {}
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in numeric:
        dt = types[name]
        value = F.col(name)
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            value = F.nanvl(value, F.lit(None).cast(dt))
        exprs[name] = F.coalesce(value, F.lit(number).cast(dt))
    for name in text:
        exprs[name] = F.coalesce(F.col(name), F.lit(filler))
    return df.withColumns(exprs)
