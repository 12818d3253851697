"""Column expressions used across the models.

All functions return ``Column`` objects built from ``pyspark.sql.functions``;
none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_TEXT = "yyyy-MM-dd HH:mm:ss"

# Placeholder written for NULL parts of a surrogate key; no id or time spells it.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# Vendor codes and the company names of the main project.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}
# The simplified trip models spell the same three vendors differently.
VENDOR_NAMES_SHORT_MODELS = {1: "Creative Mobile Technologies, LLC", 2: "VeriFone, Inc.", 4: "Unknown Vendor"}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Text of a value for hashing; timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    column = col_of(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(column, TIME_TEXT)
    return column.cast("string")


def _texts(columns: Iterable[str | Column], schema: T.StructType | None) -> list[Column]:
    out = []
    for c in columns:
        dtype = schema[c].dataType if (schema is not None and isinstance(c, str)) else None
        out.append(as_text(c, dtype))
    return out


def row_hash_hex(columns: Iterable[str | Column], schema: T.StructType | None = None,
                 sep: str = "") -> Column:
    """Lowercase hex MD5 of the columns' texts, NULL written as empty text.

    The default empty separator matches how landed rows are identified; pass a
    separator to avoid collisions such as zones (1, 23) and (12, 3).
    """
    parts = [F.coalesce(t, F.lit("")) for t in _texts(columns, schema)]
    return F.md5(F.concat_ws(sep, *parts))


def row_hash_bytes(columns: Iterable[str | Column], schema: T.StructType | None = None) -> Column:
    """The 16-byte binary MD5 of the columns' texts joined without separator."""
    return F.unhex(row_hash_hex(columns, schema))


def surrogate_key(columns: Iterable[str | Column], schema: T.StructType | None = None) -> Column:
    """Hex MD5 of the texts joined by ``-``, NULL written as a fixed placeholder."""
    parts = [F.coalesce(t, F.lit(NULL_KEY_TEXT)) for t in _texts(columns, schema)]
    return F.md5(F.concat_ws("-", *parts))


def safe_cast(c: str | Column, dtype: str | T.DataType, strict: bool = False) -> Column:
    """Cast that yields NULL on failure, or a strict (failing) cast when ``strict``."""
    column = col_of(c)
    return column.cast(dtype) if strict else column.try_cast(dtype)


def strict_cast(c: str | Column, dtype: str | T.DataType) -> Column:
    """Cast that fails the job on a value that does not fit, whether ANSI mode is on or off."""
    column = col_of(c)
    name = dtype if isinstance(dtype, str) else dtype.simpleString()
    converted = column.try_cast(dtype)
    return F.when(column.isNotNull() & converted.isNull(), F.raise_error(F.concat(
        F.lit(f"not a value of type {name}: "), column.cast("string")))).otherwise(converted)


def fill_defaults(defaults: Mapping[str, object], nan_too: bool = False) -> dict[str, Column]:
    """Replacement expressions for NULL (and optionally NaN) values."""
    out = {}
    for name, value in defaults.items():
        column = F.col(name)
        if nan_too:
            column = F.when(F.isnan(column), F.lit(None)).otherwise(column)
        out[name] = F.coalesce(column, F.lit(value))
    return out


def map_codes(c: str | Column, mapping: Mapping[object, str]) -> Column:
    """Map codes to labels; codes outside the mapping give NULL."""
    column = col_of(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(column == F.lit(code), F.lit(label)) if expr is None \
            else expr.when(column == F.lit(code), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 to 10:01:01 is 1)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", col_of(start)),
                            F.date_trunc("minute", col_of(end)))


def duration_hours(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` divided by 3600."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end)) / F.lit(3600.0)


def to_utc_instant(c: str | Column) -> Column:
    """Read a wall-clock ``TIMESTAMP_NTZ`` as a UTC instant (``TIMESTAMP``).

    The cast reads the wall clock in the session zone, which every job pins to
    UTC (``tripwright.session.use_utc``).
    """
    return col_of(c).cast("timestamp")


def epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds of a timestamp; wall-clock times are read as UTC."""
    return F.unix_millis(to_utc_instant(c))


def from_epoch_millis(c: str | Column) -> Column:
    return F.timestamp_millis(col_of(c))


_EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def parse_event_time(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text (``T`` allowed, fractions allowed) as a
    UTC instant cut to milliseconds; anything else, including impossible
    dates such as month 13, gives NULL."""
    text = col_of(c)
    shaped = text.rlike(_EVENT_TIME_SHAPE)
    parsed = F.try_to_timestamp(F.regexp_replace(text, "T", " "),
                                F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"))
    return F.when(shaped, F.date_trunc("millisecond", parsed))


def format_time(c: str | Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss",
                missing: str = "") -> Column:
    """Format a timestamp as text; NULL becomes ``missing``."""
    return F.coalesce(F.date_format(col_of(c), pattern), F.lit(missing))


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    return F.bround(col_of(c), digits)


def month_of_file(c: str | Column) -> Column:
    """The ``yyyy-MM`` period spelled in a monthly file name."""
    return F.regexp_extract(col_of(c), r"(\d{4}-\d{2})", 1)
