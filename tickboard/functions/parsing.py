"""Column expressions that turn landed text into typed tick fields.

Every value is validated with a regular expression before it is cast, because
Spark's casts trim whitespace and accept forms the feed contract rejects. A
value that fails its test becomes null; nothing raises.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed header names that bind CSV fields to tick columns.
TICK_FIELDS = ["event_id", "event_time", "ccy_couple", "rate"]

# Validity patterns of the landed text, one per tick field.
INTEGER_TEXT = r"^-?[0-9]+\z"
TIME_TEXT = r"^-?[0-9]+(\.0+)?\z"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def unquote(field) -> Column:
    """A field wrapped in double quotes loses them; nothing is trimmed."""
    f = _col(field)
    wrapped = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    return F.when(wrapped, f.substr(F.lit(2), F.length(f) - 2)).otherwise(f)


def parse_long(text) -> Column:
    """A base-10 integer text as a bigint; anything else, or an overflow, is null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_epoch_ms(text) -> Column:
    """An integer text, optionally with a zero fraction such as ``.0``, as a bigint."""
    t = _col(text)
    return F.when(t.rlike(TIME_TEXT), F.regexp_replace(t, r"\.0+$", "").try_cast("bigint"))


def parse_rate(text) -> Column:
    """A decimal or scientific number text, or ``NaN``, as a double."""
    t = _col(text)
    return F.when(t == "NaN", F.lit(float("nan"))).when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def parse_code(text) -> Column:
    """Any non-empty text, kept as it is."""
    t = _col(text)
    return F.when(F.length(t) > 0, t)
