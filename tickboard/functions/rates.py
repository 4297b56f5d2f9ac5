"""Column expressions over rates and pair codes. All run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude routed through decimal(38, 10) before rounding; beyond it the
# decimal would overflow, and a double already has no digits left at 10 places.
_DECIMAL_SAFE = 1e26


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rate(rate="rate") -> Column:
    """True for a strictly positive, non-NaN rate.

    Spark orders NaN above every number, so ``NaN > 0`` is true; the NaN test
    is explicit. Null gives null, which a filter treats as false.
    """
    r = _col(rate)
    return (r > 0) & ~F.isnan(r)


def is_standard_code(code="ccy_couple") -> Column:
    """True when the code is exactly six ASCII upper-case letters."""
    return _col(code).rlike(r"^[A-Z]{6}\z")


def pair_label(code="ccy_couple") -> Column:
    """Display label: the first three characters, a slash, then the rest.

    Characters are code points; no validation, so ``AB`` gives ``AB/`` and
    ``Undefined!`` gives ``Und/efined!``. A null code gives null.
    """
    c = _col(code)
    return F.concat(F.substring(c, 1, 3), F.lit("/"), F.substring(c, 4, 2147483647))


def percent_change(baseline_rate, current_rate) -> Column:
    """``(baseline - current) / baseline * 100`` in doubles.

    The sign is positive when the rate fell. Null when either side is null or
    the baseline is 0, instead of a division error.
    """
    b = _col(baseline_rate)
    c = _col(current_rate)
    return F.when(b != 0, (b - c) / b * 100)


def round_change(x, scale: int = 3) -> Column:
    """Round to 10 decimals, then to ``scale`` decimals, half away from zero.

    Rounding goes through a decimal built from the double's shortest decimal
    text, so 0.5005 gives 0.501 and tiny negatives give 0.0, never -0.0.
    NaN and infinities pass through unchanged.
    """
    v = _col(x)
    via_decimal = F.round(v.cast("decimal(38,10)"), scale).cast("double")
    finite = ~F.isnan(v) & (F.abs(v) < _DECIMAL_SAFE)
    return F.when(v.isNull(), F.lit(None).cast("double")).when(finite, via_decimal).otherwise(v)


def board_change(baseline_rate, current_rate) -> Column:
    """The board's change column: the rounded percent change."""
    return round_change(percent_change(baseline_rate, current_rate))
