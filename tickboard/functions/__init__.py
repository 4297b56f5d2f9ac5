"""Column expressions: validity tests, labels, change arithmetic and time rules."""

from tickboard.functions.rates import (
    board_change,
    is_standard_code,
    is_valid_rate,
    pair_label,
    percent_change,
    round_change,
)
from tickboard.functions.times import (
    coded_cutoff_ms,
    epoch_seconds_to_ms,
    previous_day_cutoff_ms,
    refresh_due,
    timestamp_to_ms,
    utc_date,
)

__all__ = [
    "board_change",
    "coded_cutoff_ms",
    "epoch_seconds_to_ms",
    "is_standard_code",
    "is_valid_rate",
    "pair_label",
    "percent_change",
    "previous_day_cutoff_ms",
    "refresh_due",
    "round_change",
    "timestamp_to_ms",
    "utc_date",
]
