"""tickboard: foreign-exchange tick analytics on Spark.

Ticks land as CSV files and as JSON messages on a topic. They are deduplicated
into an append-only log; each pair's baseline rate is taken just after the
previous day's 5 PM New York cutoff; and a board shows the latest rate of every
active pair with its percentage difference from that baseline. Every step is a
DataFrame transform, so the same code runs as a batch job, inside a Structured
Streaming query and as a replay over history.
"""

from tickboard.schemas import BOARD_COLUMNS, TICK_COLUMNS

__all__ = ["BOARD_COLUMNS", "TICK_COLUMNS"]
