"""Running totals over more rows than one task can hold.

Rows carry a range number, and ranges are in order: every row of range 3 comes
before every row of range 4. Each range is summed on its own; the totals of the
ranges before it, one small row per range, are then added. No task sees more
than one range. The few rows for ranges are sent to the tasks that hold the
ranges, so the rows themselves, which may have whole texts, are shuffled once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.llm.staging import broadcast_if_small, staged


def with_running_totals(rows: DataFrame, group: list[str], span: str, order: list[str], totals: dict[str, str]) -> DataFrame:
    """``rows`` with, for each ``totals`` item (new column: summed column), the sum over earlier rows of the group.

    Groups are matched null-safely, so a null group is one group. ``order`` must tell all
    rows of a range apart, or ties are summed in any order. The summed columns are longs
    without nulls.
    """
    inside = Window.partitionBy(*group, span).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*group).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group, span).agg(*[F.sum(v).alias(f"{k}_sum") for k, v in totals.items()])
    starts = sums.select(
        *[F.col(g).alias(f"{g}_of") for g in group],
        F.col(span).alias("span_of"),
        *[F.coalesce(F.sum(f"{k}_sum").over(before), F.lit(0)).alias(f"{k}_start") for k in totals],
    )
    summed = rows.withColumns({k: F.coalesce(F.sum(v).over(inside), F.lit(0)) for k, v in totals.items()})
    same = F.col(span) == F.col("span_of")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"{g}_of"))
    return summed.join(broadcast_if_small(staged(starts, "range-starts")), same).select(
        *rows.columns, *[(F.col(k) + F.col(f"{k}_start")).alias(k) for k in totals]
    )
