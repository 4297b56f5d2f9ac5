"""Operators that add columns to a table, whatever other columns it has."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def beside_other_columns(docs: DataFrame, needed: tuple[str, ...], added: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` makes of the ``needed`` columns of ``docs``, with all other columns of the rows and then the ``added`` ones.

    While ``work`` runs, the other columns are packed into one, so their names can't clash with its own. Columns of
    ``docs`` under the names in ``added`` are replaced.
    """
    kept = [c for c in docs.columns if c not in added or c in needed]
    others = [c for c in kept if c not in needed]
    packed = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns")] if others else []
    done = work(docs.select(*[c for c in kept if c in needed], *packed))
    return done.select(*[F.col(c) if c in needed else F.col("other_columns").getField(c).alias(c) for c in kept if c not in added], *added)


def keeping_other_columns(needed: tuple[str, ...], added: tuple[str, ...] = ()) -> Callable:
    """Has an operator on a table see only its ``needed`` columns; see :func:`beside_other_columns`."""

    def keeping(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **named) -> DataFrame:
            return beside_other_columns(docs, needed, added, lambda own: operator(own, *args, **named))

        return run

    return keeping
