"""An optimizer fence for expensive derived columns.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting each column by its full expression. For a column derived
by parsing text (JSON, CSV fields), every reference in the filter then parses
the text again, and large filters can outgrow whole-stage code generation.
Wrapping one output column in an always-true test of the partition id makes
that projection non-deterministic, so the filter stays above it and reads the
computed columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fenced(expr: Column) -> Column:
    """``expr`` unchanged in value, computed in a projection that filters are not pushed below."""
    return F.when(F.spark_partition_id() >= 0, expr)
