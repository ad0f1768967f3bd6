"""Keep an expensive column computed once per row.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting their expressions.  For a parsed payload that means the
parse is repeated inside the filter and again for every output column that
uses it.  A projection that holds a nondeterministic expression is a barrier
to that rewrite, so wrapping the expensive expression in a condition on the
(always non-negative) partition id keeps it where it is, evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def computed_once(expr: Column) -> Column:
    return F.when(F.spark_partition_id() >= 0, expr)
