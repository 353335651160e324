"""Evaluate costly per-row expressions exactly once.

When a filter on a derived column is pushed below the projection that
derives it, Catalyst substitutes the derivation into the predicate, once per
reference. For costly derivations (splitting a line, parsing JSON) that
means repeating the work per reference. Producing the values through a
one-row generator stops the substitution: later operators see plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(*cols: Column) -> Column:
    """A generator column yielding the given (aliased) columns once per row."""
    return F.inline(F.array(F.struct(*cols)))
