"""String predicates and comma-separated list helpers."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(col_name: str) -> Column:
    """Return true for strings that are neither null nor empty."""
    return F.col(col_name) != ""


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return functools.reduce(operator.or_, map(text.contains, substrings))


def comma_list(values: Column) -> Column:
    """Join an array's distinct non-null strings in code-point order; null if there are none.

    An empty string counts as a value, so an array containing only "" yields "" rather than null.
    """
    joined = F.array_join(F.sort_array(F.array_distinct(values)), ",")
    return F.when(F.size(values) < 2, F.get(values, 0)).when(
        F.exists(values, F.isnotnull), joined
    )
