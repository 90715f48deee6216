"""Ranks and exact order statistics that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmart.operators.joins import skew_safe_join
from patronmart.sinks.scratch import checkpoint

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so each task sends at most `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `weight` over all preceding rows with the same key.

    Rows are range-partitioned evenly and summed within each partition. A key that spans several
    partitions is then offset by its total from the earlier ones. The source partition ID acts as
    a tiebreaker, so identical rows can also be split across partitions.
    """
    partitioned = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_origin")
        .withColumns({"_slice": F.spark_partition_id(), "_weight": weight})
        .drop("_origin")
    )
    partition_keys = [*keys, "_slice"]

    def sum_preceding(group_keys: Sequence[str], ordering: SortOrder) -> Column:
        window = Window.partitionBy(*group_keys).orderBy(*ordering)
        return F.sum("_weight").over(window.rowsBetween(Window.unboundedPreceding, -1))

    # At most one row per partition, since only its first key can start in an earlier partition.
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(*partition_keys, sum_preceding(keys, ["_slice"]).alias("_carried"))
        .filter(F.isnotnull("_carried"))
    )
    local_sums = partitioned.withColumn(
        "_within", sum_preceding(partition_keys, order_by)
    )
    return (
        skew_safe_join(
            local_sums, F.broadcast(offsets), partition_keys, "left", null_safe=True
        )
        .withColumn(output_col, F.zeroifnull("_carried") + F.zeroifnull("_within"))
        .drop("_slice", "_weight", "_within", "_carried")
    )


def rank_distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *measures: Column,
    descending: bool = False
) -> DataFrame:
    """Rank the distinct values of `value_col` within each key.

    Returns one row per key and value, with `ties` (rows with that value), `before` (rows that sort
    ahead of it), `size` (total rows for the key) and any additional `measures`.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("ties"), *measures
    )
    order_by = [F.desc(value_col) if descending else F.asc(value_col)]
    ranked = with_exclusive_running_sum(
        value_counts, keys, order_by, F.col("ties"), "before"
    )
    group_sizes = ranked.groupBy(*keys).agg(F.sum("ties").alias("size"))
    if not keys:
        return ranked.withColumn("size", group_sizes.scalar())
    return skew_safe_join(ranked, group_sizes, list(keys), null_safe=True)


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate `rank_distinct_values` output to the value at 1-based rank `ceil(position)`."""
    return F.min(F.when(F.col("before") + F.col("ties") >= position, F.col(value_col)))


def median_of(value_col: str) -> Column:
    """Aggregate `rank_distinct_values` output to the exact median.

    For an even row count, this is the mean of the two middle values.
    """
    size = F.col("size")
    return (value_at(value_col, size / 2) + value_at(value_col, (size + 1) / 2)).cast(
        "double"
    ) / 2
