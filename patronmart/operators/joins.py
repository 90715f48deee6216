"""Equi-joins for skewed keys and for wide rows with a low match rate."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Bloom filter has at most 2^20 64-bit words. Each key sets four bits in a single word.
_WORD_NUMBER_BITS = 20
_BITS_PER_KEY = 4


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | list[str],
    how: str = "inner",
    null_safe: bool = False,
    scatter_by: Sequence[str] = (),
) -> DataFrame:
    """Join `left` to `right` on `keys`, allowing skewed keys to be split across tasks.

    Spark broadcasts a side that is under the broadcast threshold. Otherwise, adaptive query
    execution (AQE) splits skewed partitions, but only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. A plain join to an aggregate, or
    one followed by a groupBy on the join key, violates these conditions and sends a hot key to one
    task. Also joining on the key hash satisfies both, and lets sorts compare numbers, not strings.

    `how` is inner, left, left_semi or left_anti. With `null_safe`, null keys match each other.
    Otherwise they never match and can go to any partition, so rows whose first key is null can be
    salted with the `scatter_by` columns to distribute them across tasks.
    """
    keys = [keys] if isinstance(keys, str) else keys
    right_keys = {key: f"_table_{key}" for key in keys}
    # xxhash64 ignores nulls, so the salts do not change the hash of rows with a non-null key.
    salts = [
        F.when(F.isnull(keys[0]), F.col(name)) for name in scatter_by if not null_safe
    ]
    conditions = [F.xxhash64(*keys, *salts) == F.xxhash64(*right_keys.values())]
    for key, right_key in right_keys.items():
        conditions.append(
            F.equal_null(key, right_key)
            if null_safe
            else F.col(key) == F.col(right_key)
        )
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def split_by_bloom_filter(
    left: DataFrame, right: DataFrame, keys: str | list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `left`, without shuffling it, into possible matches and non-matches against `right`.

    Only a bounded-size Bloom filter of the keys is broadcast. Its false positive rate is about 5%
    at ten million keys and rises beyond that, but there are no false negatives.
    Null is treated as a regular key value. Both inputs must be deterministic across reads.
    """
    key_hash = F.xxhash64(*([keys] if isinstance(keys, str) else keys))
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_NUMBER_BITS)
    bit_positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    ]
    key_mask = functools.reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom = F.broadcast(
        right.groupBy(word_index.alias("_word")).agg(F.bit_or(key_mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return left.join(bloom, might_match, "left_semi"), left.join(
        bloom, might_match, "left_anti"
    )


def bloom_filtered_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | list[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join like `skew_safe_join`, shuffling only the `left` rows that pass a Bloom filter.

    Left and anti joins scan `left` a second time to add back the rows the filter rejected.
    """
    candidates, unmatched = split_by_bloom_filter(left, right, keys)
    joined = skew_safe_join(candidates, right, keys, how, null_safe)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)
