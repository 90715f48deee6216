"""Shard rows with jump consistent hashing, using only built-in Spark functions.

Implements Lamping and Veach, "A fast, minimal memory, consistent hash algorithm" (2014).
It needs no lookup table, and scaling from n to n + 1 shards moves only the rows of the new shard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from patronmart.llm.documents import wrap_docs

# The multiplier of the algorithm's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757
# A key needs about ln(num_shards) jumps. The job fails if any key exceeds this limit.
_MAX_JUMPS = 128
_LOW_32_MASK = (1 << 32) - 1


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a non-null long `key` to a shard id from 0 to `num_shards` - 1."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError("shards must be a positive 32-bit number")

    def make_state(random: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            random.alias("random"), shard.alias("shard"), target.alias("target")
        )

    def jump(state: Column, _: Column) -> Column:
        stride = F.lit(float(1 << 31)) / (F.shiftrightunsigned(state.random, 33) + 1)
        next_state = make_state(
            _next_random(state.random),
            state.target,
            F.floor((state.target + 1) * stride),
        )
        return F.when(state.target < num_shards, next_state).otherwise(state)

    def extract_shard(state: Column) -> Column:
        convergence_error = F.raise_error("a key did not settle on a shard")
        return F.when(state.target >= num_shards, state.shard.cast("int")).otherwise(
            convergence_error
        )

    zero = F.lit(0).cast("long")
    iterations = F.array_repeat(zero, min(num_shards, _MAX_JUMPS))
    return F.aggregate(
        iterations, make_state(_next_random(key), zero, zero), jump, extract_shard
    )


def compute_shard_id(df: DataFrame, num_shards: int, key: str = "doc_id") -> Column:
    """Return each row's shard id. Integer keys are used as is, others hashed, and nulls set to 0."""
    is_integer = isinstance(df.select(key).schema[0].dataType, IntegralType)
    numeric_key = F.col(key).cast("long") if is_integer else F.xxhash64(key)
    return jump_hash(F.when(F.isnull(key), 0).otherwise(numeric_key), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace the columns `shard` and `slot`, the row's index within its shard.

    Slots are contiguous from 0 and ordered by a hash of `doc_id`, giving each shard a deterministic
    pseudorandom order. Duplicate rows get consecutive slots. Rows are numbered per slice of the
    hash range, so neither a whole shard nor a skewed `key` has to go through a single task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = max(1, (8 * num_partitions // num_shards).bit_length())
    # Hash rows with a null id by their content to avoid skew.
    sort_hash = F.xxhash64(
        "doc_id", F.when(F.isnull("doc_id"), F.struct("*").cast("string"))
    )
    sharded = wrap_docs(
        df,
        compute_shard_id(df, num_shards, key).alias("shard"),
        sort_hash.alias("draw"),
    )
    sharded = sharded.withColumn("slice", F.shiftright("draw", 64 - slice_bits))

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("slice"))
    slice_sizes = sharded.groupBy("shard", "slice").count()
    slice_offsets = slice_sizes.select(
        "shard", "slice", (running_count - F.col("count")).alias("first")
    )
    slice_window = Window.partitionBy("shard", "slice").orderBy("draw", "doc.doc_id")
    numbered = sharded.withColumn("place", F.row_number().over(slice_window) - 1)
    slot = F.col("first") + F.col("place")
    doc = F.col("doc").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        numbered.join(slice_offsets, ["shard", "slice"])
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard, with one range of slots per file."""
    sharded = assign_shards(df, num_shards, key).repartitionByRange("shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding moves, with their old `shard` and new `grown_shard`."""
    shard_columns = {
        "shard": compute_shard_id(df, num_shards, key),
        "grown_shard": compute_shard_id(df, new_num_shards, key),
    }
    return df.withColumns(shard_columns).filter(F.col("shard") != F.col("grown_shard"))


def _next_random(value: Column) -> Column:
    """Compute `value * MULTIPLIER + 1` mod 2**64 in 32-bit halves to avoid ANSI overflow errors."""
    # With a signed lower half, every partial product fits in a long.
    low_factor = (MULTIPLIER + (1 << 31) & _LOW_32_MASK) - (1 << 31)
    high_factor = (MULTIPLIER - low_factor) >> 32
    low = value.bitwiseAND(_LOW_32_MASK)
    high = F.shiftright(value, 32)
    result_low = low * low_factor + 1
    result_high = F.shiftright(result_low, 32) + low * high_factor + high * low_factor
    return F.shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_LOW_32_MASK))
