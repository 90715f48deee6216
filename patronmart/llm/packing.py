"""Distributed best-fit bin packing in bulk-synchronous steps. No task sees all items or sequences.

Each step range-sorts the pending items together with the gaps (remaining capacity) of the open
sequences, largest first, and computes a running sum of +1 per gap and -1 per item. As in bracket
matching, each item is then matched to the closest preceding gap at the same nesting level, which
is the tightest gap not already taken by a higher-ranked item.
"""

import functools
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronmart.llm.tokens import token_pieces
from patronmart.operators.joins import skew_safe_join
from patronmart.operators.ranking import first_per_key, with_exclusive_running_sum
from patronmart.sinks.scratch import written

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def pack_documents(
    docs: DataFrame, capacity: int = 1024, **tokenizer_options
) -> DataFrame:
    """Assign each piece from `token_pieces` a `sequence_id` and an `offset` in that sequence.

    Token ids are replaced by their checksum, `ids_crc32`, to keep shuffles small.
    Duplicate rows are each packed separately.
    """
    pieces = token_pieces(docs, capacity=capacity, **tokenizer_options)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).select(_PIECE_COLUMNS), capacity
    )


def build_packed_sequences(
    docs: DataFrame, capacity: int = 1024, **tokenizer_options
) -> DataFrame:
    """Build training sequences with concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    pieces = token_pieces(docs, capacity=capacity, **tokenizer_options)
    pieces = written(pieces.withColumn("ids_crc32", F.crc32("ids")))
    placements = pack_best_fit(pieces.select(_PIECE_COLUMNS), capacity)
    placed = skew_safe_join(
        placements,
        first_per_key(pieces, _PIECE_COLUMNS, ["ids"]),
        _PIECE_COLUMNS,
        null_safe=True,
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def pack_best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Pack items into sequences by best fit, adding `sequence_id` and `offset`.

    The job fails unless every `length` is between 1 and `capacity`. Ties are broken by the other
    columns. Each step shrinks the longest pending item or the largest gap by a constant factor, so
    the number of steps is logarithmic in the capacity and independent of the number of items.
    """
    length = F.col("length").cast("long")
    length_error = F.raise_error(f"every length must be from 1 to {capacity}")
    # Items longer than half the capacity cannot share a sequence, so each opens its own.
    opens_sequence = 2 * length > capacity
    initial_state = items.select(
        F.struct("*").alias("item"),
        F.when(length.between(1, capacity), length)
        .otherwise(length_error)
        .alias("length"),
        F.when(opens_sequence, F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.when(opens_sequence, capacity - length).alias("room"),
    )
    states, last_id = [written(initial_state)], 0
    while stats := _collect_packing_stats(states[-1], capacity):
        last_id = max(last_id, stats.last_id)
        states.append(
            written(
                _apply_placements(_sweep(states[-1], stats), stats, capacity, last_id)
            )
        )

    all_states = functools.reduce(DataFrame.unionByName, states)
    item = F.col("item").withField("sequence_id", all_states.sequence_id)
    item = item.withField("offset", F.col("offset")).alias("item")
    placed = all_states.filter(F.isnotnull("item") & F.isnotnull("sequence_id"))
    return placed.select(item).select("item.*")


class _PackingStats(NamedTuple):
    """Summary statistics for one packing step.

    `patience` is a length threshold. Unmatched items longer than it open a new sequence, and the
    rest stay pending.
    """

    shortest: int
    longest: int
    patience: int
    last_id: int


def _collect_packing_stats(state: DataFrame, capacity: int) -> _PackingStats | None:
    """Return statistics for a packing state, or None if no items are pending.

    Collects at most two rows per size. A state contains placed and pending items, and one row per
    open sequence stores its remaining capacity in `room`.
    """
    is_pending = F.isnull("sequence_id")
    size = F.when(is_pending, F.col("length")).otherwise(F.zeroifnull("room"))
    size_classes = (
        state.groupBy(is_pending.alias("waits"), size.alias("size"))
        .agg(F.sum(size).alias("volume"), F.max("sequence_id").alias("last_id"))
        .collect()
    )
    item_volumes = {row.size: row.volume for row in size_classes if row.waits}
    gap_volumes = {row.size: row.volume for row in size_classes if not row.waits}
    if not item_volumes:
        return None
    threshold = max(item_volumes) // 2
    # Large gaps may still have capacity after the sweep. If there are too few short items to fill
    # them, keep longer items pending so they can use that capacity too.
    spare_capacity = sum(
        volume for gap, volume in gap_volumes.items() if gap >= max(item_volumes)
    )
    short_item_volume = sum(
        volume for length, volume in item_volumes.items() if length <= threshold
    )
    if spare_capacity > short_item_volume + 2 * capacity:
        threshold = max(gap_volumes) // 2
    return _PackingStats(
        min(item_volumes),
        max(item_volumes),
        threshold,
        max(row.last_id or 0 for row in size_classes),
    )


def _sweep(state: DataFrame, census: _PackingStats) -> DataFrame:
    """Match pending items to gaps and return the rows for both.

    A matched item inherits the `sequence_id` and `room` of its gap.
    """
    pending = state.filter(F.isnull("sequence_id")).select("item", "length")
    # Give each gap one slot per item it is guaranteed to fit, so small items fill it in few steps.
    slots = F.sequence(
        F.lit(1), F.greatest(F.floor(F.col("room") / census.longest), F.lit(1))
    )
    gaps = state.filter(F.col("room") >= census.shortest)
    gaps = gaps.select("sequence_id", "room", F.explode(slots).alias("seat"))

    is_gap = F.isnull("item")
    sort_key = F.when(is_gap, -2 * F.col("room")).otherwise(1 - 2 * F.col("length"))
    combined = pending.unionByName(gaps, allowMissingColumns=True).withColumn(
        "position", sort_key
    )
    order_by = ["position", "sequence_id", "seat", "item"]
    running_sums = with_exclusive_running_sum(
        combined, [], order_by, F.when(is_gap, 1).otherwise(-1), "level"
    )

    level_window = Window.partitionBy("level").orderBy("position")
    match_columns = {
        name: F.when(is_gap, F.col(name)).otherwise(F.lag(name).over(level_window))
        for name in ("sequence_id", "room")
    }
    with_levels = running_sums.withColumn("level", F.col("level") + is_gap.cast("int"))
    return with_levels.withColumns(match_columns).filter(~is_gap | (F.col("seat") == 1))


def _apply_placements(
    matched: DataFrame, census: _PackingStats, capacity: int, last_id: int
) -> DataFrame:
    """Open sequences for the longest unmatched items, then compute offsets and remaining capacity."""
    length = F.col("length")
    # Unmatched items have levels 0, -1, -2 and so on, which ranks them by length.
    rank = -F.col("level")
    items_per_sequence = F.floor(capacity / length)
    new_sequence_id = (
        last_id + F.floor(rank / items_per_sequence) * capacity + items_per_sequence
    )
    assigned = matched.withColumns(
        {
            "sequence_id": F.coalesce(
                "sequence_id", F.when(length > census.patience, new_sequence_id)
            ),
            "room": F.coalesce("room", F.lit(capacity)),
            "length": F.zeroifnull(length),
        }
    )
    sequence_window = Window.partitionBy(F.coalesce("sequence_id", F.col("level") - 1))
    sequence_window = sequence_window.orderBy("position", "level")
    remaining = F.col("room") - F.sum(length).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_last = F.isnotnull("sequence_id") & F.isnull(
        F.lead("level").over(sequence_window)
    )
    next_state = assigned.select(
        "item",
        length,
        "sequence_id",
        (capacity - remaining - length).alias("offset"),
        F.when(is_last, remaining).alias("room"),
    )
    return next_state.filter(F.isnotnull("item") | F.isnotnull("room"))
