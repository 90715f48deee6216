"""Deduplicate lines shared by many documents, using only built-in Spark functions.

Texts are split on newlines; a null or empty text is one empty line. A line's deduplication key is
the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least `min_length` code
points and occurs in at least `min_docs` documents, its lines are kept only in the one with the
largest `doc_id`. Rows with the same id count as one document, and a null id sorts lowest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmart.llm.documents import (
    WHITESPACE,
    wrap_docs,
    row_key,
    unwrap_docs,
    text_or_empty,
)
from patronmart.llm.line_runs import HASH_COLUMNS, LineIndex
from patronmart.operators.joins import skew_safe_join, bloom_filtered_join
from patronmart.sinks.scratch import new_scratch_folder, written

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def dedup_lines(
    docs: DataFrame, min_docs: int = 5, min_length: int = 40, batches: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, original `n_lines`, `n_dropped` and deduplicated `text`."""
    marked_docs = _mark_common_lines(docs, min_docs, min_length, batches)
    text = F.coalesce("doc.text", F.lit(""))
    return marked_docs.select(
        "doc.doc_id",
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
        F.coalesce("new_text", text).alias("text"),
    )


def strip_common_lines(
    docs: DataFrame, min_docs: int = 5, min_length: int = 40, batches: int = 4
) -> DataFrame:
    """Remove common lines from `docs`. Rows with no lines to remove are returned unchanged."""
    return unwrap_docs(
        _mark_common_lines(docs, min_docs, min_length, batches), "new_text"
    )


def strip_new_batch(
    docs: DataFrame, index: LineIndex, batch_id: int, min_length: int = 40
) -> DataFrame:
    """Add a batch of new documents to a persistent `index` and strip lines that are now common.

    Earlier batches are not reprocessed, so they keep lines that were rare when they were ingested.
    """
    lines = written(hash_lines(docs, min_length))
    index.add(lines, batch_id)
    return unwrap_docs(_apply_line_index(docs, lines, index), "new_text")


def hash_lines(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """Return the `position` and 128-bit hash of each line whose key meets `min_length`."""
    split_docs = docs.select(row_key(), F.split(text_or_empty(), "\n").alias("lines"))
    lines = split_docs.select(
        "row_key", F.posexplode("lines").alias("position", "line")
    )
    line = F.col("line")
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = F.length(line) == F.octet_length(line)
    dedup_key = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    hashes = [F.xxhash64(F.lit(name), "key").alias(name) for name in HASH_COLUMNS]
    return (
        lines.withColumn("line", F.btrim(line, F.lit(WHITESPACE)))
        .filter(F.length(line) >= min_length)
        .withColumn("key", dedup_key)
        .select("row_key", "row_key.doc_id", "position", *hashes)
    )


def _mark_common_lines(
    docs: DataFrame, min_docs: int, min_length: int, batches: int
) -> DataFrame:
    """Mark common lines after indexing all batches, so the result is independent of batching."""
    spark = docs.sparkSession
    lines = hash_lines(docs, min_length).withColumn(
        "batch", _batch_number(docs, batches)
    )
    lines = written(lines, partition_by="batch")
    index = LineIndex(spark, new_scratch_folder(spark), min_docs)
    for batch_id in range(batches):
        index.add(lines.filter(F.col("batch") == batch_id), batch_id)
    return _apply_line_index(docs, lines, index)


def _batch_number(docs: DataFrame, batches: int) -> Column:
    """Assign batches by descending `doc_id` quantile, so the index can prune common lines early."""
    if batches < 1:
        raise ValueError("batches must be at least 1")
    bounds = docs.approxQuantile("doc_id", [i / batches for i in range(batches)], 0.01)[
        1:
    ]
    return sum(
        (F.when(F.col("doc_id") < bound, 1).otherwise(0) for bound in bounds), F.lit(0)
    )


def _apply_line_index(docs: DataFrame, lines: DataFrame, index: LineIndex) -> DataFrame:
    """Return wrapped rows with `dropped` line positions and `new_text`, both null if unchanged."""
    dropped_positions = written(
        skew_safe_join(lines, index.common_lines(), HASH_COLUMNS)
        .filter(~F.equal_null("doc_id", "owner"))
        .groupBy("row_key")
        .agg(F.collect_set("position").alias("dropped"))
    )
    parts = F.col("parts")
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(parts) - 1), "dropped"
    )
    return (
        bloom_filtered_join(
            wrap_docs(docs, row_key()), dropped_positions, "row_key", "left"
        )
        .withColumn("parts", F.when(F.isnotnull("dropped"), F.split("doc.text", "\n")))
        .withColumn(
            "new_text",
            F.array_join(F.transform(retained_positions, lambda i: parts[i]), "\n"),
        )
    )
