"""Reports that run each operator on a folder of Parquet tables with its production parameters.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding). Reports return hashes instead of full text for comparing runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.llm import pieces
from patronmart.llm.classifier import score_features, text_features
from patronmart.llm.documents import text_or_empty
from patronmart.llm.embeddings import semantic_groups
from patronmart.llm.licenses import scan_licenses
from patronmart.llm.lines import dedup_lines
from patronmart.llm.packing import pack_documents
from patronmart.llm.pu_learning import fit_pu
from patronmart.llm.quality_rules import evaluate_quality
from patronmart.llm.secret_scan import PATTERNS, find_secrets
from patronmart.llm.sharding import assign_shards, compute_shard_id
from patronmart.llm.simhash import simhash_groups
from patronmart.sinks.scratch import written

SHARDS = 24
RECORD_HEADER_BYTES = 8
QUALITY_THRESHOLD = 0.3

# DuckDB SQL equivalent of `line_dedup_report`, run against a `documents` view.
LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS position, unnest(parts) AS line FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT keyed.*, coalesce(doc_id <> owner, false) AS dropped
    FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT dropped), ''))
        AS kept_sha256
FROM marked GROUP BY doc_id
"""


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and hash each document's plaintext secret spans, and list them with the encoded ones."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plaintext_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    plaintext_spans = F.filter("spans", lambda span: ~span.encoded)
    return find_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(plaintext_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plaintext_spans)).cast("long").alias("n_encoded"),
    )


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it is an inlier for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_table(spark, folder))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def simhash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_groups(read_table(spark, folder), shingle_words=4, max_distance=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a PU model that uses only the positive quality labels.

    A fifth of the documents are held out, with both their labels and text excluded from training.
    """
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    features = written(text_features(read_table(spark, folder)))
    unlabelled = features.filter(~is_held_out)
    positive_labels = read_table(spark, folder, "labels").filter(F.col("quality") == 1)
    model = fit_pu(
        written(unlabelled.join(positive_labels, "doc_id", "left_semi")), unlabelled
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_features(features, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def embedding_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, group and whether it is the group representative."""
    return semantic_groups(read_table(spark, folder, "embeddings"), threshold=0.9)


def sentencepiece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded = pieces.encode(read_table(spark, folder), verify=True)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines that deduplication removes from each document, and hash the remaining text."""
    deduplicated = dedup_lines(read_table(spark, folder), min_docs=5, min_length=40)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence whose text each document matches, and any licences it declares."""
    return scan_licenses(read_table(spark, folder))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, shard and slot, and its shard after one more shard is added."""
    content = text_or_empty().cast("binary")
    records = read_table(spark, folder).select(
        "doc_id",
        (F.length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records, SHARDS).withColumn(
        "grown_shard", compute_shard_id(records, SHARDS + 1)
    )


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document piece to a 1,024-token sequence using best-fit packing."""
    return pack_documents(read_table(spark, folder), capacity=1024)
