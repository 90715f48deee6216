"""Pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the output of the previous stage. Its result is
materialized as Parquet, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from patronmart.llm.lines import strip_common_lines
from patronmart.llm.packing import pack_documents
from patronmart.llm.quality_rules import filter_by_quality
from patronmart.llm.reports import read_table
from patronmart.llm.secret_scan import redact_secrets
from patronmart.llm.simhash import drop_near_duplicates
from patronmart.sinks.scratch import written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, null and repetitive documents, and outliers within each language and source."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last. Keeps all rows."""
    return strip_common_lines(docs, min_docs=5, min_length=40)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials with a placeholder. Keeps all rows."""
    return redact_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 1,024 tokens."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet` in `sf_dir`. Empty input produces empty output."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
