"""Detect licences by hashing their canonical form, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, list markers,
copyright lines and equivalent spellings are ignored. Any other difference changes the hash, so a
modified licence is not mistaken for the original.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.llm.documents import row_key, text_or_empty
from patronmart.llm.license_texts import get_license_variants
from patronmart.operators.joins import skew_safe_join
from patronmart.sinks.scratch import written

# Maps equivalent spellings, or their stems, to the canonical form used for matching.
EQUIVALENTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "holder": "owner",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n]*?"
_COPYRIGHT = r"(?:copyright[ :]*(?:\(c\)|©|\d{4}|[\[<{])|(?:©|\(c\)) *\d{4})"
# The copyright holder ends at the end of the line, or at a full stop before a licence statement.
_HOLDER = r".*?(?:$|\. +(?=all rights|this |licen[cs]ed |released |distributed ))"
_LIST_MARKER = r"(?:\d{1,2}[.)]|[a-z]\)|[ivx]{2,4}\)) +(?=\S)"
_RIGHTS_RESERVED_MARKER = "allrightsreserved"
# To identify a licence, a paragraph must be unique to it and at least this long in canonical form.
_MIN_PARAGRAPH_LENGTH = 100


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each row's `doc_id`, full-text `license` match and all detected `licenses`.

    Without a full-text match, `licenses` comes from whole paragraphs and lines, such as headers
    and notices. `matches` lists every match with its `scope` and its line or paragraph index,
    `place`. If nothing matches, as with null or empty text, `license` is null and the arrays are
    empty. `catalogue` has (license, text) rows and defaults to the built-in catalogue.
    """
    if catalogue is None:
        catalogue = built_in_catalogue(docs.sparkSession)
    matches_by_row = (
        skew_safe_join(
            _hash_text_segments(docs, row_key()),
            written(license_digests(catalogue)),
            "digest",
        )
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("scope", "place", "license"))).alias(
                "matches"
            )
        )
    )
    matches = F.coalesce("matches", F.array())
    full_text_matches = F.filter(matches, lambda match: match.scope == "text")
    selected_matches = F.when(
        F.size(full_text_matches) > 0, full_text_matches
    ).otherwise(matches)
    return skew_safe_join(
        docs.select("doc_id", row_key()), matches_by_row, "row_key", "left"
    ).select(
        "doc_id",
        F.get(full_text_matches, 0).license.alias("license"),
        F.sort_array(F.array_distinct(selected_matches.license)).alias("licenses"),
        matches.alias("matches"),
    )


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return (license, text) rows for common open licences. Union with your own to extend them."""
    schema = "array<struct<license string, text string>>"
    rows = F.from_json(F.lit(json.dumps(get_license_variants())), schema)
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def license_digests(catalogue: DataFrame) -> DataFrame:
    """Return the `digest` of each full text and long paragraph that is unique to one `license`."""
    scope = F.col("scope")
    is_distinctive = (scope == "text") | (scope == "paragraph") & (
        F.length("unit") >= _MIN_PARAGRAPH_LENGTH
    )
    return (
        _hash_text_segments(catalogue, F.col("license"))
        .filter(is_distinctive)
        .groupBy("digest")
        .agg(F.min("license").alias("license"), F.max("license").alias("last"))
        .filter(F.col("license") == F.col("last"))
        .drop("last")
    )


def canonicalize_lines(text: Column) -> Column:
    """Convert text to canonical form, preserving newlines."""
    ignore_pattern = f"{_LINE_START}(?:{_COPYRIGHT}{_HOLDER}|{_LIST_MARKER})"
    text = F.regexp_replace(F.lower(text), ignore_pattern, "")
    for spelling, replacement in EQUIVALENTS.items():
        text = F.replace(text, F.lit(spelling), F.lit(replacement))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _hash_text_segments(texts: DataFrame, key: Column) -> DataFrame:
    """Compute a `digest` for the full text, each paragraph and each line, skipping empty ones."""
    canonical = F.col("canonical")
    paragraphs = F.split(F.btrim(canonical, F.lit("\n")), "\n\n+")
    scopes = {
        "text": F.array(canonical),
        "paragraph": paragraphs,
        "line": F.split(canonical, "\n"),
    }
    segments_by_scope = F.map_from_arrays(
        F.lit(list(scopes)), F.array(*scopes.values())
    )
    canonical_texts = texts.select(
        key, canonicalize_lines(text_or_empty()).alias("canonical")
    )
    key_name = canonical_texts.columns[0]

    # Strip "All rights reserved" as part of a copyright line, but keep it as a standalone notice.
    single_line = F.replace("unit", F.lit("\n"), F.lit(""))
    segment = F.regexp_replace(
        single_line, f"^(.{{0,60}}?){_RIGHTS_RESERVED_MARKER}(?=.)", "$1"
    )
    return (
        canonical_texts.select(
            key_name, F.explode(segments_by_scope).alias("scope", "units")
        )
        .select(key_name, "scope", F.posexplode("units").alias("place", "unit"))
        .filter(F.col("unit").rlike("[^\n]"))
        .withColumn("digest", F.unhex(F.sha2(segment, 256)))
    )
