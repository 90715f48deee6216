"""Small test corpora. All texts, credentials and defects are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc row_key new_text dropped parts kept group item length position digest _text".split()

_SYLLABLES = "ka lo mi nu pe ra si to vu é ße or an ith esh ul".split()


def prose(seed: int, num_words: int = 80) -> str:
    """Generate text from random synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        starts_sentence = not parts or "." in parts[-1]
        parts.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice([*" " * 20, ". ", ".\n"])
        )
    return "".join(parts).strip()


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blanks, duplicate texts and ids, and a very long text."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ÀB\u00a0cd\u2003É 😀\x00 x\x85y",
        "a\n\nA\r\n a\n",
    ]
    texts += [prose(1), prose(1), prose(2, 30_000), "=" * 3000, "漢字" * 700]
    duplicate_id_rows = [(20, prose(3)), (20, prose(3)), (20, prose(5))]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, prose(4)),
        (None, None),
        (-1, "x"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = True
) -> DataFrame:
    """Build documents from (doc_id, text[, lang, source]) rows, with optional conflicting columns."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    docs = spark.createDataFrame(padded_rows, SCHEMA).coalesce(2)
    return (
        docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
        if clashing
        else docs
    )


def normalize_rows(rows) -> list[str]:
    """Convert rows to sorted strings for null-safe, order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)


def min_component_ids(ids: list, is_linked) -> list:
    """Return the minimum non-null id in each node's connected component, by brute force."""
    components: list[set[int]] = []
    for node in range(len(ids)):
        adjacent = [
            comp for comp in components if any(is_linked(node, other) for other in comp)
        ]
        components = [comp for comp in components if comp not in adjacent] + [
            {node}.union(*adjacent)
        ]
    min_ids = {}
    for comp in components:
        non_null_ids = [ids[index] for index in comp if ids[index] is not None]
        min_ids |= dict.fromkeys(comp, min(non_null_ids, default=None))
    return [min_ids[index] for index in range(len(ids))]
