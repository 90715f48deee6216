"""Reject documents that are outliers among their language and source, in built-in functions only.

Words are runs of anything but ASCII white space. Two fixed rules come first: a document fails with
fewer than `MIN_WORDS` words, as every null or empty text does, or with too many repeated ones. The
others are judged by the robust Mahalanobis distance of their statistics from their peers'.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmart.llm.documents import (
    WORD_PATTERN,
    wrap_docs,
    let,
    row_key,
    unwrap_docs,
    text_or_empty,
)
from patronmart.llm.mcd import chi_squared_quantile, fit_mcd, squared_distance
from patronmart.operators.joins import skew_safe_join, bloom_filtered_join
from patronmart.sinks.scratch import written

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

# The shares that are judged, as (part, whole, unit). Their square roots are measured in the unit,
# which is the least spread that any group is granted, however alike its documents are.
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.045),
    ("n_capitals", "word_chars", 0.11),
    ("n_non_letters", "word_chars", 0.13),
    ("n_dup_lines", "n_lines", 0.18),
    ("n_repeat_words", "n_words", 0.22),
)
LOG_WORD_LENGTH_UNIT = 0.15
_DIMENSIONS = len(RATIO_FEATURES) + 1

# A document's peers, from the widest to the closest.
_PEER_GROUPINGS = ((), ("lang",), ("lang", "source"))


def evaluate_quality(
    docs: DataFrame, confidence: float = 0.999, min_peers: int = 30
) -> DataFrame:
    """Per row: `doc_id`, the `text_statistics`, the squared `distance` and whether it is `kept`.

    A row is kept if it passes the fixed rules and lies within the chi-squared quantile for
    `confidence`. Models are fitted on all rows that pass, with copies counted once. A null `lang`
    or `source` is a value like any other. A group with fewer than `min_peers` borrows the model of
    its language, or else of the corpus; if that is too small as well, only the fixed rules apply.
    """
    return _apply_quality_rules(docs, confidence, min_peers).drop(
        "row_key", "lang", "source"
    )


def filter_by_quality(
    docs: DataFrame, confidence: float = 0.999, min_peers: int = 30
) -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps."""
    rejected = (
        _apply_quality_rules(docs, confidence, min_peers)
        .filter(~F.col("kept"))
        .select("row_key")
    )
    rows = wrap_docs(docs, row_key("lang", "source"))
    return unwrap_docs(
        bloom_filtered_join(rows, written(rejected.distinct()), "row_key", "left_anti")
    )


def text_statistics(docs: DataFrame, *carried: Column | str) -> DataFrame:
    """The `carried` columns, counts over the whole text, and `base_failed` for the fixed rules.

    `word_chars` are the code points in words. `n_lines` are the lines with a word, `n_dup_lines`
    those of them that equal an earlier one, and `n_repeat_words` the words inside any window of
    eight that occurs twice or more.
    """
    text = F.col("_text")
    words = F.col("_words")
    lines = F.col("_lines")
    parts = {
        "_words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
    }
    n_words = F.col("n_words")
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return (
        docs.select(*carried, text_or_empty().alias("_text"))
        .withColumns(parts)
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("base_failed", (n_words < MIN_WORDS) | repetitive)
        .drop("_text", *parts)
    )


def _count_repeated_words(words: Column) -> Column:
    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(0), n_windows - 1)

    def spelled(start: Column) -> Column:
        text = F.concat_ws(" ", *(words[start + n] for n in range(WINDOW_WORDS)))
        return F.struct(text.alias("text"), start.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(item: Column, n: Column) -> Column:
            return item.text.isin(
                F.get(ordered, n - 1).text, F.get(ordered, n + 1).text
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(found: Column) -> Column:
        gains = F.transform(
            found, lambda at, n: F.least(at - F.get(found, n - 1), width)
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    width = F.lit(WINDOW_WORDS)
    # Hashes only spare the sort where no window repeats. Repeats are decided on the words.
    hashes = F.slice(_window_hashes(words, WINDOW_WORDS), 1, n_windows)
    count = let(
        let(F.sort_array(F.transform(starts, spelled)), repeated_starts), covered
    )
    all_differ = F.size(F.array_distinct(hashes)) == n_windows
    return F.when(n_windows < 2, 0).when(all_differ, 0).otherwise(count)


def _window_hashes(words: Column, width: int) -> Column:
    """A hash of the `width` words from each word on, made from those of the two halves."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    step = width // 2

    def doubled(halves: Column) -> Column:
        later = F.slice(halves, step + 1, F.size(halves))
        return F.zip_with(
            halves, later, lambda one, two: F.shiftleft(one, step).bitwiseXOR(two)
        )

    return let(_window_hashes(words, width - step), doubled)


def _point() -> Column:
    """The statistics, transformed to be roughly normal, each in its unit."""
    shares = [
        F.sqrt(F.col(part) / F.col(whole)) / unit
        for part, whole, unit in RATIO_FEATURES
    ]
    word_length = F.log(F.col("word_chars") / F.col("n_words")) / LOG_WORD_LENGTH_UNIT
    return F.when(~F.col("base_failed"), F.array(word_length, *shares))


def _group_key(columns: tuple[str, ...]) -> Column:
    return F.to_json(
        F.array(*(F.col(name).cast("string") for name in columns), F.lit(""))
    )


def _apply_quality_rules(
    docs: DataFrame, confidence: float, min_peers: int
) -> DataFrame:
    rows = written(
        text_statistics(docs, row_key("lang", "source"), "doc_id", "lang", "source")
    )
    judged = rows.withColumn("point", _point())
    distinct = (
        judged.filter(~F.col("base_failed"))
        .select("lang", "source", "point")
        .distinct()
    )
    groups = F.explode(F.array(*map(_group_key, _PEER_GROUPINGS))).alias("group")
    models = fit_mcd(
        written(distinct).select(groups, "point"), _DIMENSIONS, min_points=min_peers
    )

    offered = models.select("group", F.struct("centre", "precision").alias("offer"))
    of_corpus = offered.filter(F.col("group") == _group_key(())).select("offer")
    judged = judged.withColumn("model", of_corpus.scalar())
    for columns in _PEER_GROUPINGS[1:]:
        judged = skew_safe_join(
            judged.withColumn("group", _group_key(columns)), offered, "group", "left"
        )
        judged = judged.withColumn("model", F.coalesce("offer", "model")).drop("offer")
    model = F.col("model")
    distance = squared_distance(
        F.col("point"), model.centre, model.precision, _DIMENSIONS
    )
    is_ordinary = F.zeroifnull("distance") <= chi_squared_quantile(
        confidence, _DIMENSIONS
    )
    judged = judged.select(*rows.columns, distance.alias("distance"))
    return judged.withColumn("kept", ~F.col("base_failed") & is_ordinary)
