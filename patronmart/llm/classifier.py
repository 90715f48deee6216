"""Score document quality with positive-unlabelled (PU) learning on trusted and web text."""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmart.llm.documents import text_or_empty
from patronmart.llm.pu_learning import PuModel, fit_pu
from patronmart.sinks.scratch import written

# Character classes whose relative frequencies in a text are used as features.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "#*$%&",
    "|<>=_~^\\",
    "()[]{}",
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for char_class in CHARACTER_CLASSES]
        for byte in range(256)
    ],
    float,
)


def train_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, **options
) -> PuModel:
    """Train a quality model on trusted and unlabelled corpora. `options` are passed to `fit_pu`."""
    return fit_pu(
        written(text_features(trusted)), written(text_features(unlabelled)), **options
    )


def score_quality(docs: DataFrame, model: PuModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1 that depends only on the text."""
    return score_features(text_features(docs), model)


def score_features(features: DataFrame, model: PuModel) -> DataFrame:
    """Score rows like `score_quality`, using precomputed `text_features`."""
    return features.select("doc_id", model.score(F.col("features")).alias("score"))


def text_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `features`, the square roots of language-agnostic ratios.

    The features cover character classes, word, trigram and line repetition, and inverse length.
    Null or empty text has the maximum inverse length and zero for every other feature.
    """

    @F.arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_features(text.as_py()) for text in texts], pa.list_(pa.float32())
        )

    return docs.select(
        "doc_id", featurize(text_or_empty().cast("binary")).alias("features")
    )


def _extract_features(content: bytes) -> np.ndarray:
    words = content.lower().split()
    word_counts = Counter(words)
    num_words = max(len(words), 1)
    byte_counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    ratios = [
        *byte_counts @ _BYTE_CLASS_MATRIX / max(len(content), 1),
        (max(word_counts.values(), default=1) - 1) / num_words,
        1 - math.log1p(len(word_counts)) / math.log1p(num_words) if words else 0,
        _duplicate_ratio(list(zip(words, words[1:], words[2:]))),
        _duplicate_ratio([line for line in content.split(b"\n") if line.strip()]),
        1 / (len(words) + 1),
    ]
    return np.sqrt(ratios).astype(np.float32)


def _duplicate_ratio(items: list) -> float:
    return 1 - len(set(items)) / len(items) if items else 0
