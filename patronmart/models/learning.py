"""Feature engineering, training and scoring helpers for Spark ML models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmart.functions.text import is_non_empty

# Hashing categories into a fixed number of buckets needs no vocabulary and handles unseen values.
CATEGORY_HASH_BUCKETS = 1024
# Ages outside this range come from placeholder birth dates.
VALID_AGE_RANGE = (10, 100)


def with_features(
    df: DataFrame, numeric_cols: Sequence[Column], categorical_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a `features` vector. Null numeric values become 0 and null categories are ignored."""
    numeric_features = {
        f"_x{n}": F.zeroifnull(x.cast("double")) for n, x in enumerate(numeric_cols)
    }
    input_cols = list(numeric_features)
    df = df.withColumns(numeric_features)
    if categorical_cols:
        input_cols.append("_hashed")
        hasher = FeatureHasher(inputCols=categorical_cols, outputCol="_hashed")
        df = hasher.setNumFeatures(CATEGORY_HASH_BUCKETS).transform(df)
    return (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(df)
        .drop(*input_cols)
    )


def with_probability(
    df: DataFrame, label_col: str, learn: Column, score: Column
) -> DataFrame:
    """Fit a logistic regression on the rows matching `learn`, and score those matching `score`.

    If the training set does not contain both classes, every row gets its Laplace-smoothed
    positive rate.
    """
    training_df = df.filter(learn).withColumn("label", F.col(label_col).cast("double"))
    scoring_df = df.filter(score)
    num_rows, num_positives = training_df.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_rows + 2))
        )
    model = LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4).fit(training_df)
    return model.transform(scoring_df).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def customer_profile_features(customers: DataFrame) -> DataFrame:
    """Return one row per customer code with birth date, skin type and reachability."""
    return customers.groupBy("customer").agg(
        F.max("birth").alias("birth"),
        F.max("skin_type").alias("skin_type"),
        F.max(is_non_empty("line_id")).alias("reachable"),
    )


def age_features(date_col: str) -> list[Column]:
    """Return a validity flag and the customer's age as of `date_col`, null if invalid."""
    age = F.year(date_col) - F.year("birth")
    is_valid = age.between(*VALID_AGE_RANGE)
    return [is_valid, F.when(is_valid, age)]


def damped(amount: Column | str) -> Column:
    """Log-transform a count or amount, floored at 0, so that shared accounts cannot dominate."""
    return F.log1p(F.greatest(amount, F.lit(0)))
