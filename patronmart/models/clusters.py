"""Customer segmentation by purchase behavior."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmart.clock import today
from patronmart.functions.goods import is_makeup, is_skincare, is_subscription, is_trial
from patronmart.models.learning import with_features
from patronmart.plans.lines import lines_with_goods
from patronmart.plans.masters import filter_known_customers
from patronmart.rules import TOP_RANK
from patronmart.sinks.scratch import checkpoint
from patronmart.sources.tables import ShopTables, Source, open_tables

SHARE_CONDITIONS = {
    "skincare_share": is_skincare,
    "make_share": is_makeup,
    "trial_share": is_trial,
    "regular_share": is_subscription,
}
FEATURES = [*SHARE_CONDITIONS, "frequency"]


def build_purchase_features(tables: ShopTables, as_of: date) -> DataFrame:
    """Build five features in [0, 1] per customer: four order line shares and purchase frequency."""
    rank = F.least(F.count_distinct("order_date"), F.lit(TOP_RANK))
    features_df = (
        lines_with_goods(tables, as_of)
        .groupBy("customer")
        .agg(
            *[
                (F.count_if(condition()) / F.count("*")).alias(name)
                for name, condition in SHARE_CONDITIONS.items()
            ],
            (rank / TOP_RANK).alias("frequency"),
        )
    )
    return filter_known_customers(features_df, tables.customers).drop("customer_rows")


def customer_clusters(
    spark: SparkSession, source: Source, as_of: date | None = None, segments: int = 6
) -> DataFrame:
    """Cluster customers with k-means on product mix and purchase frequency."""
    as_of = as_of or today()
    features_df = checkpoint(build_purchase_features(open_tables(spark, source), as_of))
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    assembled_df = with_features(features_df, [F.col(name) for name in FEATURES])
    # The block solver fails when all customers have identical features.
    k_means = KMeans(
        k=segments, seed=0, maxIter=40, tol=0.003, solver="row", predictionCol="segment"
    )
    return k_means.fit(assembled_df).transform(assembled_df).drop("features")
