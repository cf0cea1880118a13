"""Clustering of entities into peer groups by their relative strengths and weaknesses."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.jobs import job
from civiclake.operators.frames import present
from civiclake.plans.dataset import Dataset
from civiclake.session import run_concurrently
from civiclake.sources.feeds import ASPECT_SCORES, ASPECTS, SURVEYS
from civiclake.workspace import materialize_and_measure

MIN_SURVEYS = 10
# k-means only converges to a local optimum, so keep the best of several initializations.
_KMEANS_RESTARTS = 4


@job
def entity_peer_groups(
    spark: SparkSession, data_dir: str, *, groups: int = 4
) -> DataFrame:
    """Cluster entities by their strong and weak service aspects, for peer comparison.

    Each entity's five mean scores are centered on their own average, so clusters reflect the score
    pattern rather than the overall level. Groups are numbered in order of their minimum entity id.
    """
    means_df, entity_count = materialize_and_measure(
        Dataset(spark, data_dir)
        .clean(SURVEYS)
        .filter(present("entity_id", *ASPECT_SCORES))
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("surveys"),
            *[
                F.avg(score).alias(aspect)
                for score, aspect in zip(ASPECT_SCORES, ASPECTS)
            ],
        )
        .filter(F.col("surveys") >= MIN_SURVEYS),
        "aspect-means",
        F.count("*"),
    )
    if entity_count == 0:
        return means_df.withColumn("peer_group", F.lit(None).cast("int"))
    entity_mean = F.expr(f"({' + '.join(ASPECTS)}) / {len(ASPECTS)}")
    features = array_to_vector(
        F.array(*[F.col(aspect) - entity_mean for aspect in ASPECTS])
    )
    features_df = means_df.withColumn("features", features)

    clustered_df = _best_clustering(features_df, groups).transform(features_df)
    min_ids = (
        clustered_df.groupBy("prediction")
        .agg(F.min("entity_id").alias("first"))
        .collect()
    )
    cluster_order = [
        row.prediction for row in sorted(min_ids, key=lambda row: row.first)
    ]
    group_number = F.array_position(F.lit(cluster_order), F.col("prediction")).cast(
        "int"
    )
    return clustered_df.select(*means_df.columns, group_number.alias("peer_group"))


def _best_clustering(features_df: DataFrame, groups: int) -> KMeansModel:
    """Return the k-means fit with the most non-empty clusters, then the lowest training cost."""

    def fit(seed: int) -> tuple[int, float, KMeansModel]:
        # The default solver fails when there are fewer distinct points than clusters.
        model = KMeans(k=groups, seed=seed, initSteps=3, maxIter=100, solver="row").fit(
            features_df
        )
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        return -non_empty_count, model.summary.trainingCost, model

    results = run_concurrently(features_df.sparkSession, fit, range(_KMEANS_RESTARTS))
    return min(results, key=lambda result: result[:2])[2]
