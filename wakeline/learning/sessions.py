"""Unsupervised clustering of sessions into movement styles."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.tracks import SESSION_KEYS
from wakeline.plans.lineage import computed_once
from wakeline.sinks.tables import overwrite_table

STYLE_FEATURES = ("mean_speed_kmh", "max_speed_kmh", "pause_share", "turn_share")


def cluster_sessions(
    summaries: DataFrame,
    output_dir: str,
    num_clusters: int = 6,
    min_fixes: int = 10,
    num_restarts: int = 4,
) -> DataFrame:
    """Cluster the output of `summarize_sessions` into movement styles using k-means on standardized features.

    Saves the centres of the lowest-cost restart to `output_dir/centres`, each with the scaling parameters.
    """
    sessions = computed_once(
        summaries.where(
            (F.col("fixes") >= min_fixes) & F.col("mean_speed_kmh").isNotNull()
        )
        .withColumns(
            {
                "pause_share": F.col("pauses") / F.col("fixes"),
                "turn_share": F.col("turns") / F.col("fixes"),
            }
        )
        .select(*SESSION_KEYS, *STYLE_FEATURES)
    )
    stddev_exprs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(1.0)
        for name in STYLE_FEATURES
    ]
    count, means, stddevs = sessions.agg(
        F.count("*"), F.array(*map(F.avg, STYLE_FEATURES)), F.array(*stddev_exprs)
    ).first()
    if count == 0:
        return sessions.withColumn("cluster_no", F.lit(0))

    train_df = sessions.select(
        array_to_vector(F.array(*_standardize_features(means, stddevs))).alias(
            "features"
        )
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=30, tol=0.005)
        for seed in range(num_restarts)
    ]
    with ThreadPoolExecutor(num_restarts) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(train_df.sparkSession)(kmeans.fit), train_df
            )
            for kmeans in estimators
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    centres = F.lit([centre.tolist() for centre in best_model.clusterCenters()])
    centres_df = sessions.sparkSession.range(1).select(
        F.posexplode(centres).alias("cluster_no", "centre"),
        F.lit(means).alias("means"),
        F.lit(stddevs).alias("deviations"),
    )
    return assign_styles(sessions, overwrite_table(centres_df, f"{output_dir}/centres"))


def assign_styles(sessions: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the `cluster_no` of the nearest centre. `centres` is the small table saved by `cluster_sessions`."""

    def build_distance_struct(centre_row) -> Column:
        scaled = _standardize_features(centre_row.means, centre_row.deviations)
        squared_distance = sum(
            F.pow(value - coordinate, 2.0)
            for value, coordinate in zip(scaled, centre_row.centre)
        )
        return F.struct(
            squared_distance.alias("squared"),
            F.lit(centre_row.cluster_no).alias("cluster_no"),
        )

    return sessions.withColumn(
        "cluster_no",
        F.array_min(F.array(*map(build_distance_struct, centres.collect())))[
            "cluster_no"
        ],
    )


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(STYLE_FEATURES, means, stddevs)
    ]
