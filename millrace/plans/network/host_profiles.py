"""K-means clustering of hosts by traffic behaviour."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.commands import command
from millrace.operators.training import feature_vector, repartition_deterministically
from millrace.sources.files import read_table

FEATURE_COLUMNS = ("log_records", "log_peers", "log_ports", "log_bytes")
# A run converges once no centroid moves by more than this fraction of the features' overall standard deviation.
TOLERANCE = 0.002
KMEANS_RESTARTS = 6


def compute_host_features(records: DataFrame) -> DataFrame:
    """Compute log-scaled features per source host: flow count, distinct peers, distinct ports and mean flow size."""
    return (
        records.dropna(subset="ip_src")
        .groupBy("ip_src")
        .agg(
            F.log1p(F.count("*")),
            F.log1p(F.count_distinct("ip_dst")),
            F.log1p(F.count_distinct("port_dst")),
            F.log1p(F.avg(F.greatest("bytes", F.lit(0)))),
        )
        .toDF("ip_src", *FEATURE_COLUMNS)
    )


def _fit_centroids(host_features: DataFrame, clusters: int) -> list[list[float]]:
    """Run k-means with several seeds and return the centroids of the lowest-cost run, in ascending order.

    No hosts are sampled out. Hosts with identical features are collapsed into one point, weighted by their count.
    """
    distinct_features = host_features.groupBy(*FEATURE_COLUMNS).agg(
        F.count("*").alias("weight")
    )
    distinct_features, metrics = storage.stage_with_metrics(
        distinct_features,
        count=F.count("*"),
        variance=sum(map(F.var_pop, FEATURE_COLUMNS)),
    )
    if metrics["count"] < 2:
        # Spark's k-means fails with fewer than two distinct points.
        return [
            list(point)
            for point in distinct_features.select(*FEATURE_COLUMNS).collect()
        ]
    points = (
        repartition_deterministically(
            distinct_features, FEATURE_COLUMNS, metrics["count"]
        )
        .select(feature_vector(FEATURE_COLUMNS), "weight")
        .persist()
    )
    tolerance = TOLERANCE * metrics["variance"] ** 0.5

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=clusters, seed=seed, weightCol="weight", maxIter=50, tol=tolerance
        ).fit(points)
        return model.summary.trainingCost, sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )

    wrap_thread_target = inheritable_thread_target(host_features.sparkSession)
    try:
        with ThreadPoolExecutor(KMEANS_RESTARTS) as pool:
            futures = [
                pool.submit(wrap_thread_target(fit_kmeans), seed)
                for seed in range(KMEANS_RESTARTS)
            ]
        return min(future.result() for future in futures)[1]
    finally:
        points.unpersist()


def cluster_hosts(records: DataFrame, clusters: int = 5) -> DataFrame:
    """Return each source host's features and nearest ``cluster``. Clusters are numbered by ascending flow count."""
    host_features = storage.stage(compute_host_features(records))

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(name) - value) ** 2 for name, value in zip(FEATURE_COLUMNS, centroid)
        )

    distances = F.array(
        *map(squared_distance, _fit_centroids(host_features, clusters))
    ).cast("array<double>")
    return host_features.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


@command
def host_behaviour_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster source hosts by their traffic profile."""
    return cluster_hosts(read_table(spark, data_dir, "flow_records"), clusters)
