"""K-means clustering of clients into peer groups by product mix."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.concurrency import run_concurrently
from swingwatch.functions.products import SEGMENTS
from swingwatch.plans.warehouse import Warehouse
from swingwatch.sources.shared import materialize
from swingwatch.sources.tables import Source

NAMED_PRODUCTS = tuple(
    product for products in SEGMENTS.values() for product in products
)

# K-means can converge to a poor local optimum, so keep the best of several seeded runs.
NUM_RESTARTS = 3

# K-means stops once assignments are stable. This only guards against endless rounding oscillation.
MAX_ITERATIONS = 100_000

MIN_TASKS = 4
CLIENTS_PER_TASK = 250_000


def client_mix_clusters(
    spark: SparkSession, source: Source, *, groups: int = 4
) -> DataFrame:
    """Cluster clients by their share of claim rows in each named product and in all others.

    ``distance`` is the Euclidean distance from a client's product mix to its cluster centroid.
    """
    count_exprs = {
        f"product_{index}": F.col("product").eqNullSafe(product).cast("int")
        for index, product in enumerate(NAMED_PRODUCTS)
    }
    totals_df = (
        Warehouse.open(spark, source).eligible_claims().totals("client", **count_exprs)
    )
    row_counts = [
        *map(F.col, count_exprs),
        F.col("fact_rows") - sum(map(F.col, count_exprs)),
    ]
    mix = F.array(*(row_count / F.col("fact_rows") for row_count in row_counts)).alias(
        "mix"
    )
    clients_df = materialize(totals_df.select("client", "fact_rows", mix))

    def distance_to(centroid: list[float]) -> Column:
        return F.sqrt(
            sum(
                (F.col("mix")[axis] - value) ** 2 for axis, value in enumerate(centroid)
            )
        )

    distances = F.array(*map(distance_to, _fit_centroids(clients_df, groups))).cast(
        "array<double>"
    )
    min_distance = F.array_min("distances")
    return clients_df.withColumn("distances", distances).select(
        "client",
        "fact_rows",
        (F.array_position("distances", min_distance) - 1)
        .cast("int")
        .alias("cluster_id"),
        min_distance.alias("distance"),
    )


def _fit_centroids(clients_df: DataFrame, num_clusters: int) -> list[list[float]]:
    distinct_mixes = clients_df.select("mix").distinct().take(num_clusters + 1)
    if len(distinct_mixes) <= num_clusters:
        return sorted(mix for (mix,) in distinct_mixes)
    num_clients = clients_df.count()
    # Initialization samples each partition, so partition and sort by key to make it deterministic.
    features_df = (
        clients_df.repartition(
            max(num_clients // CLIENTS_PER_TASK, MIN_TASKS), "client"
        )
        .sortWithinPartitions("client")
        .select(array_to_vector(F.col("mix")).alias("features"))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            tol=1e-12,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(features_df)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise RuntimeError(
                f"the groups have not settled after {MAX_ITERATIONS} iterations"
            )
        return model

    models = run_concurrently(clients_df.sparkSession, fit_kmeans, range(NUM_RESTARTS))
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_clients, 9)
    )
    return sorted(
        centroid.round(12).tolist() for centroid in best_model.clusterCenters()
    )
