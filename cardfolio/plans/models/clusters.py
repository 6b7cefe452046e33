"""Customer segmentation with k-means, as an alternative to fixed score thresholds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, avg, count, lit

from cardfolio.plans.customers.rfm import rfm_metrics
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, Assumptions
from cardfolio.sources.scratch import materialize, output_folder
from cardfolio.sources.tables import Source, literal_rows
from cardfolio.sources.versions import VersionedFolder

_FEATURE_EXPRS = ("double(recency)", "ln(frequency)", "log1p(greatest(monetary, 0))")
_MODEL_SCHEMA = (
    "means array<double>, spreads array<double>, centres array<array<double>>"
)


@dataclass(frozen=True)
class ClusterModel:
    """Scaling parameters and centroids for assigning a cluster from ``recency``, ``frequency`` and ``monetary``."""

    means: Sequence[float]
    spreads: Sequence[float]
    centres: Sequence[Sequence[float]] = ((0.0, 0.0, 0.0),)

    def point(self) -> list[Column]:
        """Return the standardized features; a zero-variance feature is set to 0."""
        feature_stats = zip(_FEATURE_EXPRS, self.means, self.spreads)
        return [
            (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
            for expr, mean, stddev in feature_stats
        ]

    def cluster(self) -> Column:
        """Return the 1-based index of the nearest centroid."""
        features = self.point()
        distances = array(
            *(
                sum((x - c) * (x - c) for x, c in zip(features, centroid))
                for centroid in self.centres
            )
        )
        return array_position(distances, array_min(distances)).cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        literal_rows(spark, _MODEL_SCHEMA, [astuple(self)]).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())


def fit_clusters(metrics: DataFrame, clusters: int, seed: int) -> ClusterModel:
    """Fit at most ``clusters`` centroids, ordered by their customers' mean spend.

    K-means initialization depends on row order, so the input is first partitioned and sorted by
    ``customer_id`` to make it deterministic. Rounding removes floating-point noise from summation order.
    """
    stat_exprs = [
        array(*(F.round(F.expr(f"{name}({expr})"), 6) for expr in _FEATURE_EXPRS))
        for name in ("avg", "stddev_pop")
    ]
    customer_count, means, stddevs = metrics.agg(count("*"), *stat_exprs).first()
    base_model = ClusterModel(means, stddevs)
    if not any(stddevs):
        return base_model

    # Partitions grow in both count and size: about 40 for a million customers, 4,000 for ten billion.
    partitioned = metrics.repartition(
        math.isqrt(customer_count) // 25 + 1, "customer_id"
    )
    vectors = partitioned.sortWithinPartitions("customer_id").select(
        array_to_vector(array(*base_model.point()))
    )
    kmeans_model = KMeans(k=clusters, seed=seed, tol=1e-2).fit(vectors.toDF("features"))
    centroids = [
        [round(float(value), 5) for value in centroid]
        for centroid in kmeans_model.clusterCenters()
    ]

    by_cluster = metrics.groupBy(
        replace(base_model, centres=centroids).cluster().alias("cluster")
    )
    by_spend = sorted(
        by_cluster.agg(avg("monetary").alias("spend"))
        .select("spend", "cluster")
        .collect()
    )
    return replace(
        base_model, centres=[centroids[cluster - 1] for _, cluster in by_spend]
    )


def rfm_clusters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clusters: int = 5,
    seed: int = 1,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each active customer's RFM metrics and cluster, numbered from 1 by ascending mean spend.

    The scaling parameters and centroids are saved under ``cluster_model`` for scoring new customers.
    """
    metrics = materialize(rfm_metrics(spark, source, assume).drop("last_date"))
    model = fit_clusters(metrics, clusters, seed)
    VersionedFolder(spark, f"{output_folder(spark, output)}/cluster_model").publish(
        partial(model.save, spark)
    )
    return metrics.withColumn("cluster", model.cluster())
