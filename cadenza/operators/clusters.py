"""Groups of rows with similar feature vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.vectors import array_elements, euclidean_distance
from cadenza.session import shared_dir


def cluster_vectors(rows: DataFrame, vector: str, size: int, k: int = 8, starts: int = 3, id_col: str = "id") -> DataFrame:
    """The id, ``cluster`` (from 0) and ``distance`` to the cluster's mean of each row, by k-means.

    Equal vectors are counted first and enter the search as one weighted point, so they share a
    cluster. The best of ``starts`` searches from different centres is taken. ``size`` is the
    length of the vectors; rows whose vector has a NULL element are left out. With fewer than
    ``k`` distinct vectors each is a cluster.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    rows = rows.select(id_col, vector).filter(~F.exists(vector, lambda x: x.isNull()))
    points = rows.groupBy(vector).agg(F.count("*").cast("double").alias("weight")).withColumn(
        "point", array_to_vector(vector)).checkpoint()
    none = rows.select(id_col, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    if points.isEmpty():
        return none
    search = KMeans(k=k, maxIter=200, tol=1e-3, featuresCol="point", predictionCol="found", weightCol="weight")
    models = [search.copy({search.seed: seed}).fit(points) for seed in range(starts)]
    best = min(models, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))

    elements = array_elements(F.col(vector), size)
    means = best.transform(points).groupBy("found").agg(
        *[(F.sum(x * F.col("weight")) / F.sum("weight")).alias(f"mean_{i}") for i, x in enumerate(elements)])
    # At most k rows, numbered without the clusters that stayed empty.
    centres = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(means.orderBy("found").collect())], f"cluster int, {means.schema.simpleString()[7:-1]}")
    placed = best.transform(rows.withColumn("point", array_to_vector(vector))).join(F.broadcast(centres), "found")
    distance = euclidean_distance(elements, [F.col(f"mean_{i}") for i in range(size)])
    return placed.select(id_col, "cluster", distance.alias("distance"))
