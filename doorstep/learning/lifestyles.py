"""Household lifestyle segmentation using k-means on multi-hot encoded list attributes."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from doorstep.functions.sql_text import literal
from doorstep.learning.features import build_multi_hot_encoder
from doorstep.sources import codebook
from doorstep.storage.scratch import materialize


def cluster_households(
    spine: DataFrame, attributes: Sequence[str], num_clusters: int
) -> DataFrame:
    """Return each household's label count, cluster ID and squared distance to its cluster centroid."""
    households = _with_label_vectors(spine, attributes)
    if households.selectExpr("min(positions) < max(positions)").first()[0]:
        model = KMeans(
            k=num_clusters, predictionCol="cluster_id", maxIter=12, seed=1
        ).fit(households)
        assigned = model.transform(households)
    else:
        # K-means needs at least two distinct feature vectors.
        assigned = households.withColumn("cluster_id", lit(0))
    # The model's centroids lag its assignments by one iteration, so recompute them (one row per cluster).
    centroids = assigned.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    centroids = centroids.selectExpr(
        "*", "aggregate(mean, 0D, (total, m) -> total + m * m) AS without_labels"
    )
    # Each active label changes its term in the squared distance from m^2 to (1 - m)^2.
    return assigned.join(broadcast(centroids), "cluster_id").selectExpr(
        "household_id",
        "size(positions) AS labels",
        "cluster_id",
        "greatest(0D, aggregate(positions, without_labels, (total, p) -> total + 1 - 2 * mean[int(p)])) AS distance",
    )


def _with_label_vectors(spine: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Index labels consecutively across attributes and multi-hot encode each household's indices (`positions`)."""
    index_exprs, num_labels = [], 0
    for name in attributes:
        labels = [flag.label for flag in codebook.LISTS[name]]
        index_expr = f"string(find_in_set(label, {literal(','.join(labels))}) + {num_labels - 1})"
        index_exprs.append(
            f"transform(array_remove(split({name}, ','), ''), label -> {index_expr})"
        )
        num_labels += len(labels)
    households = materialize(
        spine.selectExpr(
            "household_id", f"concat({', '.join(index_exprs)}) AS positions"
        )
    )
    return build_multi_hot_encoder("positions", num_labels, "features").transform(
        households
    )
