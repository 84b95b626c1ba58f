"""Connected components of a link table, without gathering the graph anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.session import materialize


def smallest_labels(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of a task's own ids, the smallest that it reaches over links between places ``a`` and ``b``."""
    labels = ids.copy()
    while len(a):
        lower = labels.copy()
        np.minimum.at(lower, a, labels[b])
        np.minimum.at(lower, b, labels[a])
        if (lower == labels).all():
            break
        labels = lower
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has integer columns ``a`` and ``b`` in either order; repeated links and self-links
    do no harm. Returns ``id, component_id``, one row per linked id, and no rows without links.
    Each pass takes the smallest label among neighbours, then follows labels of labels, so chains
    shorten by half or better per pass. Passes are written to shared storage, which also bounds
    what is recomputed after an executor is lost.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialize(both, "links")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        lower = materialize(labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label")), "labels")
        hop = lower.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = materialize(lower.join(hop, "label", "left").select("id", "old", F.coalesce("next", "label").alias("label")), "labels")
        if labels.where("label <> old").isEmpty():
            return labels.select("id", F.col("label").alias("component_id"))
        labels = labels.select("id", "label")
