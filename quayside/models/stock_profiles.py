"""Cluster sites by seasonal stockout and overflow rates to find groups that may need their own inventory policy."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, sum_or_zero
from quayside.schemas import SITE_KEY
from quayside.session import checkpointed

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 200
_SITES_PER_PARTITION = 200_000


def build_seasonal_profiles(daily_df: DataFrame) -> DataFrame:
    """Build a ``profile`` of eight rates per site: stockouts in Q1 to Q4, then overflows in Q1 to Q4.

    Quarters with no data are imputed with the site's overall rate.
    """
    quarterly_counts = aggregate(
        with_columns(daily_df, quarter="quarter(date)"),
        [*SITE_KEY, "quarter"],
        cells="count(*)",
        stockouts="count_if(stockout_flag)",
        overflows="count_if(overflow_flag)",
    )
    rate_exprs = (
        f"coalesce(max(IF(quarter = {quarter}, {count_col} / cells, NULL)), sum({count_col}) / sum(cells))"
        for count_col in ("stockouts", "overflows")
        for quarter in (1, 2, 3, 4)
    )
    return aggregate(
        quarterly_counts,
        SITE_KEY,
        cells=sum_or_zero("cells"),
        profile=f"array({', '.join(rate_exprs)})",
    )


def _fit_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Return the k-means centroids, or the distinct profiles if there are at most ``num_clusters`` of them."""
    distinct_profiles = profiles.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        return [row.profile for row in distinct_profiles]
    # Initial centroids are sampled per partition, so partition and sort by key for reproducible results.
    num_partitions = math.ceil(profiles.count() / _SITES_PER_PARTITION)
    partitioned = profiles.repartition(num_partitions, *SITE_KEY).sortWithinPartitions(
        *SITE_KEY
    )
    features = partitioned.select(array_to_vector("profile").alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3).fit(
        features
    )
    if model.summary.numIter >= _MAX_ITERATIONS:
        log.warning("The clusters had not settled after %d iterations", _MAX_ITERATIONS)
    return [centre.tolist() for centre in model.clusterCenters()]


def _squared_distance(centre: Sequence[float]) -> str:
    return " + ".join(
        f"pow(profile[{index}] - {rate!r}D, 2)" for index, rate in enumerate(centre)
    )


def cluster_stock_profiles(
    daily_df: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each site to one of at most ``num_clusters`` clusters by k-means on its seasonal profile.

    Clusters are numbered from the most overflow-prone to the most stockout-prone.
    """
    profiles = checkpointed(build_seasonal_profiles(daily_df))
    centroids = sorted(
        _fit_centroids(profiles, num_clusters, seed),
        key=lambda rates: (sum(rates[:4]) - sum(rates[4:]), rates),
    )
    return with_columns(
        profiles, distances=f"array({', '.join(map(_squared_distance, centroids))})"
    ).selectExpr(
        *SITE_KEY,
        "cells",
        "INT(array_position(distances, DOUBLE(array_min(distances))) - 1) AS cluster",
    )
