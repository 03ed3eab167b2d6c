"""K-means clustering of accounts by first-year device usage."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import double, sql_list, named_exprs, sql_string_list
from daybook.functions.roots import array_sum
from daybook.history import rules
from daybook.history.timeline import Timeline
from daybook.learning.training import MAX_ITERATIONS, TOLERANCE
from daybook.operators import spans
from daybook.storage.scratch import kept, staged
from daybook.storage.tables import Table

CLUSTERS = 4
MONTHS = 12
DAYS_PER_MONTH = 30

Centroid = list[float]


def usage_profiles(timeline: Timeline) -> DataFrame:
    """Return a `profile` for each account with a full first year: the fraction of days in use per 30-day period."""
    last_day = f"day_one + {MONTHS * DAYS_PER_MONTH - 1}"
    device_in_use = f"statuses[0] IS NULL AND device_status IN ({sql_string_list(rules.IN_USE_STATUSES)})"
    in_use = (
        f"({device_in_use}) OR {rules.has_write_off_status(*rules.IN_USE_STATUSES)}"
    )
    usage_rates = sql_list(
        f"count_if(month_in_use = {month}) / {DAYS_PER_MONTH}"
        for month in range(MONTHS)
    )
    return (
        timeline.where(
            f"first_day = day_one AND {last_day} <= {timeline.calendar.last_day}"
        )
        .days(spans.between("day_one", last_day))
        .select(
            "account_id",
            *named_exprs(
                month_in_use=f"IF({in_use}, (day - day_one) DIV {DAYS_PER_MONTH}, NULL)"
            ),
        )
        .groupBy("account_id")
        .agg(*named_exprs(profile=f"array({usage_rates})"))
    )


def cluster_profiles(
    profiles: DataFrame,
    centroid_table: Table,
    num_clusters: int = CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Add `cluster_id` (0 for the heaviest users) and the `distance` to the cluster's mean profile.

    Each account is assigned to the nearest fitted centroid (`attractor`). Both that centroid and the exact
    cluster mean are written to `centroid_table`. They differ slightly because k-means stops before full convergence.
    """
    profiles = staged(profiles, "profiles")
    with kept(profiles.groupBy("profile").count()) as profile_counts:
        attractors = _k_means(profile_counts, num_clusters, seed)
        means = _compute_cluster_means(profile_counts, attractors)
        while len(means) < num_clusters and (
            outlier := _farthest_in_mixed_cluster(profile_counts, attractors)
        ):
            attractors = [*(attractors[index] for index in sorted(means)), outlier]
            means = _compute_cluster_means(profile_counts, attractors)
    centroids_df = centroid_table.replace(
        _rank_clusters(profiles.sparkSession, attractors, means)
    ).read()
    return (
        profiles.select(
            "*", *named_exprs(number=f"{_nearest_centroid(attractors)}.number")
        )
        .join(F.broadcast(centroids_df), "number")
        .select(
            "account_id",
            "profile",
            "cluster_id",
            *named_exprs(distance=f"sqrt({_squared_distance('centre')})"),
        )
    )


def _k_means(profile_counts: DataFrame, num_clusters: int, seed: int) -> list[Centroid]:
    """Fit the centroids. With at most `num_clusters` distinct profiles, each profile is its own centroid."""
    sample_rows = profile_counts.limit(num_clusters + 1).collect()
    if len(sample_rows) <= num_clusters:
        return [row.profile for row in sample_rows] or [[0.0] * MONTHS]
    features_df = profile_counts.withColumn("features", array_to_vector("profile"))
    model = KMeans(
        k=num_clusters,
        weightCol="count",
        seed=seed,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    ).fit(features_df)
    logging.getLogger(__name__).info(
        "k-means took %d iterations", model.summary.numIter
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _compute_cluster_means(
    profile_counts: DataFrame, attractors: list[Centroid]
) -> dict[int, Centroid]:
    """Return the mean profile of each non-empty cluster, keyed by centroid index."""
    days_in_use = (
        f"sum(count * rint(profile[{month}] * {DAYS_PER_MONTH}))"
        for month in range(MONTHS)
    )
    mean_exprs = sql_list(
        f"{days} / sum(count) / {DAYS_PER_MONTH}" for days in days_in_use
    )
    by_cluster = profile_counts.groupBy(
        *named_exprs(number=f"{_nearest_centroid(attractors)}.number")
    )
    return dict(by_cluster.agg(*named_exprs(mean=f"array({mean_exprs})")).collect())


def _farthest_in_mixed_cluster(
    profile_counts: DataFrame, attractors: list[Centroid]
) -> Centroid | None:
    """Return the profile farthest from its centroid among clusters with multiple distinct profiles, if any.

    K-means can leave a cluster empty. This profile can seed a new cluster without emptying its own.
    """
    return (
        profile_counts.select(
            "profile", *named_exprs(nearest=_nearest_centroid(attractors))
        )
        .groupBy("nearest.number")
        .agg(
            *named_exprs(
                profiles="count(*)", farthest="max(struct(nearest.distance, profile))"
            )
        )
        .where("profiles > 1")
        .selectExpr("max(farthest).profile")
        .collect()[0][0]
    )


def _rank_clusters(
    spark: SparkSession, attractors: list[Centroid], means: dict[int, Centroid]
) -> DataFrame:
    """Return one row per cluster, with `cluster_id` assigned in descending order of mean usage."""
    ranked_indices = sorted(means, key=lambda index: (-sum(means[index]), means[index]))
    rows = sql_list(
        f"struct({rank}, {_array_literal(means[index])}, {index}, {_array_literal(attractors[index])})"
        for rank, index in enumerate(ranked_indices)
    )
    row_type = "STRUCT<cluster_id: BIGINT, centre: ARRAY<DOUBLE>, number: INT, attractor: ARRAY<DOUBLE>>"
    return spark.sql(f"SELECT inline(CAST(array({rows}) AS ARRAY<{row_type}>))")


def _nearest_centroid(attractors: list[Centroid]) -> str:
    """Build a SQL struct of the squared `distance` to the nearest centroid and its index, `number`."""
    candidate = f"named_struct('distance', {_squared_distance('point')}, 'number', i)"
    return f"array_min(transform(array({sql_list(map(_array_literal, attractors))}), (point, i) -> {candidate}))"


def _squared_distance(point: str) -> str:
    return array_sum(f"zip_with(profile, {point}, (a, b) -> (a - b) * (a - b))")


def _array_literal(point: Centroid) -> str:
    return f"array({sql_list(map(double, point))})"
