"""Cluster reporting districts by their offence distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.operators.aggregates import count_as
from beatbook.operators.joins import join_with
from beatbook.operators.numbering import number_rows
from beatbook.operators.ranking import group_total
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents

_MAX_ITERATIONS = 500
_MAX_FIT_ATTEMPTS = 20


def offence_shares(incidents: DataFrame) -> DataFrame:
    """Compute the ``share`` of ``crime_total`` for each ``crm_cd`` that occurs in a district."""
    return (
        incidents.groupBy("rpt_dist_no", "crm_cd")
        .agg(count_as("rows"))
        .dropna()
        .withColumn("crime_total", group_total("rows", "rpt_dist_no"))
        .selectExpr(
            "rpt_dist_no", "crime_total", "crm_cd", "rows / crime_total AS share"
        )
    )


def _build_sparse_profiles(shares: DataFrame) -> DataFrame:
    """Assemble each district's offence shares into a sparse ``features`` vector.

    Spark has no built-in function for this, so the vectors are written to Parquet in MLlib's
    storage layout and read back as ``VectorUDT``.
    """
    code_index = number_rows(
        shares.select("crm_cd").distinct(), [F.asc("crm_cd")], "place"
    )
    entries = F.expr(
        "sort_array(collect_list(struct(int(place - 1) AS index, share))) AS entries"
    )
    fields = f"0Y AS type, {code_index.count()} AS size, entries.index indices, entries.share values"
    path = scratch.resolve_output_path(shares.sparkSession)
    (
        join_with(shares, code_index, ["crm_cd"])
        .groupBy("rpt_dist_no")
        .agg(entries)
        .selectExpr("rpt_dist_no", f"struct({fields}) AS features")
        .write.parquet(path)
    )
    schema = shares.select("rpt_dist_no").schema.add("features", VectorUDT())
    return shares.sparkSession.read.schema(schema).parquet(path)


def _fit_with_retries(profiles: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying until it converges with no empty clusters.

    Each retry uses more initialisation steps, to separate nearly identical profiles.
    """
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(k=k, seed=attempt, initSteps=2 + attempt, tol=1e-12)
        model = kmeans.setMaxIter(_MAX_ITERATIONS).fit(profiles)
        if model.summary.numIter < _MAX_ITERATIONS and all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"No start converged to {k} clusters that all have a district")


def cluster_district_profiles(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Cluster reporting districts by their offence distribution using k-means.

    ``centre_distance`` is the Euclidean distance from a district's profile to its cluster centroid.
    """
    shares = scratch.materialize(offence_shares(read_incidents(spark, source)))
    profiles = _build_sparse_profiles(shares)
    k = min(k, profiles.select("features").distinct().count())
    if k > 1:
        assignments = _fit_with_retries(profiles, k).transform(profiles)
    else:
        assignments = profiles.withColumn("prediction", F.lit(0))
    assignments = assignments.select(
        "rpt_dist_no", F.col("prediction").alias("cluster_no")
    )
    clustered_shares = shares.join(assignments, "rpt_dist_no")
    cluster_window = Window.partitionBy("cluster_no")
    centroids = (
        clustered_shares.groupBy("cluster_no", "crm_cd")
        .agg(F.sum("share").alias("centre"))
        .join(assignments.groupBy("cluster_no").count(), "cluster_no")
        .withColumn("centre", F.col("centre") / F.col("count"))
        .withColumn("length2", F.sum(F.pow("centre", 2)).over(cluster_window))
        .withColumn("offences", F.count("*").over(cluster_window))
    )
    # Offences absent from a district contribute their part of the centroid's squared norm.
    absent_term = (
        "if(count(*) < first(offences), abs(first(length2) - sum(pow(centre, 2))), 0)"
    )
    return (
        join_with(clustered_shares, centroids, ["cluster_no", "crm_cd"], "default")
        .groupBy("rpt_dist_no", "crime_total", "cluster_no")
        .agg(
            F.expr(
                f"sqrt(sum(pow(share - centre, 2)) + {absent_term}) AS centre_distance"
            )
        )
    )
