"""Imputation of missing incident coordinates from other records at the same address."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.points import POINT_COLUMNS, is_located
from beatbook.functions.text import null_if_empty, normalise_address
from beatbook.operators.joins import join_with
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents


def address_points(incidents: DataFrame) -> DataFrame:
    """Return the most frequent coordinates for each normalised address (``place``).

    ``votes`` counts the distinct records with those coordinates, and ``vote_share`` is their
    fraction of the address's total. Ties go to the smaller coordinates.
    """
    modal_point = F.min(
        F.struct((-F.col("votes")).alias("against"), *POINT_COLUMNS)
    ).alias("best")
    return (
        incidents.filter(is_located())
        .groupBy(_place(), *POINT_COLUMNS)
        .agg(F.count_distinct("dr_no").alias("votes"))
        .groupBy("place")
        .agg(
            modal_point,
            F.max("votes").alias("votes"),
            F.sum("votes").alias("all_votes"),
        )
        .selectExpr(
            "place",
            "best.lat AS new_lat",
            "best.lon AS new_lon",
            "votes",
            "votes / all_votes AS vote_share",
        )
    )


def recover_points_from_address(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Impute missing or invalid coordinates with the most frequent ones for the same address.

    Writes every row once, with any imputed coordinates filled in and a ``point_source`` of
    ``record``, ``address`` or ``none``. Returns all rows that originally lacked valid coordinates.
    """
    incidents = read_incidents(spark, source)
    unlocated = incidents.filter(~is_located().eqNullSafe(True)).select("*", _place())
    has_match = F.col("votes").isNotNull()
    imputed = join_with(
        unlocated, address_points(incidents), ["place"], "salted", "left"
    ).withColumns(
        {
            **{name: F.coalesce(f"new_{name}", name) for name in POINT_COLUMNS},
            "point_source": F.when(has_match, "address").otherwise("none"),
            "votes": F.zeroifnull("votes"),
        }
    )
    materialized = scratch.materialize(
        incidents.filter(is_located())
        .withColumn("point_source", F.lit("record"))
        .unionByName(
            imputed.drop("place", "new_lat", "new_lon"), allowMissingColumns=True
        ),
        target,
    )
    new_point_exprs = [
        f"if(point_source = 'address', {name}, NULL) AS new_{name}"
        for name in POINT_COLUMNS
    ]
    return materialized.filter("point_source <> 'record'").selectExpr(
        "dr_no", "address", *new_point_exprs, "votes", "vote_share"
    )


def _place() -> Column:
    return null_if_empty(normalise_address("address")).alias("place")
