"""Spatial hotspot detection for incidents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.functions.dates import parse_date, extract_year
from beatbook.functions.points import (
    CELL_COLUMNS,
    POINT_COLUMNS,
    is_usable,
    grid_cell_columns,
)
from beatbook.operators.aggregates import count_as
from beatbook.operators.components import label_components
from beatbook.operators.grids import explode_neighbour_cells
from beatbook.operators.joins import join_with
from beatbook.operators.ranking import top_n_per_group
from beatbook.operators.reshape import with_non_null_columns
from beatbook.operators.significance import binomial_tail, filter_significant
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents


def grid_hotspots_per_year(
    spark: SparkSession, source: Source, n: int = 10
) -> DataFrame:
    """Return each year's top ``n`` grid cells by incident count in their 3x3 neighbourhood."""
    blocks = (
        with_non_null_columns(read_incidents(spark, source), year=extract_year())
        .filter(is_usable())
        .groupBy("year", *grid_cell_columns())
        .agg(count_as("in_cell"))
        .select("year", "in_cell", explode_neighbour_cells(1))
        .groupBy("year", *CELL_COLUMNS)
        .agg(
            F.sum(F.when(F.col("is_own"), F.col("in_cell"))).alias("crime_total"),
            F.sum("in_cell").alias("block_total"),
        )
        .filter("crime_total IS NOT NULL")
    )
    sort_order = [F.desc("block_total"), F.desc("crime_total"), *CELL_COLUMNS]
    return top_n_per_group(blocks, ["year"], sort_order, n).select(
        "year", "ranking", *CELL_COLUMNS, "crime_total", "block_total"
    )


def hotspot_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Group adjacent dense grid cells into regions using connected components.

    A cell is dense if its incident count is at least the mean. Returns one row per dense cell, and
    identifies each region by its first cell in sort order.
    """
    node = F.concat_ws(" ", *CELL_COLUMNS).alias("node")
    cells = scratch.materialize(
        read_incidents(spark, source)
        .filter(is_usable())
        .groupBy(*grid_cell_columns())
        .agg(count_as("crime_total"))
    )
    cell_count, total = cells.agg(F.count("*"), F.sum("crime_total")).first()
    dense_cells = cells.filter(
        F.col("crime_total") * cell_count >= (total or 0)
    ).select("*", node)
    edges = (
        dense_cells.select(F.col("node").alias("neighbour"), explode_neighbour_cells(1))
        .join(dense_cells, list(CELL_COLUMNS))
        .select("node", "neighbour")
    )
    labelled = scratch.materialize(label_components(dense_cells, edges))
    regions = labelled.groupBy("component").agg(
        F.min(F.struct(*CELL_COLUMNS)).alias("first_cell"),
        count_as("region_cells"),
        F.sum("crime_total").alias("region_total"),
    )
    return join_with(labelled, regions, ["component"]).selectExpr(
        *CELL_COLUMNS,
        "crime_total",
        "first_cell.cell_y AS region_y",
        "first_cell.cell_x AS region_x",
        "region_cells",
        "region_total",
    )


def emerging_hotspots(
    spark: SparkSession,
    source: Source,
    since: int = 2022,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Find grid cells whose incident counts have grown significantly faster than the city's.

    A cell's ``expected_total`` is its count over all years multiplied by the citywide share of
    incidents from ``since`` onwards. ``p_value`` is the exact binomial probability of at least
    ``recent_total`` incidents, so even a previously empty cell can be tested. Every cell is tested,
    and ``false_discovery_rate`` bounds the expected share of false positives in the result.
    """
    is_recent = F.year("day") >= since
    cells = scratch.materialize(
        with_non_null_columns(
            read_incidents(spark, source).filter(is_usable()), day=parse_date()
        )
        .groupBy(*grid_cell_columns())
        .agg(count_as("crime_total"), F.count_if(is_recent).alias("recent_total"))
    )
    recent_share = (
        cells.agg(F.try_divide(F.sum("recent_total"), F.sum("crime_total"))).first()[0]
        or 0.0
    )
    tested_cells = cells.withColumns(
        {
            "expected_total": F.col("crime_total") * recent_share,
            "p_value": binomial_tail("recent_total", "crime_total", recent_share),
        }
    )
    return filter_significant(scratch.materialize(tested_cells), false_discovery_rate)


def top_repeat_locations(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return each area's top ``n`` points by record count, with their running share of its total."""
    points = (
        read_incidents(spark, source)
        .filter(F.col("area").isNotNull() & is_usable())
        .groupBy("area", *POINT_COLUMNS)
        .agg(F.count_distinct("dr_no").alias("record_count"))
    )
    area_totals = points.groupBy("area").agg(F.sum("record_count").alias("area_load"))
    running_total = F.sum("record_count").over(
        Window.partitionBy("area").orderBy("ranking")
    )
    return (
        top_n_per_group(points, ["area"], [F.desc("record_count"), *POINT_COLUMNS], n)
        .join(area_totals, "area")
        .withColumn("running_share", running_total / F.col("area_load"))
        .select("area", "ranking", *POINT_COLUMNS, "record_count", "running_share")
    )
