"""Predict the precinct of a location from historical incidents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.points import (
    CELL_COLUMNS,
    POINT_COLUMNS,
    is_located,
    grid_cell_columns,
)
from beatbook.models.training import read_training_and_scoring, weighted_examples
from beatbook.operators.aggregates import sum_of
from beatbook.operators.joins import join_with
from beatbook.operators.spatial import nearest_site
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_table

# The finest cells are about 200 m wide. Each zoom level halves the resolution on both axes.
_CELLS_PER_DEGREE = 512
_ZOOM_LEVELS = (0, 2, 4)
# Prevents a single mislabelled record from determining a cell's area.
_MIN_VOTES = 2


def _enclosing_cells() -> Column:
    cells_sql = ", ".join(
        f"struct({zoom} AS zoom, shiftright(cell_y, {zoom}) AS y, shiftright(cell_x, {zoom}) AS x)"
        for zoom in _ZOOM_LEVELS
    )
    return F.expr(f"inline(array({cells_sql}))")


def _with_cell_centre(cells_df: DataFrame) -> DataFrame:
    return cells_df.withColumns(
        {
            coord_col: (F.col(cell_col) + 0.5) / _CELLS_PER_DEGREE
            for coord_col, cell_col in zip(POINT_COLUMNS, CELL_COLUMNS)
        }
    )


def label_cells(votes_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Assign a ``predicted_area`` to distinct cells, using weighted votes per cell and area.

    Takes the majority vote in the smallest enclosing cell that has enough votes. If there is no
    such cell, falls back to the area with the nearest centroid.
    """
    cell_keys = ["zoom", "y", "x"]
    majority_df = (
        votes_df.select("area", "weight", _enclosing_cells())
        .groupBy(*cell_keys, "area")
        .agg(sum_of("weight"))
        .filter(F.col("weight") >= _MIN_VOTES)
        .groupBy(*cell_keys)
        .agg(F.expr("min_by(area, struct(-weight, area)) AS area"))
    )
    labelled_df = (
        cells_df.select(*CELL_COLUMNS, _enclosing_cells())
        .join(majority_df, cell_keys, "left")
        .groupBy(*CELL_COLUMNS)
        .agg(F.expr("min_by(area, zoom) FILTER (WHERE area IS NOT NULL) AS majority"))
    )
    centroids_df = (
        _with_cell_centre(votes_df)
        .groupBy(F.col("area").alias("site"))
        .agg(
            *(
                F.expr(f"sum({name} * weight) / sum(weight) AS {name}")
                for name in POINT_COLUMNS
            )
        )
    )
    return nearest_site(_with_cell_centre(labelled_df), centroids_df).select(
        *CELL_COLUMNS, F.coalesce("majority", "site").alias("predicted_area")
    )


def predict_area_from_point(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each newer incident's area from its coordinates, so it can be assigned a station."""
    training_df, scoring_df = (
        df.filter(is_located()) for df in read_training_and_scoring(spark, source)
    )
    stations_df = read_table(spark, source, "stations")
    cell_cols = grid_cell_columns(_CELLS_PER_DEGREE)
    matched_df = join_with(
        training_df, stations_df, {"area": "prec"}, "broadcast", "left_semi"
    )
    votes_df = weighted_examples(matched_df, [*cell_cols, "area"])
    query_df = scoring_df.select("dr_no", *POINT_COLUMNS, "area", *cell_cols)
    labels_df = scratch.materialize(
        label_cells(votes_df, query_df.select(*CELL_COLUMNS).distinct())
    )
    return join_with(query_df, labels_df, CELL_COLUMNS).drop(*CELL_COLUMNS)
