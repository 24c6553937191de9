"""Detect hotspot areas: contiguous grid cells with high incident counts."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.operators.components import connected_components
from beatledger.operators.joins import lookup_side
from beatledger.operators.ranking import count_by, with_row_number
from beatledger.runtime import materialize

# A cell ID is x * stride + y. The stride exceeds any y index that a nine-digit coordinate
# can produce, so a neighbour offset never wraps into another grid column.
_CELL_X_STRIDE = 2**31
_FORWARD_NEIGHBOUR_OFFSETS = (1, _CELL_X_STRIDE - 1, _CELL_X_STRIDE, _CELL_X_STRIDE + 1)


def _grid_index(col_name: str, cell_feet: int) -> Column:
    """Return the grid index of a positive coordinate of up to nine digits, otherwise null."""
    is_valid = F.col(col_name).rlike(r"\A(?!0+\z)\d{1,9}\z")
    return F.when(is_valid, F.floor(F.col(col_name).try_cast("long") / cell_feet))


def _decode_cell_id(cell_col: str) -> list[Column]:
    return [
        F.expr(f"int({cell_col} div {_CELL_X_STRIDE})").alias("cell_x"),
        F.expr(f"int({cell_col} % {_CELL_X_STRIDE})").alias("cell_y"),
    ]


def _with_area_id(hot_cells: DataFrame) -> DataFrame:
    """Add ``area``, the minimum cell ID in each connected component of adjacent hot cells."""
    neighbour_ids = F.array(
        [F.col("cell") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS]
    )
    candidate_edges = hot_cells.select(
        F.col("cell").alias("start"), F.explode(neighbour_ids).alias("cell")
    )
    roots = connected_components(
        candidate_edges.join(hot_cells, "cell", "left_semi"), "start", "cell"
    )
    joined = hot_cells.join(roots.toDF("cell", "area"), "cell", "left")
    return joined.withColumn("area", F.coalesce("area", "cell"))


def find_hotspot_areas(
    incidents: DataFrame, cell_feet: int, factor: float
) -> tuple[DataFrame, DataFrame]:
    """Return the ranked areas, and the hot cells with their counts and area ``position``.

    A square cell is hot if its count is at least ``factor`` times the mean of the non-empty
    cells. Hot cells that share an edge or a corner belong to one area. After the initial
    aggregation, the work scales with the number of cells rather than the number of incidents.
    """
    cell_x, cell_y = (
        _grid_index(name, cell_feet) for name in ("x_coordinate", "y_coordinate")
    )
    counts = count_by(
        incidents, (cell_x * _CELL_X_STRIDE + cell_y).alias("cell"), "block"
    )
    cell_block_counts = materialize(counts).where("cell is not null")
    cell_counts = cell_block_counts.groupBy("cell").agg(F.sum("n").alias("n"))
    n_cells, total = cell_counts.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(1))
    ).first()
    min_count = -(-Fraction(str(factor)) * total // max(n_cells, 1))
    hot_cells = materialize(
        _with_area_id(materialize(cell_counts.where(F.col("n") >= min_count)))
    )

    area_stats = (
        cell_block_counts.join(lookup_side(hot_cells.drop("n")), "cell")
        .groupBy("area")
        .agg(
            F.count_distinct("cell").alias("n_cells"),
            F.sum("n").alias("n"),
            F.count_distinct("block").alias("n_blocks"),
        )
    )
    position = F.col("position").cast("int")
    ranked = with_row_number(area_stats, [F.desc("n"), "area"]).withColumn(
        "position", position
    )
    share = (F.col("n") / total).alias("share")
    area_cells = hot_cells.join(lookup_side(ranked.select("area", "position")), "area")
    return (
        ranked.select(
            "position", *_decode_cell_id("area"), "n_cells", "n", "n_blocks", share
        ),
        area_cells.select(*_decode_cell_id("cell"), "n", "position"),
    )
