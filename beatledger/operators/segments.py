"""Detect change points in the mean of count series using binary segmentation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.operators.series import Series
from beatledger.operators.tiles import to_count_matrix
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

_T_DECIMALS = 6
_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("length", pa.int32()), ("mean", pa.float64())])
)


def _find_best_split(values: np.ndarray, min_length: int) -> tuple[int, float]:
    """Return the earliest split with the highest absolute pooled t, and that t (-inf if none)."""
    size = len(values)
    splits = np.arange(min_length, size - min_length + 1)
    change_indices = np.flatnonzero(np.diff(values)) + 1
    if len(change_indices) == 1:
        # Splitting at the only change would leave both sides with zero variance.
        splits = splits[splits != change_indices[0]]
    if not len(splits) or not len(change_indices):
        return 0, -np.inf
    centred = values - values.mean()
    ss_between = np.cumsum(centred)[splits - 1] ** 2 * size / (splits * (size - splits))
    ss_within = np.maximum(centred @ centred - ss_between, np.finfo(float).eps)
    t_stats = np.sqrt(ss_between / ss_within * (size - 2)).round(_T_DECIMALS)
    return int(splits[t_stats.argmax()]), float(t_stats.max())


def _find_segments(
    values: np.ndarray, min_length: int, min_t: float
) -> Iterator[tuple]:
    stack = [(0, len(values))]
    while stack:
        start, stop = stack.pop()
        split, t_stat = _find_best_split(values[start:stop], min_length)
        if t_stat >= min_t:
            stack += [(start + split, stop), (start, start + split)]
        else:
            yield start, stop - start, values[start:stop].mean()


def segment_series(series: Series, min_length: int, min_t: float) -> DataFrame:
    """Segment each calendar series, returning the keys and ``first_period, length, mean``.

    A segment is split where the two-sample t-statistic is highest, provided that it reaches
    ``min_t`` and leaves at least ``min_length`` periods on each side. Each series is segmented
    within a single task, so deeper recursion adds no shuffles.
    """

    @F.arrow_udf("array<struct<start: int, length: int, mean: double>>")
    def segment_counts(counts: pa.Array) -> pa.Array:
        matrix = to_count_matrix(counts)
        return pa.array(
            [list(_find_segments(row, min_length, min_t)) for row in matrix],
            _SEGMENTS_ARROW_TYPE,
        )

    first_period = F.col("start") + min(series.periods, default=0)
    segments = series.rows.select(*series.keys, F.inline(segment_counts("counts")))
    return segments.select(
        *series.keys, first_period.alias("first_period"), "length", "mean"
    )
