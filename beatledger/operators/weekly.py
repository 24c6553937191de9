"""Weekly incident counts per class and beat, with lag features, spike detection and smoothing.

Windows are partitioned over one beat's weekly counts, so partition size is bounded by the
number of weeks, regardless of how many incidents the beat has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from beatledger.defaults import LAGS, SEED, TRAIN_FRACTION, VIOLENT_CODES
from beatledger.functions import times
from beatledger.functions.stats import (
    sum_columns,
    random_fraction,
    round_for_comparison,
)
from beatledger.operators.incidents import (
    filter_valid_dates,
    filter_known_location,
    with_violent_flag,
)
from beatledger.operators.ranking import CHUNK_ROWS, Order, count_by, with_row_number
from beatledger.operators.series import (
    Series,
    count_by_period,
    fill_gaps,
    collect_observations,
)

SERIES_KEYS = ("violent", "beat")
WEEK_KEYS = (*SERIES_KEYS, "week_start")
WEEKLY_SCHEMA = "violent INT, beat STRING, week_start DATE, n BIGINT"

# Tolerance that keeps floating-point error from being reported as a spike.
_EPSILON = 1e-9


def lag_names(lags: int = LAGS) -> list[str]:
    """Return the lag column names, most recent first."""
    return [f"lag_{offset}" for offset in range(1, lags + 1)]


def lag_mean(lags: int = LAGS) -> Column:
    """Return the row-wise mean of the lag columns."""
    return sum_columns([F.col(name) for name in lag_names(lags)]) / lags


def with_week_keys(
    incidents: DataFrame, codes: Sequence[str] = VIOLENT_CODES
) -> DataFrame:
    """Filter to incidents with a beat and a valid time, and add ``violent`` and ``week_start``."""
    classified = with_violent_flag(
        filter_valid_dates(filter_known_location(incidents, "beat")), codes
    )
    return classified.withColumn("week_start", times.week_start(F.col("event_date")))


def count_by_week(
    incidents: DataFrame, codes: Sequence[str] = VIOLENT_CODES
) -> DataFrame:
    """Return weekly counts as ``violent, beat, week_start, n``, omitting weeks with no incidents."""
    return count_by(with_week_keys(incidents, codes), *WEEK_KEYS)


def count_by_week_of_year(
    incidents: DataFrame, codes: Sequence[str] = VIOLENT_CODES
) -> DataFrame:
    """Return ``violent, beat, year, week, n`` by calendar year and ISO week, including null beats."""
    year = F.year("event_date").alias("year")
    week = F.weekofyear("event_date").alias("week")
    return count_by(
        with_violent_flag(filter_valid_dates(incidents), codes),
        *SERIES_KEYS,
        year,
        week,
    )


def count_by_week_number(
    incidents: DataFrame, codes: Sequence[str] = VIOLENT_CODES
) -> tuple[DataFrame, range]:
    """Return ``violent, beat, period, n`` by week index, and the range of weeks covered."""
    classified = with_violent_flag(
        filter_valid_dates(filter_known_location(incidents, "beat")), codes
    )
    return count_by_period(
        classified, SERIES_KEYS, times.week_index(F.col("event_date"))
    )


def _lag_columns(window: WindowSpec, lags: int) -> dict[str, Column]:
    return {
        name: F.lag("n", offset).over(window)
        for offset, name in enumerate(lag_names(lags), 1)
    }


def with_lags(counts: DataFrame, lags: int = LAGS) -> DataFrame:
    """Add lagged counts for each series, null where there are too few preceding rows."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("week_start")
    return counts.withColumns(_lag_columns(series_window, lags))


def build_feature_rows(
    incidents: DataFrame,
    codes: Sequence[str] = VIOLENT_CODES,
    lags: int = LAGS,
    quiet_weeks: bool = False,
) -> DataFrame:
    """Build weekly counts with lag features, dropping rows with incomplete lags.

    Weeks with no incidents are skipped, or zero-filled if ``quiet_weeks`` is set.
    """
    if not quiet_weeks:
        return with_lags(count_by_week(incidents, codes), lags).dropna()
    counts, week_range = count_by_week_number(incidents, codes)
    return build_calendar_feature_rows(fill_gaps(counts, SERIES_KEYS, week_range), lags)


def build_calendar_feature_rows(series: Series, lags: int = LAGS) -> DataFrame:
    """Build feature rows from dense weekly series, so that lag k is exactly k weeks earlier."""
    indices = F.sequence(F.lit(0), F.lit(max(series.length - 1, 0)))
    index = F.col("slot")
    return (
        series.rows.withColumn("slot", F.explode(indices))
        .where(index >= lags)
        .select(
            *series.keys,
            times.week_index_to_date(index + min(series.periods, default=0)).alias(
                "week_start"
            ),
            *(
                F.get("counts", index - offset).alias(name)
                for offset, name in enumerate(["n", *lag_names(lags)])
            ),
        )
    )


def with_lags_across_beats(
    counts: DataFrame, order: Order, lags: int = LAGS, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add ``position`` and lagged counts over a single ordering of all beats in each class.

    A window partitioned by class alone would run each class in one task. Rows are split into
    chunks instead, and each chunk's last rows are replicated into the next to compute its lags.
    """
    position = F.col("position")
    source_chunk = F.floor(position / chunk_rows)
    target_chunks = F.sequence(source_chunk, F.floor((position + lags) / chunk_rows))
    chunk_window = Window.partitionBy("violent", "chunk").orderBy(position)
    return (
        with_row_number(counts, order, within=["violent"])
        .withColumn("chunk", F.explode(target_chunks))
        .withColumns(_lag_columns(chunk_window, lags))
        .where(F.col("chunk") == source_chunk)
        .drop("chunk")
    )


def with_train_test_split(
    df: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``subset`` (``train`` or ``test``), determined only by the seed and the row key."""
    random_value = random_fraction(seed, *WEEK_KEYS)
    return df.withColumn(
        "subset", F.when(random_value < train_share, "train").otherwise("test")
    )


def filter_subset(df: DataFrame, subset: str) -> DataFrame:
    """Filter to the ``train`` or ``test`` subset."""
    return df.where(F.col("subset") == subset)


def detect_spikes(
    counts: DataFrame,
    week_range: range,
    baseline_weeks: int,
    num_stddevs: float,
    min_count: int,
) -> DataFrame:
    """Return weekly counts more than ``num_stddevs`` standard deviations above the trailing mean.

    Weeks with no incidents add nothing to the baseline sums and cannot be spikes, so they
    count towards the baseline length without needing to be zero-filled.
    """
    baseline_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("period")
        .rangeBetween(-baseline_weeks, -1)
    )
    n = F.col("n").cast("double")
    total = F.nvl(F.sum(n).over(baseline_window), F.lit(0.0))
    sum_squares = F.nvl(F.sum(n * n).over(baseline_window), F.lit(0.0))
    variance = (baseline_weeks * sum_squares - total * total) / (
        baseline_weeks * (baseline_weeks - 1)
    )
    baseline_stats = counts.withColumns(
        {
            "base_mean": total / baseline_weeks,
            "base_sd": F.sqrt(F.greatest(variance, F.lit(0.0))),
        }
    )
    excess = n - (F.col("base_mean") + num_stddevs * F.col("base_sd"))
    has_baseline = F.col("period") >= week_range.start + baseline_weeks
    return (
        baseline_stats.where(has_baseline & (n >= min_count) & (excess > _EPSILON))
        .withColumn("week_start", times.week_index_to_date(F.col("period")))
        .select(*WEEK_KEYS, "n", "base_mean", "base_sd")
    )


def _exponential_smoothing(
    observations: Column, week_range: range, alpha: Column
) -> Column:
    """Apply exponential smoothing to one series and return a struct that sorts by RMSE.

    In a week with no incidents the error equals the level, which then decays by a constant
    factor. Consecutive empty weeks form a geometric series and are computed in closed form.
    """
    decay = 1 - alpha

    def make_state(week: Column, level: Column, sse: Column) -> Column:
        return F.struct(week.alias("week"), level.alias("level"), sse.alias("squares"))

    def decay_until(week: Column | int, state: Column) -> tuple[Column, Column]:
        level = state["level"] * F.pow(decay, week - state["week"] - 1)
        gap_sse = (F.pow(state["level"], 2) - F.pow(level, 2)) / (1 - decay * decay)
        return level, state["squares"] + gap_sse

    def update_state(state: Column, observation: Column) -> Column:
        week = observation["period"]
        n = observation["n"].cast("double")
        level, sse = decay_until(week, state)
        next_state = make_state(
            week, level + alpha * (n - level), sse + F.pow(n - level, 2)
        )
        return F.when(
            week == week_range.start, make_state(week, n, F.lit(0.0))
        ).otherwise(next_state)

    def finalize(state: Column) -> Column:
        level, sse = decay_until(week_range.stop, state)
        rmse = F.sqrt(sse / max(len(week_range) - 1, 1))
        return F.struct(
            round_for_comparison(rmse).alias("rank"),
            alpha.alias("alpha"),
            rmse.alias("rmse"),
            round_for_comparison(level).alias("forecast"),
        )

    initial_state = make_state(F.lit(week_range.start), F.lit(0.0), F.lit(0.0))
    return F.aggregate(observations, initial_state, update_state, finalize)


def fit_exponential_smoothing(
    counts: DataFrame, week_range: range, alphas: Sequence[float]
) -> DataFrame:
    """Select the alpha with the lowest RMSE for each series and return ``alpha, rmse, forecast``."""
    if not all(0 < alpha <= 1 for alpha in alphas):
        raise ValueError("A smoothing weight lies above 0 and is at most 1")
    alpha_grid = F.lit([float(alpha) for alpha in alphas])
    fits = F.transform(
        alpha_grid,
        lambda alpha: _exponential_smoothing(F.col("observed"), week_range, alpha),
    )
    best_fit = F.inline(F.array(F.array_min(fits)))
    return (
        collect_observations(counts, SERIES_KEYS)
        .select(*SERIES_KEYS, best_fit)
        .drop("rank")
    )
