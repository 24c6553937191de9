"""Jobs for ad hoc queries and exploratory analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.defaults import CUTOFF_DATE, VIOLENT_CODES
from beatledger.functions import times
from beatledger.operators.incidents import with_violent_flag, with_typed_columns
from beatledger.schema import EXPORT_FIELDS
from beatledger.sources.tables import read_raw_incidents, scan_incidents

YEARLY_SUMMARY_SQL = """
    SELECT
        year(event_date) AS year,
        violent,
        count(*) AS n,
        count_if(arrest) AS arrests,
        count(DISTINCT block) AS n_blocks,
        count(DISTINCT event_date) AS n_days,
        try_divide(count(*), count(DISTINCT event_date)) AS avg_per_day
    FROM IDENTIFIER(:view)
    GROUP BY year(event_date), violent
    HAVING n_days > 0
"""


def sql_over_view(
    spark: SparkSession,
    source: str,
    *,
    view: str = "typed_incidents",
    statement: str = YEARLY_SUMMARY_SQL,
    codes: Sequence[str] = VIOLENT_CODES,
) -> DataFrame:
    """Run a SQL statement (a yearly summary by default) against a temp view of typed incidents.

    The view adds ``ts``, ``event_date``, the stored ``year`` and ``violent`` to the source
    columns, and exposes ``arrest`` as a boolean. The statement can reference it by name or as
    ``IDENTIFIER(:view)``.
    """
    incidents = with_typed_columns(scan_incidents(spark, source, EXPORT_FIELDS))
    with_violent_flag(incidents, codes).createOrReplaceTempView(view)
    return spark.sql(statement, args={"view": view})


def calendar_fields(
    spark: SparkSession, source: str, *, cutoff: date | str = CUTOFF_DATE
) -> DataFrame:
    """Derive every calendar field that the analyses group by, once per incident.

    Date fields only require ``date_text`` to start with a valid date; time-of-day fields
    require the whole timestamp to be valid.
    """
    date_text = F.col("date_text")
    event_date = F.col("event_date")
    hour = F.col("hour")
    seconds_of_day = F.when(
        times.parse_event_date(date_text).isNotNull(),
        times.parse_seconds_of_day(date_text),
    )
    parsed = read_raw_incidents(spark, source).select(
        "incident_id",
        times.parse_leading_date(date_text).alias("event_date"),
        times.hour_from_seconds(seconds_of_day).alias("hour"),
    )
    return parsed.distinct().select(
        "incident_id",
        "event_date",
        F.year(event_date).alias("year"),
        F.month(event_date).alias("month"),
        F.monthname(event_date).alias("month_label"),
        F.weekofyear(event_date).alias("iso_week"),
        times.week_start(event_date).alias("week_start"),
        times.iso_weekday(event_date).alias("weekday"),
        times.period(event_date, cutoff).alias("period"),
        times.meridiem(hour).alias("meridiem"),
        "hour",
        times.hour_label(hour).alias("hour_label"),
    )
