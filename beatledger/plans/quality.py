"""Data quality reports on issues in the incident data that distort the analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.functions import fields, times
from beatledger.operators.columns import build_cartesian_product
from beatledger.operators.incidents import filter_known_location, with_typed_columns
from beatledger.operators.joins import lookup_side
from beatledger.operators.ranking import count_by
from beatledger.schema import ANALYSIS_FIELDS
from beatledger.sources.tables import read_incidents, read_raw_incidents, read_table

N_WARDS = 50


def _is_valid_value(field: Column, value: Column, is_in_lookup: Column) -> Column:
    return (
        F.when(field == "date_text", times.parse_event_date(value).isNotNull())
        .when(field == "block", fields.has_block_number(value))
        .when(field == "arrest", fields.flag(value).isNotNull())
        .when(
            field == "ward", value.isin([str(ward) for ward in range(1, N_WARDS + 1)])
        )
        .when(field == "year_text", fields.parse_year(value).isNotNull())
        .otherwise(is_in_lookup)
    )


def _has_year_mismatch() -> Column:
    """Flag valid timestamps outside the stored year. Most rows short-circuit before parsing."""
    date_text = F.col("date_text")
    contains_year = date_text.contains(
        F.concat(F.lit("/"), F.col("year_text"), F.lit(" "))
    )
    return ~contains_year & times.parse_event_date(date_text).isNotNull()


def field_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Count missing, invalid and distinct values in each field that the analyses depend on.

    Rows are pre-aggregated by field and value, so validation rules and lookups against the
    offence code and beat tables run once per distinct value.
    """
    field = F.col("field")
    value = F.col("value")
    n = F.col("n")
    value_counts_df = (
        read_raw_incidents(spark, source)
        .withColumn("off_year", _has_year_mismatch())
        .unpivot("off_year", list(ANALYSIS_FIELDS), "field", "value")
        .groupBy("field", "value")
        .agg(F.count("*").alias("n"), F.count_if("off_year").alias("n_off_year"))
    )
    codes_df = read_table(spark, source, "offence_codes").unpivot(
        [], "iucr", "field", "value"
    )
    beats_df = read_table(spark, source, "beats").unpivot([], "beat", "field", "value")
    lookup_df = codes_df.unionByName(beats_df).withColumn("is_listed", F.lit(True))
    is_missing = fields.is_blank(value)
    n_year_mismatches = F.when(field == "year_text", F.col("n_off_year"))
    n_invalid = F.when(
        _is_valid_value(field, value, F.col("is_listed")), n_year_mismatches
    ).otherwise(n)
    report_df = (
        value_counts_df.join(lookup_df, ["field", "value"], "left")
        .groupBy("field")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(is_missing, n)).alias("n_missing"),
            F.sum(F.when(~is_missing, n_invalid)).alias("n_invalid"),
            F.count_if(~is_missing).alias("n_distinct"),
        )
    )
    all_fields_df = build_cartesian_product(spark, field=ANALYSIS_FIELDS)
    return all_fields_df.join(F.broadcast(report_df), "field", "left").fillna(0)


def duplicate_reports(spark: SparkSession, source: str) -> DataFrame:
    """Find cases counted more than once because of duplicate rows or multiple records.

    Duplicates are rare, so case numbers are counted first and details are computed only for
    those that repeat.
    """
    incidents_df = read_raw_incidents(
        spark, source, ["incident_id", "case_number", "date_text"]
    )
    cases_df = with_typed_columns(incidents_df).where(
        ~fields.is_blank(F.col("case_number"))
    )
    duplicate_keys_df = lookup_side(
        count_by(cases_df, "case_number").where("n > 1").drop("n")
    )
    return (
        count_by(
            cases_df.join(duplicate_keys_df, "case_number", "semi"),
            "case_number",
            "incident_id",
            "ts",
        )
        .groupBy("case_number")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_ids"),
            (F.sum("n") - F.count("*")).alias("n_repeats"),
            F.min("incident_id").alias("first_id"),
            F.min("ts").alias("first_ts"),
        )
    )


def block_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Find blocks whose counts are split across case and whitespace variants."""
    spellings_df = count_by(
        filter_known_location(read_incidents(spark, source), "block"), "block"
    )
    frequency_sort_key = F.struct(-F.col("n"), "block")
    blocks_df = spellings_df.groupBy(
        fields.normal_block(F.col("block")).alias("block_norm")
    ).agg(
        F.count("*").alias("n_spellings"),
        F.sum("n").alias("n"),
        F.min_by("block", frequency_sort_key).alias("top_spelling"),
        F.max("n").alias("top_n"),
    )
    return blocks_df.where(
        (F.col("n_spellings") > 1) & ~fields.is_blank(F.col("top_spelling"))
    )
