"""Normalise and impute the incident fields that the analyses use as grouping keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions import fields
from beatledger.functions.times import to_local_epoch_seconds
from beatledger.operators.blocks import SKEWED_BLOCK_ROWS, SLICE_SECONDS
from beatledger.operators.columns import with_column_evaluated_once
from beatledger.operators.incidents import (
    filter_known_location,
    filter_valid_times,
    with_typed_columns,
)
from beatledger.operators.joins import (
    lookup_side,
    replicate_per_salt,
    salt,
    salt_bitmask,
)
from beatledger.operators.ranking import count_by, top_k_per_group
from beatledger.runtime import materialize

REPAIRED_FIELDS = ("block", "iucr", "beat", "ward")

_CODE_LENGTH = 4


def _normalise_block() -> Column:
    block = F.col("block")
    return F.when(~fields.is_blank(block), fields.normal_block(block))


def _parse_valid_ward() -> Column:
    """Parse the ward as an integer from 1 to 50, allowing leading zeros; null if invalid."""
    return F.regexp_extract("ward", r"\A0*([1-9]|[1-4]\d|50)\z", 1).try_cast("int")


def _normalise_code(
    incidents: DataFrame, col_name: str, reference_df: DataFrame
) -> DataFrame:
    """Trim, upper-case and zero-pad an unknown code if the result is in the reference table."""
    valid_codes = lookup_side(reference_df.select(col_name).distinct())
    normalised = fields.upper_case(F.trim(col_name))
    padded = F.lpad(
        normalised, F.greatest(F.length(normalised), F.lit(_CODE_LENGTH)), "0"
    )
    return (
        incidents.join(
            valid_codes.toDF("_exact"), F.col(col_name) == F.col("_exact"), "left"
        )
        .withColumn("_guess", F.coalesce("_exact", padded))
        .join(valid_codes.toDF("_found"), F.col("_guess") == F.col("_found"), "left")
        .withColumn(col_name, F.coalesce("_found", col_name))
        .select(incidents.columns)
    )


def _nearer_donor() -> Column:
    """Pick the nearer of the ``before`` and ``after`` donors, breaking ties by lowest id."""

    def build_candidate(donor: Column) -> Column:
        distance = F.abs(donor["second"] - F.col("second")).alias("distance")
        candidate = F.struct(
            distance, donor["id"].alias("id"), donor["ward"].alias("ward")
        )
        return F.when(donor.isNotNull(), candidate)

    return F.least(build_candidate(F.col("before")), build_candidate(F.col("after")))


def _with_nearest_donor(per_second_df: DataFrame, slice_seconds: int) -> DataFrame:
    """Add the ``nearest`` donor in the same block, earlier or later, to each per-second row.

    Windows are partitioned by block and time slice, with at most one row per second. Each slice
    falls back to the last donor before it and the first after it, regardless of distance.
    """
    sliced = per_second_df.withColumn("slice", F.floor(F.col("second") / slice_seconds))
    frame_start = Window.unboundedPreceding

    def build_window(order_by: Column, *partition_cols: str, last: int) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(frame_start, last)
        )

    slice_stats = sliced.groupBy("block", "slice").agg(
        F.min("donor").alias("first"),
        F.max("donor").alias("last"),
        F.count("salts").alias("needs"),
    )
    boundary_donors = slice_stats.withColumns(
        {
            "before": F.max("last").over(
                build_window(F.asc("slice"), "block", last=-1)
            ),
            "after": F.min("first").over(
                build_window(F.desc("slice"), "block", last=-1)
            ),
        }
    )
    prev_donor = F.max("donor").over(
        build_window(F.asc("second"), "block", "slice", last=0)
    )
    next_donor = F.min("donor").over(
        build_window(F.desc("second"), "block", "slice", last=0)
    )
    donor_cols = {
        "before": F.coalesce(prev_donor, "before"),
        "after": F.coalesce(next_donor, "after"),
    }
    slices_to_impute = boundary_donors.where("needs > 0").select(
        "block", "slice", *donor_cols
    )
    candidates = sliced.join(slices_to_impute, ["block", "slice"]).withColumns(
        donor_cols
    )
    return candidates.withColumn("nearest", _nearer_donor())


def _match_donors_by_slice(events: DataFrame, slice_seconds: int) -> DataFrame:
    """Match distinct events missing a ward to their ``nearest`` donor; safe for skewed blocks."""
    salted = events.select("*", salt("incident_id"))
    is_ward_missing = F.isnull("ward")
    donor_id = F.when(~is_ward_missing, F.col("incident_id"))
    donor = F.struct(
        "second", F.min(donor_id).alias("id"), F.min_by("ward", donor_id).alias("ward")
    )
    per_second_df = salted.groupBy("block", "second").agg(
        F.when(F.min(donor_id).isNotNull(), donor).alias("donor"),
        salt_bitmask(F.when(is_ward_missing, F.col("salt"))),
    )
    nearest_donors = replicate_per_salt(
        _with_nearest_donor(materialize(per_second_df), slice_seconds)
    )
    matched = (
        salted.where(is_ward_missing)
        .distinct()
        .join(nearest_donors, ["block", "second", "salt"])
    )
    return matched.select(*events.columns, "nearest")


def _match_donors_by_block(events: DataFrame) -> DataFrame:
    """Like ``_match_donors_by_slice`` in one shuffle and sort, for blocks that fit in one task."""
    is_ward_missing = F.isnull("ward")
    incident_id = F.col("incident_id")
    # Within a second, the lowest id sorts first in the window and has the greatest struct value.
    donor = F.struct(
        "second",
        F.bitwise_not(incident_id).alias("priority"),
        incident_id.alias("id"),
        "ward",
    )
    block_window = Window.partitionBy("block").orderBy("second", "needy", incident_id)
    donor_cols = {
        "before": F.max("donor").over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "after": F.expr("lead(donor) ignore nulls").over(block_window),
    }
    helper_cols = {
        "needy": is_ward_missing,
        "donor": F.when(~is_ward_missing & incident_id.isNotNull(), donor),
    }
    matched = (
        events.repartition("block")
        .withColumns(helper_cols)
        .withColumns(donor_cols)
        .where("needy")
    )
    return matched.select(*events.columns, _nearer_donor().alias("nearest")).distinct()


def impute_wards(
    incidents: DataFrame,
    slice_seconds: int = SLICE_SECONDS,
    busy_rows: int = SKEWED_BLOCK_ROWS,
) -> DataFrame:
    """Return ``incident_id, donor_id, donor_ward`` for raw incidents without a valid ward.

    The donor is the incident nearest in time with a valid ward and the same normalised block.
    Ties go to the lowest id. A first pass over the block column finds skewed blocks (more than
    ``busy_rows`` rows), which are split into time slices. All other blocks need only one shuffle.
    """
    located = filter_known_location(
        with_column_evaluated_once(incidents, "block", _normalise_block()), "block"
    )
    skewed_blocks = lookup_side(
        count_by(located, "block").where(F.col("n") > busy_rows).select("block")
    )
    epoch_seconds = to_local_epoch_seconds(F.col("event_date"), F.col("clock")).alias(
        "second"
    )

    def select_events(join_type: str) -> DataFrame:
        valid_events = filter_valid_times(
            with_typed_columns(located.join(skewed_blocks, "block", join_type))
        )
        return valid_events.select(
            "incident_id", "block", epoch_seconds, _parse_valid_ward().alias("ward")
        )

    skewed_matches = _match_donors_by_slice(
        materialize(select_events("left_semi")), slice_seconds
    )
    matches = _match_donors_by_block(select_events("left_anti")).unionByName(
        skewed_matches
    )
    return matches.select("incident_id", "nearest.id", "nearest.ward").toDF(
        "incident_id", "donor_id", "donor_ward"
    )


def apply_repairs(
    incidents: DataFrame, offence_codes: DataFrame, beats: DataFrame
) -> DataFrame:
    """Deduplicate and repair raw incidents, adding ``donor_id`` and an array of ``repairs``.

    Block case and spacing are normalised. Codes and beats are normalised if that gives a known
    value. Valid wards have leading zeros stripped; other wards are imputed or set to null.
    """
    deduplicated = top_k_per_group(incidents, ["incident_id"], ["incident_id"], 1)
    with_originals = deduplicated.withColumn("_old", F.struct(*REPAIRED_FIELDS))
    ward = F.coalesce(_parse_valid_ward(), "donor_ward").cast("string")
    imputed = with_originals.join(
        impute_wards(incidents), "incident_id", "left"
    ).withColumns({"block": _normalise_block(), "ward": ward})

    def build_repair_entry(col_name: str) -> Column:
        old = F.col("_old")[col_name]
        new = F.col(col_name)
        entry = F.struct(
            F.lit(col_name).alias("field"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), entry)

    repairs = F.array_compact(F.array(*map(build_repair_entry, REPAIRED_FIELDS))).alias(
        "repairs"
    )
    repaired = _normalise_code(
        _normalise_code(imputed, "iucr", offence_codes), "beat", beats
    )
    return repaired.select(*incidents.columns, "donor_id", repairs)
