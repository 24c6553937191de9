"""Deduplicate a stream across micro-batches, regardless of how late duplicates arrive.

Without a watermark, ``dropDuplicates`` would keep a state entry for every ID, and it shuffles
all duplicates of a row to one task. Here duplicates are combined before the shuffle, and
seen IDs are stored as bitmasks, one per bucket of 64 consecutive IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.runtime import materialize
from beatledger.sinks.keyed import KeyedTable, id_range_partition
from beatledger.streaming.runner import BatchHandler
from beatledger.versions import publish_if_changed

_ID_BUCKET_BITS = 6


def _filter_unseen(incoming_df: DataFrame, seen_ids: KeyedTable) -> DataFrame:
    """Return rows whose ``bit`` is not set, with the stored ``mask`` of their bucket (``run``)."""
    joined_df = incoming_df.join(
        seen_ids.read_matching(incoming_df), "run", "left"
    ).fillna({"mask": 0})
    return materialize(joined_df.where(F.col("mask").bitwiseAND(F.col("bit")) == 0))


def deduplicate_across_batches(
    spark: SparkSession, handler: BatchHandler, id_column: str, folder: str
) -> BatchHandler:
    """Wrap ``handler`` so that it receives each ID only once across all batches.

    Rows with the same ID must be identical. IDs are recorded after ``handler`` returns,
    so an interrupted batch is replayed with the same rows. Rows with a null ID cannot be
    deduplicated and are quarantined in ``without_id``, one version per batch.
    """
    partition = id_range_partition(F.shiftleft("run", _ID_BUCKET_BITS))
    seen_ids = KeyedTable(
        spark, f"{folder}/seen_ids", "run BIGINT, mask BIGINT", ["run"], partition
    )
    bit_offset = F.col(id_column).bitwiseAND(2**_ID_BUCKET_BITS - 1).cast("int")
    bitmask_columns = {
        "run": F.shiftright(id_column, _ID_BUCKET_BITS),
        "bit": F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        distinct_df = materialize(batch_df.distinct())
        null_id_df = distinct_df.where(F.isnull(id_column))
        if null_id_df.count():
            write = null_id_df.write.parquet
            publish_if_changed(
                spark, f"{folder}/without_id", write, f"batch-{batch_id}"
            )
        incoming_df = distinct_df.where(F.isnotnull(id_column)).withColumns(
            bitmask_columns
        )
        if seen_ids.exists():
            unseen_df = _filter_unseen(incoming_df, seen_ids)
        else:
            unseen_df = incoming_df.withColumn("mask", F.lit(0))
        handler(unseen_df.select(batch_df.columns), batch_id)
        updated_mask = F.bit_or(F.col("bit").bitwiseOR(F.col("mask")))
        seen_ids.upsert(
            unseen_df.groupBy("run").agg(updated_mask.alias("mask")), batch_id
        )

    return process_batch
