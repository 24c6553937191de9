"""Reconstruct export files from a table of their lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.operators.joins import lookup_side

LINES_PER_PART = 500_000

# Readers strip one leading BOM per file, so a header that starts with one needs an extra BOM.
_BYTE_ORDER_MARK = "\ufeff"


def write_export_files(
    lines: DataFrame, path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write ``line_id, file_name, line_text`` rows as text files in line order.

    Large files are split into part files of about ``lines_per_part`` lines for parallel
    writes. Each part starts with the original header, so it is a valid standalone export.
    Text with an embedded line break is not a valid record and is written as a blank line,
    because its fragments could be mistaken for records.
    """
    file_key = F.xxhash64("file_name").alias("file")
    num_parts = F.ceil(F.count("*") / lines_per_part).cast("int").alias("parts")
    file_stats = lookup_side(
        lines.groupBy(file_key).agg(num_parts, F.min("line_id").alias("header_id"))
    )
    text = F.col("line_text")
    is_header = F.col("line_id") == F.col("header_id")
    part_id = F.pmod(F.hash("line_id"), "parts")
    all_part_ids = F.sequence(F.lit(0), F.col("parts") - 1)
    output_text = (
        F.when(text.contains("\n") | text.contains("\r"), "")
        .when(
            is_header & text.startswith(_BYTE_ORDER_MARK),
            F.concat(F.lit(_BYTE_ORDER_MARK), text),
        )
        .otherwise(text)
    )
    output_df = (
        lines.select("*", file_key)
        .join(file_stats, "file")
        .select(
            "file",
            F.explode(
                F.when(is_header, all_part_ids).otherwise(F.array(part_id))
            ).alias("part"),
            "line_id",
            output_text.alias("value"),
        )
    )
    sorted_df = output_df.repartition("file", "part").sortWithinPartitions(
        "file", "part", "line_id"
    )
    sorted_df.drop("line_id").write.partitionBy("file", "part").text(path)
