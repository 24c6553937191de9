"""Write deduplicated WARC archives and read them with recovery from corruption."""

import codecs
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from beatledger import files
from beatledger.llm.batches import map_partition_rows
from beatledger.llm.groups import compute_salt, with_group_aggregates
from beatledger.llm.scratch import CheckpointStore
from beatledger.llm.warc_format import (
    BLANK_LINE,
    CorruptRange,
    Record,
    gzip_member,
    serialize_record,
    recover_records_from_chunks,
)
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

# Standard WARC profile URI for revisits whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ENTRY_SCHEMA = """file string, start long, end long, problem string, record_type string,
    record_id string, refers_to_record string, url string, page_id string, payload binary"""
_REPORTED_FIELDS = (
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-target-uri",
    "page-id",
)
_UNSAFE_URL_PATTERN = re.compile(r"[\x00-\x20\x7f]")

_LINE_END = b"\r\n"
_STREAMED_SUFFIXES = (".gz", ".warc")


def _make_record_id(digest: str, salt: int, row_number: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{digest}.{salt}.{row_number}').urn}>"


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Number pages within each digest and salt, and tag revisits with the original page's salt."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    salted_df = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
        compute_salt("page_id", "url").alias("salt"),
    )
    sort_key = F.struct(F.isnull("page_id"), "page_id", "url", "salt")
    row_number = F.row_number().over(
        Window.partitionBy("digest", "salt").orderBy(sort_key)
    )
    numbered_df = salted_df.withColumn("number", row_number)
    is_first = (F.col("salt") == F.col("first.salt")) & (F.col("number") == 1)
    is_revisit = ~is_first & (F.length("payload") >= min_revisit_bytes)
    return with_group_aggregates(numbered_df, "digest", first=(F.min, sort_key)).select(
        *numbered_df.columns,
        F.when(is_revisit, F.col("first.salt")).alias("revisited_salt"),
    )


def _serialize_page(page: tuple, warc_date: str) -> bytes:
    page_id, url, payload, digest, salt, row_number, revisited_salt = page
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(digest, salt, row_number),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_URL_PATTERN.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_header % len(payload) + BLANK_LINE
    if revisited_salt is None:
        return serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(digest, revisited_salt, 1),
    }
    return serialize_record(fields | revisit_fields, http_header)


def _encode_for_text_writer(member: bytes) -> bytes:
    """Strip the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB.
    Larger members get an empty member appended so the output still ends in a zero byte.
    """
    return (member if member[-1] == 0 else member + gzip_member(b""))[:-1]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 100,
    records_per_file: int = 4_000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id``
    gets the response record and the rest get revisit records. Null IDs sort last and ties go to
    the lowest URL. Duplicate rows each get their own record. Null HTML is written as empty, long
    HTML is not truncated, a missing URL becomes ``about:blank``, and other columns are ignored.
    Empty input produces an empty archive.

    Output goes through Spark's built-in writer, so it works on any supported file system and
    task retries do not create duplicates.
    """
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (_encode_for_text_writer(gzip_member(_serialize_page(page, warc_date))),)
            for page in rows
        )

    members_df = map_partition_rows(
        _plan_records(pages, min_revisit_bytes), encode_partition, "member binary"
    )
    writer = members_df.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    spark = pages.sparkSession
    for name in files.list_directory(spark, output_dir):
        if name.endswith(".txt"):
            fs, source_path = files.resolve_hadoop_path(spark, f"{output_dir}/{name}")
            _, target_path = files.resolve_hadoop_path(
                spark, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
            )
            if not fs.rename(source_path, target_path):
                raise OSError(f"Could not rename {output_dir}/{name}")


def _extract_payload(record: Record) -> bytes:
    """Return the record's content block with any HTTP header removed."""
    is_http = record.fields.get("content-type", "").startswith("application/http")
    return record.block.partition(BLANK_LINE)[2] if is_http else record.block


def _raw_reader(spark: SparkSession, suffix: str) -> DataFrameReader:
    """Build a reader that tolerates corruption by not decompressing or splitting ``suffix`` files."""
    # Shaded Hadoop builds rename the codec's config key, so read the key from the codec.
    codec = spark._jvm.org.apache.hadoop.io.compress.PassthroughCodec
    options = {"io.compression.codecs": codec.CLASSNAME, codec.OPT_EXTENSION: suffix}
    return spark.read.options(**options)


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's path, size and raw bytes, keeping its lines in order within one task."""
    file_name = F.col("_metadata.file_name")
    metadata_cols = ["_metadata.file_path", "_metadata.file_size"]
    whole_files_df = spark.read.format("binaryFile").load(path)
    streamed_dfs = []
    for suffix in _STREAMED_SUFFIXES:
        lines = _raw_reader(spark, suffix).text(path, lineSep=_LINE_END.decode())
        matching_df = lines.where(file_name.endswith(suffix))
        streamed_dfs.append(
            matching_df.select(*metadata_cols, F.col("value").cast("binary"))
        )
        whole_files_df = whole_files_df.where(~file_name.endswith(suffix))
    return reduce(
        DataFrame.union, streamed_dfs, whole_files_df.select(*metadata_cols, "content")
    )


def _reassemble_bytes(lines: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Rebuild a file's bytes from its lines, using ``size`` to detect a trailing line terminator."""
    for line_number, line in enumerate(lines):
        chunk = _LINE_END + line if line_number else line
        size -= len(chunk)
        yield chunk
    if size - len(_LINE_END) in (0, len(codecs.BOM_UTF8)):
        yield _LINE_END


def _entries(lines: Iterator[tuple]) -> Iterator[tuple]:
    for (path, size), file_rows in groupby(lines, itemgetter(0, 1)):
        for entry in recover_records_from_chunks(
            _reassemble_bytes(map(itemgetter(2), file_rows), size), size
        ):
            if isinstance(entry, CorruptRange):
                yield path, *entry, *(None for _ in _REPORTED_FIELDS), None
            else:
                fields = map(entry.fields.get, _REPORTED_FIELDS)
                yield path, entry.start, entry.end, None, *fields, _extract_payload(
                    entry
                )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all valid records and corrupt ranges from the plain or gzipped archives at ``path``.

    Every row has ``file`` and the byte range ``start, end``. Corrupt ranges add only ``problem``.
    Valid records add ``record_type, record_id, refers_to_record, url, page_id`` and
    ``payload``. Empty files produce no rows.

    Files named ``*.gz`` or ``*.warc`` can be any size, because a task streams them one record or
    gzip member at a time. Their offsets exclude any leading byte order mark.
    All other files are loaded fully into memory.
    """
    entries = map_partition_rows(_read_raw_lines(spark, path), _entries, _ENTRY_SCHEMA)
    return entries.withColumn("page_id", F.col("page_id").try_cast("long"))


def index_archives(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the capture index and quarantine log from ``read_archives`` output in one file scan.

    Captures have ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``. A revisit
    resolves to the payload size, SHA-256 and page ID of its original response, or nulls if that
    response is missing. The quarantine log has ``file, start, end, problem``.
    """
    payload_metadata = F.struct(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    is_revisit = F.col("record_type") == "revisit"
    metadata_df = entries.withColumn(
        "measures", F.when(~is_revisit, payload_metadata)
    ).drop("payload")
    index_df = CheckpointStore(entries.sparkSession).store(metadata_df)
    records = index_df.where(
        F.col("record_type").isin("response", "revisit")
    ).withColumns(
        {
            "holder": F.coalesce(
                F.when(is_revisit, F.col("refers_to_record")), "record_id"
            ),
            "salt": compute_salt("record_id"),
        }
    )
    captures = with_group_aggregates(
        records, "holder", response=(F.min, "measures")
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("response.page_id")).alias("refers_to"),
        "url",
    )
    return captures, index_df.where("problem is not null").select(
        "file", "start", "end", "problem"
    )
