"""Test WARC reading, writing and recovery with synthetic pages and injected corruption."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from itertools import accumulate

import pytest

from beatledger.llm.warc import index_archives, read_archives, write_archives
from beatledger.llm.warc_format import (
    CorruptRange,
    Record,
    gzip_member,
    serialize_record,
    recover_records,
    recover_records_from_chunks,
)
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.tables import assert_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(page_id, block=None, **extra_fields):
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{page_id}>",
        "WARC-Date": "2020-01-01",
    }
    return serialize_record(
        fields | {"Page-ID": page_id} | extra_fields,
        block or generate_text(page_id, 30).encode(),
    )


def recover_record_blocks(data):
    return [entry.block for entry in recover_records(data) if isinstance(entry, Record)]


def size_and_digest(html):
    return len(html.encode()), hashlib.sha256(html.encode()).hexdigest()


@pytest.mark.parametrize("encode", [bytes, gzip_member])
def test_corruption_at_any_offset_preserves_adjacent_records(encode):
    first, middle, last = (encode(make_warc_record(page_id)) for page_id in range(3))
    intact = recover_record_blocks(first + middle + last)
    for offset in range(1, len(middle)):
        corrupted = (
            middle[:offset] + bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :]
        )
        assert recover_record_blocks(first + corrupted + last) in (intact, intact[::2])
        before, corrupt_range, after = recover_records(first + middle[:offset] + last)
        assert [before.block, after.block] == intact[::2]
        assert (corrupt_range.start, corrupt_range.end) == (
            len(first),
            len(first) + offset,
        )


def test_false_record_markers_merge_into_one_corrupt_range():
    garbage = b"noise\x1f\x8b\x08noise WARC/1.0\r\nnoise\r\n\r\n"
    corrupt_range, record = recover_records(garbage + make_warc_record(1))
    assert corrupt_range == CorruptRange(0, len(garbage), "no record starts here")
    assert record.start == len(garbage)


def test_archive_nested_in_payload_is_not_parsed():
    nested_archive = make_warc_record(1) + gzip_member(make_warc_record(2))
    assert recover_record_blocks(make_warc_record(3, nested_archive)) == [
        nested_archive
    ]


def test_reads_third_party_archives():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    external_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <1>\r\nWARC-Date: 2020-01-01\r\n"
        b"WARC-Block-Digest: sha1:%s\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n" % digest
    )
    assert recover_record_blocks(gzip.compress(external_record * 2)) == [
        b"body",
        b"body",
    ]
    [corrupt_range] = recover_records(external_record.replace(b"body", b"bony"))
    assert corrupt_range.problem == "wrong block digest"


def test_resyncs_after_long_corrupt_range_at_any_offset():
    for length in range(16_360, 16_410):
        data = (
            b"x" * length
            + make_warc_record(1)
            + b"x" * length
            + gzip_member(make_warc_record(2))
            + b"x" * length
        )
        chunks = (data[offset : offset + 7] for offset in range(0, len(data), 7))
        entries = list(recover_records_from_chunks(chunks, len(data)))
        assert list(map(type, entries)) == [
            CorruptRange,
            Record,
            CorruptRange,
            Record,
            CorruptRange,
        ]
        assert [
            corrupt_range.end - corrupt_range.start for corrupt_range in entries[::2]
        ] == [length] * 3


def test_peak_memory_depends_on_record_size_not_archive_size():
    bad_length_record = make_warc_record(0, b"body").replace(
        b"Length: 4", b"Length: 999999999999"
    )
    chunks = [
        bad_length_record,
        *[make_warc_record(1, bytes(100_000))] * 200,
        *[bytes(100_000)] * 200,
    ]
    tracemalloc.start()
    entry_types = list(
        map(type, recover_records_from_chunks(chunks, sum(map(len, chunks))))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert entry_types == [CorruptRange, *[Record] * 200, CorruptRange]
    assert peak < 1_000_000


def test_streamed_files_preserve_bytes_and_are_not_split(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "100000"})
    line_endings = bytes(random.Random(0).choices(b"\r\r\n", k=300_000))
    body = (
        b"\r\n"
        + make_warc_record(1, line_endings)
        + gzip_member(make_warc_record(2))[:-3]
        + gzip_member(make_warc_record(3))
    )
    trailers = {
        "a.gz": b"",
        "b.gz": b"\r",
        "c.warc": make_warc_record(4),
        "d.warc": b"\n",
        "e": b"\r\n",
    }
    expected = []
    for name, trailer in trailers.items():
        (tmp_path / name).write_bytes(body + trailer)
        for entry in recover_records(body + trailer):
            expected.append(
                (name, entry.start, entry.end, getattr(entry, "problem", None))
            )
    (tmp_path / "empty.warc").touch()
    (tmp_path / "marked.warc").write_bytes("\ufeff".encode() + make_warc_record(5))
    expected.append(("marked.warc", 0, len(make_warc_record(5)), None))

    entries_df = read_archives(spark, str(tmp_path))
    ranges_df = entries_df.selectExpr(
        "substring_index(file, '/', -1)", "start", "end", "problem"
    )
    assert_rows(ranges_df, expected)


def test_round_trip_of_edge_case_rows(spark, tmp_path):
    at_limit = "é" * 50
    below_limit = "x" * 99
    large_html = "\r\n\r\nWARC/1.1\r\n" * 1_250_000
    pages = [
        (5, "http://example.com/a\r\nWARC-Type: forged", at_limit),
        (3, None, at_limit),
        (3, None, at_limit),
        (None, "", at_limit),
        (6, "http://example.com/", below_limit),
        (7, "http://example.com/", below_limit),
        (8, "http://example.com/", None),
        (9, "http://example.com/", large_html),
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA)),
        str(archive_dir),
        records_per_file=3,
    )
    captures_df, corrupt_ranges_df = index_archives(
        read_archives(spark, str(archive_dir))
    )

    assert_rows(
        captures_df.drop("url"),
        [
            (3, *size_and_digest(at_limit), "response", None),
            *(
                (page_id, *size_and_digest(at_limit), "revisit", 3)
                for page_id in (3, 5, None)
            ),
            *(
                (page_id, *size_and_digest(below_limit), "response", None)
                for page_id in (6, 7)
            ),
            (8, *size_and_digest(""), "response", None),
            (9, *size_and_digest(large_html), "response", None),
        ],
    )
    assert corrupt_ranges_df.collect() == []
    decompressed = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    ids = [
        record.fields["warc-record-id"]
        for data in decompressed
        for record in recover_records(data)
    ]
    assert len(decompressed) >= 3 and len(set(ids)) == len(pages)


def test_reader_reports_corrupt_ranges_and_keeps_orphaned_revisits(spark, tmp_path):
    revisit = make_warc_record(3, **{"WARC-Type": "revisit", "WARC-Refers-To": "<1>"})
    members = [
        gzip_member(make_warc_record(1))[:-9],
        gzip_member(make_warc_record(2, b"kept")),
        revisit,
        b"WARC/1.",
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    captures_df, corrupt_ranges_df = index_archives(read_archives(spark, str(tmp_path)))

    ends = list(accumulate(map(len, members)))
    assert_rows(
        corrupt_ranges_df.select("start", "end"), [(0, ends[0]), (ends[2], ends[3])]
    )
    assert_rows(
        captures_df.drop("url"),
        [
            (2, *size_and_digest("kept"), "response", None),
            (3, None, None, "revisit", None),
        ],
    )


def test_empty_table(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "archives"))
    assert read_archives(spark, str(tmp_path / "archives")).collect() == []
