"""Test reading, validating and restoring exports using synthetic valid and malformed lines."""

import csv
import gzip
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from beatledger.crosscheck import get_equivalent_sql
from beatledger.operators import records
from beatledger.operators.columns import create_small_dataframe
from beatledger.plans import correlations, exports, hotspots, profiles
from beatledger.plans.features import weekly_counts
from beatledger.plans.maintenance import load_incident_table
from beatledger.plans.periods import period_comparison, ward_month_rates
from beatledger.plans.stages import leading_blocks
from beatledger.schema import (
    EXPORT_FIELDS,
    EXPORT_TITLES,
    BadInputError,
    MissingColumnError,
)
from beatledger.sinks.exports import write_export_files
from beatledger.sources.exports import read_export_folder, read_numbered_lines
from beatledger.sources.tables import read_lines
from beatledger.versions import get_current_path
from tests.tables import (
    HEADER,
    to_csv_line,
    assert_rows,
    append_table_file,
    expected_rows,
    incident,
    read_rows,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def reference_parse_line(line, width=19):
    """Parse a CSV line with a state machine; return its fields, or None if it is invalid."""
    fields, state = [""], "start"
    for char in line:
        if char in "\r\n" or (state, char == '"') == ("bare", True):
            return None
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"':
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    is_record = state != "quoted" and width in (None, len(fields))
    return tuple(text or None for text in fields) if is_record else None


def parse_lines(spark, lines):
    parsed_df = records.with_fields(
        create_small_dataframe(spark, [(line,) for line in lines], "line_text STRING")
    )
    return [row[2:] if row.is_record else None for row in parsed_df.collect()]


@given(fragments=st.lists(st.text('"""",,a \\$', max_size=7), min_size=50, max_size=80))
def test_parser_matches_reference(spark, fragments):
    lines = [
        "," * n_leading + fragment + "," * (n_commas - n_leading)
        for fragment in fragments
        for n_commas in (16, 17, 18)
        for n_leading in (0, 9, n_commas)
    ]
    assert parse_lines(spark, lines) == [reference_parse_line(line) for line in lines]


@given(
    lines=st.lists(st.text('"""",,,a \\$\n', max_size=9), min_size=200, max_size=300)
)
def test_parser_matches_reference_for_any_field_count(spark, lines):
    lines = [*lines, '"a""",' * 30_000]
    lines_df = create_small_dataframe(spark, [(line,) for line in lines], "line STRING")
    actual = [
        row[0]
        for row in lines_df.select(records.parse_csv_line(F.col("line"))).collect()
    ]
    assert [values and tuple(text or None for text in values) for values in actual] == [
        reference_parse_line(line, width=None) for line in lines
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_field_values_round_trip(spark, quoting):
    texts = [
        '"',
        '""',
        '",',
        " a ",
        "\\",
        "$1",
        " \x85\x00",
        "\U0001d400",
        '",x"' * 50_000,
    ]
    rows = [dict.fromkeys(EXPORT_FIELDS, text) for text in texts]
    assert parse_lines(spark, [to_csv_line(row, quoting) for row in rows]) == [
        (text,) * 19 for text in texts
    ]


def test_year_prefilter_keeps_all_matching_records(spark):
    last_field_values = [None, "plain", "a,2015,b", '"']
    expected = [
        to_csv_line(incident(1, updated_on=value), quoting)
        for value in last_field_values
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    expected.append("," * 17 + '"2018",plain')
    lines = [(line,) for line in [*expected, to_csv_line(incident(2, "2015-01-01"))]]
    filtered_df = records.prefilter_lines_by_years(
        create_small_dataframe(spark, lines, "line_text STRING"), [2017, 2018]
    )
    assert [row.line_text for row in filtered_df.collect()] == expected


@pytest.fixture
def export_folder(tmp_path):
    """Write a plain and a gzipped CSV with eight incidents, a repeated header and a bad line."""
    elm = {"block": "008XX S ELM AVE"}
    ash = {"block": "020XX W ASH RD"}
    lines = [
        to_csv_line(incident(1, "2017-01-01 00:05", iucr="0110", arrest="true")),
        to_csv_line(incident(2, "2017-01-01 12:30", arrest="true")),
        to_csv_line(incident(3, "2018-01-01 13:00", iucr="031A", arrest="true")),
        HEADER,
        to_csv_line(incident(4, "2018-12-31 23:59:59", iucr="0340", **elm)),
        "9,cut,off",
        to_csv_line(
            incident(
                5, "2019-03-10 02:30", description="A,B", arrest="true", ward="2", **elm
            )
        ),
        to_csv_line(incident(6, "2011-05-16 23:59:59", **ash)),
        to_csv_line(incident(7, "2011-05-17", arrest="true", ward=None, **ash)),
        to_csv_line(
            incident(8, "2019-07-04", block="011XX E FIR ST", iucr=None, arrest=None)
        ),
    ]
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "first.csv").write_text("\n".join([HEADER, *lines[:6]]))
    second_csv = "\r\n".join([HEADER, *lines[6:]])
    (folder / "second.csv.gz").write_bytes(gzip.compress(second_csv.encode()))
    return str(folder)


def test_reports_run_directly_on_export_files(spark, export_folder):
    def collect_averages(job):
        report_df = job(spark, export_folder)
        return [(row[0], row[-1]) for row in report_df.collect()]

    assert collect_averages(profiles.monthly_average) == [
        (1, 1.5),
        (3, 1),
        (5, 2),
        (7, 1),
        (12, 1),
    ]
    assert collect_averages(profiles.arrests_by_month) == [(1, 1.5), (3, 1), (5, 1)]
    assert collect_averages(profiles.arrests_by_weekday) == [(1, 1), (2, 1), (7, 1.5)]
    assert collect_averages(profiles.arrests_by_hour) == [
        (0, 1),
        (2, 1),
        (12, 1),
        (13, 1),
    ]
    assert hotspots.top_blocks(spark, export_folder).collect() == [
        (1, "001XX N OAK ST", 3),
        (2, "008XX S ELM AVE", 2),
        (3, "011XX E FIR ST", 1),
    ]
    violent_weeks_df = weekly_counts(spark, export_folder).where("violent = 1")
    assert_rows(violent_weeks_df, [(1, "0111", 2017, 52, 1), (1, "0111", 2018, 1, 2)])
    rates_df = ward_month_rates(spark, export_folder).where("month IN (3, 5)")
    assert_rows(
        rates_df.select("ward", "month", "n_before", "n_after"),
        [("2", 3, 0, 1), ("1", 5, 1, 0), (None, 5, 0, 1)],
    )


@pytest.mark.parametrize(
    ("name", "n_records"), [("", 8), ("/first.csv", 4), ("/*.gz", 4)]
)
def test_source_accepts_folder_file_or_glob(spark, export_folder, name, n_records):
    assert exports.scan_export_csv(spark, export_folder + name).count() == n_records
    assert (
        sum(row.n for row in weekly_counts(spark, export_folder + name).collect())
        == n_records
    )


@pytest.mark.parametrize(
    "titles",
    [
        [*EXPORT_TITLES.values(), "Latitude", "Longitude", "Location"],
        [*EXPORT_TITLES.values()][:18],
        ["year", "ward", "beat", "arrest", "notes", "iucr", "block", "date"],
    ],
)
def test_nonstandard_columns_are_resolved_by_header_name(
    spark, small_data, tmp_path, titles
):
    field_by_title = {title.lower(): name for name, title in EXPORT_TITLES.items()}
    with open(tmp_path / "export.csv", "w", encoding="utf-8", newline="") as file:
        rows = [
            [row.get(field_by_title.get(title.lower()), "(1, 2)") for title in titles]
            for row in read_rows(small_data, "incidents")
        ]
        csv.writer(file).writerows([titles, *rows[:9], titles, *rows[9:]])
    for job in (
        profiles.arrests_by_month,
        hotspots.block_ranking,
        weekly_counts,
        ward_month_rates,
    ):
        assert_rows(
            job(spark, str(tmp_path)), run_sql(small_data, get_equivalent_sql(job))
        )
    assert_rows(
        hotspots.top_blocks(spark, str(tmp_path)), leading_blocks(spark, small_data)
    )


def test_rejects_export_missing_required_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text("ID,Date,Block,IUCR,Arrest,Year\n1,,,,,")
    with pytest.raises(MissingColumnError, match="beat, ward"):
        load_incident_table(spark, str(tmp_path))


def test_data_folder_with_missing_table_is_not_read_as_text(spark, tmp_path):
    append_table_file(tmp_path, "beats", [{"beat": "0111"}])
    with pytest.raises(FileNotFoundError, match="incidents.parquet"):
        profiles.monthly_average(spark, str(tmp_path))


def test_partitioned_table_is_not_read_as_text(spark, small_data, tmp_path):
    table_path = str(tmp_path / "by_district")
    incidents_df = spark.read.parquet(f"{small_data}/incidents.parquet")
    incidents_df.write.partitionBy("district").parquet(table_path)
    assert_rows(leading_blocks(spark, table_path), leading_blocks(spark, small_data))


def test_line_numbers_are_stable_across_file_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    for name, n_lines in [("long.txt", 3_000), ("short.txt", 5)]:
        (tmp_path / name).write_text(
            "\n".join(str(index + 1) for index in range(n_lines))
        )
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    # Simulate a cluster resize, which would change the input splits.
    settings({"spark.sql.files.maxPartitionBytes": "1700"})
    lines = numbered_df.collect()
    assert len(lines) == 3_005
    assert all(str(line.line_id) == line.line_text for line in lines)


def test_large_files_are_restored_as_part_files_with_headers(
    spark, awkward_data, tmp_path
):
    path = str(tmp_path / "restored")
    write_export_files(read_lines(spark, awkward_data), path, lines_per_part=100)
    line_counts = [
        part.read_bytes().count(b"\n") for part in Path(path).rglob("part-*.txt")
    ]
    assert len(line_counts) > 10 and max(line_counts) < 150
    expected = expected_rows(exports.scan_export_csv, awkward_data)
    assert_rows(read_export_folder(spark, path), expected.itertuples(index=False))


def test_invalid_lines_are_quarantined_unchanged(spark, awkward_data, tmp_path):
    summary_df = exports.validate_export_files(spark, awkward_data, str(tmp_path))
    quarantine_df = spark.read.parquet(
        get_current_path(spark, f"{tmp_path}/quarantine")
    )
    assert_rows(
        quarantine_df.groupBy("file_name", "reason").count(),
        summary_df.where(summary_df.status.isin(*records.ERROR_STATUSES)).drop(
            "first_line_id"
        ),
    )
    lines_df = read_lines(spark, awkward_data)
    assert quarantine_df.select(lines_df.columns).exceptAll(lines_df).isEmpty()


def test_strict_validation_reports_first_invalid_line(spark, export_folder):
    with pytest.raises(
        BadInputError, match=r"Line 7 of .*first\.csv is faulty: malformed"
    ):
        exports.validate_export_files(spark, export_folder, strict=True)
    summary_df = exports.validate_export_files(
        spark, f"{export_folder}/*.gz", strict=True
    )
    assert_rows(summary_df.drop("file_name"), [("header", 1, 1), ("ok", 4, 2)])


@pytest.mark.parametrize(
    "job", [hotspots.top_blocks, correlations.beat_correlations, period_comparison]
)
def test_dirty_csv_results_match_table_results_for_any_header(
    spark, data, tmp_path, job
):
    lines = [row["line_text"] for row in read_rows(data, "incident_lines")]
    headers = {
        "standard": [HEADER],
        "renamed": [HEADER.replace("Class Code", "Kind")],
        "none": [],
    }
    for offset, (name, header) in enumerate(headers.items()):
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(header + lines[offset::3]), "utf-8"
        )
    assert_rows(job(spark, str(tmp_path)), run_sql(data, get_equivalent_sql(job)))


def test_mixed_schema_folder_is_fully_read_or_rejected(spark, tmp_path):
    line = to_csv_line(incident(1))
    (tmp_path / "standard.csv").write_text(
        "\n".join([HEADER, *[line] * 100, f"{line},extra"])
    )
    (tmp_path / "wide.csv").write_text(
        "\n".join([f"Note,{HEADER}", *[f"x,{line}"] * 50, line])
    )
    assert hotspots.top_blocks(spark, str(tmp_path)).collect() == [
        (1, "001XX N OAK ST", 150)
    ]

    (tmp_path / "narrow.csv").write_text("ID,Date\n1,06/04/2018 10:00:00 AM")
    assert profiles.monthly_average(spark, str(tmp_path)).first()[-1] == 151
    with pytest.raises(
        SparkRuntimeException, match="narrow.csv lacks the column year_text"
    ):
        hotspots.top_blocks(spark, str(tmp_path))


def test_export_with_extra_columns_is_fully_scanned_and_validated(spark, tmp_path):
    header = f"{HEADER},Latitude,Longitude,Location"
    line = to_csv_line(incident(1))
    (tmp_path / "wide.csv").write_text(
        "\n".join([header, f'{line},1,2,"(1, 2)"'] * 2 + [line])
    )
    scanned_df = exports.scan_titled_csv(spark, str(tmp_path))
    assert scanned_df.columns == header.split(",")
    assert scanned_df.select("ID", "Location").collect() == [("1", "(1, 2)")] * 2
    summary_df = exports.validate_export_files(
        spark, str(tmp_path), header=header
    ).drop("file_name")
    assert_rows(summary_df, [("header", 2, 1), ("ok", 2, 2), ("malformed", 1, 5)])


def test_mixed_exports_merge_schemas_and_quarantine_invalid_lines(spark, tmp_path):
    files = {
        "a.csv": ["x,y.z,X", '1,"2,""",', "x,y.z,X", " ", "1,2", '1,2",3'],
        "b.csv": ['w,"x"', "4,5", "4,5"],
        "c.csv": ["w", '"6"'],
        "d.csv": ['"w', "7"],
        "e.csv": [],
    }
    input_folder = tmp_path / "inbox"
    input_folder.mkdir()
    for name, lines in files.items():
        (input_folder / name).write_text("\n".join(lines))
    loaded_df = exports.load_mixed_exports(spark, str(input_folder), str(tmp_path))
    assert loaded_df.columns == ["x", "y.z", "X_", "w"]
    assert_rows(
        loaded_df,
        [
            ("1", '2,"', None, None),
            *[("5", None, None, "4")] * 2,
            (None, None, None, "6"),
        ],
    )
    quarantine_df = spark.read.parquet(
        get_current_path(spark, f"{tmp_path}/mixed_exports/quarantine")
    )
    assert sorted((Path(row[0]).name, *row[1:]) for row in quarantine_df.collect()) == [
        ("a.csv", "malformed", '1,2",3'),
        ("a.csv", "wrong_width", "1,2"),
        ("d.csv", "bad_header", "7"),
    ]


@pytest.mark.parametrize("faulty", [[], ["late 50%25 + more.csv"]])
def test_only_files_with_invalid_lines_are_parsed_twice(
    spark, settings, monkeypatch, tmp_path, faulty
):
    input_folder = tmp_path / "inbox"
    input_folder.mkdir()
    files = {
        "a.csv": "x,y\n1,\n1,\n,",
        "b.csv": "y\n2",
        **dict.fromkeys(faulty, "x\n3,4\n3,4"),
    }
    for name, text in files.items():
        (input_folder / name).write_text(text)
    # Force one task per file, so a write's task count equals the number of files it parses.
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    task_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        task_counts.append(writer._df.rdd.getNumPartitions())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    loaded_df = exports.load_mixed_exports(spark, str(input_folder), str(tmp_path))
    assert_rows(loaded_df, [("1", None), ("1", None), (None, None), (None, "2")])
    quarantine_df = spark.read.parquet(
        get_current_path(spark, f"{tmp_path}/mixed_exports/quarantine")
    )
    assert_rows(
        quarantine_df.drop("file_name"), [("wrong_width", "3,4")] * 2 * len(faulty)
    )
    assert sum(task_counts) == len(files) + len(faulty)


@pytest.mark.parametrize(
    ("texts", "n_faults"), [(["x", "y\n \ny"], 0), (['"x\n1'], 1), ([" "], 0)]
)
def test_exports_without_records_load_as_empty_table(spark, tmp_path, texts, n_faults):
    input_folder = tmp_path / "inbox"
    input_folder.mkdir()
    for index, text in enumerate(texts):
        (input_folder / f"{index}.csv").write_text(text)
    assert (
        exports.load_mixed_exports(spark, str(input_folder), str(tmp_path)).collect()
        == []
    )
    quarantine_df = spark.read.parquet(
        get_current_path(spark, f"{tmp_path}/mixed_exports/quarantine")
    )
    assert quarantine_df.count() == n_faults


def test_loading_keeps_session_serializable_for_fitted_models(spark, export_folder):
    assert exports.load_mixed_exports(spark, export_folder).count() == 8
    java_io = spark._jvm.java.io
    java_io.ObjectOutputStream(java_io.ByteArrayOutputStream()).writeObject(
        spark._jsparkSession
    )


def test_extracts_fields_by_position(spark, tmp_path):
    input_folder = tmp_path / "inbox"
    input_folder.mkdir()
    (input_folder / "a.csv").write_text('h,h,h\n"a,b",c,d\nh,h,h\n\ne,f\ng",h,i')
    (input_folder / "b.csv").write_text("other\nh,h,h\nj,k,,l")
    extracted_df = exports.extract_export_fields(
        spark, str(input_folder), str(tmp_path), positions={"reason": 2, "first": 0}
    )
    assert_rows(extracted_df, [(2, 3, "d", "a,b"), (8, 3, "h", "h"), (9, 4, None, "j")])
    quarantine_df = spark.read.parquet(
        get_current_path(spark, f"{tmp_path}/extracted_fields/quarantine")
    )
    assert_rows(
        quarantine_df.drop("file_name"),
        [(5, "too_short", "e,f"), (6, "malformed", 'g",h,i')],
    )
