"""Tests that regional CSV files are written byte-exact and round-trip without data loss."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import cycle

import pytest

from salestally.files import Folder
from salestally.sinks.regional_csv import write_regional_csv, write_regional_csv_file
from salestally.sources.regional_csv import (
    TooManyRejectsError,
    load_regional_csv,
    read_records,
    read_regional_csv,
)
from salestally.sources.snapshots import SchemaError
from tests.support import make_df, max_partition_fraction, collect_multiset, settings

SCHEMA = "day date, name string, amount decimal(38,6)"
# Synthetic values that resemble the format's null markers, headers, records and line endings.
NAMES = [
    None,
    "",
    " ",
    "NA",
    '"',
    '""',
    ";",
    'a";"b',
    "back\\slash",
    "\n",
    "\r\n",
    "two\n\nbreaks\r",
    '\n"7";2024-01-01;"x";1\n',
    '\n"";"day";"name";"amount"\n',
    "".join(map(chr, range(256))),
    'long "é"; ' * 5000,
]
AMOUNTS = [
    None,
    "0",
    "100",
    "-0.5",
    "1234.18",
    "0.000001",
    "99999999999999999999999999999999.999999",
]


def test_round_trip_with_input_splits_inside_records(spark, tmp_path):
    df = make_df(
        spark, list(zip(cycle(["2024-02-29", None]), NAMES * 3, cycle(AMOUNTS))), SCHEMA
    )
    write_regional_csv(df.repartition(3), str(tmp_path / "csv"))
    files = list((tmp_path / "csv").glob("part-*"))
    assert len(files) == 3
    assert all(
        file.read_bytes().startswith(b'"";"day";"name";"amount"\n"') for file in files
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        assert collect_multiset(
            read_regional_csv(spark, str(tmp_path / "csv"), SCHEMA)
        ) == collect_multiset(df)
    row_numbers_df = read_records(spark, str(tmp_path / "csv")).select("row_no")
    assert collect_multiset(row_numbers_df) == Counter(
        (i + 1,) for i in range(3 * len(NAMES))
    )


@pytest.mark.usefixtures("as_if_large")
def test_single_multiline_file_is_split_across_partitions(spark, tmp_path):
    names = [f"first {i}\n\nlast {i}" for i in range(3000)]
    records = "".join(f'"{row_no}";"{name}"\n' for row_no, name in enumerate(names, 1))
    (tmp_path / "notes.csv").write_text(f'"";"name"\n{records}')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1999"}):
        df = read_regional_csv(spark, str(tmp_path), "name string")
        assert collect_multiset(df) == Counter((name,) for name in names)
        assert max_partition_fraction(df) < 0.3


def test_doubles_round_trip_without_precision_loss(spark, tmp_path):
    values = [
        15 / 21,
        1e-12,
        5e-324,
        -1.7976931348623157e308,
        100.0,
        1e22,
        0.0,
        1234.179999999,
        float("inf"),
        None,
    ]
    df = make_df(spark, [(value,) for value in values], "value double")
    write_regional_csv_file(df, ["value"], Folder(spark, str(tmp_path)), "values.csv")
    written_values = {
        line.split(";")[1]
        for line in (tmp_path / "values.csv").read_text().splitlines()
    }
    assert written_values >= {"0,7142857142857143", "1e-12", "100", "0"}
    assert collect_multiset(
        read_regional_csv(spark, str(tmp_path / "values.csv"), "value double")
    ) == collect_multiset(df)


def test_existing_export_is_not_overwritten(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_regional_csv(make_df(spark, [], SCHEMA), str(tmp_path))


def test_single_file_export_has_exact_format_and_overwrites_on_rerun(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    write_regional_csv_file(
        make_df(spark, [(None, "old", 1)], SCHEMA), ["name"], folder, "report.csv"
    )
    report_df = make_df(
        spark,
        [
            ("2024-05-01", 'É "x"; y', "1234.50"),
            ("2024-05-01", "A", 100),
            (None, None, None),
        ],
        SCHEMA,
    )
    write_regional_csv_file(report_df, ["name"], folder, "report.csv")
    assert (tmp_path / "report.csv").read_text("utf-8").splitlines() == [
        '"";"day";"name";"amount"',
        '"1";NA;NA;NA',
        '"2";2024-05-01;"A";100',
        '"3";2024-05-01;"É ""x""; y";1234,5',
    ]
    assert {path.name for path in tmp_path.iterdir()} <= {
        "report.csv",
        ".report.csv.crc",
    }
    assert collect_multiset(
        read_regional_csv(spark, str(tmp_path / "report.csv"), SCHEMA, "UTF-8")
    ) == collect_multiset(report_df)


def test_reads_latin1_file_with_crlf_line_endings(spark, tmp_path):
    lines = [
        '"";"MES";"SETOR";"VALOR"',
        '"1";2024-04-01;"CHAPECÓ  SUL";1234,179999999',
        '"2";2024-04-01;"B";1e+05',
        "",
    ]
    (tmp_path / "saved.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode("latin-1")
    )
    df = read_regional_csv(
        spark, str(tmp_path), "month date, sector string, value decimal(28,10)"
    )
    april = date(2024, 4, 1)
    assert set(df.collect()) == {
        (april, "CHAPECÓ  SUL", Decimal("1234.179999999")),
        (april, "B", Decimal(100_000)),
    }


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "record",
    [
        '"1";2024-04-01;"A"',
        '"1";2024-04-01;"A";1;2',
        '"1";2024-04-01;"A";1.234,5',
        '"1";2024-04-01;"A;1',
        "junk",
    ],
)
def test_malformed_record_fails_job(spark, tmp_path, record):
    (tmp_path / "bad.csv").write_text(f'"";"day";"name";"amount"\n{record}\n')
    with pytest.raises(Exception, match="in CSV record"):
        read_regional_csv(spark, str(tmp_path), SCHEMA).collect()


@pytest.mark.parametrize("split_bytes", ["23", "1000000"])
def test_accepted_and_rejected_records_reconcile_with_input(
    spark, tmp_path, output_dir, split_bytes
):
    # Records mapped to a rejection reason are intentionally malformed; None marks a valid record.
    records = {
        "before the first": "No row number",
        '"1";2024-04-01;"two\n\nbreaks";1': None,
        "junk": "No row number",
        'junk with a " in it': "Unpaired quotes",
        '"2";2024-04-01;"A"': "Expected 3 values",
        '"3";2024-04-01;"never closed;1': "Unpaired quotes",
        '"4";NA;"NA";1,5': None,
        "far from the open record": "No row number",
        '"5";2024-02-30;"A";x': "Not a date for day",
        '"6";NA;"A\nB";1.234,5': "Not a decimal(38,6) for amount",
    }
    (tmp_path / "edited.csv").write_text(
        '"";"day";"name";"amount"\n' + "\n".join(records) + "\n\n"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        result = load_regional_csv(
            spark, str(tmp_path / "edited.csv"), SCHEMA, output_dir
        )
    assert (result.accepted_count, result.rejected_count) == (2, len(records) - 2)
    assert set(result.accepted.collect()) == {
        (date(2024, 4, 1), "two\n\nbreaks", 1),
        (None, "NA", 1.5),
    }
    assert {row.line: row.problem for row in result.rejected.collect()} == {
        k: v for k, v in records.items() if v
    }
    assert all(row.file.endswith("/edited.csv") for row in result.rejected.collect())


def test_load_leaves_no_output_above_reject_threshold_and_never_overwrites(
    spark, tmp_path, output_dir
):
    source_file = tmp_path / "other.csv"
    source_file.write_text('"1";NA;NA;NA\nwritten,with,commas\n')
    with pytest.raises(TooManyRejectsError, match="1 of the 2 records"):
        load_regional_csv(
            spark, str(source_file), SCHEMA, output_dir, max_rejected_share=0.4
        )
    assert list(tmp_path.iterdir()) == [source_file]
    assert (
        load_regional_csv(
            spark, str(source_file), SCHEMA, output_dir, max_rejected_share=0.5
        ).accepted_count
        == 1
    )
    with pytest.raises(FileExistsError):
        load_regional_csv(spark, str(source_file), SCHEMA, output_dir)


# The invalid values are synthetic and mimic spreadsheet exports or manual entry.
@pytest.mark.parametrize(
    ("kind", "right", "wrong"),
    [
        (
            "decimal(9,2)",
            {"1234": "1234.00", " -1,239 ": "-1.24", "1E+05": "100000.00"},
            ["1.234", "1,2,3", "1 234"],
        ),
        (
            "double",
            {",5": "0.5", "-Inf": "-inf", "NaN": "nan"},
            ["1.234", "12d", "0x1p3"],
        ),
        ("bigint", {"-7": "-7"}, ["1.234", "1,5", ""]),
        (
            "date",
            {"2024-4-1": "2024-04-01"},
            ["45383", "2024-04", "2024-04-01 or 02", "01/04/2024"],
        ),
        (
            "timestamp_ntz",
            {"2024-04-01 10:30:00,5": "2024-04-01 10:30:00.500000"},
            ["45383", "10:30"],
        ),
    ],
)
def test_rejects_values_that_cast_would_misparse(
    spark, tmp_path, output_dir, kind, right, wrong
):
    (tmp_path / "edited.csv").write_text(
        "".join(f'"1";{value}\n' for value in [*right, *wrong])
    )
    result = load_regional_csv(
        spark, str(tmp_path / "edited.csv"), f"value {kind}", output_dir
    )
    assert {str(value) for (value,) in result.accepted.collect()} == set(right.values())
    assert {(row.line[4:], row.problem) for row in result.rejected.collect()} == {
        (value, f"Not a {kind} for value") for value in wrong
    }


def test_reordered_columns_raise_error_with_file_name(spark, tmp_path, output_dir):
    schema = "price int, quantity int"
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "same.csv").write_text('"";"price";"quantity"\n"1";10;2\n')
    (csv_dir / "renamed.csv").write_text('"";"PRECO";"Quantity"\n"1";10;2\n')
    assert read_regional_csv(spark, str(csv_dir), schema).collect() == [(10, 2)] * 2
    (csv_dir / "swapped.csv").write_text('"";"Quantity";"PRECO"\r\n"1";2;10\r\n')
    with pytest.raises(
        SchemaError, match="swapped.csv has its columns in another order"
    ):
        load_regional_csv(spark, str(csv_dir), schema, output_dir)
    assert list(tmp_path.iterdir()) == [csv_dir]
    with pytest.raises(Exception, match="Columns in another order"):
        read_regional_csv(spark, str(csv_dir), schema).collect()
