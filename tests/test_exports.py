"""Tests for reading CSV exports, rebuilding them from lines and repairing misparsed rows.

The malformed records in this module are synthetic.
"""

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.operators import realignment
from fundcast.operators.realignment import realign
from fundcast.plans.exports import read_export_csv, read_export_csv_multiline
from fundcast.plans.preparation import realign_shifted_rows
from fundcast.sources.catalog import load
from fundcast.sources.export_lines import read_by_line as read_lines_table
from fundcast.sources.export_lines import write_export_files
from fundcast.sources.exports import HEADER, read_export
from fundcast.sources.tables import SchemaError
from tests.comparing import assert_same_rows
from tests.samples import export_lines, line, raw, table, write_export


def as_record(row: dict) -> str:
    """Serialize a row as an RFC 4180 CSV record."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row.values())
    return buffer.getvalue().removesuffix("\r\n")


def read_by_line(spark, tmp_path, rows):
    return read_export(
        spark, write_export(tmp_path / "export.csv", list(map(as_record, rows)))
    )


def test_line_reader_pads_and_truncates_rows_without_merging_lines(spark, tmp_path):
    records = [
        'a,"x ""y, z"" w",b',
        'a,"two\nlines",b',
        " \t",
        'a,"",, b ',
        r'a,"say \"hi\""',
    ]
    df = read_export(
        spark, write_export(tmp_path / "export.csv", [*records, line() + ",extra"])
    )
    assert_same_rows(
        df.select("project_id", "name", "description", "keywords", "final_status"),
        [
            ("a", '"x ""y', ' z"" w"', "b", None),
            ("a", "two", None, None, None),
            ('lines"', "b", None, None, None),
            ("a", None, None, " b ", None),
            ("a", 'say "hi"', None, None, None),
            ("pj1", "Solar Lamp", "A lamp", "solar-lamp", "1"),
        ],
    )


@pytest.mark.parametrize("file_format", ["csv", "rfc4180"])
def test_reads_crlf_line_endings(spark, tmp_path, file_format):
    (tmp_path / "export.csv").write_bytes(
        f"{HEADER}\r\n{line()}\r\n{line()}\r\n".encode()
    )
    assert_same_rows(read_export(spark, str(tmp_path), file_format), [raw(), raw()])


@pytest.mark.parametrize("file_format", ["csv-lf", "rfc4180-lf"])
def test_handles_embedded_carriage_returns_and_excess_fields(
    spark, tmp_path, file_format
):
    export = write_export(
        tmp_path / "export.csv", [line(name="a\rb"), line() + ",x" * 1_100_000]
    )
    assert_same_rows(read_export(spark, export, file_format), [raw(name="a\rb"), raw()])


def reference_parse_fields(text: str) -> list[str | None]:
    """Parse one CSV line character by character, as a reference for the line-based reader."""
    fields, pos = [], 0
    while pos <= len(text):
        is_quoted = text[pos : pos + 1] == '"' and pos + 1 < len(text)
        quoted_text = ""
        pos += is_quoted
        while is_quoted and pos < len(text) and text[pos] != '"':
            pos += text[pos : pos + 2] in ('\\"', "\\\\")
            quoted_text = quoted_text + text[pos]
            pos = pos + 1
        rest = text[pos:].split(",")[0]
        pos += len(rest) + 1
        trimmed = rest.rstrip(" \t\r")
        if not is_quoted:
            fields.append(rest)
        else:
            fields.append(
                quoted_text + trimmed[1:]
                if set(trimmed) <= {'"'}
                else f'"{quoted_text}{rest}'
            )
    return [field or None for field in fields]


def test_file_and_line_table_readers_match_reference_parser(spark, tmp_path):
    known_cases = {
        'a,"x" ,b': ["a", "x", "b"],
        'd,"x""': ["d", 'x"'],
        r'b,"x\\y",b': ["b", r"x\y", "b"],
        'c,"': ["c", '"'],
        "\x01": ["\x01"],
    }
    assert {text: reference_parse_fields(text) for text in known_cases} == known_cases
    rng = random.Random(5)
    texts = ["".join(rng.choices('""",,\\x é\t\r\x00#', k=n % 25)) for n in range(3000)]
    texts += [*known_cases, HEADER]
    parsed = [reference_parse_fields(text) for text in texts if text.strip(" \t\r")]
    expected = [(*fields, *[None] * 14)[:14] for fields in parsed]

    export = write_export(tmp_path / "export.csv", texts)
    assert_same_rows(read_export(spark, export, "csv-lf"), expected)
    raw_df = read_lines_table(
        table(spark, schemas.EXPORT_LINES, export_lines({1: texts}))
    )
    assert_same_rows(
        raw_df, [(1, len(fields), *row) for fields, row in zip(parsed, expected)]
    )


def test_reads_multiline_record_with_excess_fields(spark, tmp_path):
    record = line() + ("," * 500 + '"a\nb"') * 100
    export = write_export(tmp_path / "export.csv", [record, line()])
    assert_same_rows(read_export(spark, export, "rfc4180"), [raw(), raw()])


def test_rfc4180_reader_tolerates_malformed_quoting(spark, tmp_path):
    rng = random.Random(9)
    records = ["".join(rng.choices('",,x ', k=12)) for _ in range(2000)] + [
        'a",,,"b" "'
    ] * 200
    export = write_export(tmp_path / "export.csv", [line(), *records])
    assert read_export(spark, export, "rfc4180").collect()[0] == tuple(raw().values())


@pytest.mark.parametrize("file_format", ["csv", "rfc4180"])
def test_resolves_columns_from_each_file_header(spark, tmp_path, file_format):
    reversed_line = ",".join(reversed(raw().values()))
    header = "﻿" + ",".join(reversed(HEADER.upper().split(",")))
    write_export(
        tmp_path / "a [1] 100%.csv",
        [reversed_line + ",,web"],
        header + ',,"Via.Channel"',
    )
    write_export(tmp_path / "b.csv", [line()])
    (tmp_path / "empty.csv").touch()
    assert_same_rows(read_export(spark, str(tmp_path), file_format), [raw(), raw()])
    with_extras_df = read_export(spark, str(tmp_path), file_format, extra_columns=True)
    assert with_extras_df.columns[-1] == "via.channel"
    assert_same_rows(with_extras_df, [raw(channel="web"), raw(channel=None)])


def test_parquet_export_accepts_desc_column_alias(spark, tmp_path):
    raw_df = table(spark, schemas.RAW, [raw()]).withColumnRenamed("description", "desc")
    raw_df.select(*reversed(raw_df.columns)).write.parquet(str(tmp_path / "landed"))
    assert_same_rows(read_export(spark, str(tmp_path / "landed"), "parquet"), [raw()])


def test_errors_report_missing_columns_and_unknown_formats(spark, tmp_path):
    table(spark, schemas.RAW, [raw()]).drop("goal", "country").write.parquet(
        str(tmp_path / "t")
    )
    with pytest.raises(SchemaError, match="lacks the columns goal, country"):
        read_export(spark, str(tmp_path / "t"), "parquet")
    with pytest.raises(ValueError, match="xml"):
        read_export(spark, str(tmp_path / "t"), "xml")


@pytest.mark.parametrize("lines_per_part", [1, 7])
def test_splitting_export_preserves_record_boundaries(spark, tmp_path, lines_per_part):
    rng = random.Random(lines_per_part)

    def generate_fuzz_text() -> str:
        return "".join(
            rng.choices(["x", "x ", '"', ",", "\n", "\\"], k=rng.randint(1, 6))
        )

    rows = [
        raw(name=generate_fuzz_text(), description=generate_fuzz_text())
        for _ in range(25)
    ]
    rows += [raw(), raw(), raw(description="long\n" * 20), raw()]
    files = {
        1: list(map(as_record, rows[3:])),
        2: [],
        3: list(map(as_record, rows[:3])),
    }
    lines_df = table(spark, schemas.EXPORT_LINES, export_lines(files)[::-1])

    write_export_files(lines_df, str(tmp_path / "parts"), True, lines_per_part)
    assert len(list(tmp_path.glob("parts/file_id=1/*/*.txt"))) > 3
    assert_same_rows(read_export(spark, str(tmp_path / "parts"), "rfc4180"), rows)


@pytest.mark.parametrize("name", ['""', '"a,"', '"two\n""lines"""'])
def test_quoted_fields_do_not_prevent_export_splitting(spark, tmp_path, name):
    records = [line(name=name), *[line()] * 2000]
    lines_df = table(spark, schemas.EXPORT_LINES, export_lines({1: records}))
    write_export_files(lines_df, str(tmp_path / "parts"), True, lines_per_part=100)
    assert len(list(tmp_path.rglob("*.txt"))) == 21
    goals_df = read_export(spark, str(tmp_path / "parts"), "rfc4180").select("goal")
    assert_same_rows(goals_df, [("5000.0",)] * len(records))


def test_each_part_file_has_a_header(spark, tmp_path):
    rows = [raw(project_id=f"pj{i}") for i in range(10)]
    lines_df = table(
        spark, schemas.EXPORT_LINES, export_lines({1: list(map(as_record, rows))})
    )
    write_export_files(lines_df, str(tmp_path / "parts"), lines_per_part=3)
    assert len(list(tmp_path.rglob("*.txt"))) == 4
    assert_same_rows(read_export(spark, str(tmp_path / "parts")), rows)


def test_realign_restores_shifted_values_and_leaves_truncated_fields_null(
    spark, tmp_path
):
    shifted_1 = raw(
        description='the "best", truly', backers_count="1", final_status="0"
    )
    shifted_2 = raw(name='A "B", C, D', description="plain, quoted")
    raw_df = read_by_line(spark, tmp_path, [raw(), shifted_1, shifted_2])
    assert raw_df.filter(F.col("country") == "False").first().final_status == "1"
    assert_same_rows(
        realign(raw_df),
        [
            raw(repair=realignment.INTACT),
            shifted_1 | {"final_status": None, "repair": realignment.REALIGNED},
            shifted_2
            | {
                "backers_count": None,
                "final_status": None,
                "repair": realignment.REALIGNED,
            },
        ],
    )


def test_realign_rejoins_split_rows_and_preserves_duplicates(spark, tmp_path):
    row = raw(
        name='Tea & "Cake"', description="first\nsecond, third", keywords="tea-and-cake"
    )
    raw_df = read_by_line(spark, tmp_path, [row, row]).repartition(3)
    assert_same_rows(realign(raw_df), [row | {"repair": realignment.REJOINED}] * 2)


def test_realign_does_not_join_ambiguous_fragments(spark, tmp_path):
    rows = [
        raw(project_id=f"pj{n}", description=f"one\n{n}", goal=str(n)) for n in (1, 2)
    ]
    assert_same_rows(
        realign(read_by_line(spark, tmp_path, rows)).select(
            "project_id", "goal", "repair"
        ),
        [
            ("pj1", None, realignment.FRAGMENT),
            ("pj2", None, realignment.FRAGMENT),
            (None, "1", realignment.LONE_TAIL),
            (None, "2", realignment.LONE_TAIL),
        ],
    )


def test_realign_leaves_unshifted_edge_case_rows_unchanged(spark):
    rows = [
        dict.fromkeys(schemas.RAW_COLUMNS),
        raw(name='7" single'),
        raw(goal="5,000", name=""),
    ]
    assert_same_rows(realign(table(spark, schemas.RAW, rows)).drop("repair"), rows)


def test_repaired_sample_rows_match_multiline_reader(spark, large_sample_dir):
    def collect_distinct(df, *extra_cols: str) -> set:
        return set(
            df.select(
                "project_id", "keywords", "goal", "deadline", *extra_cols
            ).collect()
        )

    expected_df = read_export_csv_multiline(spark, large_sample_dir)
    raw_df = read_export_csv(spark, large_sample_dir)
    misparsed_rows = collect_distinct(expected_df) - collect_distinct(raw_df)
    is_repaired = F.col("repair").isin(realignment.REALIGNED, realignment.REJOINED)
    repaired_df = realign(raw_df).filter(is_repaired)

    assert len(misparsed_rows) > 100
    assert len(collect_distinct(repaired_df) & misparsed_rows) >= 0.98 * len(
        misparsed_rows
    )
    assert collect_distinct(repaired_df, "name", "country") <= collect_distinct(
        expected_df, "name", "country"
    )


def test_realign_leaves_intact_sample_rows_unchanged(spark, sample_dir):
    raw_counts = Counter(load(spark, sample_dir, "campaigns_raw").collect())
    result = realign_shifted_rows(spark, sample_dir).collect()
    intact_counts = Counter(
        row[:-1] for row in result if row.repair == realignment.INTACT
    )
    assert intact_counts <= raw_counts
    assert intact_counts.total() > 0.9 * raw_counts.total()
