"""Read campaign exports from Parquet or CSV. CSV columns are resolved by header name."""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundcast import schemas
from fundcast.functions import fields
from fundcast.sources.tables import HEADER_NAMES, SchemaError, conform_to_schema


class _Dialect(NamedTuple):
    whole_records: bool
    line_end: str | None


# "csv" parses each line as one record with backslash escapes, so doubled quotes and quoted line
# breaks corrupt rows. "rfc4180" handles both, but makes files non-splittable. The "-lf" variants
# use only LF as the line separator, so stray carriage returns are preserved in the text.
_DIALECTS = {
    "csv": _Dialect(False, None),
    "csv-lf": _Dialect(False, "\n"),
    "rfc4180": _Dialect(True, None),
    "rfc4180-lf": _Dialect(True, "\n"),
}
FORMATS = (*_DIALECTS, "parquet")

HEADER = ",".join(HEADER_NAMES.get(name, name) for name in schemas.RAW_COLUMNS)

# Matches lines of only control characters, which Spark's CSV reader skips even when not blank.
_CONTROL_LINE_PATTERN = r"\A\s*+[\x00-\x20]++\z"

# Spark's CSV reader fails on records that exceed maxColumns. This margin is added to the widest
# measured record because malformed quotes can merge lines in unexpected ways.
_MAX_EXTRA_FIELDS = 1_000_000


class _Layout(NamedTuple):
    """A group of files with the same header, and the metadata needed to read all their records."""

    header: list[str | None]
    files: list[str]
    most_fields: int
    has_control_lines: bool


def read_export(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_format: str = "csv",
    schema: StructType = schemas.RAW,
    file_column: str | None = None,
    extra_columns: bool = False,
) -> DataFrame:
    """Read export files or folders into string columns. Malformed records are kept.

    Each CSV file must start with a header, with columns in any order and case. Headers are
    validated eagerly, which costs one scan, and ``SchemaError`` is raised if a file is missing a
    column of ``schema``. Missing and empty fields become null, and extra fields are dropped.

    ``extra_columns`` keeps columns that are not in ``schema``, with nulls for files without them.
    ``file_column`` names an added column holding each row's source file path.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    paths = [paths] if isinstance(paths, str) else list(paths)
    if file_column:
        schema = StructType(schema.fields[:]).add(file_column, schemas.STRING)
    if file_format == "parquet":
        df = spark.read.parquet(*paths)
        if file_column:
            df = df.withColumn(file_column, F.col("_metadata.file_path"))
        return conform_to_schema(df, schema, paths[0], extra_columns)

    dialect = _DIALECTS[file_format]
    read = _read_records if dialect.whole_records else _read_lines
    layouts = _find_layouts(spark, paths, dialect)
    dfs = []
    for layout in layouts or [_Layout(list(schemas.RAW_COLUMNS), paths, 1, False)]:
        files = (
            [literal_path(unquote(file)) for file in layout.files]
            if layouts[1:]
            else paths
        )
        sample_path = unquote(min(layout.files))
        columns = [
            F.col(f"_c{n}").alias(name)
            for name, n in _get_column_positions(layout, sample_path).items()
        ]
        if file_column:
            columns.append(F.col("file").alias(file_column))
        df = read(spark, files, dialect, layout).select(*columns)
        dfs.append(conform_to_schema(df, schema, sample_path, extra_columns))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the non-empty data files at ``path`` without reading their contents.

    ``source_file`` matches the path format of ``read_export``; use ``path`` to open the file.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    source_file = F.col("_metadata.file_path").alias("source_file")
    return files.select(source_file, "path", "length", "modificationTime")


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def parse_lines(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse each non-blank ``line`` into a row, mapping its leading fields to ``column_names``.

    ``n_fields`` is the line's field count before padding or truncation.
    """
    line = F.col("line")
    other_columns = [name for name in lines.columns if name != "line"]
    # Wrapping in explode stops Spark from re-parsing the line for every filter on a field.
    parsed_fields = F.explode(F.array(fields.parse_line_fields(line))).alias("fields")
    return (
        lines.filter(line.rlike(r"\S"))
        .select(*other_columns, parsed_fields)
        .select(
            *other_columns,
            F.size("fields").alias("n_fields"),
            *(
                F.get("fields", index).alias(name)
                for index, name in enumerate(column_names)
            ),
        )
    )


def _read_text_lines(
    spark: SparkSession, paths: list[str], dialect: _Dialect
) -> DataFrame:
    lines = spark.read.text(paths, lineSep=dialect.line_end, recursiveFileLookup=True)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def _find_layouts(
    spark: SparkSession, paths: list[str], dialect: _Dialect
) -> list[_Layout]:
    """Group files by header. Like Spark's file index, this holds every path on the driver."""
    line = F.col("line")
    is_control = line.rlike(_CONTROL_LINE_PATTERN)
    n_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    # Delimiters occur only in a record's first and last lines, and in lines that reopen quotes.
    outer_commas = n_commas
    inner_commas = F.when(fields.reopens_quotes(line), n_commas).otherwise(0)
    if not dialect.whole_records:
        outer_commas = inner_commas = F.lit(0)
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    file_stats = (
        _read_text_lines(spark, paths, dialect)
        .filter(line.rlike(r"\S"))
        .withColumn("position", F.when(~is_control, position))
        .groupBy("file")
        .agg(
            F.min_by(line, "position").alias("line"),
            (2 * F.max(outer_commas) + F.sum(inner_commas) + 1).alias("most_fields"),
            # collect_set makes Spark use hash aggregation, which avoids sorting the lines.
            F.collect_set(is_control).alias("kinds"),
        )
    )
    layouts = file_stats.dropna().groupBy(
        fields.parse_line_fields(line).alias("header")
    )
    layouts = layouts.agg(
        F.collect_list("file"),
        F.max("most_fields"),
        F.bool_or(F.array_contains("kinds", True)),
    )
    return sorted(
        map(_Layout._make, layouts.collect()), key=lambda layout: min(layout.files)
    )


def _get_column_positions(layout: _Layout, sample_path: str) -> dict[str, int]:
    """Map each lowercased, non-empty column name to its index in the header."""
    positions = {}
    for index, raw_name in enumerate(layout.header):
        name = (raw_name or "").strip().lower()
        if name and positions.setdefault(name, index) != index:
            raise SchemaError(f"{sample_path} has the column {name} twice")
    return positions


def _read_csv(
    spark: SparkSession, files: list[str], n_columns: int, **options
) -> DataFrame:
    reader = spark.read.schema(", ".join(f"_c{n} string" for n in range(n_columns)))
    df = reader.csv(files, header=True, recursiveFileLookup=True, **options)
    return df.select(F.col("_metadata.file_path").alias("file"), "*")


def _read_records(
    spark: SparkSession, files: list[str], dialect: _Dialect, layout: _Layout
) -> DataFrame:
    n_columns = len(layout.header)
    options = {
        "lineSep": dialect.line_end,
        "maxColumns": layout.most_fields + _MAX_EXTRA_FIELDS,
    }
    return _read_csv(spark, files, n_columns, multiLine=True, escape='"', **options)


def _read_lines(
    spark: SparkSession, files: list[str], dialect: _Dialect, layout: _Layout
) -> DataFrame:
    # Lines never contain LF, so the CSV reader only drops the headers and does not split fields.
    options = {"sep": "\n", "quote": "\n", "lineSep": dialect.line_end}
    lines = _read_csv(spark, files, 1, **options).toDF("file", "line")
    if layout.has_control_lines:
        control_lines = _read_text_lines(spark, files, dialect).filter(
            F.col("line").rlike(_CONTROL_LINE_PATTERN)
        )
        lines = lines.union(control_lines)
    return parse_lines(lines, [f"_c{n}" for n in range(len(layout.header))])
