"""Queries over CSV exports. Each first materializes the files from the ``export_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.jobs.maintain import PreparedStore
from fundcast.jobs.prepare import run_preparation
from fundcast.operators.validation import compare_csv_read_modes
from fundcast.plans import sql
from fundcast.sources import exports
from fundcast.sources.catalog import load
from fundcast.sources.export_lines import (
    extract_file_id,
    read_by_line,
    materialize_export_files,
    write_export_files,
)
from fundcast.sources.workspace import new_scratch_path

_FIELDS_SQL = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(schemas.RAW_COLUMNS, start=1)
)

_QUOTED_CONTENT_PATTERN = r'(?:\\["\\]?|[^"\\])*'
_TEXT_SQL = rf"""
    regexp_replace(regexp_extract(field, '"({_QUOTED_CONTENT_PATTERN})', 1), '\\(["\\])', '\1', 'g')"""
_REST_SQL = rf"""regexp_replace(field, '"{_QUOTED_CONTENT_PATTERN}', '')"""

_LINE_ROWS_SQL = rf"""(
    SELECT file_id, len(fields) AS n_fields, {_FIELDS_SQL} FROM (
        SELECT file_id, [
            CASE WHEN field NOT LIKE '"_%' THEN field
                 WHEN regexp_full_match({_REST_SQL}, '"*[[:space:]]*')
                 THEN {_TEXT_SQL} || regexp_extract({_REST_SQL}, '"("*)', 1)
                 ELSE '"' || {_TEXT_SQL} || {_REST_SQL} END
            FOR field IN regexp_extract_all(',' || line, ',((?:"{_QUOTED_CONTENT_PATTERN})?[^,]*)', 1)] AS fields
        FROM export_lines WHERE line_no > 1 AND NOT regexp_full_match(line, '[[:space:]]*')))"""

RECORDS_BY_FILE_SQL = rf"""(
    SELECT file_id, {_FIELDS_SQL} FROM (
        SELECT file_id, [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || record, ',("(""|[^"])*"|[^,]*)', 1)] AS fields
        FROM (
            SELECT file_id, unnest(regexp_extract_all(
                string_agg(line, chr(10) ORDER BY line_no), '("[^"]*"|[^"\n])+')[2:]) AS record
            FROM export_lines GROUP BY file_id)))"""


def read_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports line by line into 14 string columns, including malformed lines."""
    export_dir = materialize_export_files(load(spark, data_dir, "export_lines"))
    return exports.read_export(spark, export_dir, "csv-lf")


READ_EXPORT_CSV_SQL = f"SELECT * EXCLUDE (file_id, n_fields) FROM {_LINE_ROWS_SQL}"


def read_export_csv_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports as RFC 4180, handling doubled quotes and embedded line breaks."""
    export_dir = materialize_export_files(
        load(spark, data_dir, "export_lines"), whole_records=True
    )
    return exports.read_export(spark, export_dir, "rfc4180-lf")


READ_EXPORT_CSV_MULTILINE_SQL = f"SELECT * EXCLUDE (file_id) FROM {RECORDS_BY_FILE_SQL}"


def prepare_campaigns_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the CSV exports and return its output table."""
    output_path = new_scratch_path(spark, "prepared")
    run_preparation(
        spark,
        materialize_export_files(load(spark, data_dir, "export_lines")),
        output_path,
        "csv-lf",
    )
    return spark.read.schema(schemas.PREPARED).parquet(output_path)


PREPARE_CAMPAIGNS_FROM_CSV_SQL = sql.prepared(_LINE_ROWS_SQL)


def export_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the malformed lines and lost campaigns caused by line-by-line parsing, per export."""
    lines = load(spark, data_dir, "export_lines")
    export_dir = materialize_export_files(lines, whole_records=True)
    records = exports.read_export(spark, export_dir, "rfc4180-lf", file_column="file")
    records_with_file_id = records.withColumn("file_id", extract_file_id(F.col("file")))
    return compare_csv_read_modes(lines, read_by_line(lines), records_with_file_id)


EXPORT_DAMAGE_REPORT_SQL = f"""
    SELECT file_id, count(n_fields) AS n_lines,
           count(*) FILTER (n_fields < 14) AS n_short, count(*) FILTER (n_fields > 14) AS n_long,
           count(*) FILTER (whole) AS n_records,
           count(*) FILTER (NOT whole AND labelled) AS n_labelled_lines,
           count(*) FILTER (whole AND labelled) AS n_labelled_records
    FROM (
        SELECT *, {sql.number("final_status")} IN (0, 1) AS labelled FROM (
            SELECT *, false AS whole FROM {_LINE_ROWS_SQL}
            UNION ALL BY NAME SELECT *, true AS whole FROM {RECORDS_BY_FILE_SQL}
            UNION ALL BY NAME SELECT DISTINCT file_id FROM export_lines))
    GROUP BY file_id"""


def load_exports_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports in two incremental batches and report row counts per export."""
    lines = load(spark, data_dir, "export_lines")
    file_id = F.col("file_id")
    landing_dir = new_scratch_path(spark, "landing")
    store = PreparedStore(spark, new_scratch_path(spark, "prepared-store"))

    is_first_batch = file_id <= F.lit(lines.agg(F.avg(file_id)).first()[0])
    for batch_name, batch_filter in {
        "early": is_first_batch,
        "late": ~is_first_batch,
    }.items():
        write_export_files(lines.filter(batch_filter), f"{landing_dir}/{batch_name}")
        store.load_new_files(landing_dir, "csv-lf")

    return (
        store.file_report()
        .groupBy(extract_file_id(F.col("source_file")).alias("file_id"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_records", "n_prepared", "n_successful")
            )
        )
    )


LOAD_EXPORTS_INCREMENTALLY_SQL = f"""
    SELECT file_id, count(n_fields) AS n_records,
           count(*) FILTER ({sql.number("final_status")} IN (0, 1)) AS n_prepared,
           count(*) FILTER ({sql.number("final_status")} = 1) AS n_successful
    FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN {_LINE_ROWS_SQL} USING (file_id)
    GROUP BY file_id"""
