"""Parse exports ingested as a ``(file_id, line_no, line)`` table and reconstruct their files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.functions import fields
from fundcast.session import get_shuffle_partitions
from fundcast.sources.exports import HEADER, parse_lines
from fundcast.sources.workspace import new_scratch_path

# Minimum and maximum lines per reconstructed file: about 5 MB and 500 MB.
_LINES_PER_PART_RANGE = (20_000, 2_000_000)


def read_by_line(lines: DataFrame) -> DataFrame:
    """Parse each non-header line as one record, including ``file_id`` and ``n_fields``."""
    records = lines.filter(F.col("line_no") != 1).select("file_id", "line")
    return parse_lines(records, schemas.RAW_COLUMNS)


def extract_file_id(path: Column) -> Column:
    """Extract ``file_id`` from the path of a file written by ``write_export_files``."""
    return F.regexp_extract(
        path, r"/file_id=(-?[0-9]+)/part=[^/]*/[^/]*\z", 1
    ).try_cast("bigint")


def materialize_export_files(lines: DataFrame, whole_records: bool = False) -> str:
    """Run ``write_export_files`` into a new scratch folder and return its path."""
    folder = new_scratch_path(lines.sparkSession, "exports")
    write_export_files(lines, folder, whole_records)
    return folder


def write_export_files(
    lines: DataFrame,
    folder: str,
    whole_records: bool = False,
    lines_per_part: int | None = None,
) -> None:
    """Write ``(file_id, line_no, line)`` rows as CSV files under a new ``folder``, in line order.

    Export sizes can be heavily skewed, so each is split into parts of about ``lines_per_part``
    lines for parallel writes and reads. The default part size is derived from the row count.
    Every part starts with the standard header, which replaces the export's first line. With
    ``whole_records``, splits never fall on a quoted line break, as RFC 4180 parsing requires;
    this costs one extra scan. Output uses LF line endings.
    """
    if lines_per_part is None:
        min_lines, max_lines = _LINES_PER_PART_RANGE
        lines_per_part = min(
            max(lines.count() // get_shuffle_partitions(lines), min_lines), max_lines
        )
    block = F.floor(F.col("line_no") / lines_per_part)
    if whole_records:
        parts = _partition_on_record_boundaries(lines.withColumn("block", block))
    else:
        parts = lines.withColumn("part", block)

    is_part_start = (
        F.row_number().over(Window.partitionBy("file_id", "part").orderBy("line_no"))
        == 1
    )
    text = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(is_part_start, F.concat(F.lit(f"{HEADER}\n"), "line"))
        .otherwise(F.col("line"))
    )
    (
        parts.withColumn("line", text)
        .sortWithinPartitions("file_id", "part", "line_no")
        .select("file_id", "part", "line")
        .write.partitionBy("file_id", "part")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )


def _partition_on_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Add a ``part`` column holding the block in which each line's record starts.

    A line starts either inside or outside a quoted field, and it preserves, toggles or resets that
    quote state. Each block is therefore summarised by its last reset and the toggles after it, and
    a window over the summaries gives each block's exact initial state. If a block starts
    mid-record, the rest of that record is assigned to the previous part.
    """
    line, line_no = F.col("line"), F.col("line_no")
    opens_quotes = F.col("opens")
    stays_quoted = F.col("stays")
    reset_line_no = F.when(opens_quotes == stays_quoted, line_no)
    quote_flags = {
        "opens": fields.opens_quotes(line),
        "stays": fields.stays_in_quotes(line),
    }
    summaries = (
        blocks.withColumns(quote_flags)
        .groupBy("file_id", "block")
        .agg(
            F.min(F.when(~stays_quoted, line_no)).alias("record_end"),
            F.coalesce(F.max(reset_line_no), F.min(line_no) - 1).alias("last_setting"),
            F.max_by(opens_quotes.cast("int"), reset_line_no).alias("state_set"),
            F.collect_list(F.when(opens_quotes & ~stays_quoted, line_no)).alias(
                "swaps"
            ),
        )
        .withColumn(
            "n_swaps", F.size(F.filter("swaps", lambda x: x > F.col("last_setting")))
        )
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_toggles = F.col("swaps_before")
    state_offset = F.last(F.col("state_set") - prior_toggles, ignorenulls=True).over(
        preceding_window
    )
    block_part = F.when(
        ~F.col("starts_open") | F.col("record_end").isNotNull(), F.col("block")
    )
    continuation_blocks = (
        summaries.withColumn(
            "swaps_before",
            F.coalesce(F.sum("n_swaps").over(preceding_window), F.lit(0)),
        )
        .withColumn(
            "starts_open", (F.coalesce(state_offset, F.lit(0)) + prior_toggles) % 2 == 1
        )
        .withColumn("part_before", F.max(block_part).over(preceding_window))
        .filter("starts_open")
        .select("file_id", "block", "record_end", "part_before")
    )
    record_starts_in_block = F.col("part_before").isNull() | (
        line_no > F.col("record_end")
    )
    return blocks.join(continuation_blocks, ["file_id", "block"], "left").withColumn(
        "part",
        F.when(record_starts_in_block, F.col("block")).otherwise(F.col("part_before")),
    )
