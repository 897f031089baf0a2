"""Repair RFC 4180 records misparsed by a line-based CSV reader, using only the ingested rows.

The reader corrupts records in two ways. After an escaped (doubled) quote it splits the field at
every comma, which shifts later values to the right and drops the trailing ones. It also ends a
record at a quoted line break, leaving a head with the id and name, and a tail with the rest.

Because the reader preserves the quotes it could not parse, a malformed row can be serialized back
to a CSV line and reparsed. Tables are unordered, so heads and tails are matched by content: the
tail's keywords are the slug of the head's name.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.functions.fields import parse_record_fields
from fundcast.schemas import RAW_COLUMNS
from fundcast.sources.workspace import checkpoint_dataframe

# The values of the repair column.
INTACT = "intact"
REALIGNED = "realigned"
REJOINED = "rejoined"
LONE_TAIL = "lone_tail"
FRAGMENT = "fragment"

_COLUMNS_AFTER_DESCRIPTION = RAW_COLUMNS[RAW_COLUMNS.index("description") + 1 :]

# A truncated field: it has an opening quote and an escaped quote, but no closing quote.
_TRUNCATED_FIELD_PATTERN = r'\A"[^"]*+""(?:[^"]++|"")*+\z'

# A complete field that is still quoted because it contains an escaped quote.
_QUOTED_FIELD_PATTERN = r'\A"([^"]*+""(?:[^"]++|"")*+)"\z'

# A continuation line: it has a closing quote with no matching opening quote.
_TAIL_LINE_PATTERN = r'\A(?:[^"]++|"")*+",(?:[^"]++|"[^"]*+")*+\z'


def realign(raw_df: DataFrame) -> DataFrame:
    """Restore shifted values to their columns and record each row's status in ``repair``.

    - ``intact``: no values were shifted, and the row is unchanged.
    - ``realigned``: the split field is merged and later values are shifted back. Dropped trailing
      values are null, so a backer count can no longer be mistaken for an outcome.
    - ``rejoined``: a head and its tail are merged, provided no different head or tail has the
      same slug. Any lines between the two remain fragments.
    - ``lone_tail``: a tail with no unambiguous head. Values are realigned; id and name are null.
    - ``fragment``: an unmatched head, or other text with no values after the description.

    Each input row yields one output row, except for tails merged into rejoined rows. Only
    fragments and tails are shuffled.
    """
    reparsed_df = _reparse_malformed_rows(raw_df)
    is_partial = F.col("repair").isin(FRAGMENT, LONE_TAIL)
    partial_df = checkpoint_dataframe(reparsed_df.filter(is_partial))
    return reparsed_df.filter(~is_partial).unionByName(_merge_split_records(partial_df))


def _array_to_raw_struct(values: Column) -> Column:
    return F.struct(
        *(F.get(values, i).alias(name) for i, name in enumerate(RAW_COLUMNS))
    )


def _reparse_malformed_rows(raw_df: DataFrame) -> DataFrame:
    """Reparse each shifted row or tail as a standalone RFC 4180 record."""
    line, record = F.col("line"), F.col("record")
    is_shifted = F.col("name").rlike(_TRUNCATED_FIELD_PATTERN) | F.col(
        "description"
    ).rlike(_TRUNCATED_FIELD_PATTERN)
    is_tail = line.rlike(_TAIL_LINE_PATTERN)
    has_quote = reduce(
        operator.or_, (F.col(name).contains('"') for name in RAW_COLUMNS)
    )
    reparsed = F.transform(F.array(parse_record_fields(record)), _array_to_raw_struct)[
        0
    ]
    fields = F.when(record.isNull(), F.struct(*RAW_COLUMNS)).otherwise(reparsed)
    has_values = F.coalesce(*_COLUMNS_AFTER_DESCRIPTION).isNotNull()
    repair_status = F.when(has_values, F.col("damage")).otherwise(FRAGMENT)
    return (
        raw_df.withColumn("line", F.when(has_quote, _reconstruct_csv_line()))
        .withColumn(
            "damage",
            F.when(is_shifted, REALIGNED).when(is_tail, LONE_TAIL).otherwise(INTACT),
        )
        .withColumn(
            "record",
            F.when(F.col("damage") == REALIGNED, line).when(
                F.col("damage") == LONE_TAIL, F.concat(F.lit(',,"'), line)
            ),
        )
        .select(F.inline(F.array(fields)), "damage")
        .select(*RAW_COLUMNS, repair_status.alias("repair"))
    )


def _reconstruct_csv_line() -> Column:
    """Rebuild a row's source CSV line, restoring the quotes that the reader stripped."""

    def serialize(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        was_quoted = value.contains(",") & ~value.startswith('"')
        return F.when(was_quoted, quoted).otherwise(F.coalesce(value, F.lit("")))

    return F.rtrim(
        F.concat_ws(",", *(serialize(F.col(name)) for name in RAW_COLUMNS)), F.lit(",")
    )


def _merge_split_records(partial_df: DataFrame) -> DataFrame:
    """Merge heads and tails that match unambiguously on slug; pass other rows through."""
    is_tail = F.col("repair") == LONE_TAIL
    is_head = ~is_tail & F.isnotnull("description")
    title = F.when(is_head, F.col("name")).when(is_tail, F.col("keywords"))
    keyed_df = partial_df.withColumn("slug", _normalize_slug(title))

    heads, tails = (F.when(cond, F.struct(*RAW_COLUMNS)) for cond in (is_head, is_tail))
    is_unique_match = (F.min(heads) == F.max(heads)) & (F.min(tails) == F.max(tails))
    tail = F.col("tail")
    # Checkpoint so that adaptive query execution can split skewed slugs in the join below.
    matched_tails = checkpoint_dataframe(
        keyed_df.filter(F.col("slug") != "")
        .groupBy("slug")
        .agg(F.when(is_unique_match, F.min(tails)).alias("tail"))
        .filter(tail.isNotNull())
    )

    merge_exprs = {
        "name": _unquote_field(F.col("name")),
        "description": F.concat_ws("\n", "description", tail["description"]),
        **{name: tail[name] for name in _COLUMNS_AFTER_DESCRIPTION},
        "repair": F.lit(REJOINED),
    }
    return (
        keyed_df.join(matched_tails, "slug", "left")
        .filter(is_head | tail.isNull())
        .withColumns(
            {
                name: F.when(tail.isNull(), F.col(name)).otherwise(value)
                for name, value in merge_exprs.items()
            }
        )
        .select(*RAW_COLUMNS, "repair")
    )


def _unquote_field(value: Column) -> Column:
    """Unquote and unescape a field if the reader left its CSV quoting in place."""
    text = F.replace(
        F.regexp_extract(value, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(value.rlike(_QUOTED_FIELD_PATTERN), text).otherwise(value)


def _normalize_slug(title: Column) -> Column:
    """Normalize a name or slug to a join key of lowercase ASCII letters and digits.

    The word "and" is removed because slugs substitute it for symbols.
    """
    return F.regexp_replace(F.lower(title), r"\band\b|[^a-z0-9]", "")
