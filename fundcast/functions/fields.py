"""Permissive CSV field parsing that tolerates malformed input and any number of fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for quoted field content. In single-line mode a backslash escapes a quote or another
# backslash; in an RFC 4180 record a quote is escaped by doubling it.
_ESCAPED_TEXT = r'(?:[^"\\]++|\\["\\]?)*+'
_DOUBLED_TEXT = r'(?:[^"]++|"")*+'

# Matches from the start of an RFC 4180 field to the end of a line with an unclosed quoted field.
_UNCLOSED_QUOTE_PATTERN = rf'(?:(?:"{_DOUBLED_TEXT}"|(?!"))[^,]*+,)*+"{_DOUBLED_TEXT}\z'


def parse_line_fields(line: Column) -> Column:
    """Parse a single CSV line into untrimmed fields. Empty fields become null.

    Quoted content extends to the next run of quotes or the end of the line. If that run ends the
    field, ignoring whitespace, the value is the content plus the run minus one quote. Otherwise
    the field extends to the next comma and retains all its quotes. Any other quote, including an
    opening quote at the end of the line, is treated as a literal.
    """

    def unquote(field: Column) -> Column:
        pattern = rf'(?s)\A"({_ESCAPED_TEXT})(.*)'
        content = F.regexp_replace(
            F.regexp_extract(field, pattern, 1), r'\\(["\\])', "$1"
        )
        suffix = F.regexp_extract(field, pattern, 2)
        is_closed = (field != '"') & suffix.rlike(r'\A"*+\s*+\z')
        unquoted = F.concat(content, F.regexp_extract(suffix, '"("*)', 1))
        return F.when(is_closed, unquoted).otherwise(
            F.concat(F.lit('"'), content, suffix)
        )

    return _parse_fields(line, _ESCAPED_TEXT, unquote)


def parse_record_fields(record: Column) -> Column:
    """Parse an RFC 4180 record. Empty fields become null; malformed quoting is left unchanged."""

    def unquote(field: Column) -> Column:
        pattern = rf'\A"({_DOUBLED_TEXT})"?\z'
        content = F.replace(
            F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(pattern), content).otherwise(field)

    return _parse_fields(record, _DOUBLED_TEXT, unquote)


def opens_quotes(line: Column) -> Column:
    """Check whether the first line of an RFC 4180 record ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")


def reopens_quotes(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field ends inside a later quoted field."""
    return line.contains('"') & line.rlike(
        rf'\A{_DOUBLED_TEXT}"[^,]*+,{_UNCLOSED_QUOTE_PATTERN}'
    )


def stays_in_quotes(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field ends inside any quoted field."""
    return (
        ~line.contains('"') | line.rlike(rf"\A{_DOUBLED_TEXT}\z") | reopens_quotes(line)
    )


def _parse_fields(text: Column, content_pattern: str, unquote) -> Column:
    def parse_field(field: Column) -> Column:
        return F.when(field.startswith('"'), unquote(field)).otherwise(field)

    pattern = rf',((?:"{content_pattern})?[^,]*+)'
    parsed = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(pattern)), parse_field
    )
    values = F.when(text.contains('"'), parsed).otherwise(F.split(text, ","))
    return F.transform(values, lambda value: F.when(value != "", value))
