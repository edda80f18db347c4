"""Parse and format CSV records in a string column: comma-delimited, optionally quoted, with inner quotes doubled."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Matches one field and its trailing comma. Possessive quantifiers prevent backtracking on long fields.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_VALID_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def is_well_quoted(line: Column) -> Column:
    """Return whether every field in a record either contains no quotes or is fully quoted."""
    return ~line.contains('"') | line.rlike(rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z")


def has_unpaired_quote(line: Column) -> Column:
    """Return whether a line has an odd number of quotes, indicating an unmatched opening or closing quote."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def csv_fields(line: Column) -> Column:
    """Split a CSV record into an array of fields. Unlike `from_csv`, this does not need a known field count."""
    tokens = regexp_extract_all(concat(line, lit(",")), lit(_FIELD))
    return when(line.contains('"'), transform(tokens, _unquote)).otherwise(
        split(line, ",")
    )


def format_csv_line(*fields: Column) -> Column:
    """Join fields into a CSV record, quoting only those that contain a comma, a quote or a line break."""
    return concat_ws(
        ",", *(_quote(coalesce(field.cast("string"), lit(""))) for field in fields)
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _unquote(token: Column) -> Column:
    inner = substring(token, 2, length(token) - 2)
    is_quoted = token.startswith('"') & token.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(token)


def _quote(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(text)
