"""Strict parsing of text fields. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long input.
_IDENTIFIER = r"\A[0-9]{1,18}\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_JSON_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_JSON_INTEGER_LIST = (
    rf"\A\s*+\[\s*+(?:{_JSON_INTEGER}\s*+(?:,\s*+{_JSON_INTEGER}\s*+)*+)?\]\s*+\z"
)
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# A field is quoted only if it starts with a quote. Anything after the closing quote is literal text.
_CSV_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'


def evaluate_once(value: Column) -> Column:
    """Force a single evaluation per row. Catalyst otherwise inlines the expression into every filter that uses it."""
    return F.explode_outer(F.array(value))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def identifier(text: Column) -> Column:
    """Parse an id of 1 to 18 ASCII digits as a bigint."""
    return F.when(text.rlike(_IDENTIFIER), text.try_cast("bigint"))


def integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double. Values that overflow become infinite."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def split_on_commas(text: Column) -> Column:
    """Split on commas and drop empty tokens, preserving order and whitespace. Null input returns an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ","), "")


def escape_commas(text: Column | str) -> Column:
    """Percent-encode commas and percent signs so that the text remains one token in a comma-separated list."""
    return F.replace(
        F.replace(text, F.lit("%"), F.lit("%25")), F.lit(","), F.lit("%2C")
    )


def unescape_commas(text: Column | str) -> Column:
    """Decode text encoded by ``escape_commas``."""
    return F.replace(
        F.replace(text, F.lit("%2C"), F.lit(",")), F.lit("%25"), F.lit("%")
    )


def integer_list(text: Column, element_type: str = "bigint") -> Column:
    """Parse a JSON array of integers, all of which must fit in ``element_type``."""
    cleaned = F.regexp_replace(text, r"[\f\x0B]", "")
    return F.when(
        text.rlike(_JSON_INTEGER_LIST), F.from_json(cleaned, f"array<{element_type}>")
    )


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into any number of fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    content, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT})"(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a CSV record ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_CSV_FIELD},)*+"{_QUOTED_CONTENT}\z')


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def join_array(values: Column | str, separator: str = ",") -> Column:
    """Join the elements of an array into a delimited string."""
    column = F.col(values) if isinstance(values, str) else values
    return F.array_join(column.cast("array<string>"), separator)


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
