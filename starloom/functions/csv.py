"""SQL expression builders that parse the source CSV dialect in the JVM.

Fields are comma-delimited and may be double-quoted, with embedded quotes escaped by doubling. Multiline
fields are not supported and whitespace is not trimmed. Each function takes and returns a SQL string, so
expressions can be nested in lambdas and a wide schema needs one Spark call rather than one per operator.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

# Possessive quantifiers keep the regex engine from recursing on very long fields.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'

# Validate the format first: a cast alone would accept padded values, "Infinity", "1.5f" or partial dates.
_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d+)([eE][+-]?\d{1,3})?|NaN"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?"
_PATTERNS = (
    (IntegralType, _INTEGER_PATTERN),
    (FractionalType, _NUMBER_PATTERN),
    ((DateType, TimestampType, TimestampNTZType), _TIMESTAMP_PATTERN),
)


def split_lines(text: str) -> str:
    """Split text into lines on LF or CRLF, dropping the line endings."""
    return rf"split(replace({text}, '\r\n', '\n'), '\n')"


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. The slower regex path runs only on lines that contain a quote.

    Unquoting the fields here would require a lambda, which disables whole-stage code generation.
    """
    return f"""if(contains({line}, '"'), regexp_extract_all(',' || {line}, r'{_FIELD_PATTERN}'), split({line}, ','))"""


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape embedded quotes."""
    return f"""if({field} LIKE '"%"', replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def header_names(line: str) -> str:
    """Parse column names from a header, stripping quotes and any byte-order mark. An empty line yields no names."""
    without_bom = rf"regexp_replace({line}, r'\A\x{{FEFF}}', '')"
    return f"if({without_bom} = '', array(), transform({split_fields(without_bom)}, name -> {unquote('name')}))"


def parse_field(field: str, data_type: DataType) -> str:
    """Cast an unquoted field to ``data_type``, returning null if it is empty, missing or malformed."""
    for type_classes, pattern in _PATTERNS:
        if isinstance(data_type, type_classes):
            return rf"if({field} RLIKE r'\A(?:{pattern})\z', try_cast({field} AS {data_type.simpleString()}), NULL)"
    return f"if({field} = '', NULL, try_cast({field} AS {data_type.simpleString()}))"
