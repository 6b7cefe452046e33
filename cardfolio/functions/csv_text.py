"""Strict CSV parsing. Spark's built-in parser and casts are too permissive to validate a data delivery.

These functions take and return SQL strings: a record needs hundreds of expressions, and building
each one as a ``Column`` would cost a JVM call.
"""

from __future__ import annotations

from cardfolio.model import Field

# An RFC 4180 field is either quoted, with inner quotes doubled, or free of quotes and commas.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_FIELD_CAPTURE_PATTERN = f'"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)"?,'

# Required format for each type. Invalid calendar dates are rejected by the cast.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN
    + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?",
    "uuid": r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}",
}
_NUMERIC_TYPES = ("int", "bigint", "decimal")

TOO_LONG = "too_long"
UNPARSABLE = "unparsable"
OVERFLOW = "overflow"


def _full_match(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def split_fields(line: str) -> str:
    """Split a line into fields, stripping enclosing quotes. Invalid CSV yields null."""
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")}
                 THEN regexp_extract_all({line} || ',', r'{_FIELD_CAPTURE_PATTERN}', 1)
        END"""


def field_text(field: str) -> str:
    """Unescape a field from ``split_fields``. An empty field, quoted or not, becomes null."""
    return f"""IF({field} = '', NULL, replace({field}, '""', '"'))"""


def split_raw_fields(record: str) -> str:
    """Split a record into raw fields, preserving quotes. Invalid CSV yields null."""
    return f"""
        CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
             WHEN {_full_match(record, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")}
                 THEN regexp_extract_all({record} || ',', r'({_FIELD_PATTERN}),')
        END"""


def unquote_field(field: str) -> str:
    """Unquote and unescape a field from ``split_raw_fields``. Only an unquoted empty field becomes null."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), IF({field} = '', NULL, {field}))"""


def _base_type(field: Field) -> str:
    return "uuid" if field.is_uuid else field.type.partition("(")[0]


def parse_value(text: str, field: Field) -> str:
    """Parse text as the field's type, yielding null if it is invalid. UUIDs are lowercased."""
    if _base_type(field) == "string":
        return (
            text
            if field.length is None
            else f"IF(length({text}) <= {field.length}, {text}, NULL)"
        )
    value = f"lower({text})" if field.is_uuid else f"try_cast({text} AS {field.type})"
    return f"IF({_full_match(text, _TYPE_PATTERNS[_base_type(field)])}, {value}, NULL)"


def parse_failure_reason(text: str, field: Field) -> str:
    """Return the reason code for a non-null value that ``parse_value`` rejected."""
    if _base_type(field) in _NUMERIC_TYPES:
        return f"IF({_full_match(text, _TYPE_PATTERNS[_base_type(field)])}, '{OVERFLOW}', '{UNPARSABLE}')"
    return f"'{TOO_LONG}'" if _base_type(field) == "string" else f"'{UNPARSABLE}'"
