"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in an envelope as the only element of an array. The parser reaches the envelope's closing
field with a single-element array only if the input is exactly one JSON value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    explode_outer,
    flatten,
    from_json,
    lit,
    size,
    try_parse_json,
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "stumbled_on",
}


def parse_document(json_col: Column | str, data_type: str) -> Column:
    """Parse a JSON string as ``data_type``; null if it is malformed or has a different structure.

    The result is a single-row generator, so it must be a top-level column. Catalyst does not push
    filters through a generator, whereas it would inline a plain expression into each filter and
    parse the JSON again for every copy.
    """

    def is_valid(envelope: Column) -> Column:
        # Permissive parsing continues after an error. That is acceptable for a field type mismatch
        # but not for invalid syntax, so corrupt records get a separate syntax check.
        return _is_single_value(envelope) & (
            envelope["stumbled_on"].isNull() | is_well_formed(json_col)
        )

    schema = f"document ARRAY<{data_type}>, closed BOOLEAN, stumbled_on STRING"
    return _unwrap_envelope(
        from_json(_wrap_in_envelope(json_col), schema, _JSON_OPTIONS), is_valid
    )


def parse_variant(json_col: Column | str) -> Column:
    """Parse any JSON string as a variant; null if it is malformed or has duplicate object keys.

    Like ``parse_document``, this returns a single-row generator.
    """
    envelope_type = "STRUCT<document: ARRAY<VARIANT>, closed: BOOLEAN>"
    parsed = try_parse_json(_wrap_in_envelope(json_col)).try_cast(envelope_type)
    return _unwrap_envelope(parsed, _is_single_value)


def is_well_formed(json_col: Column | str) -> Column:
    """Check whether the string is exactly one valid JSON value."""
    envelope = from_json(
        _wrap_in_envelope(json_col),
        "document ARRAY<STRING>, closed BOOLEAN",
        _JSON_OPTIONS,
    )
    return exists(array(envelope), _is_single_value).eqNullSafe(True)


def _is_single_value(envelope: Column) -> Column:
    return envelope["closed"] & (size(envelope["document"]) == 1)


def _wrap_in_envelope(json_col: Column | str) -> Column:
    return concat(lit('{"document":['), json_col, lit('],"closed":true}'))


def _unwrap_envelope(envelope: Column, is_valid: Callable[[Column], Column]) -> Column:
    return explode_outer(flatten(F.filter(array(envelope), is_valid)["document"]))
