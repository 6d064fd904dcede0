"""Strict, typed field extraction from JSON string columns.

A value is valid only if the entire string is one strict JSON object, and a field is extracted only if it
has the requested type. For duplicate keys, the last value is used.

``from_json`` is fast but lenient in two ways: it ignores trailing text after the object, and it coerces
values of any type to strings. Cheap checks rule out both for nearly all rows, and only the rest fall
back to variant parsing. The expressions are written in SQL so that jobs and stored views can share them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    expr,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    when,
)

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_unread')"
# Failed parses are slow, so reject truncated or single-quoted text before parsing.
_JSON_OBJECT_PATTERN = r'(?s)\A[ \t\r\n]*\{[ \t\r\n]*(?:".*)?\}[ \t\r\n]*\z'
_TYPE_NAMES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


class FieldReader(NamedTuple):
    """SQL templates for reading a field of one JSON type. ``{0}`` is the placeholder for the field's value."""

    quick_type: str
    from_quick: str
    from_variant: str
    # Predicate that holds when ``from_json`` cannot have coerced the value from another JSON type.
    is_certain: str = "true"


STRING = FieldReader(
    quick_type="STRING",
    from_quick="{0}",
    from_variant="if(schema_of_variant({0}) = 'STRING', CAST({0} AS STRING), NULL)",
    is_certain="({0} IS NULL OR {0} NOT IN ('true', 'false') AND NOT contains('-0123456789[{{\"', left({0}, 1)))",
)
NUMBER = FieldReader(
    quick_type="DOUBLE",
    from_quick="{0}",
    from_variant="""if(
        schema_of_variant({0}) NOT IN ('STRING', 'BOOLEAN') AND abs(try_cast({0} AS DOUBLE)) < double('Infinity'),
        try_cast({0} AS DOUBLE), NULL)""",
    is_certain="({0} IS NULL OR abs({0}) < double('Infinity'))",
)
ARRAY_LENGTH = FieldReader(
    quick_type="ARRAY<STRING>",
    from_quick="array_size({0})",
    from_variant="array_size(try_cast({0} AS ARRAY<VARIANT>))",
)


class Field(NamedTuple):
    """A top-level JSON key and the reader for its value."""

    member: str
    reading: FieldReader


def parse_fields_sql(json_expr: str, fields: Mapping[str, Field]) -> str:
    """Build SQL that parses ``json_expr`` into a struct of ``fields``; null unless it is one strict JSON object."""
    fast_path_checks = ["quick IS NOT NULL", "quick._unread IS NULL"]
    fast_path_args = []
    variant_args = []
    for name, (key, reader) in fields.items():
        fast_path_checks.append(reader.is_certain.format(f"quick.{key}"))
        fast_path_args += [f"'{name}'", reader.from_quick.format(f"quick.{key}")]
        variant_args += [
            f"'{name}'",
            reader.from_variant.format(f"variant_get(parsed, '$.{key}')"),
        ]
    fallback_sql = _let_sql(
        "parsed",
        f"try_parse_json({json_expr})",
        f"named_struct({', '.join(variant_args)})",
    )
    case_sql = f"""CASE
        WHEN {" AND ".join(fast_path_checks)} THEN named_struct({", ".join(fast_path_args)})
        WHEN {_is_object_sql(json_expr)} THEN {fallback_sql}
        END"""
    return _let_sql("quick", _fast_parse_sql(json_expr, fields.values()), case_sql)


def is_json_object(col_name: str) -> Column:
    """Check whether the column's value is one strict JSON object; false for null."""
    return expr(
        parse_fields_sql(col_name, {"any": Field("any_member", STRING)})
    ).isNotNull()


def normalize_json_values(col_name: str) -> Column:
    """Replace number, string and numeric array field values with 0, "0" and [0], respectively.

    Objects with the same structure normalize to the same text. Keys, types and syntax errors are preserved.
    """
    number = r"-?(?:0|[1-9]\d*)(?:\.\d+)?"
    unescaped_chars = r'[^"\\\x00-\x1f]*'
    string = rf'("){unescaped_chars}(?:\\["\\/bfnrt]{unescaped_chars})*+"'
    element = rf"(?:{number}|\[{number}(?:, ?{number})*+\])"
    array = rf"(\[){element}(?:, ?{element})*+(\])"
    return regexp_replace(
        col_name, rf':(?<=\w":) ?(?:{number}|{string}|{array})(?=[,}}])', r":$1$2\0$3$1"
    )


def parse_json_members(col_name: str) -> Column:
    """Parse the column into a ``map<string, variant>``; null unless it is one strict JSON object."""
    return when(is_json_object(col_name), try_parse_json(col_name)).cast(
        "map<string, variant>"
    )


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    type_map = create_map(*[lit(name) for pair in _TYPE_NAMES.items() for name in pair])
    return coalesce(
        try_element_at(type_map, substring_index(schema_of_variant(value), "<", 1)),
        lit("number"),
    )


def _fast_parse_sql(json_expr: str, fields: Iterable[Field]) -> str:
    """Build the ``from_json`` fast path. To rule out trailing text, the input must end at its only closing brace.

    The corrupt record field ``_unread`` is set if the JSON is malformed or a value does not match its type.
    """
    schema = ", ".join(
        [*(f"{key} {reader.quick_type}" for key, reader in fields), "_unread STRING"]
    )
    end_check = f"octet_length(substring_index({json_expr}, '}}', 1)) = octet_length({json_expr}) - 1"
    start_check = (
        rf"startswith({json_expr}, '{{') AND NOT startswith({json_expr}, '{{\'')"
    )
    return f"if({start_check} AND {end_check}, from_json({json_expr}, '{schema}', {_STRICT_JSON_OPTIONS}), NULL)"


def _is_object_sql(json_expr: str) -> str:
    """Build a SQL predicate that checks ``json_expr`` is a JSON object with no trailing text.

    Spark stops parsing at the end of the first value, so the input must parse as the first element of
    an array whose second element is a sentinel: the input's own hash.
    """
    sentinel = f"xxhash64({json_expr})"
    parsed_array = f"try_parse_json(concat('[', {json_expr}, ',', CAST({sentinel} AS STRING), ']'))"
    return f"{json_expr} RLIKE r'{_JSON_OBJECT_PATTERN}' AND try_variant_get({parsed_array}, '$[1]', 'BIGINT') = {sentinel}"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` within ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
