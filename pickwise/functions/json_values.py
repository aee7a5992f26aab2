"""Strict casts of VARIANT values. Unlike SQL casts they never coerce: neither "60" nor 60.0 is read as an integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    forall,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring,
    transform,
    try_variant_get,
    when,
)

# The schema_of_variant result required to read a JSON value as each SQL type.
_JSON_TYPE_BY_SQL_TYPE = {
    "bigint": "BIGINT",
    "int": "BIGINT",
    "string": "STRING",
    "boolean": "BOOLEAN",
}


def json_type(value: Column) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object', or SQL null for a missing value."""
    type_prefix = substring(schema_of_variant(value), 1, 4)
    type_names = {
        "VOID": "null",
        "BOOL": "boolean",
        "BIGI": "number",
        "DECI": "number",
        "DOUB": "number",
        "STRI": "string",
        "ARRA": "array",
        "OBJE": "object",
    }
    return map_from_arrays(lit(list(type_names)), lit(list(type_names.values())))[
        type_prefix
    ]


def cast_json_value(value: Column, sql_type: str) -> Column:
    """Cast ``value`` to ``sql_type``; return null if it is missing, null, of another JSON type or out of range."""
    if sql_type == "array<int>":
        items = transform(
            try_variant_get(value, "$", "array<variant>"),
            lambda item: cast_json_value(item, "int"),
        )
        return when(forall(items, lambda item: item.isNotNull()), items)
    type_matches = (
        json_type(value) == "number"
        if sql_type == "double"
        else schema_of_variant(value) == _JSON_TYPE_BY_SQL_TYPE[sql_type]
    )
    return when(type_matches, try_variant_get(value, "$", sql_type))


def cast_json_boolean(value: Column) -> Column:
    """Cast a JSON boolean, or the integer 0 or 1, to a SQL boolean."""
    number = cast_json_value(value, "bigint")
    return coalesce(
        cast_json_value(value, "boolean"), when(number.isin(0, 1), number == 1)
    )
