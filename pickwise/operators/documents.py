"""Strict JSON parsing using the VARIANT type.

The JVM parses each string once. It rejects keys over 50,000 characters, numbers over 1,000 digits and nesting over
1,000 levels, so long strings that it rejects fall back to a Python parser before being treated as malformed. The only
other use of the fallback is for arrays whose element source text can't be extracted by regex.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    replace,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pickwise.operators.columns import evaluate_once
from pickwise.operators.exact_json import parse_with_schema, members

_MAX_SAFE_LENGTH = 1000
_SPLIT_DEPTH = 8


def with_parsed_json(
    df: DataFrame, name: str, text: Column, shape: str, sources: str | None = None
) -> DataFrame:
    """Parse ``text`` as a single JSON value with the DDL schema ``shape`` and add it as the column ``name``.

    The result is null unless the entire string is one value matching the schema; a mismatched array element nulls only
    that element. Duplicate keys resolve to the last value, which requires setting a session config.

    For arrays, the column ``sources`` holds each element's raw JSON, with line breaks replaced by spaces. Nothing is
    re-serialized, so numbers keep their full precision.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores trailing content after the first value. Wrap the text in an array with its own hash as a
    # sentinel: the text is exactly one value only if the sentinel parses as the second element.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get("_wrapped", "$[1]", "bigint") == sentinel
    parsed_cols = {
        name: when(is_single_value, try_variant_get("_wrapped", "$[0]", shape))
    }
    is_rejected = col("_wrapped").isNull() & (octet_length(text) > _MAX_SAFE_LENGTH)
    needs_fallback = col("_refused")
    if sources:
        single_line = replace(replace(text, lit("\n"), lit(" ")), lit("\r"), lit(" "))
        parsed_cols[sources] = when(
            is_single_value, regexp_extract_all(single_line, lit(_element_pattern()), 1)
        )
        needs_fallback |= array_size(sources) != array_size(name)

    parsed_df = evaluate_once(
        evaluate_once(df, _wrapped=wrapped), _refused=is_rejected, **parsed_cols
    ).drop("_wrapped")
    # Evaluate the UDF once: each copy inlined into a downstream filter would hold another Python worker per task.
    fallback_df = evaluate_once(
        parsed_df,
        _exact=_parse_json_exact(when(needs_fallback, make_valid_utf8(text)), shape),
    )
    output_cols = {
        column: coalesce(fallback, column)
        for column, fallback in zip(parsed_cols, ["_exact.document", "_exact.sources"])
    }
    return fallback_df.withColumns(output_cols).drop("_refused", "_exact")


def object_schema(*keys: str) -> str:
    """Build a DDL schema selecting ``keys`` from a JSON object. A missing key is SQL null, distinct from JSON null."""
    return (
        "struct<" + ", ".join(f"`{key}`: variant" for key in dict.fromkeys(keys)) + ">"
    )


def _element_pattern() -> str:
    """Build a regex matching consecutive elements of a valid JSON array, stopping at the first nested too deeply."""
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    nested = "(?!)"
    for _ in range(_SPLIT_DEPTH):
        nested = rf'[\[{{](?:{string}|[^"\[\]{{}}]++|{nested})*+[\]}}]'
    return rf'\G\s*+[\[,]\s*+({nested}|{string}|[^"\[\]{{}},\s]++)'


def _parse_json_exact(text: Column, shape: str) -> Column:
    return_type = StructType.fromDDL(f"document {shape}, sources array<string>")

    def parse_batch(batch: pa.Array) -> pa.Array:
        records, indices = [None], [0] * len(batch)
        for row_idx in pc.indices_nonzero(batch.is_valid()).to_pylist():
            try:
                json_members = members(raw_json := batch[row_idx].as_py())
            except ValueError:
                continue
            sources = [
                source.replace("\n", " ").replace("\r", " ")
                for _, source in json_members
            ]
            indices[row_idx] = len(records)
            records.append(
                {
                    "document": parse_with_schema(
                        raw_json, return_type["document"].dataType
                    ),
                    "sources": sources,
                }
            )
        return pa.array(records, to_arrow_type(return_type)).take(indices)

    return arrow_udf(parse_batch, return_type)(text)
