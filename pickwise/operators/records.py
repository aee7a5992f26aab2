"""Parse match records from batch files and JSON lines.

A record is a JSON object with an integer ``match_id``. A field that is missing or of the wrong type is parsed as null
without affecting other fields. Callers specify the fields they need, because each one costs a lookup per record.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_size,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    map_keys,
    posexplode,
    posexplode_outer,
    signum,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from pickwise.functions.json_values import cast_json_value, cast_json_boolean
from pickwise.functions.teams import hero_lists
from pickwise.operators.columns import evaluate_once
from pickwise.operators.documents import object_schema, with_parsed_json
from pickwise.schemas import CORE_FIELDS, RECORD_FIELDS

# Batch file names are digits followed by ".json", which excludes the state file and stray copies.
BATCH_FILE_PATTERN = r"\A[0-9]+\.json\z"


def is_batch_file() -> Column:
    return col("file_name").rlike(BATCH_FILE_PATTERN)


def batch_file_name(max_match_id: Column) -> Column:
    return concat(max_match_id.cast("string"), lit(".json"))


def id_range(match_id: Column | str = "match_id") -> list[Column]:
    """Return the min_match_id and max_match_id aggregate expressions."""
    return [
        F.min(match_id).alias("min_match_id"),
        F.max(match_id).alias("max_match_id"),
    ]


def record_field(element: Column, field: str) -> Column:
    return (
        cast_json_boolean(element[field])
        if field == "radiant_win"
        else cast_json_value(element[field], RECORD_FIELDS[field])
    )


def batch_payload(record: Column, order: str, is_serialized: bool = True) -> Column:
    """Return an aggregate expression that collects a batch's records into one JSON array, sorted by ``order``.

    Records are JSON strings if ``is_serialized``, otherwise structs. Structs are serialized as objects, including null
    fields, only after aggregation because they are smaller to shuffle than their JSON text.
    """
    sorted_records = transform(
        array_sort(
            collect_list(struct(order, record.alias("record"))),
            _field_comparator(order),
        ),
        lambda entry: entry["record"],
    )
    if is_serialized:
        return concat(lit("["), array_join(sorted_records, ","), lit("]"))
    return to_json(sorted_records, {"ignoreNullFields": "false"})


def with_elements(
    files: DataFrame, schema: str, sources: str | None = None
) -> DataFrame:
    """Add ``elements``, the payload parsed as an array of ``schema``; null for non-batch and unreadable files."""
    return with_parsed_json(
        files,
        "elements",
        when(is_batch_file(), col("payload")),
        f"array<{schema}>",
        sources,
    )


def extract_file_ids(files: DataFrame) -> DataFrame:
    """Return each batch file's ``readable`` flag, ``elements`` count and ``match_ids`` in file order."""
    elements = col("elements")
    match_ids = array_compact(
        transform(elements, lambda element: record_field(element, "match_id"))
    )
    parsed = with_elements(files.where(is_batch_file()), object_schema("match_id"))
    return (
        evaluate_once(
            parsed,
            match_ids=coalesce(match_ids, array()),
            readable=elements.isNotNull(),
        )
        .withColumn("elements", coalesce(array_size(elements), lit(0)).cast("bigint"))
        .drop("payload")
    )


def compute_file_checksums(files: DataFrame) -> DataFrame:
    """Compute the ``matches`` count, id range and ``rank_sum`` of each file, regardless of its name."""
    valid_records = col("_kept")

    def cast_fields(element: Column) -> Column:
        return struct(
            *(
                record_field(element, field).alias(field)
                for field in ("match_id", "avg_rank_tier")
            )
        )

    parsed = with_parsed_json(
        files,
        "_elements",
        col("payload"),
        f"array<{object_schema('match_id', 'avg_rank_tier')}>",
    )
    matches = F.filter(
        transform("_elements", cast_fields), lambda match: match["match_id"].isNotNull()
    )
    rank_sum = aggregate(
        valid_records["avg_rank_tier"],
        lit(0).cast("bigint"),
        lambda acc, rank: acc + zeroifnull(rank),
    )
    return evaluate_once(parsed, _kept=coalesce(matches, array())).select(
        *files.drop("payload").columns,
        array_size(valid_records).cast("bigint").alias("matches"),
        array_min(valid_records["match_id"]).alias("min_match_id"),
        array_max(valid_records["match_id"]).alias("max_match_id"),
        rank_sum.alias("rank_sum"),
    )


def explode_file_elements(
    files: DataFrame, fields: Collection[str] = CORE_FIELDS
) -> DataFrame:
    """Return one row per element, valid or not, with ``element_no``, ``match_id``, ``fields`` and ``raw_text``.

    A non-batch or unreadable file produces a single row, with element_no -1 and the payload as its text.
    """
    is_unparsed = col("elements").isNull()
    exploded = (
        with_elements(files, object_schema("match_id", *fields), sources="texts")
        .where(is_unparsed | (array_size("elements") > 0))
        .withColumn("payload", when(is_unparsed, col("payload")))
        .select(
            *files.columns,
            posexplode_outer(arrays_zip("elements", "texts")).alias(
                "element_no", "_element"
            ),
        )
    )
    raw_text = coalesce("payload", "_element.texts")
    return (
        _with_fields(exploded, col("_element.elements"), fields)
        .withColumns(
            {"element_no": coalesce("element_no", lit(-1)), "raw_text": raw_text}
        )
        .drop("payload", "_element")
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a row of ``explode_file_elements``, or null for a valid record."""
    file_reason = when(is_batch_file(), "unreadable_file").otherwise("stray_file")
    return when(col("element_no") < 0, file_reason).when(
        col("match_id").isNull(), "not_a_record"
    )


def stored_records(
    files: DataFrame, fields: Collection[str] = CORE_FIELDS
) -> DataFrame:
    """Parse readable batch files into records with the file's columns, ``element_no``, ``match_id`` and ``fields``."""
    exploded = (
        with_elements(files.where(is_batch_file()), object_schema("match_id", *fields))
        .select("*", posexplode("elements").alias("element_no", "_element"))
        .drop("payload", "elements")
    )
    return (
        _with_fields(exploded, col("_element"), fields)
        .where(col("match_id").isNotNull())
        .drop("_element")
    )


def whole_records(files: DataFrame, fields: Collection[str] = CORE_FIELDS) -> DataFrame:
    """Return ``stored_records`` plus ``record_json``: each record's source JSON on one line, including unknown keys."""
    elements = explode_file_elements(files.where(is_batch_file()), fields)
    return elements.where(col("match_id").isNotNull()).withColumnRenamed(
        "raw_text", "record_json"
    )


def records_or_placeholder(files: DataFrame) -> DataFrame:
    """Return ``whole_records`` without fields, plus a null row with element_no -1 per batch file with no records."""

    def build_record_struct(element: Column, index: Column) -> Column:
        match_id = record_field(element["elements"], "match_id")
        text = element["texts"]
        return struct(
            index.alias("element_no"),
            match_id.alias("match_id"),
            text.alias("record_json"),
        )

    parsed = with_elements(
        files.where(is_batch_file()), object_schema("match_id"), sources="texts"
    )
    valid_records = F.filter(
        transform(arrays_zip("elements", "texts"), build_record_struct),
        lambda row: row["match_id"].isNotNull(),
    )
    return parsed.select(
        *files.drop("payload").columns, inline_outer(valid_records)
    ).fillna(-1, ["element_no"])


def typed_matches(files: DataFrame) -> DataFrame:
    """Return the stored records as a typed table with parsed teams, so queries can avoid re-parsing JSON."""
    fields = ("avg_rank_tier", "radiant_win", "start_time", "record_json")
    return whole_records(files).select(
        "file_name", "element_no", "match_id", *hero_lists(), *fields
    )


def parse_lines(
    lines: DataFrame, fields: Collection[str] = CORE_FIELDS, key_names: bool = False
) -> DataFrame:
    """Add ``match_id`` and ``fields`` parsed from ``line_text``. Invalid records get a null match_id.

    If ``key_names`` is set, also add a column of that name with the line's sorted, distinct top-level keys.
    """
    schema = "map<string, variant>" if key_names else object_schema("match_id", *fields)
    parsed = with_parsed_json(lines, "_element", col("line_text"), schema)
    if key_names:
        parsed = parsed.withColumn("key_names", sort_array(map_keys("_element")))
    return _with_fields(parsed, col("_element"), fields).drop("_element")


def lines_to_feed(lines: DataFrame) -> DataFrame:
    """Convert valid JSON-line records to a feed of ``record_json``. Later files and lines count as fetched later."""
    valid_records = parse_lines(lines, fields=()).where(col("match_id").isNotNull())
    fetched_at = struct("file_name", "line_no").alias("fetched_at")
    return valid_records.select(
        "match_id", col("line_text").alias("record_json"), fetched_at
    )


def _field_comparator(field: str) -> Callable[[Column, Column], Column]:
    return lambda left, right: signum(left[field] - right[field]).cast("int")


def _with_fields(df: DataFrame, element: Column, fields: Collection[str]) -> DataFrame:
    return evaluate_once(
        df, **{field: record_field(element, field) for field in ("match_id", *fields)}
    )
