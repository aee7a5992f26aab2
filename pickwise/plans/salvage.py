"""Recover match records from store files that can't be parsed normally."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, transform, when

from pickwise.operators import records
from pickwise.operators.documents import object_schema
from pickwise.operators.joins import filter_by_keys, join_summary
from pickwise.operators.splitters import Splitter, leading_elements, split_files
from pickwise.session import materialize, write_table
from pickwise.sources.store import STATE_FILE


class SalvageResult(NamedTuple):
    """The two tables written by ``salvage``.

    ``recovered`` has file_name, element_no, match_id, ``is_new`` (the ID is in no readable batch file) and record_json.
    ``rejects`` has file_name, a ``status`` of 'failed' or 'no_records', and a ``reason`` for failed files.
    """

    recovered: DataFrame
    rejects: DataFrame

    def report(self) -> DataFrame:
        """Return the recovered records, plus a row with element_no -1 for each file that yielded no records."""
        unrecovered_files = self.rejects.join(
            self.recovered.select("file_name").distinct(), "file_name", "left_anti"
        )
        recovered = self.recovered.withColumn("status", lit("recovered"))
        combined = recovered.unionByName(
            unrecovered_files, allowMissingColumns=True
        ).fillna(-1, ["element_no"])
        return combined.select(
            "file_name", "element_no", "status", "match_id", "is_new", "record_json"
        )


def salvage(
    files: DataFrame, output_dir: str, splitter: Splitter = leading_elements
) -> SalvageResult:
    """Split each unrecognized or corrupt file with ``splitter`` and write the full records under ``output_dir``.

    The store is read once and never modified. Only those files' payloads are sent to Python, and stored IDs are
    filtered to the recovered ones before the join. A splitter error rejects the file without failing the job.
    """
    elements = col("elements")
    parsed = records.with_elements(
        files.where(col("file_name") != STATE_FILE), object_schema("match_id")
    )
    match_ids = transform(
        elements, lambda element: records.record_field(element, "match_id")
    ).alias("match_ids")
    unparsed_payload = when(elements.isNull(), coalesce("payload", lit(""))).alias(
        "payload"
    )
    scanned_files = materialize(
        parsed.select("file_name", match_ids, unparsed_payload), "examined-files"
    )
    unparsed_files = scanned_files.where(col("payload").isNotNull())

    raw_elements = split_files(unparsed_files, splitter).withColumnRenamed(
        "text", "line_text"
    )
    parsed_elements = materialize(
        records.parse_lines(raw_elements, fields=()), "elements"
    )
    valid_records = parsed_elements.where(col("match_id").isNotNull())
    existing_ids = filter_by_keys(
        scanned_files.select(explode("match_ids").alias("match_id")),
        valid_records,
        "match_id",
    ).distinct()
    flagged = join_summary(
        valid_records,
        existing_ids.withColumn("is_new", lit(False)),
        ["match_id"],
        how="left",
    )
    recovered = flagged.select(
        "file_name",
        "element_no",
        "match_id",
        "is_new",
        col("line_text").alias("record_json"),
    )

    file_results = parsed_elements.groupBy("file_name").agg(
        F.max("failure").alias("reason"), F.max("match_id").alias("any_id")
    )
    status = (
        when(col("reason").isNotNull(), "failed")
        .when(col("any_id").isNull(), "no_records")
        .alias("status")
    )
    rejects = (
        unparsed_files.join(file_results, "file_name", "left")
        .select("file_name", status, "reason")
        .dropna(subset="status")
    )
    return SalvageResult(
        write_table(
            recovered.fillna(True, ["is_new"]), f"{output_dir}/recovered.parquet"
        ),
        write_table(rejects, f"{output_dir}/rejects.parquet"),
    )
