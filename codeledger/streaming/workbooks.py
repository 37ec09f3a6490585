"""Streaming ingestion of workbooks into staging."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from codeledger.frames import summarize, union_all
from codeledger.functions.names import DEFAULT_FILE_MARKER, is_ignored
from codeledger.model import TARGETS, Target
from codeledger.operators.assembly import assemble_rows
from codeledger.operators.layouts import find_layouts, explode_layout_faults
from codeledger.operators.routing import (
    find_file_faults,
    route_sheets,
    filter_source_sheets,
)
from codeledger.sources.scratch import materialize, scratch_scope
from codeledger.sources.tables import PartitionedTable, Staging
from codeledger.sources.workbooks import decode_sheets
from codeledger.streaming.job import StreamJob

_FILE_KEY = ["path", "versao"]
_ARRIVAL_SCHEMA = dict.fromkeys([*_FILE_KEY, "digest", "status", "cause"], "string")


class IncrementalStaging(Staging):
    """Incrementally loaded staging, subpartitioned by batch, with each row's source ``path``.

    Load jobs read it like any other staging area. It requires a dedicated root directory.
    """

    def table(self, target: Target) -> PartitionedTable:
        table = super().table(target)
        schema = {**table.schema, "path": "string", "batch": "string"}
        return replace(
            table, schema=schema, partition_by=[*table.partition_by, "batch"]
        )


class WorkbookExtraction(StreamJob):
    """Stages each incoming file once. Invalid files are rejected without blocking other files.

    A file is identified by its path and release, and is retried on each arrival until it is staged.
    If a batch contains several copies, only the most recently modified is processed. All other
    arrivals are recorded as ``skipped``. To correct a staged file, use ``extract_release``, which
    overwrites partitions.
    """

    def __init__(self, spark: SparkSession, root: str, mark: str = DEFAULT_FILE_MARKER):
        super().__init__(spark, root)
        self.staging = IncrementalStaging(spark, f"{root}/staging")
        self._mark = mark
        self._files = self._log("files", _ARRIVAL_SCHEMA)
        self._skipped = self._log("skipped", _ARRIVAL_SCHEMA)

    def files(self) -> DataFrame:
        """Return each file with its latest attempt's ``status`` and any rejection ``cause``."""
        return self._files.latest(_FILE_KEY).drop("digest")

    def arrivals(self) -> DataFrame:
        """Return all arrivals, processed or skipped, with their SHA-256 content ``digest``."""
        return self._files.read().union(self._skipped.read())

    def staged_per_file(self) -> DataFrame:
        """Return ``files`` with each file's staged row counts and minimum core row hash."""
        staged_rows = union_all(
            df.selectExpr(
                *_FILE_KEY, "row_hash", f"{target.is_extension} AS is_extension"
            )
            for target, df in self.staging.read().items()
        )
        file_stats = summarize(
            staged_rows,
            _FILE_KEY,
            "count_if(NOT is_extension) AS n_terms",
            "count_if(is_extension) AS n_extensions",
            "min(IF(is_extension, NULL, row_hash)) AS min_hash",
        )
        return self.files().join(file_stats, _FILE_KEY, "left").fillna(0)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"extract": stream.writeStream.foreachBatch(self._extract)}

    @scratch_scope()
    def _extract(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.selectExpr("*", "sha2(content, 256) AS digest")
        classified = materialize(
            self._sort_out(batch_df.drop("content"), batch_id), "arrivals"
        )
        skipped = classified.filter("cause IS NOT NULL").selectExpr(
            "*", "'skipped' AS status"
        )
        self._skipped.write(skipped, batch_id)

        pending = classified.filter("cause IS NULL").drop("cause")
        files = batch_df.join(pending, pending.columns, "left_semi").dropDuplicates(
            pending.columns
        )
        sheets, rows = decode_sheets(files, self._mark)
        routed = route_sheets(sheets, self._mark)
        layouts = materialize(
            find_layouts(filter_source_sheets(routed), rows), "layouts"
        )
        self._record(
            pending,
            union_all([find_file_faults(routed), explode_layout_faults(layouts)]),
            batch_id,
        )

        rejected = self._files.read_batch(batch_id).filter("status = 'rejected'")
        accepted = layouts.join(rejected, _FILE_KEY, "left_anti")
        batch_layouts = accepted.selectExpr("*", f"'{batch_id}' AS batch")
        self.staging.write(
            {
                target: assemble_rows(rows, batch_layouts, target, "path", "batch")
                for target in TARGETS
            }
        )

    def _sort_out(self, arrivals: DataFrame, batch_id: int) -> DataFrame:
        """Label each arrival with a skip reason (``cause``), or null if it should be processed."""
        staged = self._files.read(before=batch_id).filter("status = 'staged'")
        staged_digest = "coalesce(digest, '') AS staged_digest"
        joined = arrivals.join(
            staged.selectExpr(*_FILE_KEY, staged_digest), _FILE_KEY, "left"
        )
        recency_window = f"OVER (PARTITION BY {', '.join(_FILE_KEY)} ORDER BY modified_at DESC, digest)"
        skip_reason = f"""CASE
            WHEN digest = staged_digest THEN 'already staged'
            WHEN digest != staged_digest THEN 'already staged with other content'
            WHEN row_number() {recency_window} > 1 THEN 'another copy came with it' END AS cause"""
        return joined.selectExpr(*_FILE_KEY, "digest", skip_reason)

    def _record(self, files: DataFrame, errors: DataFrame, batch_id: int) -> None:
        error_labels = (
            "sort_array(collect_set(concat_ws(' ', fault, nullif(subject, ''))))"
        )
        causes = summarize(
            errors, _FILE_KEY, f"array_join({error_labels}, '; ') AS cause"
        )
        status = f"""CASE WHEN {is_ignored("path", self._mark)} THEN 'ignored'
            WHEN cause IS NOT NULL THEN 'rejected' ELSE 'staged' END AS status"""
        self._files.write(
            files.join(causes, _FILE_KEY, "left").selectExpr("*", status), batch_id
        )
