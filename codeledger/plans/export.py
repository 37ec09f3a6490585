"""Export staged releases as CSV for database bulk loading. Each release is all-or-nothing.

Files are UTF-8 with a header row. Nulls are written as empty fields. Empty strings and strings
containing commas, quotes or line breaks are quoted, with embedded quotes doubled. This is the
format PostgreSQL's ``COPY`` expects with ``(FORMAT csv, HEADER)``.
"""

import logging
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from codeledger.frames import run_concurrently
from codeledger.model import (
    EXTENSIONS,
    KEY_COLUMNS,
    TARGETS,
    TERMS,
    TargetFrames,
    Target,
)
from codeledger.operators.releases import Releases
from codeledger.plans.load import check_releases
from codeledger.plans.outcomes import Outcome
from codeledger.sources.tables import PartitionedTable, TargetTables

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvTable(PartitionedTable):
    def _save(self, writer: DataFrameWriter) -> None:
        writer.options(**_CSV_OPTIONS).csv(self.path)

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        # Use a random nullValue sentinel so Spark does not read quoted empty strings as null.
        return reader.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex
        ).csv(paths)


class CsvExport(TargetTables):
    """CSV files at ``<target>/release=<release>``, each with all columns of its target."""

    def table(self, target: Target) -> CsvTable:
        return CsvTable(
            self.spark,
            self._path(target),
            target.schema,
            partition_by=["release"],
            sort_by=KEY_COLUMNS,
            derived={"release": "versao"},
        )


def export_releases(
    staged: TargetFrames, stored_terms: DataFrame, export: CsvExport
) -> Outcome:
    """Export the releases that pass load validation, overwriting their previous files.

    Rejected releases are left with no files; the returned outcome lists the rejection reasons.
    """
    releases = Releases.of(*staged.values())
    stored = {
        TERMS: stored_terms,
        **{target: staged[target].limit(0) for target in EXTENSIONS},
    }
    report, counts = check_releases(staged, stored, releases, ["versao"])

    def write_target(target: Target) -> None:
        nonempty_releases = Releases(
            row.versao for row in counts if row.target == target.name
        )
        export_df = nonempty_releases.restrict(staged[target])
        export.table(target).replace_releases(
            export_df, nonempty_releases.labels, of=releases.labels
        )

    run_concurrently(
        export.spark, [partial(write_target, target) for target in TARGETS]
    )
    log.info("exported releases %s to %s", ", ".join(report.accepted), export.root)
    return Outcome(report.releases, report.rejections)
