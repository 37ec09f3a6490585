"""Streaming jobs that process claim lines against a static terms table.

Each micro-batch writes subtotals for its new lines, which are summed on read. Late-arriving lines
therefore count toward the correct day or week without rewriting earlier output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from codeledger.frames import run_concurrently, summarize
from codeledger.functions.text import literal
from codeledger.model import CODE_KEY_COLUMNS
from codeledger.operators.claims import (
    IS_COMPLETE,
    validate_lines,
    get_billed_terms,
    sum_or_zero,
)
from codeledger.operators.joins import join_lookup
from codeledger.operators.releases import ReleaseCalendar, Releases
from codeledger.sources.scratch import materialize, materialize_if_large, scratch_scope
from codeledger.streaming.job import StreamJob

_AUDITED_LINE_SCHEMA = {
    "line_id": "bigint",
    "claim_id": "bigint",
    "tabela": "string",
    "codigo": "string",
    "service_date": "date",
    "received_at": "timestamp_ntz",
    "amount_cents": "bigint",
}
_FINDING_SCHEMA = {**_AUDITED_LINE_SCHEMA, "versao": "string", "verdict": "string"}
_DAILY_TOTAL_SCHEMA = {
    "received_day": "date",
    "verdict": "string",
    "n_lines": "bigint",
    "amount_cents": "bigint",
}
_WEEKLY_TOTAL_SCHEMA = {
    "week_start": "date",
    "tabela": "string",
    "codigo": "string",
    "n_lines": "bigint",
    "quantity": "bigint",
}


def build_dedup_writer(lines: DataFrame) -> DataStreamWriter:
    """Build a deduplicating writer that emits each line only in the first batch containing it.

    ``dropDuplicates`` would shuffle every duplicate of a line to one task, whereas an aggregation
    combines them before the shuffle. Update mode emits every line in the current batch, and the new
    ones are those with a single batch timestamp. Duplicates can arrive at any time, so state is
    never evicted.
    """
    timestamped = lines.selectExpr("*", "current_timestamp() AS batch_time")
    seen = summarize(
        timestamped, lines.columns, "min(batch_time) = max(batch_time) AS is_new"
    )
    return seen.filter("is_new").drop("is_new").writeStream.outputMode("update")


class ClaimAudit(StreamJob):
    """Validates each claim line once against the release in effect on its service date."""

    def __init__(self, spark: SparkSession, root: str, terms: DataFrame):
        super().__init__(spark, root)
        self._terms = terms
        self._calendar = ReleaseCalendar.of(terms)
        self._findings = self._log("findings", _FINDING_SCHEMA)
        self._subtotals = self._log("subtotals", _DAILY_TOTAL_SCHEMA)

    def findings(self) -> DataFrame:
        """Return the lines that failed validation, with their verdicts."""
        return self._findings.read()

    def daily_totals(self) -> DataFrame:
        """Return line counts and total amounts by received date and verdict."""
        group_keys = ["received_day", "verdict"]
        return summarize(
            self._subtotals.read(),
            group_keys,
            sum_or_zero("n_lines"),
            sum_or_zero("amount_cents"),
        )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        lines = stream.selectExpr(*_AUDITED_LINE_SCHEMA)
        return {"audit": build_dedup_writer(lines).foreachBatch(self._audit)}

    @scratch_scope()
    def _audit(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that each action does not rerun the stateful aggregation.
        new_lines = materialize(batch_df, "lines")
        terms = get_billed_terms(new_lines, self._terms, self._calendar)
        validated = materialize_if_large(
            validate_lines(new_lines, terms, self._calendar), "judged"
        )
        subtotals = summarize(
            validated,
            ["date(received_at) AS received_day", "verdict"],
            "count(*) AS n_lines",
            sum_or_zero("amount_cents"),
        )
        writes = [
            lambda: self._findings.write(
                validated.filter("verdict != 'valid'"), batch_id
            ),
            lambda: self._subtotals.write(subtotals, batch_id),
        ]
        run_concurrently(self.spark, writes)


class WeeklyCodeUsage(StreamJob):
    """Counts claim lines by code and service week. Weeks start on Monday."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._subtotals = self._log("subtotals", _WEEKLY_TOTAL_SCHEMA)

    def usage(self, terms: DataFrame) -> DataFrame:
        """Return the current weekly totals, with each code's status (``standing``) in ``terms``."""
        latest_release = literal(Releases.of(terms).latest)
        code_statuses = summarize(
            terms,
            CODE_KEY_COLUMNS,
            f"IF(bool_or(versao = {latest_release}), 'listed', 'removed') AS standing",
        )
        return summarize(
            join_lookup(
                self._subtotals.read(), code_statuses, CODE_KEY_COLUMNS, "left"
            ),
            [
                "week_start",
                *CODE_KEY_COLUMNS,
                "coalesce(standing, 'unknown') AS standing",
            ],
            sum_or_zero("n_lines"),
            sum_or_zero("quantity"),
        )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        week_start = "date_sub(service_date, weekday(service_date)) AS week_start"
        lines = stream.filter(IS_COMPLETE).selectExpr(
            "line_id", week_start, *CODE_KEY_COLUMNS, "quantity"
        )
        return {"count": build_dedup_writer(lines).foreachBatch(self._count)}

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = ("count(*) AS n_lines", sum_or_zero("quantity"))
        self._subtotals.write(
            summarize(batch_df, ["week_start", *CODE_KEY_COLUMNS], *agg_exprs), batch_id
        )
