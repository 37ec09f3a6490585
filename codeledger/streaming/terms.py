"""Streaming jobs for staged core rows, which may arrive duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from codeledger.frames import collect_summary, summarize
from codeledger.model import CODE_KEY_COLUMNS, KEY_COLUMNS, SHUFFLE_KEY_COLUMNS, TERMS
from codeledger.operators.constraints import lacks_required_value
from codeledger.operators.merge import ACTIONS, with_action
from codeledger.operators.releases import Releases
from codeledger.plans.apply import apply_upsert
from codeledger.sources.tables import Store
from codeledger.streaming.job import StreamJob

_STAGED_SCHEMA = {**TERMS.schema, "staged_at": "timestamp_ntz"}
_IS_INCOMPLETE = lacks_required_value(TERMS)


class ContinuousUpsert(StreamJob):
    """Upserts the latest staged core row per key into a store, regardless of arrival order.

    The latest rows by ``staged_at`` are kept in streaming state, so a late row cannot overwrite a
    newer one. New keys are appended, and a batch rewrites only the partitions where a latest row's
    hash differs from the stored one.
    """

    def __init__(self, spark: SparkSession, root: str, store: Store):
        super().__init__(spark, root)
        self._table = store.table(TERMS)
        self._winners = self._log("winners", _STAGED_SCHEMA)
        self._set_aside = self._log("set_aside", _STAGED_SCHEMA)

    def winners(self) -> DataFrame:
        """Return the latest staged row seen so far for each key."""
        return self._winners.latest(SHUFFLE_KEY_COLUMNS)

    def set_aside(self) -> DataFrame:
        """Return the staged rows quarantined for missing a required value."""
        return self._set_aside.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        row_struct = f"struct(staged_at, row_hash, {', '.join(TERMS.content_columns)})"
        complete = stream.filter(f"NOT {_IS_INCOMPLETE}")
        incomplete = stream.filter(_IS_INCOMPLETE)
        latest_rows = summarize(
            complete, SHUFFLE_KEY_COLUMNS, f"max({row_struct}) AS winner"
        )
        return {
            "merge": latest_rows.writeStream.outputMode("update").foreachBatch(
                self._merge
            ),
            "set_aside": incomplete.writeStream.foreachBatch(self._set_aside.write),
        }

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._winners.write(batch_df.selectExpr(*KEY_COLUMNS, "winner.*"), batch_id)
        latest_rows = self._winners.read_batch(batch_id)
        action_counts = summarize(
            with_action(latest_rows, self._table.read(Releases.of(latest_rows).labels)),
            self._table.partition_columns,
            *(f"count_if(action = '{action}') AS {action}" for action in ACTIONS),
        )
        apply_upsert(self._table, latest_rows, collect_summary(action_counts))


class CodeTracker(StreamJob):
    """Tracks the release range and latest content of each code.

    The state per code is a set of release labels and one row, so duplicates do not grow it.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = {
            **dict.fromkeys(
                [*CODE_KEY_COLUMNS, "first_versao", "last_versao"], "string"
            ),
            "n_releases": "bigint",
            **dict.fromkeys(["termo", "row_hash"], "string"),
        }
        self._updates = self._log("updates", schema)

    def codes(self) -> DataFrame:
        """Return the current state of every code."""
        return self._updates.latest(CODE_KEY_COLUMNS)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        states = summarize(
            stream.filter(f"NOT {_IS_INCOMPLETE}"),
            CODE_KEY_COLUMNS,
            "collect_set(versao) AS releases",
            "max(struct(versao, staged_at, row_hash, termo)) AS newest",
        ).selectExpr(
            *CODE_KEY_COLUMNS,
            "array_min(releases) AS first_versao",
            "newest.versao AS last_versao",
            "bigint(size(releases)) AS n_releases",
            "newest.termo",
            "newest.row_hash",
        )
        return {
            "track": states.writeStream.outputMode("update").foreachBatch(
                self._updates.write
            )
        }
