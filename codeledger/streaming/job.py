"""Shared support for streaming jobs: checkpoints, triggers and idempotent sinks."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from codeledger.frames import Schema, summarize
from codeledger.sources.tables import PartitionedTable

# State grows with key cardinality, so keep it on disk in RocksDB unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


class BatchPartitionedTable:
    """A table partitioned by micro-batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._table = PartitionedTable(
            spark, path, {**schema, "batch": "string"}, ["batch"]
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.replace(batch_df.selectExpr("*", f"'{batch_id}' AS batch"))

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._table.read([str(batch_id)]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        df = self._table.read()
        return (df if before is None else df.filter(f"bigint(batch) < {before}")).drop(
            "batch"
        )

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, by batch ID."""
        value_columns = ", ".join(
            name for name in self._table.schema if name not in (*keys, "batch")
        )
        latest_rows = summarize(
            self._table.read(),
            keys,
            f"max_by(struct({value_columns}), bigint(batch)) AS row",
        )
        return latest_rows.selectExpr(*keys, "row.*")


class StreamJob:
    """Base class for jobs that resume from their checkpoint when started with the same ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job's queries, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        with _QUERY_START_LOCK, _temporary_conf_defaults(self.spark, _STATE_SETTINGS):
            return [
                (writer.trigger(**trigger) if trigger else writer)
                .option("checkpointLocation", f"{self.root}/checkpoints/{name}")
                .start()
                for name, writer in self._writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        raise NotImplementedError

    def _log(self, name: str, schema: Schema) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.spark, f"{self.root}/{name}", schema)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
