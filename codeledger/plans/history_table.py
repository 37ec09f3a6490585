"""SCD Type 2 tables: a full history with row content and an incrementally updated hash history."""

from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import local_frame
from codeledger.functions.text import literal
from codeledger.model import CODE_KEY_COLUMNS
from codeledger.operators.history import RUN_KEY, build_history, merge_snapshots
from codeledger.operators.releases import Releases
from codeledger.sources.tables import PartitionedTable


def write_history(terms: DataFrame, path: str) -> DataFrame:
    """Write the history of the stored terms and read it back.

    Output goes to ``as_of=<latest release>`` under ``path``, overwriting that partition if present.
    """
    releases = Releases.of(terms)
    history = build_history(terms, releases).selectExpr(
        "*", f"{literal(releases.latest)} AS as_of"
    )
    table = PartitionedTable(
        terms.sparkSession,
        path,
        dict(history.dtypes),
        ["as_of"],
        CODE_KEY_COLUMNS,
        RUN_KEY,
    )
    table.replace(history)
    return table.read(releases.labels[-1:]).drop("as_of")


class HistoryTable:
    """Each code's runs of unchanged row hashes, updated incrementally without the old snapshots.

    Each update creates a new generation. Its runs are written first and its release list last, so
    an interrupted update leaves the previous generation active.
    """

    def __init__(self, spark: SparkSession, root: str):
        runs_schema = dict.fromkeys([*RUN_KEY, "row_hash", "generation"], "string")
        releases_schema = dict.fromkeys(["versao", "generation"], "string")
        self._spark = spark
        self._runs = PartitionedTable(
            spark,
            f"{root}/runs",
            runs_schema,
            ["generation"],
            CODE_KEY_COLUMNS,
            RUN_KEY,
        )
        self._releases = PartitionedTable(
            spark, f"{root}/releases", releases_schema, ["generation"]
        )

    def read(self) -> DataFrame:
        return self._runs.read([str(self._generation())]).drop("generation")

    def releases(self) -> Releases:
        return Releases.of(self._releases.read([str(self._generation())]))

    def fold_in(self, snapshots: DataFrame) -> list[str]:
        """Merge the releases in ``snapshots`` not yet in the history and return their labels.

        ``snapshots`` must have unique keys and a ``row_hash``. Releases may arrive in any order.
        """
        existing_releases = self.releases()
        new_releases = Releases(
            set(Releases.of(snapshots).labels) - set(existing_releases.labels)
        )
        if new_releases:
            generation_expr = f"'{self._generation() + 1}' AS generation"
            runs = merge_snapshots(
                self.read(), existing_releases, snapshots, new_releases
            )
            self._runs.replace(runs.selectExpr("*", generation_expr))
            release_rows = [
                (label,) for label in (*existing_releases.labels, *new_releases.labels)
            ]
            releases_df = local_frame(self._spark, release_rows, {"versao": "string"})
            self._releases.replace(releases_df.selectExpr("*", generation_expr))
        return new_releases.labels

    def _generation(self) -> int:
        return max(
            (int(generation) for (generation,) in self._releases.partitions()),
            default=0,
        )
