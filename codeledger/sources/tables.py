"""Partitioned Parquet tables for staging, stored releases and job outputs.

Tasks write to a hidden folder, and Spark moves their files into place only on job commit. A failed
job therefore leaves the table unchanged, and a job can read the partitions it overwrites. Assumes
a single writer per table at a time.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from secrets import randbelow
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Row, SparkSession
from pyspark.sql.types import StructType

from codeledger.frames import Schema, to_ddl, local_frame, run_concurrently
from codeledger.functions.text import is_one_of, literal, literal_array
from codeledger.model import (
    DEVICES,
    DRUGS,
    EXTENSIONS,
    KEY_COLUMNS,
    SLICE_COLUMNS,
    TARGETS,
    TERMS,
    TargetFrames,
    Target,
)
from codeledger.sources.filesystem import FileSystem, escape_glob

Partition = tuple[str, ...]

DEFAULT_BUCKETS = 8
# An empty marker file named with this prefix and a number records a store's bucket count.
_BUCKETS_MARKER_PREFIX = "_buckets="
_DEVICES_PER_DRUG = 8
# The folder name that Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with a fixed schema, partitioned by non-null string columns.

    Each partition column is either in ``schema`` or ``derived`` from it by a SQL expression. Rows
    are clustered by ``cluster_by`` and sorted by ``sort_by`` to enable data skipping through file
    statistics. Disabling ``rebalance`` keeps the input partitioning, which avoids a shuffle when
    tasks are already well sized and each writes to few partitions.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str]
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    rebalance: bool = True

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(to_ddl(self.schema))

    @property
    def partition_columns(self) -> list[str]:
        """SQL expressions for grouping rows by partition; read the result with ``partition_of``."""
        return [
            f"{self.derived.get(name, name)} AS {name}" for name in self.partition_by
        ]

    def partition_of(self, row: Row) -> Partition:
        return tuple(row[name] for name in self.partition_by)

    def within(self, df: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        """Filter ``df`` to the rows that belong to ``partitions``."""
        partition_exprs = ", ".join(
            self.derived.get(name, name) for name in self.partition_by
        )
        return df.filter(
            f"array({partition_exprs}) IN ({', '.join(map(literal_array, partitions))})"
        )

    def partitions(self, depth: int | None = None) -> list[Partition]:
        """List existing partitions, including empty ones, down to ``depth`` levels."""
        return sorted(self._folders(depth or len(self.partition_by)))

    def read(self, values: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally pruned to these ``values`` of the first partition column.

        Files in pruned partitions are never listed. A table that was never written reads as empty.
        """
        return self._read(
            self._folders(1, None if values is None else [(value,) for value in values])
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        return self._read(self._folders(len(self.partition_by), partitions))

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._save(self._writer(self._arranged(df), "overwrite"))

    def replace_releases(
        self, df: DataFrame, non_empty: Collection[str], of: Collection[str]
    ) -> None:
        """Overwrite the ``non_empty`` releases from ``df`` and truncate the other releases in ``of``.

        The release must be the table's first partition column.
        """
        if non_empty:
            self.replace(df)
        stale_partitions = [
            key for key in self.partitions() if key[0] in of and key[0] not in non_empty
        ]
        self.replace_with_nothing(stale_partitions)

    def append(self, df: DataFrame) -> None:
        # A random attempt ID keeps this job from committing files left behind by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": randbelow(2**31)}
        self._save(
            self._writer(self._arranged(df), "append").options(**attempt_options)
        )

    def replace_with_nothing(self, partitions: Collection[Partition]) -> None:
        """Truncate ``partitions``.

        A dynamic overwrite only replaces partitions it writes a file to, so each one gets a marker
        file. Its name starts with an underscore, which makes Parquet readers skip it.
        """
        if partitions:
            schema = dict.fromkeys([*self.partition_by, "note"], "string")
            markers = local_frame(
                self.spark, [(*key, "no rows") for key in partitions], schema
            )
            writer = self._writer(markers, "overwrite")
            writer.option("mapreduce.output.basename", "_empty").text(self.path)

    def _arranged(self, df: DataFrame) -> DataFrame:
        derived_exprs = (f"{sql} AS {name}" for name, sql in self.derived.items())
        df = df.selectExpr(*self.schema, *derived_exprs)
        if self.rebalance:
            # Spark splits large shuffle partitions across tasks and coalesces small ones.
            df = df.hint(
                "rebalance", *dict.fromkeys([*self.partition_by, *self.cluster_by])
            )
        return df.sortWithinPartitions(
            *dict.fromkeys([*self.partition_by, *self.sort_by])
        )

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        return writer.partitionBy(*self.partition_by)

    def _read(self, folders: dict[Partition, str]) -> DataFrame:
        if not folders:
            return local_frame(self.spark, [], self.schema)
        # Without an explicit type, the partition value "018" would be inferred as the integer 18.
        schema = to_ddl({**self.schema, **dict.fromkeys(self.partition_by, "string")})
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        columns = (
            f"coalesce({name}, '') AS {name}" if name in self.partition_by else name
            for name in self.schema
        )
        return self._load(reader, list(map(escape_glob, folders.values()))).selectExpr(
            *columns
        )

    def _save(self, writer: DataFrameWriter) -> None:
        writer.parquet(self.path)

    def _load(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return reader.parquet(*folders)

    def _folders(
        self, depth: int, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, str]:
        fs, folders = FileSystem(self.spark, self.path), {(): self.path}
        for level, column in enumerate(self.partition_by[:depth], start=1):
            folders = {
                (*values, _parse_partition_value(path)): path
                for values, parent in folders.items()
                for path in fs.matching(parent, f"{column}=*")
            }
            if partitions is not None:
                prefixes = {partition[:level] for partition in partitions}
                folders = {
                    values: path
                    for values, path in folders.items()
                    if values in prefixes
                }
        return folders


@dataclass(frozen=True)
class StoredTable(PartitionedTable):
    """A system-of-record table, whose rows cannot be restored by rerunning a job.

    Reads are filtered by ``condition``, which may reference partition columns. The marker file at
    ``mark`` is created before any rows are written.
    """

    condition: str = field(kw_only=True)
    mark: str = field(kw_only=True)

    def _save(self, writer: DataFrameWriter) -> None:
        FileSystem(self.spark, self.mark).touch(self.mark)
        super()._save(writer)

    def _load(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return super()._load(reader, folders).filter(self.condition)

    def _read(self, folders: dict[Partition, str]) -> DataFrame:
        # Spark deletes a partition just before moving its replacement into place. If the job is
        # killed in between, the next load must not treat the missing partition as empty.
        fs = FileSystem(self.spark, self.path)
        partition_globs = [f"{column}=*" for column in self.partition_by]
        for uncommitted_path in fs.matching(
            self.path, "/".join([".spark-staging-*", *partition_globs])
        ):
            final_path = "/".join(
                [self.path, *uncommitted_path.split("/")[-len(partition_globs) :]]
            )
            if not fs.is_folder(final_path):
                raise FileNotFoundError(
                    f"a commit was cut short; move {uncommitted_path} to {final_path}"
                )
        return super()._read(folders)


def _parse_partition_value(path: str) -> str:
    value = path.rpartition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def fault_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the workbook fault table (file, sheet, type, target, field), partitioned by release."""
    schema = dict.fromkeys(
        ["versao", "path", "sheet_name", "fault", "scope", "subject"], "string"
    )
    return PartitionedTable(
        spark, f"{root}/faults", schema, ["versao"], sort_by=["path"]
    )


@dataclass(frozen=True)
class TargetTables:
    """One table for each of the three targets, under a common root folder."""

    spark: SparkSession
    root: str

    def table(self, target: Target) -> PartitionedTable:
        raise NotImplementedError

    def releases(self, target: Target) -> set[str]:
        """Return the releases that have a partition in the target's table."""
        return {versao for (versao,) in self.table(target).partitions(depth=1)}

    def read(self, releases: Collection[str] | None = None) -> TargetFrames:
        """Read the given ``releases`` (all by default) for each target."""
        reads = (partial(self.table(target).read, releases) for target in TARGETS)
        return dict(zip(TARGETS, run_concurrently(self.spark, reads)))

    def write(self, frames: TargetFrames) -> None:
        """Overwrite the partitions present in ``frames``, without validation."""
        writes = (
            partial(self.table(target).replace, df) for target, df in frames.items()
        )
        run_concurrently(self.spark, writes)

    def _path(self, target: Target) -> str:
        return f"{self.root}/{target.name}"


class Staging(TargetTables):
    """Staging tables for extracted rows, at ``<target>/versao=<release>/tabela=<list>``.

    Each code list in a release is a partition (slice) that can be overwritten independently. An
    extension has only one code list, so it is partitioned by release alone.
    """

    def faults(self) -> PartitionedTable:
        """Return the table of faults that caused each release's latest extraction to reject it."""
        return fault_table(self.spark, self.root)

    def table(self, target: Target) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            self._path(target),
            target.schema,
            partition_by=["versao"] if target.is_extension else SLICE_COLUMNS,
            sort_by=KEY_COLUMNS,
            rebalance=not target.is_extension,
        )


@dataclass(frozen=True)
class Store(TargetTables):
    """Tables of loaded releases, at ``<target>/versao=<release>/section=<section>``.

    Loads and withdrawals rewrite whole ``section`` partitions. The device list, which holds nearly
    all rows, is hash-partitioned by code into ``buckets`` sections, and the drug list into an
    eighth as many. The dozens of small lists share one more section. The bucket count cannot change
    after the first write; choose it so that each bucket of a release stays under 1 GB.
    """

    buckets: int | None = None

    def exists(self) -> bool:
        pattern = f"{{{TERMS.name},{_BUCKETS_MARKER_PREFIX}*}}"
        return bool(FileSystem(self.spark, self.root).matching(self.root, pattern))

    def create(self) -> "Store":
        """Create an empty, queryable store if none exists. Writes also create it implicitly."""
        FileSystem(self.spark, self.root).touch(self.table(TERMS).mark)
        return self

    def table(self, target: Target) -> StoredTable:
        is_large_list = is_one_of(
            "tabela", (extension.tabela for extension in EXTENSIONS)
        )
        return StoredTable(
            self.spark,
            self._path(target),
            target.schema,
            partition_by=["versao", "section"],
            cluster_by=SLICE_COLUMNS,
            sort_by=KEY_COLUMNS,
            derived={"section": self._section("tabela", "codigo")},
            # Always true, but lets Spark prune partitions when a query filters on tabela.
            condition=f"substring_index(section, '-', 1) = IF({is_large_list}, tabela, 'other')",
            mark=f"{self.root}/{_BUCKETS_MARKER_PREFIX}{self._n_buckets}",
        )

    def read_code(
        self, tabela: str, codigo: str, releases: Collection[str] | None
    ) -> TargetFrames:
        """For each target and release, read only the partition that can contain the given code."""
        condition = f"section = {self._section(literal(tabela), literal(codigo))}"
        tables = {
            target: replace(self.table(target), condition=condition)
            for target in TARGETS
        }
        return {target: table.read(releases) for target, table in tables.items()}

    def _section(self, tabela: str, codigo: str) -> str:
        def build_when_clause(target: Target, n_buckets: int) -> str:
            bucket_suffix = (
                f" || '-' || pmod(xxhash64({codigo}), {n_buckets})"
                if n_buckets > 1
                else ""
            )
            return f"WHEN '{target.tabela}' THEN '{target.tabela}'{bucket_suffix}"

        devices_clause = build_when_clause(DEVICES, self._n_buckets)
        drugs_clause = build_when_clause(DRUGS, self._n_buckets // _DEVICES_PER_DRUG)
        return f"CASE {tabela} {devices_clause} {drugs_clause} ELSE 'other' END"

    @cached_property
    def _n_buckets(self) -> int:
        markers = FileSystem(self.spark, self.root).matching(
            self.root, f"{_BUCKETS_MARKER_PREFIX}*"
        )
        if not markers and not self.exists():
            return self.buckets or DEFAULT_BUCKETS
        # A store with data but no marker file predates bucketing.
        existing_buckets = int(_parse_partition_value(markers[0])) if markers else 1
        if self.buckets not in (None, existing_buckets):
            raise ValueError(
                f"the store at {self.root} has {existing_buckets} buckets, not {self.buckets}"
            )
        return existing_buckets
