"""Helpers for building test rows, DataFrames and data directories."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import to_ddl
from codeledger.model import TARGETS, TargetFrames
from codeledger.sources.inputs import SCHEMAS, STAGED_TABLES

NOON = datetime(2026, 1, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``. Missing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), to_ddl(SCHEMAS[name]))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def row(
    codigo: str | None, row_hash="h", versao="202601", tabela="22", **overrides
) -> dict:
    """Build a row for any stored or staged table."""
    key = {"versao": versao, "tabela": tabela, "codigo": codigo}
    return {
        **key,
        "termo": f"term {codigo}",
        "row_hash": row_hash,
        "staged_at": NOON,
        **overrides,
    }


def staged(spark: SparkSession, terms=(), drugs=(), devices=()) -> TargetFrames:
    tables = zip(TARGETS, (terms, drugs, devices))
    return {
        target: make_df(spark, STAGED_TABLES[target], rows) for target, rows in tables
    }


def get_parquet_mtimes(folder: Path | str) -> dict[str, int]:
    """Map each Parquet file under ``folder`` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }
