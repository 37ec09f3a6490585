"""Read the ``<name>.parquet`` input tables of a data directory with explicit schemas.

The directory may also be the root of an existing store, in which case the three stored tables are
read directly from that store.
"""

from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import Schema, to_ddl
from codeledger.model import DEVICES, DRUGS, KEY_COLUMNS, TERMS, TargetFrames
from codeledger.sources.filesystem import escape_glob
from codeledger.sources.tables import Store

STORED_TABLES = {
    TERMS: "stored_terms",
    DRUGS: "stored_drugs",
    DEVICES: "stored_devices",
}
STAGED_TABLES = {
    TERMS: "staged_terms",
    DRUGS: "staged_drugs",
    DEVICES: "staged_devices",
}

SCHEMAS: dict[str, Schema] = {
    **{name: target.schema for target, name in STORED_TABLES.items()},
    **{
        name: {**target.schema, "staged_at": "timestamp_ntz"}
        for target, name in STAGED_TABLES.items()
    },
    "workbooks": {
        "path": "string",
        "versao": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    "sheets": {
        "sheet_id": "bigint",
        "versao": "string",
        "tabela": "string",
        "path": "string",
        "sheet_name": "string",
    },
    "sheet_rows": {"sheet_id": "bigint", "row_idx": "bigint", "cells": "array<string>"},
    "claim_lines": {
        "line_id": "bigint",
        "claim_id": "bigint",
        "provider_id": "bigint",
        "tabela": "string",
        "codigo": "string",
        "item_text": "string",
        "service_date": "date",
        "received_at": "timestamp_ntz",
        "quantity": "int",
        "amount_cents": "bigint",
    },
    "withdrawals": {
        "request_id": "bigint",
        **dict.fromkeys(KEY_COLUMNS, "string"),
        "requested_at": "timestamp_ntz",
    },
    "term_rules": {
        "rule_id": "bigint",
        "tabela": "string",
        "field": "string",
        "kind": "string",
        "max_chars": "int",
    },
    "partner_devices": dict.fromkeys(
        [*KEY_COLUMNS, "termo", *DEVICES.content_columns], "string"
    ),
}
SCHEMAS |= {f"partner_{name}": SCHEMAS[name] for name in ("sheets", "sheet_rows")}
_STORED_TARGETS = {name: target for target, name in STORED_TABLES.items()}


def is_store(spark: SparkSession, folder: str) -> bool:
    return Store(spark, folder).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name in _STORED_TARGETS and is_store(spark, data_dir):
        return Store(spark, data_dir).table(_STORED_TARGETS[name]).read()
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read a table as a file stream, splitting any backlog into separately committed micro-batches."""
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    pattern = escape_glob(f"{data_dir}/") + f"{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)


def read_stored(spark: SparkSession, data_dir: str) -> TargetFrames:
    """Read the loaded releases for each target."""
    return {
        target: read_table(spark, data_dir, name)
        for target, name in STORED_TABLES.items()
    }


def read_staged(spark: SparkSession, data_dir: str) -> TargetFrames:
    """Read the unvalidated staged rows for each target."""
    return {
        target: read_table(spark, data_dir, name)
        for target, name in STAGED_TABLES.items()
    }
