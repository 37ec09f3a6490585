"""Scan a release folder into a DataFrame with one row per file."""

from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import local_frame, union_all
from codeledger.functions.names import WORKBOOK_SUFFIX
from codeledger.functions.text import literal
from codeledger.sources.filesystem import FileSystem, escape_glob
from codeledger.sources.scratch import create_scratch_folder

_FILE_SCHEMA = {"path": "string", "content": "binary"}


def scan_release(spark: SparkSession, release_dir: str, versao: str) -> DataFrame:
    """Return ``path, versao, content`` for every file in ``release_dir`` and its subfolders.

    Spark's file scan skips empty files and names that start with ``_`` or ``.``. These are added
    explicitly so that no workbook is silently dropped. Non-workbook files are listed with empty
    content.
    """
    fs = FileSystem(spark, release_dir)
    if not fs.is_folder(release_dir):
        raise FileNotFoundError(f"no release folder at {release_dir}")
    if unencodable_paths := fs.unseen_names(release_dir):
        raise FileNotFoundError(
            f"Spark cannot see {unencodable_paths[0]}; start it with LC_ALL=C.UTF-8"
        )
    folders = [release_dir]
    placeholder_rows = []
    hidden_paths = []
    for entry in fs.walk(release_dir):
        if entry.is_folder:
            folders += [entry.path] * _is_hidden(entry.name)
        elif entry.size == 0 or not entry.name.endswith(WORKBOOK_SUFFIX):
            placeholder_rows.append((entry.path, b""))
        elif _is_hidden(entry.name):
            hidden_paths.append(entry.path)

    dfs = [_read(spark, *folders), local_frame(spark, placeholder_rows, _FILE_SCHEMA)]
    if hidden_paths:
        dfs.append(_read_hidden_files(spark, fs, hidden_paths))
    return union_all(dfs).selectExpr("path", f"{literal(versao)} AS versao", "content")


def scan_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Read a standalone workbook with the ``scan_release`` schema and an empty ``versao``."""
    return _read(spark, path).selectExpr("path", "'' AS versao", "content")


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _read(spark: SparkSession, *paths: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=f"*{WORKBOOK_SUFFIX}")
        .load([escape_glob(path) for path in paths])
        .select(*_FILE_SCHEMA)
    )


def _read_hidden_files(
    spark: SparkSession, fs: FileSystem, paths: list[str]
) -> DataFrame:
    """Read hidden files via non-hidden temporary copies, returning their original paths."""
    folder = create_scratch_folder(spark, "hidden-workbooks")
    scratch_fs = FileSystem(spark, folder)
    original_paths = {
        scratch_fs.qualified(f"{folder}/{index}{WORKBOOK_SUFFIX}"): path
        for index, path in enumerate(paths)
    }
    for copy_path, original_path in original_paths.items():
        fs.copy(original_path, scratch_fs, copy_path)
    path_lookup = local_frame(
        spark, original_paths.items(), {"path": "string", "original": "string"}
    )
    return (
        _read(spark, folder)
        .join(path_lookup, "path")
        .selectExpr("original AS path", "content")
    )
