"""Read corpus tables from a data folder, where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from codeledger.sources.filesystem import escape_glob


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings``, with all its columns."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
