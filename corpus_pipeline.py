"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output. All stages preserve the input schema except the
last, which returns each document's shard and slot.
"""

from pyspark.sql import DataFrame, SparkSession

from codeledger.llm.decontamination import to_continuation_tasks, drop_contaminated
from codeledger.llm.inputs import read_corpus_table
from codeledger.llm.parity_join import drop_near_duplicates
from codeledger.llm.quality import fit_quality_model, filter_by_quality
from codeledger.llm.queries import shard_manifest, standard_mix
from codeledger.llm.steps import checkpoint_to_storage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled subset."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, to_continuation_tasks(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return standard_mix(docs).documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight balanced shards. Its copies share that shard."""
    return shard_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs
