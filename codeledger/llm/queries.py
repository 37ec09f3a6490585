"""Queries that run each corpus operator on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeledger.llm.decontamination import to_continuation_tasks, find_leaks
from codeledger.llm.inputs import read_corpus_table
from codeledger.llm.language_model import score_texts, train_language_model
from codeledger.llm.line_dedup import remove_repeated_runs
from codeledger.llm.mixing import (
    Mixture,
    assign_cyclic_weights,
    mix_sources,
    count_document_words,
)
from codeledger.llm.neighbours import build_index, search
from codeledger.llm.parity_join import similarity_join
from codeledger.llm.pseudonyms import PII_KINDS, pseudonymize
from codeledger.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from codeledger.llm.sharding import assign_shards
from codeledger.llm.token_files import read_token_files, write_token_files
from codeledger.sources.scratch import create_scratch_folder

SECRET_CONFIG_KEY = "spark.codeledger.pseudonyms.secret"
# Anyone can reverse pseudonyms made with this default. Set the secret before publishing a corpus.
TRIAL_SECRET = "for trial runs only"
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
N_SHARDS = 8


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and count the replacements by kind."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(
        docs, spark.conf.get(SECRET_CONFIG_KEY, TRIAL_SECRET)
    ).selectExpr(
        "doc_id",
        "text",
        "size(pseudonyms) AS n_replaced",
        *(
            f"size(filter(pseudonyms, each -> each.kind = '{kind}')) AS n_{kind}"
            for kind in PII_KINDS
        ),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    path = f"{create_scratch_folder(spark, 'tokens')}/files"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, path, tokenizer_path, END_ID, by_word=True)
    return read_token_files(spark, path, with_ids=False)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    groups = similarity_join(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model_dir = create_scratch_folder(spark, "language-model")
    lexicon = train_language_model(docs.filter(f"NOT {held_out}"), model_dir)
    return score_texts(docs, model_dir).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{lexicon.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, training on two of three folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_quality_model(docs.filter(f"NOT {held_out}"), labels)
    scored = docs.select(
        "doc_id", F.expr(held_out).alias("held_out"), model.score("text").alias("score")
    )
    return scored.selectExpr("*", f"int(score >= {QUALITY_THRESHOLD}) AS predicted")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    index = build_index(read_corpus_table(spark, data_dir, "embeddings"))
    result = search(index, index.rows.filter("vec_id % 100 = 0"), k=10)
    return result.neighbours.selectExpr(
        "*",
        f"{result.leaf_visits} AS leaf_visits",
        f"{result.recall}D AS calibrated_recall",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document."""
    return standard_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def packed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot assignment."""
    return shard_manifest(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their overlap."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    items = to_continuation_tasks(read_corpus_table(spark, data_dir, "benchmark"))
    return find_leaks(docs, items).selectExpr(
        "document.doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "leaks",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already occur earlier in the corpus from each document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs)


def standard_mix(docs: DataFrame) -> Mixture:
    """Mix sources to 1.5x the corpus word count, with source weights cycling through 5, 2 and 1."""
    doc_sizes = count_document_words(docs)
    return mix_sources(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_EPOCHS,
    )


def shard_manifest(docs: DataFrame) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size.

    Adding a shard repacks all of them, so ``grown_shard`` is null.
    """
    return assign_shards(docs, n_shards=N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _in_fold(fold: int, of: int) -> str:
    """Build a SQL predicate for a deterministic split by id. Null ids belong to no fold."""
    return f"(crc32(string(doc_id)) % {of} <=> {fold})"
