"""Tests the built-in corpus queries on sample tables and the pipeline on a synthetic corpus."""

import re
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from codeledger.frames import local_frame
from codeledger.llm import queries
from codeledger.llm.inputs import read_corpus_table
from codeledger.llm.steps import checkpoint_to_storage
from tests.llm.corpora import documents, edited, edge_case_rows, generate_text
from tests.support.compare import assert_rows, statement_of


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.deduplicated_lines]
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(statement_of(query))
        result_df = query(spark, corpus_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_held_out_quality_accuracy_beats_majority_class_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, positive_rate = held_out_df.selectExpr(
        "avg(int(predicted = quality))", "avg(quality)"
    ).first()
    assert accuracy >= 0.99 and positive_rate < 0.9


def test_held_out_likelihood_beats_unigram_baseline(spark, corpus_dir):
    held_out_df = queries.language_model_scores(spark, corpus_dir).where("held_out")
    score, base_score = held_out_df.selectExpr("sum(score)", "sum(base_score)").first()
    assert base_score < score < 0


def test_detects_all_verbatim_benchmark_leaks(spark, corpus_dir):
    items = [
        row.text for row in read_corpus_table(spark, corpus_dir, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, corpus_dir, "documents").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    leaks = queries.benchmark_leaks(spark, corpus_dir).where("contaminated").collect()
    assert verbatim_ids <= {row.doc_id for row in leaks} and 0 < len(
        leaks
    ) <= 1.2 * len(verbatim_ids)


@pytest.mark.parametrize("query", [queries.pseudonymized_documents, queries.source_mix])
def test_plans_have_no_python_udfs_or_cross_joins(spark, corpus_dir, all_plans, query):
    plans = all_plans(query(spark, corpus_dir))
    assert "documents.parquet" in plans
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus and return its directory.

    IDs below 200 are clean. Low-quality texts, duplicates and benchmark leaks start at 200.
    """
    data_dir = tmp_path_factory.mktemp("planted")
    item = generate_text("item", 30)
    texts = {n: generate_text(n, 60 + n) for n in range(200)}
    texts |= {
        n: generate_text(n, 80).upper().replace(" ", "!! ") for n in range(200, 260)
    }
    texts |= {
        300: texts[150],
        301: edited(texts[151], 1, 1),
        302: f"{generate_text(302, 90)} {item}",
    }
    rows = [(n, text, f"source {n % 4}") for n, text in texts.items()]
    labels = [(n, int(n < 200)) for n in range(0, 260, 2)]
    tables = {
        "documents": documents(spark, rows + edge_case_rows()[:-1]),
        "labels": local_frame(spark, labels, {"doc_id": "bigint", "quality": "int"}),
        "benchmark": local_frame(
            spark, [(1, item)], {"item_id": "bigint", "text": "string"}
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
        df.limit(0).write.parquet(f"{data_dir}/empty/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, planted):
    docs = input_df = read_corpus_table(spark, planted, "documents")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = checkpoint_to_storage(stage(spark, docs, planted), name)
        ids[name] = Counter(
            row.doc_id for row in docs.where("doc_id BETWEEN 0 AND 999").collect()
        )
    assert ids["quality"] == Counter([*range(200), 300, 301, 302])
    assert ids["near_duplicates"] == Counter([*range(200), 302])
    assert ids["decontamination"] == Counter(range(200))
    assert set(ids["mixing"]) < set(range(200)) and set(ids["mixing"].values()) == {
        1,
        2,
    }
    assert ids["sharding"] == ids["mixing"]
    assert_rows(corpus_pipeline.run(spark, planted), docs.collect())


def test_pipeline_handles_empty_tables(spark, planted):
    assert corpus_pipeline.run(spark, f"{planted}/empty").collect() == []
