"""Scalability tests: join skew handling, scan pruning and unchanged results for large inputs."""

import re
from datetime import date
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from codeledger.frames import local_frame
from codeledger.model import DRUGS, TERMS
from codeledger.operators import similarity
from codeledger.operators.assembly import assemble_rows
from codeledger.operators.claims import get_billed_terms
from codeledger.operators.joins import ROWS_PER_SALT, join_salted
from codeledger.operators.layouts import find_layouts
from codeledger.operators.ranking import assign_range_buckets, number_rows
from codeledger.operators.releases import ReleaseCalendar, filter_by_release
from codeledger.operators.routing import route_sheets, filter_source_sheets
from codeledger.queries import get_all_queries, catalog, claims, history, sheets
from codeledger.sources.tables import Store
from codeledger.sources.workbooks import decode_sheets
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_rows, connect_duckdb, statement_of
from tests.support.tables import make_df, row, staged, write_tables
from tests.support.workbooks import DEVICE_HEADER, DRUG_HEADER, make_code_list_workbook


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=3)
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    facts_df = spark.range(0, 600, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key", "id % 2 AS value"
    )
    lookup_df = spark.range(60).selectExpr("nullif(id % 30, 7) AS key", "id AS found")
    salted_df = join_salted(facts_df, lookup_df, ["key"], how, rows_per_salt=10)
    assert_rows(salted_df, facts_df.join(lookup_df, "key", how).collect())


def test_salting_spreads_identical_hot_key_rows_across_partitions(
    spark, no_broadcast, no_coalescing
):
    facts_df = spark.range(0, 3_200, 1, 32).selectExpr("least(id, 0) AS key")
    joined_df = join_salted(
        facts_df, spark.range(5).toDF("key"), ["key"], rows_per_salt=100
    )
    partitions = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(partition["count"] for partition in partitions) <= 1_600


def test_find_nearest_avoids_pairwise_comparison_of_similar_long_texts(
    spark, monkeypatch
):
    def make_similar_texts(*prefixes: str) -> DataFrame:
        unique_words_sql = ", ".join(f"concat('{prefix}', id)" for prefix in prefixes)
        words_sql = f"concat(split('a b c d e f g h i j k l', ' '), array({unique_words_sql})) AS words"
        return spark.range(300).selectExpr(
            "'' AS scope", words_sql, "string(id) AS name"
        )

    spy = Mock(wraps=similarity._with_overlap)
    monkeypatch.setattr(similarity, "_with_overlap", spy)
    texts_df = make_similar_texts("x", "y", "z").withColumnRenamed("name", "text_id")
    matches_df = similarity.find_nearest(
        texts_df, make_similar_texts("u", "v").withColumnRenamed("name", "answer"), 0.7
    )
    assert_rows(matches_df, [(str(n), 12 / 17, "0") for n in range(300)])
    assert spy.call_args.args[0].count() == 1


def test_row_numbers_are_consecutive_across_range_buckets(spark, no_coalescing):
    rows = [("large", n, "ab"[n % 2]) for n in range(300)] + [("small", 0, "a")]
    schema = {"part": "string", "n": "bigint", "kind": "string"}
    bucketed_df = assign_range_buckets(
        local_frame(spark, Random(0).sample(rows, 301), schema), ["part", "n"]
    )
    assert (
        bucketed_df.filter("part = 'large'").select("range_no").distinct().count() > 1
    )
    numbered_df = number_rows(
        bucketed_df, ["n"], {"overall": ["part"], "of_kind": ["part", "kind"]}
    )
    expected = [(n, n + 1, n // 2 + 1, 150) for n in range(300)] + [(0, 1, 1, 1)]
    assert_rows(
        numbered_df.select("n", "overall", "of_kind", "of_kind_count"), expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "assemble_terms",
        "audit_claims_as_of",
        "audit_hindsight",
        "header_drift",
        "ignored_edits",
        "lookalike_codes",
        "maker_groups",
        "match_uncoded_lines",
        "reload_leftovers",
        "repair_claim_codes",
        "sheet_row_accounting",
        "terminology_rules",
        "upsert_terms",
    ],
)
def test_results_are_unchanged_with_auto_broadcast_disabled(
    spark, no_broadcast, awkward, all_plans, name
):
    query = get_all_queries()[name]
    result_df = query(spark, awkward)
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow", all_plans(result_df)
    )
    assert_rows(result_df, connect_duckdb(awkward).sql(statement_of(query)).fetchall())


def test_only_hot_keys_are_explicitly_broadcast(spark, no_broadcast, awkward, plan_of):
    plan = plan_of(claims.audit_claims_as_of(spark, awkward))
    assert (
        plan.count(") BroadcastExchange") == plan.count(") TakeOrderedAndProject") > 0
    )


def test_header_search_limits_rows_before_shuffle(spark, awkward, plan_of):
    assert re.search(
        r"row_number\(\), 8, Partial", plan_of(sheets.sheet_headers(spark, awkward))
    )


@pytest.mark.parametrize(
    "query",
    [
        history.code_lifecycle,
        history.device_history,
        history.drug_history,
        history.effective_validity,
        history.retroactive_validity_changes,
    ],
)
def test_history_queries_shuffle_once(spark, awkward, plan_of, query):
    assert plan_of(query(spark, awkward)).count(") Exchange") == 1


def test_filters_and_projections_are_pushed_down(spark, awkward, plan_of):
    plan = plan_of(catalog.open_procedures(spark, awkward))
    assert "EqualTo(tabela,22)" in plan and "IsNull(fim_vigencia)" in plan
    assert "descricao" not in plan
    assert plan_of(catalog.code_lookup(spark, awkward)).count("EqualTo(versao,") == 3


def test_release_filter_prunes_store_partitions(spark, plan_of, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write(staged(spark, [row("1"), row("1", versao="202512")]))
    plan = plan_of(filter_by_release(store.table(TERMS).read(), "202601"))
    assert re.search(r"PartitionFilters: \[.*202601", plan)


def test_audit_scans_claim_lines_once_and_shuffles_them_without_term_text(
    spark, no_broadcast, awkward, all_plans
):
    plans = all_plans(claims.audit_claims_as_of(spark, awkward))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans)
    assert len(re.findall(r"Location: .*claim_lines", plans)) == 1
    assert any("line_id" in columns for columns in shuffle_inputs)
    assert not any(
        "line_id" in columns and "termo" in columns for columns in shuffle_inputs
    )


def test_audit_salts_hot_key_and_returns_correct_result(
    spark, no_broadcast, no_coalescing, tmp_path
):
    n_hot = 6 * ROWS_PER_SALT
    lines_df = spark.range(0, n_hot + 10, 1, 12).selectExpr(
        "id AS line_id",
        "'22' AS tabela",
        f"IF(id < {n_hot}, 'hot', 'unknown') AS codigo",
        "DATE '2026-02-01' AS service_date",
    )
    lines_df.write.parquet(str(tmp_path / "claim_lines.parquet"))
    make_df(spark, "stored_terms", [row("hot")]).write.parquet(
        str(tmp_path / "stored_terms.parquet")
    )
    audit_df = claims.audit_claims_as_of(spark, str(tmp_path))
    grouped = audit_df.selectExpr("verdict", "spark_partition_id() AS task").groupBy(
        "verdict", "task"
    )
    valid_counts = [
        group["count"]
        for group in grouped.count().collect()
        if group.verdict == "valid"
    ]
    assert sum(valid_counts) == n_hot > max(valid_counts)


def test_extension_table_reads_only_rows_of_its_code_list(spark, plan_of):
    no_dates = [None] * 3
    device_workbook = make_code_list_workbook(
        ["1", "Pino", *no_dates, "P1"], header=DEVICE_HEADER
    )
    drug_workbook = make_code_list_workbook(
        ["2", "Soro", *no_dates, "Bolsa", "Alfa"], header=DRUG_HEADER
    )
    files_df = local_frame(
        spark,
        [
            ("TERM 19.xlsx", "202601", device_workbook),
            ("TERM 20.xlsx", "202601", drug_workbook),
        ],
        {"path": "string", "versao": "string", "content": "binary"},
    )
    sheets_df, rows_df = decode_sheets(files_df)
    assembled_df = assemble_rows(
        rows_df,
        find_layouts(filter_source_sheets(route_sheets(sheets_df)), rows_df),
        DRUGS,
    )
    assert "EqualTo(of_list,20)" in plan_of(assembled_df)
    assert_rows(assembled_df.select("tabela", "codigo"), [("20", "2")])


def test_get_billed_terms_returns_only_terms_referenced_by_batch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write(
        staged(spark, [row(c, versao=v) for c in "123" for v in ("202512", "202601")])
    )
    terms_df = store.table(TERMS).read()
    lines_df = make_df(
        spark, "claim_lines", [row("2", service_date=date(2025, 12, 31))]
    )
    billed_terms_df = get_billed_terms(lines_df, terms_df, ReleaseCalendar.of(terms_df))
    assert_rows(billed_terms_df.select("versao", "codigo"), [("202512", "2")])
