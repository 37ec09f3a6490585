from random import Random

import pytest

from codeledger.model import TERMS
from codeledger.operators.diffs import diff_releases, replay_change_feed
from codeledger.operators.history import RUN_KEY, build_history
from codeledger.operators.releases import Releases
from codeledger.operators.succession import build_crosswalk
from codeledger.plans.change_log import find_replay_mismatches, write_change_log
from codeledger.plans.history_table import HistoryTable
from tests.support.compare import assert_rows
from tests.support.tables import get_parquet_mtimes, make_df, row, staged


@pytest.fixture(scope="module")
def snapshots() -> list[dict]:
    rng = Random(3)
    hashes = (
        (code, versao, rng.choice("aaab-")) for code in range(40) for versao in "123456"
    )
    return [
        row(str(code), h, versao, descricao=h) for code, versao, h in hashes if h != "-"
    ]


@pytest.mark.parametrize("arrivals", [["16", "3", "245"], ["4", "6", "1235"]])
def test_history_is_independent_of_arrival_order(spark, snapshots, tmp_path, arrivals):
    terms = make_df(spark, "stored_terms", snapshots)
    table = HistoryTable(spark, str(tmp_path))
    for labels in arrivals:
        assert table.fold_in(Releases(labels).restrict(terms)) == list(labels)
    full_rebuild = build_history(terms, Releases.of(terms)).select(*RUN_KEY, "row_hash")
    assert_rows(table.read(), full_rebuild.collect())
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert table.fold_in(terms) == []
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_change_log_replay_rebuilds_every_release(spark, snapshots, tmp_path):
    stored = staged(spark, snapshots)
    releases = Releases.of(stored[TERMS])
    feed = write_change_log(stored, str(tmp_path))
    rebuilt = replay_change_feed(feed, releases).select(*TERMS.columns)
    assert_rows(rebuilt, stored[TERMS].select(*TERMS.columns).collect())
    incomplete_feed = feed.filter("NOT (versao = '6' AND operation = 'update')")
    assert_rows(
        find_replay_mismatches(incomplete_feed, stored, releases), [("termo", "6")]
    )


def test_rewriting_change_log_drops_reverted_changes(spark, tmp_path):
    write_change_log(
        staged(spark, [row("1", "a", "1"), row("1", "b", "2")]), str(tmp_path)
    )
    feed = write_change_log(
        staged(spark, [row("1", "a", "1"), row("1", "a", "2")]), str(tmp_path)
    )
    assert_rows(feed.select("versao", "operation"), [("1", "insert")])


def test_reverse_diff_swaps_added_and_removed(spark, snapshots):
    terms = make_df(spark, "stored_terms", snapshots)
    inverse = {"added": "removed", "removed": "added", "changed": "changed"}
    expected = [
        (r.codigo, inverse[r.change]) for r in diff_releases(terms, "2", "5").collect()
    ]
    assert_rows(diff_releases(terms, "5", "2").select("codigo", "change"), expected)


def test_crosswalk_resolves_long_renumbering_chains_and_cycles(spark):
    chain = [row(f"c{n}", versao=f"{n:02}", termo="wanders") for n in range(12)]
    cycle = [row("ab"[n % 2], versao=f"{n:02}", termo="swings") for n in range(5)]
    terms = make_df(spark, "stored_terms", chain + cycle)
    expected = [(f"c{n}", "c11", 11 - n, "11", True) for n in range(11)]
    expected += [("a", "a", 4, "04", False), ("b", "a", 3, "04", False)]
    assert_rows(build_crosswalk(terms, Releases.of(terms)).drop("tabela"), expected)
