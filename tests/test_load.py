"""Tests for the jobs that modify the store or the database."""

import pyarrow.parquet as pq
import pytest

from codeledger.model import DEVICES, DRUGS, TARGETS, TERMS
from codeledger.plans.quarantine import Quarantine, load_with_quarantine
from codeledger.plans.withdraw import withdraw
from codeledger.sources.tables import Staging, Store
from tests.support.compare import assert_rows
from tests.support.tables import NOON, get_parquet_mtimes, make_df, row, staged

DRUG = row("1", tabela="20")
DEVICE = row("1", tabela="19")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def sizes(store: Store) -> list[int]:
    return [df.count() for df in store.read().values()]


INITIAL_ROWS = [row("same"), row("edited", descricao="old"), row("dropped")]
CORRECTED_ROWS = [
    row("same", termo="other text"),
    row("edited", "h2"),
    row("same "),
    row("new"),
]
MERGED = [
    ("same", "term same", None),
    ("same ", "term same ", None),
    ("edited", "term edited", None),
    ("dropped", "term dropped", None),
    ("new", "term new", None),
]


def test_quarantine_retains_invalid_rows_intact_until_corrected(spark, store, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    dirty_dfs = staged(
        spark, [row("ok"), DRUG, {**DRUG, "termo": None}, row(None)], [DRUG]
    )
    for _ in range(2):
        load_with_quarantine(dirty_dfs, store, quarantine)
        assert sizes(store) == [1, 0, 0]
        assert_rows(
            quarantine.table(TERMS)
            .read()
            .select("codigo", "termo", "staged_at", "reason"),
            [
                ("1", "term 1", NOON, "duplicate_key"),
                ("1", None, NOON, "null_value"),
                (None, "term None", NOON, "null_value"),
            ],
        )
        assert_rows(quarantine.table(DRUGS).read().select("reason"), [("orphan",)])

    staging = Staging(spark, str(tmp_path / "staging"))
    staging.write(staged(spark, [row("ok"), DRUG], [DRUG]))
    load_with_quarantine(staging.read(), store, quarantine)
    assert sizes(store) == [2, 1, 0]
    assert all(quarantine.table(target).read().isEmpty() for target in TARGETS)


def test_withdrawal_cascades_and_can_empty_a_release(spark, store):
    older_device = {**DEVICE, "versao": "202512"}
    store.write(
        staged(spark, [DRUG, DEVICE, older_device], [DRUG], [DEVICE, older_device])
    )
    requests_df = make_df(
        spark, "withdrawals", [DRUG, DEVICE, DEVICE, row(None), row("unknown")]
    )
    assert withdraw(store, requests_df).count() == 4
    assert sizes(store) == [1, 0, 1]
    assert pq.read_table(store.table(DEVICES).path).num_rows == 1
    mtimes_before = get_parquet_mtimes(store.root)
    assert withdraw(store, requests_df).isEmpty()
    assert get_parquet_mtimes(store.root) == mtimes_before
