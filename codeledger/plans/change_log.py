"""Publish snapshots as a change feed for consumers that do not need every full release."""

from pyspark.sql import DataFrame

from codeledger.frames import collect_summary, union_by_target, summarize
from codeledger.model import CODE_KEY_COLUMNS, KEY_COLUMNS, TERMS, TargetFrames
from codeledger.operators.diffs import build_change_feed, replay_change_feed
from codeledger.operators.releases import Releases
from codeledger.sources.tables import PartitionedTable

_CHECKSUM_COLUMNS = ["target", *KEY_COLUMNS, "row_hash"]


def write_change_log(stored: TargetFrames, path: str) -> DataFrame:
    """Write the change feed of all targets to ``path``, partitioned by release, and read it back.

    The written feed is validated by replay: it must reproduce every release's codes and hashes.
    """
    releases = Releases.of(stored[TERMS])
    feed = union_by_target(
        stored, lambda target: build_change_feed(stored[target], releases, target)
    )
    table = PartitionedTable(
        feed.sparkSession,
        path,
        dict(feed.dtypes),
        ["versao"],
        ["target"],
        ["target", *CODE_KEY_COLUMNS],
    )
    # Clear stale partitions for releases that no longer differ from their predecessor.
    if existing_partitions := table.partitions():
        feed_partitions = {(versao,) for versao in Releases.of(feed).labels}
        table.replace_with_nothing(set(existing_partitions) - feed_partitions)
    table.replace(feed)
    written_feed = table.read()
    if mismatches := collect_summary(
        find_replay_mismatches(written_feed, stored, releases)
    ):
        raise RuntimeError(
            f"the feed at {path} does not rebuild {[tuple(row) for row in mismatches]}"
        )
    return written_feed


def find_replay_mismatches(
    feed: DataFrame, stored: TargetFrames, releases: Releases
) -> DataFrame:
    """Return each ``target, versao`` whose replayed codes or hashes differ from the store.

    Both sides are reduced to a row count and a checksum to avoid shuffling the snapshots.
    """
    replayed = replay_change_feed(
        feed.selectExpr(*_CHECKSUM_COLUMNS, "operation"), releases
    )
    expected = releases.restrict(union_by_target(stored, stored.get))
    combined = replayed.selectExpr(*_CHECKSUM_COLUMNS, "1 AS n").union(
        expected.selectExpr(*_CHECKSUM_COLUMNS, "-1")
    )
    match_expr = (
        "sum(n) = 0 AND bit_xor(xxhash64(tabela, codigo, row_hash)) = 0 AS agree"
    )
    return (
        summarize(combined, ["target", "versao"], match_expr)
        .filter("NOT agree")
        .drop("agree")
    )
