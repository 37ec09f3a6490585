"""Delete stored rows by key, cascading to both extension tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from codeledger.frames import collect_summary, local_frame, run_concurrently, summarize
from codeledger.model import EXTENSIONS, KEY_COLUMNS, SHUFFLE_KEY_COLUMNS, TERMS, Target
from codeledger.operators.releases import Releases
from codeledger.sources.scratch import materialize, scratch_scope
from codeledger.sources.tables import Store

log = logging.getLogger(__name__)

_REPORT_SCHEMA = {
    "target": "string",
    "versao": "string",
    "tabela": "string",
    "n_deleted": "bigint",
}


@scratch_scope()
def withdraw(store: Store, requests: DataFrame) -> DataFrame:
    """Delete the requested keys from the core and extension tables and return counts per list.

    Incomplete, unknown and duplicate requests are ignored. Extension rows are deleted first, so an
    interrupted job leaves no orphans and is safe to rerun. Only affected partitions are rewritten.
    """
    releases = Releases.of(Releases(store.releases(TERMS)).restrict(requests))
    stored_keys = store.table(TERMS).read(releases.labels).selectExpr(*KEY_COLUMNS)
    requested_keys = requests.selectExpr(*SHUFFLE_KEY_COLUMNS).distinct()
    keys_to_delete = materialize(
        stored_keys.join(requested_keys, SHUFFLE_KEY_COLUMNS, "left_semi"), "withdrawn"
    )
    delete = partial(_delete_keys, store, keys_to_delete, releases)
    counts = run_concurrently(
        store.spark, [partial(delete, target) for target in EXTENSIONS]
    )
    counts.append(delete(TERMS))
    return local_frame(
        store.spark, [row for rows in counts for row in rows], _REPORT_SCHEMA
    )


def _delete_keys(
    store: Store, doomed: DataFrame, releases: Releases, target: Target
) -> list[tuple]:
    table = store.table(target)
    delete_flags = doomed.selectExpr("*", "true AS hit")
    flagged_rows = table.read(releases.labels).join(
        delete_flags, SHUFFLE_KEY_COLUMNS, "left"
    )
    agg_exprs = ("count(hit) AS n_deleted", "count_if(hit IS NULL) AS n_left")
    list_counts = collect_summary(
        summarize(flagged_rows, [*table.partition_columns, "tabela"], *agg_exprs)
    )
    affected_lists = [row for row in list_counts if row.n_deleted]
    affected_partitions = set(map(table.partition_of, affected_lists))
    partitions_to_clear = affected_partitions - {
        table.partition_of(row) for row in list_counts if row.n_left
    }
    if partitions_to_rewrite := affected_partitions - partitions_to_clear:
        table.replace(
            table.read_partitions(partitions_to_rewrite).join(
                doomed, SHUFFLE_KEY_COLUMNS, "left_anti"
            )
        )
    table.replace_with_nothing(partitions_to_clear)
    log.info(
        "deleted %d %s rows", sum(row.n_deleted for row in affected_lists), target.name
    )
    return [
        (target.name, row.versao, row.tabela, row.n_deleted) for row in affected_lists
    ]
