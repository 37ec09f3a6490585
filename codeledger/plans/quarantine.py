"""Load with row-level validation: upsert valid rows and quarantine invalid ones for repair."""

import logging
from collections import Counter
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from codeledger.frames import collect_summary, local_frame, run_concurrently, summarize
from codeledger.model import EXTENSIONS, KEY_COLUMNS, TERMS, TargetFrames, Target
from codeledger.operators.constraints import get_rejected_rows, validate_staged_keys
from codeledger.operators.merge import ACTIONS, VIOLATIONS, with_action
from codeledger.operators.releases import Releases
from codeledger.plans.apply import apply_upsert
from codeledger.plans.outcomes import Counts, tally
from codeledger.sources.scratch import materialize
from codeledger.sources.tables import PartitionedTable, Store, TargetTables

log = logging.getLogger(__name__)

_OUTCOMES = (*VIOLATIONS, *ACTIONS)


class Quarantine(TargetTables):
    """Rows rejected by the latest load of each target and release, with their ``reason``."""

    def table(self, target: Target) -> PartitionedTable:
        schema = {**target.schema, "staged_at": "timestamp_ntz", "reason": "string"}
        return PartitionedTable(self.spark, self._path(target), schema, ["versao"])


@dataclass
class RowReport:
    """Load results: ``actions`` holds each merged key and its action; ``counts`` covers all rows."""

    actions: dict[Target, DataFrame] = field(default_factory=dict)
    counts: Counts = field(default_factory=Counter)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = {
            "versao": "string",
            "target": "string",
            "outcome": "string",
            "n_rows": "bigint",
        }
        return local_frame(
            spark, [(*key, n) for key, n in sorted(self.counts.items())], schema
        )


def load_with_quarantine(
    staged: TargetFrames, store: Store, quarantine: Quarantine
) -> RowReport:
    """Upsert the staged rows that satisfy all constraints and quarantine the rest.

    ``staged`` may omit targets. Extension rows are validated against the core table after it is
    loaded, so quarantining a core row cascades to its extension row. Reruns are idempotent.
    """
    report = RowReport()
    load = partial(
        _load_target, staged, Releases.of(*staged.values()), store, quarantine
    )
    for target_group in ([TERMS], EXTENSIONS):
        targets = [target for target in target_group if target in staged]
        results = run_concurrently(
            store.spark, [partial(load, target) for target in targets]
        )
        for target, (actions, counts) in zip(targets, results):
            report.actions[target] = actions
            report.counts.update(counts)
    for (versao, target_name, outcome), n_rows in sorted(report.counts.items()):
        level = logging.WARNING if outcome in VIOLATIONS else logging.INFO
        log.log(
            level, "release %s, %s: %d rows %s", versao, target_name, n_rows, outcome
        )
    return report


def _load_target(
    staged: TargetFrames,
    releases: Releases,
    store: Store,
    quarantine: Quarantine,
    target: Target,
) -> tuple[DataFrame, Counts]:
    table = store.table(target)
    quarantine_table = quarantine.table(target)
    validated = validate_staged_keys(
        staged[target], target, store.table(TERMS).read(releases.labels)
    )
    classified = materialize(
        with_action(validated, table.read(releases.labels)), "judged"
    )
    valid_rows = classified.filter("reason IS NULL")
    counts = _count_outcomes(
        classified, [*table.partition_columns, f"'{target.name}' AS target"]
    )
    releases_with_violations = {versao for versao, _, _ in tally(counts, VIOLATIONS)}
    repaired_releases = (
        set(releases.labels) & quarantine.releases(target)
    ) - releases_with_violations

    def write_quarantine() -> None:
        if releases_with_violations:
            rejected_rows = get_rejected_rows(
                Releases(releases_with_violations).restrict(staged[target]),
                target,
                classified,
            )
            quarantine_table.replace(rejected_rows.to(quarantine_table.struct))
        quarantine_table.replace_with_nothing(
            [(versao,) for versao in repaired_releases]
        )

    def upsert_valid_rows() -> None:
        apply_upsert(table, valid_rows.filter("action != 'unchanged'"), counts)

    run_concurrently(store.spark, [write_quarantine, upsert_valid_rows])
    return valid_rows.selectExpr(*KEY_COLUMNS, "action"), tally(counts, _OUTCOMES)


def _count_outcomes(classified: DataFrame, group_by: list[str]) -> list[Row]:
    """Count staged rows per outcome. ``null_value`` takes precedence for rows with a duplicate key."""
    stack_expr = (
        "stack(2, 'null_value', n_null, coalesce(reason, action), n_rows - n_null)"
    )
    outcomes = classified.selectExpr(*KEY_COLUMNS, f"{stack_expr} AS (outcome, n)")
    agg_exprs = (f"sum(IF(outcome = '{name}', n, 0)) AS {name}" for name in _OUTCOMES)
    return collect_summary(summarize(outcomes, group_by, *agg_exprs))
