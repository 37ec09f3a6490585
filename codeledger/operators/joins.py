"""Lookup joins that handle data skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeledger.frames import is_broadcastable, inputs_fit_broadcast, summarize
from codeledger.sources.scratch import materialize

ROWS_PER_SALT = 100_000
MAX_SALTS = 4_096
# Caps the broadcast list of hot keys (12 bytes each). Any key excluded by the cap accounts for
# less than 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    reduced: bool = False,
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Hot keys are salted only when both
    sides are large: Spark auto-broadcasts a small lookup, and small facts cannot overload a task.

    Set ``reduced`` for a filtered or aggregated lookup, whose size Spark greatly overestimates. It
    is broadcast if its inputs are already small enough. Otherwise it is materialized so that its
    actual size is known, which may avoid shuffling the facts.
    """
    if reduced and inputs_fit_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(join_keys), how)
    if reduced:
        lookup = materialize(lookup, "lookup")
    if (
        inputs_fit_broadcast(facts)
        or is_broadcastable(lookup)
        or is_broadcastable(facts)
    ):
        return facts.join(lookup, list(join_keys), how)
    return join_salted(facts, lookup, join_keys, how)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join after salting the hot keys in ``facts`` and replicating their lookup rows for each salt.

    Keys are counted by hash, which also covers null keys. The salt is derived from the input
    partition ID, so it distributes identical rows too and is stable across task retries.
    """
    key_hash = f"xxhash64({', '.join(join_keys)}) AS _key_hash"
    hot_keys = F.broadcast(
        summarize(facts, [key_hash], "count(*) AS n_rows")
        .filter(f"n_rows > {rows_per_salt}")
        .orderBy(F.desc("n_rows"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_key_hash",
            f"int(least(ceil(n_rows / {rows_per_salt}), {MAX_SALTS})) AS _n_salts",
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.selectExpr("*", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return with_salt_counts.selectExpr(*df.columns, f"{salt_expr} AS _salt")

    salted_facts = add_salt(facts, "pmod(spark_partition_id(), coalesce(_n_salts, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_n_salts, 1) - 1))"
    )
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
