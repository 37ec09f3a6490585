"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from codeledger.frames import summarize
from codeledger.operators.joins import join_lookup
from codeledger.sources.scratch import materialize


def assign_range_buckets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows evenly by ``order_by`` and add a non-decreasing bucket ID, ``range_no``.

    Range boundaries are sampled, so the result is materialized to keep them consistent downstream.
    """
    bucketed = df.repartitionByRange(*order_by).selectExpr(
        "*", "spark_partition_id() AS range_no"
    )
    return materialize(bucketed, "ranges")


def number_rows(
    bucketed: DataFrame, order_by: Sequence[str], groupings: dict[str, Sequence[str]]
) -> DataFrame:
    """For each named grouping, add a 1-based row number ``<name>`` and group size ``<name>_count``.

    Rows are numbered within each bucket, then offset by the group's row count in earlier buckets.
    """
    numbered = bucketed
    for name, group_keys in groupings.items():
        partition_clause = f"PARTITION BY {', '.join(group_keys)}"
        bucket_keys = [*group_keys, "range_no"]
        offsets = summarize(bucketed, bucket_keys, "count(*) AS n").selectExpr(
            *bucket_keys,
            f"sum(n) OVER ({partition_clause} ORDER BY range_no) - n AS n_earlier",
            f"sum(n) OVER ({partition_clause}) AS {name}_count",
        )
        local_row_number = f"row_number() OVER ({partition_clause}, range_no ORDER BY {', '.join(order_by)})"
        numbered = (
            join_lookup(numbered, offsets, bucket_keys)
            .selectExpr("*", f"n_earlier + {local_row_number} AS {name}")
            .drop("n_earlier")
        )
    return numbered.drop("range_no")
