"""Bucketed running totals and interval joins that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import summarize, union_all
from codeledger.llm.steps import get_shuffle_partitions

# Use several buckets per partition to balance the load across tasks.
BUCKETS_PER_PARTITION = 8


def bucket_width(spark: SparkSession, span: int) -> int:
    """Return the width that splits a uniform range of size ``span`` into enough buckets for all tasks."""
    return max(1, -(-span // (BUCKETS_PER_PARTITION * get_shuffle_partitions(spark))))


def hash_bucket(spark: SparkSession, hash_col: str) -> str:
    """Return SQL that maps a 64-bit hash to uniform, order-preserving buckets."""
    return f"shiftright({hash_col}, {bucket_width(spark, 1 << 64).bit_length() - 1})"


def running_total(
    df: DataFrame,
    output_col: str,
    value_expr: str,
    group_cols: Sequence[str],
    bucket_expr: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_expr`` over the preceding rows of the same group.

    ``bucket_expr`` must be non-decreasing in ``order_by`` order. Sums are computed within each
    bucket, then offset by the totals of the group's earlier buckets. ``df`` is read twice.
    """
    bucketed = df.selectExpr(
        "*", f"struct({', '.join([*group_cols, f'{bucket_expr} AS _bucket'])}) AS _cell"
    )
    partition_clause = (
        f"PARTITION BY {', '.join(f'_cell.{column}' for column in group_cols)}"
        if group_cols
        else ""
    )
    offsets = summarize(bucketed, ["_cell"], f"sum({value_expr}) AS _sum").selectExpr(
        "_cell",
        f"sum(_sum) OVER ({partition_clause} ORDER BY _cell._bucket) - _sum AS _offset",
    )
    window = (
        f"PARTITION BY _cell ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    return bucketed.join(offsets, "_cell").selectExpr(
        *df.columns,
        f"_offset + sum({value_expr}) OVER ({window}) - {value_expr} AS {output_col}",
    )


def join_points_to_intervals(
    points: DataFrame, intervals: DataFrame, label_col: str, span: int
) -> DataFrame:
    """Add to each row of ``points`` the ``label_col`` of the interval containing its ``point``.

    The ``intervals`` (``first_point, n_points``) must cover 0 to ``span`` without gaps. Both sides
    are bucketed by range and merged in order, so the work is linear regardless of interval sizes.
    """
    width = bucket_width(points.sparkSession, span)
    buckets_expr = (
        f"sequence(first_point DIV {width}, (first_point + n_points - 1) DIV {width})"
    )
    interval_starts = intervals.filter("n_points > 0").selectExpr(
        f"explode({buckets_expr}) AS _cell",
        "first_point AS point",
        label_col,
        "0 AS _side",
    )
    bucketed_points = points.selectExpr(
        "*", f"point DIV {width} AS _cell", "1 AS _side"
    )
    window = "PARTITION BY _cell ORDER BY point, _side ROWS UNBOUNDED PRECEDING"
    return (
        union_all([bucketed_points, interval_starts])
        .selectExpr(
            *points.columns,
            "_side",
            f"last({label_col}, true) OVER ({window}) AS {label_col}",
        )
        .filter("_side = 1")
        .drop("_side")
    )
