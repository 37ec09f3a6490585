"""Bin-pack documents into shards, keeping identical texts in the same shard.

Spark computes group sizes, ranks groups by decreasing size and assigns document slots. Bin packing
needs only the histogram of group sizes, which has at most sqrt(2b) entries for b bytes of input.
"""

from itertools import accumulate

from pyspark.sql import DataFrame

from codeledger.frames import local_frame, summarize
from codeledger.llm.bin_packing import (
    Histogram,
    best_fit_decreasing,
    find_balanced_capacity,
)
from codeledger.llm.documents import DOC_KEY, TEXT_ID
from codeledger.llm.positions import (
    hash_bucket,
    join_points_to_intervals,
    running_total,
)
from codeledger.llm.steps import checkpoint_to_storage
from codeledger.operators.joins import join_lookup


def assign_shards(
    docs: DataFrame, capacity: int | None = None, n_shards: int | None = None
) -> DataFrame:
    """Return ``doc_id, text_id, size, text_crc32, shard, slot`` for each row of ``docs``.

    Pass ``capacity`` in bytes to pack into few shards of at most that size, or ``n_shards`` to get
    that many of nearly equal size. An oversized group of identical texts gets its own shard. A
    row's ``size`` is its UTF-8 byte length plus one. Slots start at 0 in each shard and follow a
    deterministic pseudorandom order.

    Null text is treated as empty. Every row gets its own slot, including duplicates and rows with
    a null id. Other columns are ignored.
    """
    if (capacity is None) == (n_shards is None):
        raise ValueError("give either a capacity or a number of shards")
    doc_sizes = docs.selectExpr(
        "doc_id",
        f"{TEXT_ID} AS text_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    doc_sizes = checkpoint_to_storage(doc_sizes, "document-sizes")
    groups = checkpoint_to_storage(
        summarize(doc_sizes, ["text_id"], "sum(size) AS group_size"), "text-groups"
    )
    size_counts = groups.groupBy("group_size").count().toArrow()
    histogram = sorted(zip(*size_counts.to_pydict().values()), reverse=True)
    capacity = capacity or find_balanced_capacity(histogram, n_shards)

    shards = checkpoint_to_storage(
        _pack_groups(groups, histogram, capacity, n_shards or 0), "group-shards"
    )
    doc_shards = join_lookup(doc_sizes, shards, ["text_id"]).selectExpr(
        *doc_sizes.columns, "shard", "xxhash64(doc_id, text_id) AS draw"
    )
    bucket = hash_bucket(docs.sparkSession, "draw")
    order_by = ["draw", "doc_id", "text_id"]
    assignment = running_total(
        checkpoint_to_storage(doc_shards, "shards"),
        "slot",
        "1",
        ["shard"],
        bucket,
        order_by,
    )
    return assignment.drop("draw")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write a new Parquet partition per shard, with ``slot`` and the full row as ``document``.

    Large shards are range-partitioned by slot across multiple write tasks. Rows with the same id
    and text are deduplicated, and the retained row fills all of their slots.
    """
    keyed_docs = docs.selectExpr(f"{DOC_KEY} AS doc_key", "struct(*) AS document")
    slots = assignment.selectExpr("struct(doc_id, text_id) AS doc_key", "shard", "slot")
    joined = slots.join(keyed_docs.dropDuplicates(["doc_key"]), "doc_key").drop(
        "doc_key"
    )
    ordered = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _pack_groups(
    groups: DataFrame, histogram: Histogram, capacity: int, min_shards: int
) -> DataFrame:
    """Return ``text_id, shard`` by joining each group's descending size rank to the bin packing."""
    spark = groups.sparkSession
    placements = list(best_fit_decreasing(histogram, capacity, min_shards))
    offsets = list(
        accumulate((placement.n_items for placement in placements), initial=0)
    )
    shard_intervals = local_frame(
        spark,
        [(*placement, offset) for placement, offset in zip(placements, offsets)],
        {"shard": "int", "n_points": "bigint", "first_point": "bigint"},
    )
    n_larger = accumulate((count for _, count in histogram), initial=0)
    rank_offsets = local_frame(
        spark,
        [(size, n) for (size, _), n in zip(histogram, n_larger)],
        {"group_size": "bigint", "n_larger": "bigint"},
    )
    hashed = join_lookup(groups, rank_offsets, ["group_size"]).selectExpr(
        "*", "xxhash64(text_id) AS draw"
    )
    bucket = hash_bucket(spark, "draw")
    ranked = running_total(
        hashed, "n_equal", "1", ["group_size"], bucket, ["draw", "text_id"]
    )
    points = ranked.selectExpr("text_id", "n_larger + n_equal AS point")
    return join_points_to_intervals(points, shard_intervals, "shard", offsets[-1]).drop(
        "point"
    )
