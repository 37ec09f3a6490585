"""Mix sources to target weights on a low-discrepancy schedule, using only Spark SQL.

The mixture is a sequence of slots, each holding one block of a source's words. Slot i maps to the
point i/phi modulo 1, where phi is the golden ratio, and the cumulative weights assign that point to
a source. Any contiguous range of slots therefore closely matches the target proportions. A source's
k-th slot gets the k-th block of its shuffled documents.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from codeledger.frames import summarize
from codeledger.llm.documents import TEXT_ID, repeat_documents
from codeledger.llm.positions import (
    bucket_width,
    hash_bucket,
    join_points_to_intervals,
    running_total,
)
from codeledger.llm.steps import checkpoint_to_storage, collect_sum
from codeledger.operators.joins import join_lookup
from codeledger.operators.ranking import assign_range_buckets

BLOCK_WORDS = 2048

# Non-null join key that preserves the sort order of the sources, with nulls last.
_SOURCE_KEY = "coalesce('a' || source, 'b') AS source_key"
_DOC_KEY = f"struct(doc_id, {TEXT_ID} AS text_id, source)"


class Mixture(NamedTuple):
    """A source mixture (``pieces``), with per-document ``sized`` and per-source ``targets`` tables.

    A piece is ``n_words`` words of the document ``doc_key``, starting at ``first_word`` and placed
    at ``slot_offset`` in ``slot``. Its ``epoch`` is the number of earlier passes over the source.
    """

    sized: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, first_slot, source`` per document."""
        doc_usage = summarize(
            self.pieces, ["row_id"], "sum(n_words) AS n", "min(slot) AS first_slot"
        )
        documents = join_lookup(self.sized, self.targets, ["source_key"])
        return documents.join(doc_usage, "row_id", "left").selectExpr(
            "doc_key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(n, 0) AS taken",
            "first_slot",
            "doc_key.source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs``, untruncated, once per epoch that samples any of its words."""
        first_pieces = self.pieces.filter("first_word = 0")
        copy_counts = checkpoint_to_storage(
            summarize(first_pieces, ["doc_key"], "count(*) AS n_copies"), "mix-copies"
        )
        return repeat_documents(docs, copy_counts, _DOC_KEY)


def count_document_words(docs: DataFrame) -> DataFrame:
    """Count the words in each row once, producing the narrow table used by all later steps.

    A null text has no words, and a null ``source`` is treated as a separate source. Every row is a
    document, including duplicates and rows with null ids. Other columns are ignored.
    """
    doc_sizes = docs.selectExpr(
        "monotonically_increasing_id() AS row_id",
        f"{_DOC_KEY} AS doc_key",
        _SOURCE_KEY,
        r"bigint(regexp_count(coalesce(text, ''), r'[^\x20\x09-\x0D]+')) AS size",
    )
    return checkpoint_to_storage(doc_sizes, "document-sizes")


def assign_cyclic_weights(
    doc_sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sources = doc_sizes.select("source_key", "doc_key.source").distinct()
    bucketed = assign_range_buckets(sources, ["source_key"])
    ranked = running_total(bucketed, "place", "1", [], "range_no", ["source_key"])
    weights = f"array({', '.join(f'double({weight})' for weight in weight_cycle)})"
    return ranked.selectExpr(
        "source", f"{weights}[int(place % {len(weight_cycle)})] AS weight"
    )


def mix_sources(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mixture:
    """Allocate ``budget`` times the total word count across sources according to ``weights``.

    Each source is capped at ``max_epochs`` times its word count, and any shortfall is redistributed
    to the others by weight. Sources without a positive weight are excluded. Each source meets its
    target to the nearest word, so its last block may be partial and its last document truncated.
    Documents without words are never sampled. The result depends only on the rows and the seed, not
    on partitioning.
    """
    targets = _compute_source_targets(
        doc_sizes, weights, budget, max_epochs, block_words
    )
    blocks = _split_into_blocks(doc_sizes, targets, block_words, seed)
    pieces = blocks.join(_build_schedule(targets), ["source_key", "block"]).drop(
        "source_key", "block"
    )
    return Mixture(doc_sizes, targets, pieces)


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots``/phi that visits each of ``n_slots`` grid points once.

    On this grid each source gets exactly its number of slots. Among nearby strides, the one with
    the smallest sum of continued fraction terms distributes its points most evenly.
    """

    def continued_fraction_sum(stride: int) -> float:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal_stride = (math.isqrt(5 * n_slots**2) - n_slots) // 2
    candidates = range(max(1, ideal_stride - 64), ideal_stride + 65)
    return min(
        candidates,
        key=lambda stride: (continued_fraction_sum(stride), abs(stride - ideal_stride)),
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``target``, integer word ``quota``, and interval of grid points.

    Uses water-filling: sources reach capacity in order of their size-to-weight ratio. Assuming that
    all sources before a given one are at capacity yields a candidate number of words per unit of
    weight for the rest. The largest candidate is the solution.
    """
    source_weights = summarize(weights, [_SOURCE_KEY], "double(max(weight)) AS weight")
    sources = (
        summarize(doc_sizes, ["source_key"], "sum(size) AS source_size")
        .join(source_weights, "source_key", "left")
        .selectExpr(
            "source_key",
            "source_size",
            "greatest(weight, 0) AS weight",
            "try_divide(source_size, weight) AS depth",
            f"IF(weight > 0, {max_epochs} * source_size, 0) AS capacity",
        )
    )
    order_by = ["depth", "source_key"]
    sources = assign_range_buckets(checkpoint_to_storage(sources, "sources"), order_by)
    n_words, total_weight = sources.selectExpr(
        "sum(source_size)", "sum(weight)"
    ).first()
    cumulative = running_total(
        sources, "full_words", "capacity", [], "range_no", order_by
    )
    cumulative = running_total(
        cumulative, "full_weight", "weight", [], "range_no", order_by
    )
    divide_args = (
        f"{budget * (n_words or 0)}D - full_words, {total_weight or 0}D - full_weight"
    )
    words_per_weight = (
        cumulative.filter("weight > 0")
        .selectExpr(f"max(try_divide({divide_args}))")
        .first()[0]
        or 0
    )

    targets = sources.selectExpr(
        "*",
        f"least(double(capacity), {words_per_weight}D * weight) AS target",
        "bigint(round(target)) AS quota",
        f"(quota + {block_words - 1}) DIV {block_words} AS n_points",
    )
    targets = running_total(
        targets, "first_point", "n_points", [], "range_no", order_by
    )
    return checkpoint_to_storage(
        targets.drop("depth", "capacity", "range_no"), "targets"
    )


def _build_schedule(targets: DataFrame) -> DataFrame:
    """Return ``slot, source_key, block``, mapping each slot to a source and zero-based block."""
    spark = targets.sparkSession
    n_slots = collect_sum(targets, "n_points")
    point = f"CAST(id AS decimal(19, 0)) * {golden_ratio_stride(n_slots)} % {max(n_slots, 1)}"
    points = spark.range(n_slots).selectExpr("id AS slot", f"bigint({point}) AS point")
    assigned_slots = checkpoint_to_storage(
        join_points_to_intervals(points, targets, "source_key", n_slots).drop("point"),
        "slots",
    )
    bucket = f"slot DIV {bucket_width(spark, n_slots)}"
    return running_total(assigned_slots, "block", "1", ["source_key"], bucket, ["slot"])


def _split_into_blocks(
    doc_sizes: DataFrame, targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents, reshuffled every epoch, and split them into blocks."""
    quotas = targets.filter("quota > 0").select("source_key", "source_size", "quota")
    doc_epochs = (
        join_lookup(doc_sizes.filter("size > 0"), quotas, ["source_key"])
        .selectExpr(
            "*", "explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch"
        )
        .selectExpr("*", f"xxhash64({seed}, epoch, doc_key) AS draw")
    )
    bucket = hash_bucket(doc_sizes.sparkSession, "draw")
    order_by = ["draw", "doc_key", "row_id"]
    blocks = f"sequence(start DIV {block_words}, (stop - 1) DIV {block_words})"
    return (
        running_total(
            doc_epochs, "n_before", "size", ["source_key", "epoch"], bucket, order_by
        )
        .selectExpr(
            "*",
            "epoch * source_size + n_before AS start",
            "least(start + size, quota) AS stop",
        )
        .filter("start < stop")
        .selectExpr("*", f"explode({blocks}) AS block")
        .selectExpr(
            "source_key",
            "block",
            "row_id",
            "doc_key",
            "epoch",
            f"greatest(start - block * {block_words}, 0) AS slot_offset",
            f"greatest(block * {block_words} - start, 0) AS first_word",
            f"least(stop, (block + 1) * {block_words}) - start - first_word AS n_words",
        )
    )
