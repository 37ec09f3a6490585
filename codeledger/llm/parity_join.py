"""Exact Jaccard self-join of documents on word shingles, using parity sketches.

1. Sketch every text per size band. Keep only segments shared by at least two distinct texts, and
   only sketches with enough shared segments. This prunes most of the corpus.
2. Apply prefix filtering: by the pigeonhole principle, two similar sketches share one of their
   rarest segments. Using those as join keys excludes boilerplate segments.
3. Group candidate texts into tiles of bounded size. Each task verifies one tile, or two tiles that
   share a segment, and returns link counts and a spanning forest rather than pairs.

Exact duplicates are treated as one text throughout. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from codeledger.frames import summarize
from codeledger.llm.arrays import (
    Ragged,
    stable_argsort,
    run_lengths,
    run_starts,
    hashes_to_buckets,
)
from codeledger.llm.documents import TEXT_ID, fetch_texts, repeat_documents
from codeledger.llm.parity_sketch import (
    build_shingle_sets,
    find_similar_sets,
    sketch_segments,
)
from codeledger.llm.steps import (
    estimate_num_partitions,
    checkpoint_to_storage,
    collect_sum,
)
from codeledger.llm.words import iter_text_slices
from codeledger.operators.components import connected_components
from codeledger.operators.joins import join_lookup

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)
TILE_TEXTS = 256
# Texts with more shingles than this take up proportionally more of a tile's capacity.
TILE_TEXT_SHINGLES = 4096
PARTITION_SHINGLES = 2 << 20

_SEGMENT_FIELDS = {"owner": "bigint", "band": "tinyint", "need": "int", "key": "bigint"}


class JoinOptions(NamedTuple):
    threshold: Fraction = THRESHOLD
    shingle_words: int = SHINGLE_WORDS
    # These two options limit per-task memory and do not affect the result.
    tile_texts: int = TILE_TEXTS
    partition_shingles: int = PARTITION_SHINGLES


def similarity_join(
    docs: DataFrame, options: JoinOptions = JoinOptions(), count_links: bool = True
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links, text_id, group_id`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets meets the threshold. Words
    are split on ASCII whitespace, with A-Z lowercased. ``n_links`` counts a row's direct links,
    ``component_id`` is the minimum id in its connected component, and ``group_id`` identifies that
    component even when ids are null or duplicated.

    If ``count_links`` is false, the groups are the same but ``n_links`` is null. This skips further
    comparisons between texts in a large group once they are known to be connected.

    A null or blank text has no shingles, no links and no ``group_id``. Duplicate rows link to each
    other. Rows with a null id are included, and other columns are ignored.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    shingle_counts = checkpoint_to_storage(
        _count_shingles(texts, options.shingle_words), "shingle-counts"
    )
    distinct_texts = summarize(
        shingle_counts.filter("n_shingles > 0"),
        ["text_id", "n_shingles"],
        "min(doc_id) AS doc_id",
        "count(*) AS n_copies",
    )
    distinct_texts = checkpoint_to_storage(
        distinct_texts.selectExpr("*", "xxhash64(text_id) AS owner"), "distinct-texts"
    )
    shared_segments = _find_shared_segments(
        texts, collect_sum(shingle_counts, "n_shingles"), options
    )
    join_keys = _propagate_labels(_select_rarest_segments(shared_segments))

    candidate_ids = (
        join_keys.select("owner", "label").distinct().join(distinct_texts, "owner")
    )
    candidate_ids = checkpoint_to_storage(
        candidate_ids.selectExpr("*", "struct(doc_id, text_id) AS doc_key"),
        "candidate-ids",
    )
    candidates = checkpoint_to_storage(
        fetch_texts(texts, candidate_ids).drop("doc_key"), "candidates"
    )
    if count_links:
        links = _find_all_links(
            candidates.selectExpr("*", "false AS is_connected"), join_keys, options
        )
    else:
        links = _find_spanning_links(candidates, join_keys, options)
    return join_lookup(
        shingle_counts, _assign_groups(distinct_texts, links), ["text_id"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        f"IF({count_links}, coalesce(n_links, 0), NULL) AS n_links",
        "text_id",
        "group_id",
    )


def drop_near_duplicates(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    Texts without words are deduplicated only when both the id and the text match.
    """
    groups = similarity_join(docs, options, count_links=False)
    min_doc_key_expr = "min(struct(doc_id IS NULL, struct(doc_id, text_id) AS doc_key)).doc_key AS doc_key"
    fallback_key_expr = "IF(group_id IS NULL, struct(doc_id, text_id), NULL)"
    representatives = summarize(
        groups, ["group_id", fallback_key_expr], min_doc_key_expr
    )
    return repeat_documents(
        docs,
        checkpoint_to_storage(
            representatives.selectExpr("doc_key", "1 AS n_copies"), "keepers"
        ),
    )


def _count_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def add_shingle_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            counts = pa.array(build_shingle_sets(batch["text"], shingle_words).counts)
            yield batch.drop_columns("text").append_column("n_shingles", counts)

    return texts.selectExpr("*", f"{TEXT_ID} AS text_id").mapInArrow(
        add_shingle_counts, "doc_id bigint, text_id binary, n_shingles bigint"
    )


def _find_shared_segments(
    texts: DataFrame, n_shingles: int, options: JoinOptions
) -> DataFrame:
    """Find segments shared by multiple texts, shuffling them as arrays per target partition.

    When a key repeats within a slice of texts, only one of its segments is partitioned by key. The
    rest are already known to be shared and are partitioned by text, which avoids hot-key skew.
    """
    n_partitions = estimate_num_partitions(
        texts.sparkSession, n_shingles, options.partition_shingles
    )

    def partition_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            owners, first_idx = np.unique(np.asarray(batch["owner"]), return_index=True)
            shingle_sets = build_shingle_sets(
                batch["text"].take(first_idx), options.shingle_words
            )
            rows, bands, min_overlaps, keys = sketch_segments(
                shingle_sets, options.threshold
            )
            is_shared, unique_key_idx = _find_shared_keys(
                keys, rows, np.zeros(len(keys), bool)
            )
            partition_ids = hashes_to_buckets(owners.view(np.uint64), n_partitions)[
                rows
            ]
            partition_ids[unique_key_idx] = hashes_to_buckets(
                keys[unique_key_idx], n_partitions
            )
            order = stable_argsort(partition_ids)
            starts = run_starts(partition_ids[order])
            counts = run_lengths(starts, len(order))
            columns = {
                "owner": owners[rows],
                "band": bands.astype(np.int8),
                "need": min_overlaps.astype(np.int32),
                "key": keys.view(np.int64),
                "shared": is_shared,
            }
            list_columns = {
                name: Ragged(values[order], counts).to_arrow()
                for name, values in columns.items()
            }
            yield pa.record_batch(
                {"part": partition_ids[order[starts]].astype(np.int32), **list_columns}
            )

    def filter_shared_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        list_columns = pa.Table.from_batches(batches).drop_columns("part")
        segments = pa.table(
            {
                name: pc.list_flatten(list_columns[name])
                for name in list_columns.column_names
            }
        )
        is_shared, _ = _find_shared_keys(
            *(np.asarray(segments[name]) for name in ("key", "owner", "shared"))
        )
        yield from segments.drop_columns("shared").filter(
            is_shared
        ).combine_chunks().to_batches()

    array_fields = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _SEGMENT_FIELDS.items()
    )
    return (
        texts.selectExpr(f"xxhash64({TEXT_ID}) AS owner", "text")
        # Sort so that partition assignment is deterministic across task retries.
        .sortWithinPartitions("owner")
        .mapInArrow(
            partition_segments, f"part int, {array_fields}, shared array<boolean>"
        )
        .repartitionById(n_partitions, "part")
        .mapInArrow(
            filter_shared_segments, ", ".join(map(" ".join, _SEGMENT_FIELDS.items()))
        )
    )


def _find_shared_keys(
    keys: np.ndarray, owners: np.ndarray, known_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of multi-owner or ``known_shared`` keys, and one index per distinct key."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    lengths = run_lengths(starts, len(keys))
    shared_flags = known_shared[order] | (
        owners[order] != np.repeat(owners[order[starts]], lengths)
    )
    is_shared = np.empty(len(keys), bool)
    is_shared[order] = np.repeat(np.logical_or.reduceat(shared_flags, starts), lengths)
    return is_shared, order[starts]


def _select_rarest_segments(shared: DataFrame) -> DataFrame:
    """Return each sketch's shared segments (``owner, key``), except the ``need`` - 1 most frequent."""
    sketches = summarize(shared, ["owner", "band", "need"], "collect_set(key) AS keys")
    candidate_segments = sketches.filter("size(keys) >= need").selectExpr(
        "owner", "band", "need", "explode(keys) AS key"
    )
    candidate_segments = checkpoint_to_storage(candidate_segments, "shared-segments")
    key_counts = summarize(candidate_segments, ["key"], "count(*) AS n_owners").filter(
        "n_owners > 1"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY owner, band, need ORDER BY n_owners DESC, key)"
    )
    ranked = join_lookup(candidate_segments, key_counts, ["key"]).selectExpr(
        "*", f"{rank_expr} AS place"
    )
    return checkpoint_to_storage(
        ranked.filter("place >= need").select("owner", "key"), "rarest-segments"
    )


def _propagate_labels(join_keys: DataFrame) -> DataFrame:
    """Keep the join keys shared by multiple texts and assign each text a ``label``.

    Labels do not affect which links are found. Two rounds of min-label propagation give most
    neighbours the same label, which reduces tile pairs and the texts shuffled more than once.
    """
    labelled = join_keys.selectExpr("*", "owner AS label")
    for _ in range(2):
        min_labels = summarize(
            labelled, ["key"], "min(label) AS hub", "count(*) AS n"
        ).filter("n > 1")
        propagated = join_lookup(labelled, min_labels, ["key"]).selectExpr(
            "owner", "key", "min(hub) OVER (PARTITION BY owner) AS label"
        )
        labelled = checkpoint_to_storage(propagated, "labels")
    return labelled


def _assign_tiles(candidates: DataFrame, tile_texts: int) -> DataFrame:
    """Hash each label's candidates into ``n_tiles`` tiles, adding ``place, tile`` and dropping ``text``."""
    weight_expr = f"greatest(1, n_shingles / {TILE_TEXT_SHINGLES})"
    tile_counts = summarize(
        candidates, ["label"], f"ceil(sum({weight_expr}) / {tile_texts}) AS n_tiles"
    )
    tiles = join_lookup(candidates.drop("text"), tile_counts, ["label"]).selectExpr(
        "*", "pmod(owner, n_tiles) AS place", "xxhash64(label, place) AS tile"
    )
    return checkpoint_to_storage(tiles, "tiles")


def _find_all_links(
    candidates: DataFrame, join_keys: DataFrame, options: JoinOptions
) -> DataFrame:
    """Verify all tile pairs that share a segment, except within a label marked ``is_connected``."""
    tiles = _assign_tiles(candidates, options.tile_texts)
    tiles = tiles.selectExpr("*", "IF(is_connected, label, tile) AS unit")
    unit_keys = (
        join_keys.join(tiles, "owner").select("key", "unit", "is_connected").distinct()
    )
    other_unit_keys = unit_keys.selectExpr("key", "unit AS other")
    unit_pairs = unit_keys.join(other_unit_keys, "key").filter(
        "unit < other OR unit = other AND NOT is_connected"
    )
    unit_tiles = tiles.select("unit", "tile").distinct()
    tile_pairs = (
        unit_pairs.select("unit", "other")
        .distinct()
        .join(unit_tiles.toDF("unit", "a"), "unit")
        .join(unit_tiles.toDF("other", "b"), "other")
    )
    return _verify(
        candidates,
        tiles,
        checkpoint_to_storage(tile_pairs.select("a", "b"), "tile-pairs"),
        options,
    )


def _find_spanning_links(
    candidates: DataFrame, join_keys: DataFrame, options: JoinOptions
) -> DataFrame:
    """Find enough links to connect every group.

    The tiles of a large label are first verified along a binary tree, which takes linear time and
    connects most of a near-duplicate group. Only the remaining texts are compared with every
    matching tile.
    """
    tiles = _assign_tiles(candidates, options.tile_texts).filter("n_tiles > 2")
    if tiles.isEmpty():
        return _find_all_links(
            candidates.selectExpr("*", "false AS is_connected"), join_keys, options
        )
    tree_pairs = tiles.selectExpr(
        "tile AS a", "explode(array(tile, xxhash64(label, place DIV 2))) AS b"
    )
    tree_links = _verify(candidates, tiles, tree_pairs.distinct(), options)
    components = _find_text_components(tree_links)
    large_components = (
        components.groupBy("component").count().filter(f"count > {options.tile_texts}")
    )
    connected = checkpoint_to_storage(
        join_lookup(components, large_components, ["component"], "left_semi"),
        "connected",
    )
    relabelled = candidates.join(connected, "text_id", "left").selectExpr(
        "* EXCEPT (label, component)",
        "component IS NOT NULL AS is_connected",
        "IF(component IS NOT NULL, xxhash64(component, 0), label) AS label",
    )
    return tree_links.union(_find_all_links(relabelled, join_keys, options))


def _verify(
    candidates: DataFrame, tiles: DataFrame, pairs: DataFrame, options: JoinOptions
) -> DataFrame:
    """Compare texts in each tile pair ``a, b`` and return ``text_id, root, n_links`` for linked texts."""

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        tile_pair = tile_pair.sort_by("text_id")
        shingle_sets = build_shingle_sets(
            tile_pair["text"].combine_chunks(), options.shingle_words
        )
        n_copies = np.asarray(tile_pair["n_copies"])
        roots = np.arange(len(n_copies))
        n_links = np.zeros(len(n_copies), np.int64)
        for row, matches in find_similar_sets(
            shingle_sets, np.asarray(tile_pair["is_left"]), options.threshold
        ):
            n_links[row] += n_copies[matches].sum()
            n_links[matches] += n_copies[row]
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[roots[matches]] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
        text_ids = tile_pair["text_id"]
        result = pa.table(
            {"text_id": text_ids, "root": text_ids.take(roots), "n_links": n_links}
        )
        return result.filter(n_links > 0)

    exploded_pairs = pairs.selectExpr(
        "a", "b", "explode(array_distinct(array(a, b))) AS tile"
    )
    pair_assignments = tiles.select("text_id", "tile").join(exploded_pairs, "tile")
    links = (
        candidates.join(pair_assignments, "text_id")
        .selectExpr("a", "b", "tile = a AS is_left", "text_id", "n_copies", "text")
        .groupBy("a", "b")
        .applyInArrow(compare_tile_pair, "text_id binary, root binary, n_links bigint")
    )
    return checkpoint_to_storage(links, "links")


def _find_text_components(links: DataFrame) -> DataFrame:
    components = connected_components(links.selectExpr("root AS a", "text_id AS b"))
    return components.withColumnRenamed("node", "text_id")


def _assign_groups(distinct_texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``text_id, group_id, component_id, n_links`` for each distinct text."""
    grouped = (
        distinct_texts.join(_find_text_components(links), "text_id", "left")
        .join(
            summarize(links, ["text_id"], "sum(n_links) AS n_links"), "text_id", "left"
        )
        .selectExpr(
            "text_id",
            "doc_id",
            "coalesce(component, text_id) AS group_id",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        )
    )
    grouped = checkpoint_to_storage(grouped, "groups")
    component_ids = summarize(grouped, ["group_id"], "min(doc_id) AS component_id")
    return join_lookup(
        grouped.drop("doc_id"), component_ids, ["group_id"], reduced=True
    )
