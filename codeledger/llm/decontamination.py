"""Detect benchmark items in training documents using BM25 retrieval and overlap verification.

Items are indexed by word trigrams and the index is broadcast, so the documents are never shuffled.
Every passage of every document is a query. Passages overlap, so that any ``EVIDENCE_WORDS``
consecutive words of an item fall within a single passage and retrieve the item.

A retrieved item has leaked if the text around the passage covers ``MIN_OVERLAP`` of the words of
both its question and its answer, or contains ``QUOTED_WORDS`` consecutive words of the item.
Matching ignores case and punctuation.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from codeledger.llm.arrays import Ragged, counts_to_offsets, run_lengths, run_starts
from codeledger.llm.bm25 import MIN_NORMALIZED_SCORE, Bm25Index, build_bm25_index
from codeledger.llm.steps import checkpoint_to_storage, collect_sum
from codeledger.llm.words import (
    WHITESPACE,
    build_folding_table,
    hash_ngrams,
    hash_windows,
    hash_words,
    slice_bounds,
)

TERM_WORDS = 3
EVIDENCE_WORDS = 8
PASSAGE_STRIDE = 128
MIN_OVERLAP = 0.5
QUOTED_WORDS = 13
# Limits the broadcast size. A larger benchmark is indexed in shards, with one corpus pass each.
MAX_INDEX_TEXT_BYTES = 16 << 20

_EVIDENCE_TERMS = EVIDENCE_WORDS - TERM_WORDS + 1
_FOLDING_TABLE = build_folding_table(WHITESPACE + string.punctuation)
# Non-ASCII spaces and punctuation: Latin-1, General Punctuation and CJK.
_UNICODE_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "bm25": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)


class _BenchmarkItems(NamedTuple):
    ids: list[int | None]
    words: np.ndarray
    offsets: np.ndarray
    n_question_words: np.ndarray


def to_continuation_tasks(benchmark_df: DataFrame) -> DataFrame:
    """Build continuation tasks by splitting each item's ``text`` into question and answer halves."""
    words_df = benchmark_df.selectExpr(
        "item_id", r"regexp_extract_all(text, r'\S+', 0) AS words"
    )
    midpoint = "int(ceil(size(words) / 2))"
    return words_df.selectExpr(
        "item_id",
        f"array_join(slice(words, 1, {midpoint}), ' ') AS question",
        f"array_join(slice(words, {midpoint} + 1, {midpoint}), ' ') AS answer",
    )


def find_leaks(
    docs_df: DataFrame, items_df: DataFrame, max_index_bytes: int = MAX_INDEX_TEXT_BYTES
) -> DataFrame:
    """Return each row of ``docs_df`` as a ``document`` struct, with the ``leaks`` in its full text.

    ``items_df`` has ``item_id, question, answer``. A leak is ``item_id, bm25, question_overlap,
    answer_overlap``. A null or empty question or answer has a null overlap and need not match.
    Items with fewer than ``TERM_WORDS`` words never match, and items are deduplicated. Null and
    empty texts have no leaks, and each row is evaluated independently.
    """
    items_df = items_df.selectExpr(
        "bigint(item_id) AS item_id", "question", "answer"
    ).distinct()
    items_df = items_df.selectExpr("*", "concat_ws(' ', question, answer) AS text")
    n_shards = max(
        1, -(-collect_sum(items_df, "octet_length(text) + 1") // max_index_bytes)
    )
    result_df = docs_df.select(
        F.struct("*").alias("document"),
        F.array().cast(from_arrow_type(_LEAKS_TYPE)).alias("leaks"),
    )
    for shard in range(n_shards):
        result_df = checkpoint_to_storage(result_df, "leaks") if shard else result_df
        shard_leaks = _build_leaks_column(
            items_df.where(f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}")
        )
        result_df = result_df.withColumn(
            "leaks", F.sort_array(F.concat("leaks", shard_leaks))
        )
    return result_df


def drop_contaminated(docs_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the documents that have no leaks, preserving all columns."""
    return find_leaks(docs_df, items_df).where("size(leaks) = 0").select("document.*")


def _build_leaks_column(items_df: DataFrame) -> Column:
    table = items_df.toArrow().sort_by(
        [("item_id", "ascending"), ("text", "ascending")]
    )
    words, questions = (
        _words(table[name].combine_chunks()) for name in ("text", "question")
    )
    index = build_bm25_index(hash_ngrams(words, TERM_WORDS), _EVIDENCE_TERMS)
    items = (
        table["item_id"].to_pylist(),
        words.values,
        counts_to_offsets(words.counts),
        questions.counts,
    )
    broadcast = items_df.sparkSession.sparkContext.broadcast((tuple(index), items))

    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = Bm25Index(*broadcast.value[0])
        items = _BenchmarkItems(*broadcast.value[1])
        terms = pd.Index(index.terms)
        for texts in batches:
            results = []
            for bounds in slice_bounds(texts):
                results += _find_leaks_in_batch(
                    _words(texts.slice(*bounds)), terms, index, items
                )
            yield pa.array(results, _LEAKS_TYPE)

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return leaks.asNondeterministic()(F.make_valid_utf8("document.text"))


def _words(texts: pa.Array) -> Ragged:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_SEPARATORS, " "
    )
    return hash_words(normalized, _FOLDING_TABLE)


def _find_leaks_in_batch(
    texts: Ragged, terms: pd.Index, index: Bm25Index, items: _BenchmarkItems
) -> list[list[tuple]]:
    rows = texts.rows()
    leaks = [{} for _ in rows]
    for row, start, query in _iter_passage_queries(texts, terms, index):
        for item, score in index.search(query):
            if item in leaks[row]:
                continue
            item_words = items.words[items.offsets[item] : items.offsets[item + 1]]
            margin = len(item_words) + EVIDENCE_WORDS
            context = rows[row][
                max(0, start - margin) : start + PASSAGE_STRIDE + margin
            ]
            if overlaps := _verify(item_words, items.n_question_words[item], context):
                leaks[row][item] = (items.ids[item], score, *overlaps)
    return [list(row_leaks.values()) for row_leaks in leaks]


def _iter_passage_queries(
    texts: Ragged, terms: pd.Index, index: Bm25Index
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield the row index, starting word offset and term IDs of each passage with a WAND pivot.

    The first WAND step, summing the terms' upper bounds, is vectorized across all passages.
    """
    ngrams = hash_ngrams(texts, TERM_WORDS)
    term_ids = terms.get_indexer(ngrams.values)
    hits = np.flatnonzero(term_ids >= 0)
    row_starts = ngrams.starts()
    rows = np.searchsorted(row_starts, hits, side="right") - 1
    passages, hit_offsets = np.divmod(hits - row_starts[rows], PASSAGE_STRIDE)
    passages |= rows << 32
    in_overlap = (hit_offsets < _EVIDENCE_TERMS - 1) & (
        hits - row_starts[rows] >= PASSAGE_STRIDE
    )
    passages = np.concatenate([passages, passages[in_overlap] - 1])
    matched_terms = np.concatenate([term_ids[hits], term_ids[hits[in_overlap]]])

    order = np.lexsort((matched_terms, passages))
    order = order[run_starts(passages[order], matched_terms[order])]
    passages = passages[order]
    matched_terms = matched_terms[order]
    starts = run_starts(passages)
    ends = starts + run_lengths(starts, len(matched_terms))
    has_pivot = (
        np.add.reduceat(index.term_max[matched_terms], starts) >= MIN_NORMALIZED_SCORE
    )
    for start, end in zip(starts[has_pivot].tolist(), ends[has_pivot].tolist()):
        row, passage = divmod(int(passages[start]), 1 << 32)
        yield row, passage * PASSAGE_STRIDE, matched_terms[start:end].tolist()


def _verify(
    item_words: np.ndarray, n_question_words: int, context: np.ndarray
) -> list[float | None] | None:
    """Return the question and answer word overlap ratios if the item has leaked, else ``None``."""

    def match_ngrams(n_words: int) -> list[bool]:
        context_ngrams = set(hash_windows(context, n_words).tolist())
        return [
            ngram in context_ngrams
            for ngram in hash_windows(item_words, n_words).tolist()
        ]

    covered = np.convolve(match_ngrams(TERM_WORDS), np.ones(TERM_WORDS)) > 0
    parts = np.split(covered, [n_question_words])
    overlaps = [float(part.mean()) if len(part) else None for part in parts]
    meets_min_overlap = all(
        overlap is None or overlap >= MIN_OVERLAP for overlap in overlaps
    )
    return overlaps if meets_min_overlap or any(match_ngrams(QUOTED_WORDS)) else None
