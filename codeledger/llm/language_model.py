"""Train a trigram language model on a full corpus and score texts with it.

The model keeps every n-gram, so it grows with the corpus and is never broadcast. It is sharded into
tries of bounded size, one file each. Scoring routes each token to the task that memory-maps its
trie, then aggregates by document. N-grams are shuffled as packed word codes of about two bytes.

Texts are split on ASCII whitespace, with A-Z lowercased and a boundary token appended to each text.
Words are identified by 62-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from codeledger.frames import summarize
from codeledger.llm.array_files import exists, mmap_arrays, write_arrays
from codeledger.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    counts_to_offsets,
    stable_argsort,
    run_lengths,
    run_starts,
    hashes_to_buckets,
)
from codeledger.llm.ngram_trie import (
    BOUNDARY_TOKEN,
    RARE_WORD_FLAG,
    STEPS_PER_DECADE,
    Lexicon,
    Trie,
    Trigrams,
    build_trie,
)
from codeledger.llm.steps import estimate_num_partitions, checkpoint_to_storage
from codeledger.llm.succinct import pack_varints, unpack_varints
from codeledger.llm.words import hash_words, slice_bounds, iter_text_slices

SHARD_TOKENS = 2 << 20
# Caps the size of the broadcast lexicon, at 16 bytes per word. Rarer words still get exact counts.
MAX_COMMON_WORDS = 1 << 20
PRIOR_STRENGTH = 20.0

# A word or bigram is a hot key if it accounts for more than this fraction of a shard's tokens.
_HOT_KEY_FRACTION = 1 / 16
_COUNTED_AT_ONCE = 4 << 20
_SUMMED_AT_ONCE = 1 << 17
_UNPACKED_AT_ONCE = 256 << 10
_ID_MASK = 2**63 - 1
_KEY_COLUMNS = ["id_bits", "variant"]
_SUM_COLUMNS = ["n_tokens", "n_copies", "n_known", "base_cost", "cost"]
# Scores are summed as fixed-point integers, so the result is independent of summation order.
_BASE_STEPS_PER_DECADE = 1 << 32
# A token's cost includes the next token's denominator, so it can be negative without this offset.
_COST_OFFSET = 16 * STEPS_PER_DECADE


def train_language_model(
    docs: DataFrame,
    model_dir: str,
    prior_strength: float = PRIOR_STRENGTH,
    shard_tokens: int = SHARD_TOKENS,
    max_common_words: int = MAX_COMMON_WORDS,
) -> Lexicon:
    """Train on the ``text`` column and write the model to a directory shared by all tasks.

    Null texts are treated as empty, and duplicate rows are counted each time they occur. With no
    input rows, every token is the unknown word and has probability 1.
    """
    if exists(_lexicon_file(model_dir)):
        raise FileExistsError(f"{model_dir} already holds a model")
    spark = docs.sparkSession
    texts = docs.select("text")
    lexicon = _build_lexicon(texts, prior_strength, shard_tokens, max_common_words)
    get_lexicon = _broadcast_lexicon(spark, lexicon)

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, trigrams in _iter_trigrams(batches, get_lexicon()):
            shards = get_lexicon().shards_of(trigrams)
            u, v, w = (codes.view(np.uint64) for codes in trigrams)
            hashes = (mix64((u * GOLDEN_GAMMA + v) * GOLDEN_GAMMA + w) >> 32).view(
                np.int64
            )
            order = np.argsort(shards << 32 | hashes)
            columns = [codes[order] for codes in trigrams]
            trigram_starts = run_starts(*columns)
            columns = [
                *(codes[trigram_starts] for codes in columns),
                run_lengths(trigram_starts, len(order)),
            ]
            shards = shards[order[trigram_starts]].astype(np.int32)
            shard_starts = run_starts(shards)
            yield pa.record_batch(
                {
                    "shard": shards[shard_starts],
                    "packed": _pack_columns(columns, shard_starts),
                }
            )

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            shard = batch["shard"][0].as_py()
            chunks += _unpack_batches([batch], 4)
        *trigrams, counts = np.concatenate(chunks, axis=1)
        chunks.clear()
        write_arrays(
            _shard_file(model_dir, shard),
            build_trie(Trigrams(*trigrams), counts, get_lexicon()),
        )
        yield pa.record_batch({"shard": [shard]})

    all_shards = spark.range(lexicon.n_shards).selectExpr(
        "int(id) AS shard", "X'' AS packed"
    )
    trigram_counts = texts.mapInArrow(count_trigrams, "shard int, packed binary").union(
        all_shards
    )
    partitioned_counts = trigram_counts.repartitionById(lexicon.n_shards, "shard")
    checkpoint_to_storage(
        partitioned_counts.mapInArrow(write_shard, "shard bigint"), "tries"
    )
    arrays = {name: np.atleast_1d(value) for name, value in lexicon._asdict().items()}
    write_arrays(_lexicon_file(model_dir), arrays)
    return lexicon


def score_texts(docs: DataFrame, model_dir: str) -> DataFrame:
    """Score each row with the saved model, returning ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under the
    add-one unigram model alone. ``n_known`` counts the tokens seen in training. A null text is
    treated as empty and has one token. Null ids and duplicate rows are scored like any other row.
    Other columns are ignored.
    """
    lexicon = read_lexicon(model_dir)
    get_lexicon = _broadcast_lexicon(docs.sparkSession, lexicon)
    n_shards = lexicon.n_shards

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, n_tokens, trigrams in _iter_trigrams(batches, get_lexicon()):
            yield _build_lookup_requests(batch, n_tokens, trigrams, get_lexicon())

    def score_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sums in _rebatch_arrays(
            _score_lookup_requests(batches, model_dir, get_lexicon()), _SUMMED_AT_ONCE
        ):
            partition_ids = hashes_to_buckets(
                mix64(sums[0] ^ sums[1]), n_shards
            ).astype(np.int32)
            order = stable_argsort(partition_ids)
            starts = run_starts(partition_ids[order])
            packed = _pack_columns(list(sums[:, order]), starts)
            yield pa.record_batch(
                {"part": partition_ids[order[starts]], "packed": packed}
            )

    def aggregate_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sums in _rebatch_arrays(
            _unpack_batches(batches, len(_KEY_COLUMNS + _SUM_COLUMNS)), _SUMMED_AT_ONCE
        ):
            by_text = pa.table(list(sums), _KEY_COLUMNS + _SUM_COLUMNS).group_by(
                _KEY_COLUMNS, use_threads=False
            )
            totals = by_text.aggregate([(name, "sum") for name in _SUM_COLUMNS])
            yield from totals.rename_columns(_KEY_COLUMNS + _SUM_COLUMNS).to_batches()

    # Each text has a composite key of two 63-bit integers. The second encodes the id's sign, a null
    # flag, and a checksum that distinguishes different texts with the same id.
    checksum = "IF(doc_id IS NULL, shiftrightunsigned(xxhash64(text), 3), coalesce(crc32(text), 0))"
    texts = docs.selectExpr(
        f"coalesce(doc_id, 0) & {_ID_MASK} AS id_bits",
        f"4 * {checksum} + coalesce(int(doc_id < 0), 2) AS variant",
        "text",
    )
    partial_sums = (
        # Sort so that a retried task routes each request to the same partition as before.
        texts.sortWithinPartitions(*_KEY_COLUMNS)
        .mapInArrow(build_requests, "shard int, part int, askers binary, packed binary")
        .repartitionById(n_shards, "part")
        .sortWithinPartitions("shard")
        .mapInArrow(score_requests, "part int, packed binary")
        .repartitionById(n_shards, "part")
        .mapInArrow(
            aggregate_scores,
            ", ".join(f"{name} bigint" for name in _KEY_COLUMNS + _SUM_COLUMNS),
        )
    )
    totals = summarize(
        partial_sums, _KEY_COLUMNS, *(f"sum({name}) AS {name}" for name in _SUM_COLUMNS)
    )
    rows = checkpoint_to_storage(totals, "scores").selectExpr(
        "*", "explode(sequence(1, n_copies))"
    )
    return rows.selectExpr(
        f"CASE variant % 4 WHEN 0 THEN id_bits WHEN 1 THEN id_bits | ~{_ID_MASK} END AS doc_id",
        "n_tokens DIV n_copies AS n_tokens",
        "n_known DIV n_copies AS n_known",
        f"-base_cost DIV n_copies / {_BASE_STEPS_PER_DECADE} AS base_score",
        f"({_COST_OFFSET} * n_tokens - cost) DIV n_copies / {STEPS_PER_DECADE} AS score",
    )


def read_lexicon(model_dir: str) -> Lexicon:
    arrays = mmap_arrays(_lexicon_file(model_dir))
    field_types = Lexicon.__annotations__.items()
    return Lexicon(
        *(
            arrays[name] if type_ is np.ndarray else arrays[name].item()
            for name, type_ in field_types
        )
    )


def open_trie(model_dir: str, shard: int, lexicon: Lexicon) -> Trie:
    return Trie(mmap_arrays(_shard_file(model_dir, shard)), lexicon)


def _lexicon_file(model_dir: str) -> str:
    return f"{model_dir}/lexicon.arrow"


def _shard_file(model_dir: str, shard: int) -> str:
    return f"{model_dir}/trie-{shard:07}.arrow"


def _broadcast_lexicon(spark: SparkSession, lexicon: Lexicon) -> Callable[[], Lexicon]:
    # Broadcast a plain tuple, which can be unpickled without this package installed.
    fields = spark.sparkContext.broadcast(tuple(lexicon))
    return lambda: Lexicon(*fields.value)


def _build_lexicon(
    texts: DataFrame, prior_strength: float, shard_tokens: int, max_common_words: int
) -> Lexicon:
    def iter_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (_tokenize(batch["text"]).values for batch in iter_text_slices(batches))

    counts = _count(texts, iter_tokens).selectExpr("*", "int(8 * log2(n)) AS tier")
    counts = checkpoint_to_storage(counts, "word-counts")
    tiers = sorted(
        summarize(counts, ["tier"], "count(*)", "sum(n)").collect(), reverse=True
    )
    n_types = n_tokens = 0
    max_rare_tier = -1
    for tier, n_words, n_occurrences in tiers:
        n_types = n_types + n_words
        n_tokens = n_tokens + n_occurrences
        if n_types > max_common_words:
            max_rare_tier = max(max_rare_tier, tier)
    common_words = (
        counts.where(f"tier > {max_rare_tier} OR key = {BOUNDARY_TOKEN}")
        .drop("tier")
        .toArrow()
    )
    words, word_counts = (
        map(np.asarray, common_words.columns)
        if n_tokens
        else np.zeros((2, 1), np.int64)
    )
    order = np.lexsort((words, -word_counts, words != BOUNDARY_TOKEN))
    words = words[order]
    word_counts = word_counts[order]

    n_shards = estimate_num_partitions(texts.sparkSession, n_tokens, shard_tokens)
    hot_threshold = n_tokens * max(_HOT_KEY_FRACTION / n_shards, 1 / max_common_words)
    n_hot = 1 + int((word_counts[1:] > hot_threshold).sum())
    lexicon = Lexicon(
        n_tokens,
        n_types,
        n_shards,
        prior_strength,
        words,
        word_counts,
        n_hot,
        words[:0],
        words[:0],
    )
    get_hot_lexicon = _broadcast_lexicon(
        texts.sparkSession, lexicon._replace(words=words[:n_hot], counts=None)
    )

    def iter_hot_word_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, _, (_, v, w) in _iter_trigrams(batches, get_hot_lexicon()):
            yield (w << 32 | v)[(w | v) < RARE_WORD_FLAG]

    hot_pairs = (
        _count(texts, iter_hot_word_pairs)
        .where(f"n > {hot_threshold}")
        .toArrow()
        .sort_by("key")
    )
    return lexicon._replace(
        hot_pairs=np.array(hot_pairs["key"]), hot_pair_counts=np.array(hot_pairs["n"])
    )


def _count(
    texts: DataFrame,
    extract_keys: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
) -> DataFrame:
    """Count the integer keys from ``extract_keys`` as ``key, n``, with map-side pre-aggregation."""

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _rebatch_arrays(extract_keys(batches), _COUNTED_AT_ONCE):
            keys.sort()
            starts = run_starts(keys)
            yield pa.record_batch(
                {"key": keys[starts], "n": run_lengths(starts, len(keys))}
            )

    return summarize(
        texts.mapInArrow(count_keys, "key bigint, n bigint"), ["key"], "sum(n) AS n"
    )


def _tokenize(texts: pa.Array) -> Ragged:
    words = hash_words(texts)
    hashes = (words.values >> 2).view(np.int64) | RARE_WORD_FLAG
    return Ragged(
        np.insert(hashes, np.cumsum(words.counts), BOUNDARY_TOKEN), words.counts + 1
    )


def _iter_trigrams(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Trigrams]]:
    """Yield each batch slice with its per-text token counts and one trigram per token."""
    word_index = pd.Index(lexicon.words)
    for batch in iter_text_slices(batches):
        tokens = _tokenize(batch["text"])
        indices = word_index.get_indexer(tokens.values)
        w = np.where(indices < 0, tokens.values, indices)
        # The boundary token that ends one text also marks the start of the next.
        v = np.roll(w, 1)
        yield batch, tokens.counts, Trigrams(
            np.where(v == BOUNDARY_TOKEN, v, np.roll(v, 1)), v, w
        )


def _build_lookup_requests(
    texts: pa.RecordBatch, n_tokens: np.ndarray, trigrams: Trigrams, lexicon: Lexicon
) -> pa.RecordBatch:
    """Group trigram lookups by shard, with each source text's key and its trigram count there."""
    shards = lexicon.shards_of(trigrams)
    order = stable_argsort(shards)
    shards = shards[order]
    row_indices = Ragged(order, n_tokens).owners()[order]
    run_offsets = run_starts(shards, row_indices)
    text_keys = [
        np.asarray(texts[name])[row_indices[run_offsets]] for name in _KEY_COLUMNS
    ]
    # Any task can memory-map any trie, so a hot shard overflows into the next partitions to limit skew.
    shard_offsets = run_offsets - np.searchsorted(shards, shards[run_offsets])
    shards = shards[run_offsets]
    overflow = shard_offsets // (2 * len(order) // lexicon.n_shards + 16)
    starts = run_starts(shards, overflow)
    return pa.record_batch(
        {
            "shard": shards[starts].astype(np.int32),
            "part": ((shards + overflow)[starts] % lexicon.n_shards).astype(np.int32),
            "askers": _pack_columns(
                [*text_keys, run_lengths(run_offsets, len(order))], starts
            ),
            "packed": _pack_columns(
                [codes[order] for codes in trigrams], run_offsets[starts]
            ),
        }
    )


def _score_lookup_requests(
    batches: Iterable[pa.RecordBatch], model_dir: str, lexicon: Lexicon
) -> Iterator[np.ndarray]:
    """Yield per-text ``_KEY_COLUMNS`` and partial ``_SUM_COLUMNS`` for requests sorted by shard."""
    get_trie = lru_cache(1)(lambda shard: open_trie(model_dir, shard, lexicon))
    for batch in batches:
        shards = np.asarray(batch["shard"])
        sizes = np.asarray(pc.binary_length(batch["packed"]), np.int64)
        starts = run_starts(shards, np.cumsum(sizes) // _UNPACKED_AT_ONCE)
        for start, length in zip(starts, run_lengths(starts, len(batch))):
            *text_keys, n_tokens = _unpack_columns(
                batch["askers"].slice(start, length), len(_KEY_COLUMNS) + 1
            )
            trigrams = Trigrams(
                *_unpack_columns(batch["packed"].slice(start, length), 3)
            )
            result = get_trie(shards[start]).look_up(trigrams)
            base_score = (
                np.log10(lexicon.unigram_probability(result.count))
                * _BASE_STEPS_PER_DECADE
            )
            cost = _COST_OFFSET - result.mass - result.backoff
            token_stats = [
                trigrams.w == BOUNDARY_TOKEN,
                result.count > 0,
                np.rint(-base_score).astype(np.int64),
                cost,
            ]
            sums = np.add.reduceat(
                token_stats, counts_to_offsets(n_tokens)[:-1], axis=1
            )
            yield np.vstack([*text_keys, n_tokens, sums])


def _rebatch_arrays(
    arrays: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays along their last axis into batches of about ``batch_size`` on that axis."""
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += array.shape[-1]
        if n_buffered >= batch_size:
            batch = np.concatenate(buffer, axis=-1)
            buffer = []
            n_buffered = 0
            yield batch
    if buffer:
        yield np.concatenate(buffer, axis=-1)


def _pack_columns(columns: list[np.ndarray], starts: np.ndarray) -> pa.Array:
    """Varint-encode the columns into one binary value per run of rows."""
    data, offsets = pack_varints(np.column_stack(columns).ravel())
    bounds = np.append(offsets[starts * len(columns)], len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_columns(packed: pa.Array, n_columns: int) -> np.ndarray:
    packed = packed.cast(pa.binary())
    _, offsets, data = packed.buffers()
    bounds = np.frombuffer(offsets, np.int32)[packed.offset :]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[len(packed)]]
    return unpack_varints(data).reshape(-1, n_columns).T.copy()


def _unpack_batches(
    batches: Iterable[pa.RecordBatch], n_columns: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for bounds in slice_bounds(batch["packed"], _UNPACKED_AT_ONCE):
            yield _unpack_columns(batch["packed"].slice(*bounds), n_columns)
