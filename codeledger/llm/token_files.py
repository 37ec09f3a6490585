"""Store token ids in document order, as range-coded blocks that can be decoded independently.

Each block is a row of a Parquet table, along with its document ids and lengths. This lets Spark's
committer handle task retries, works on any storage, and allows reading the index without blocks.
"""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from codeledger.frames import summarize
from codeledger.llm.arrays import Ragged
from codeledger.llm.range_coder import decode_block, encode_block, ids_crc32
from codeledger.llm.steps import lean_settings, collect_sum
from codeledger.llm.words import iter_text_slices
from codeledger.sources.filesystem import escape_glob

BLOCK_TEXT_BYTES = 8 << 20
FILE_TEXT_BYTES = 256 << 20
# ``start`` is the block's token offset within its file.
BLOCK_SCHEMA = (
    "file int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " block binary"
)

_ENCODE_BATCH_BYTES = 64 << 10
_MAX_CACHE_BYTES = 32 << 20
_MARK, _WORDS_PER_LINE = "\x01", 100
_WHITESPACE_PROBE = " It's  two\twords,\nor 3 .\r\n"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Write each text's token ids and ``eos_id`` to the new directory ``path``, in ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. If the tokenizer ignores whitespace, set
    ``by_word`` to cache word encodings per task, which gives the same ids several times faster.

    Each row is one document, regardless of length. Null text is treated as empty. Null document
    ids sort first, and ties are broken by a hash of the text. Invalid UTF-8 is replaced with
    U+FFFD. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not _ignores_whitespace(Tokenizer.from_str(tokenizer_json)):
        raise ValueError(
            f"{tokenizer_file} encodes white space, so it cannot go word by word"
        )
    sc = docs.sparkSession.sparkContext
    broadcast_json = sc.broadcast(tokenizer_json)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = None, 0
        for batch in iter_text_slices(batches, block_text_bytes):
            encoder = encoder or (_CachingWordEncoder if by_word else _TextEncoder)(
                broadcast_json.value
            )
            encoded = encoder.encode(batch["text"])
            ids = np.insert(encoded.values, np.cumsum(encoded.counts), eos_id)
            pa.default_memory_pool().release_unused()
            yield pa.record_batch(
                {
                    "file": batch["file"][:1],
                    "start": [start],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [encoded.counts + 1],
                    "block": [encode_block(ids)],
                }
            )
            start += len(ids)

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    n_files = -(-collect_sum(texts, "octet_length(text)") // FILE_TEXT_BYTES)
    blocks = (
        texts.selectExpr("*", "xxhash64(text) AS tie")
        .repartitionByRange(max(n_files, sc.defaultParallelism), "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .selectExpr(
            "spark_partition_id() AS file", "doc_id", "make_valid_utf8(text) AS text"
        )
        .mapInArrow(encode_batches, BLOCK_SCHEMA)
    )
    # Small row groups let readers split a file and keep only a few blocks in memory at a time.
    parquet_options = {
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    with lean_settings(docs.sparkSession):
        blocks.write.options(**parquet_options).parquet(path, compression="none")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode the files into ``doc_id, start, n_tokens, ids_crc32`` and ``ids`` for each document.

    ``start`` is the document's global token offset. A block checksum mismatch fails the job. If
    ``with_ids`` is false, all blocks are still decoded and verified, but ``ids`` is omitted.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, start, doc_ids, lengths, block in zip(*batch.columns):
                ids = Ragged(
                    decode_block(block.as_py()).view(np.int32),
                    np.asarray(lengths.values),
                )
                columns = {
                    "file": pa.repeat(file_id, len(ids.counts)),
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + ids.starts(),
                    "n_tokens": ids.counts,
                    "ids_crc32": [ids_crc32(row) for row in ids.rows()],
                }
                yield pa.record_batch(
                    columns | ({"ids": ids.to_arrow()} if with_ids else {})
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(escape_glob(path))
    file_offsets = summarize(blocks, ["file"], "sum(n_ids) AS n_ids").selectExpr(
        "file", "sum(n_ids) OVER (ORDER BY file) - n_ids AS file_start"
    )
    schema = "file int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return (
        blocks.drop("n_ids")
        .mapInArrow(decode_batches, schema + ", ids array<int>" * with_ids)
        .join(file_offsets, "file")
        .selectExpr(
            "doc_id",
            "file_start + start AS start",
            "* EXCEPT (file, doc_id, start, file_start)",
        )
    )


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    text_ids, *word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
    )
    return text_ids == sum(word_ids, [])


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Ragged:
        chunks = []
        for batch in iter_text_slices(
            [pa.record_batch({"text": texts})], _ENCODE_BATCH_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_numpy(zero_copy_only=False).tolist(),
                add_special_tokens=False,
            )
            chunks.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return Ragged.from_arrow(pa.chunked_array(chunks, pa.list_(pa.uint32())))


class _CachingWordEncoder(_TextEncoder):
    """Encoder that caches token ids per word and clears the cache when it exceeds the size limit."""

    _known: pa.Array | None = None

    def encode(self, texts: pa.Array) -> Ragged:
        if self._known is None or self._known.nbytes > _MAX_CACHE_BYTES:
            self._known, self._ids = texts[:0], super().encode(texts[:0]).to_arrow()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices)
        text_offsets = np.asarray(ids.offsets.take(word_lists.offsets), np.int64)
        return Ragged(np.asarray(ids.values), np.diff(text_offsets))

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Cache any new words and return each word's cache index. ``words`` must be distinct."""
        matches = pc.index_in(self._known, value_set=words)
        indices = np.full(len(words), -1)
        indices[np.asarray(matches.drop_null())] = np.flatnonzero(
            np.asarray(matches.is_valid())
        )
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words).to_arrow()]
        )
        self._known = pa.concat_arrays([self._known, new_words])
        return indices

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words in delimited batches, which is a third faster than one at a time."""
        delimited = pc.binary_join_element_wise(words.cast(pa.string()), _MARK, " ")
        offsets = [*range(0, len(words), _WORDS_PER_LINE), len(words)]
        ids = (
            super()
            .encode(pc.binary_join(pa.ListArray.from_arrays(offsets, delimited), " "))
            .values
        )
        delimiter_ids = super().encode(pa.array([_MARK])).values
        word_ends = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(word_ends) != len(words):
            return super().encode(words)
        return Ragged(np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1)
