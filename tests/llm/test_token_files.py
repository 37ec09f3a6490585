"""Lossless round-trip tests for the range coder and token files."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from codeledger.llm.range_coder import CorruptBlockError, decode_block, encode_block
from codeledger.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import documents, edge_case_rows, generate_text, tokenizer_file
from tests.support.compare import assert_same_rows

RANDOM = np.random.default_rng(0)


def bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 300_000), min_size=1),
    st.integers(1, 40),
)
def test_arbitrary_ids_round_trip(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


def test_large_uniform_alphabet_compresses_close_to_entropy():
    assert bits_per_id(RANDOM.integers(0, 1 << 17, 600_000)) < 17.6


def test_order_0_learns_frequencies():
    assert bits_per_id(RANDOM.geometric(0.5, 200_000)) < 2.4


def test_order_1_learns_bigrams():
    assert bits_per_id(np.tile(RANDOM.permutation(4_001), 50)) < 1.5


def test_order_2_learns_trigrams():
    first, second = RANDOM.integers(0, 64, (2, 100_000))
    trigrams = np.column_stack(
        [first, 64 + second, 128 + (first + second) % 64]
    ).ravel()
    shuffled = trigrams.copy()
    shuffled[2::3] = RANDOM.permutation(trigrams[2::3])
    assert bits_per_id(trigrams) < bits_per_id(shuffled) - 1.5


def test_decode_detects_corrupt_blocks():
    block = encode_block(RANDOM.integers(0, 50, 300))
    flipped = (
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupt_block in (b"", block[:-1], *flipped):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_files_match_tokenizer_output_in_order(spark, tmp_path, name, by_word):
    edge_case_text = (
        "It's ΟΔΟΣ İ e \u0301x\u2028y\x85z 12<|endoftext|>'re <|end oftext|>\u3000?!"
    )
    rows = [
        *((n * 7 % 61, generate_text(n, 5 * n)) for n in range(61)),
        (70, edge_case_text),
        *edge_case_rows(),
    ]
    rows.append((30, "the mark \x01 between words\x01"))
    path = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    write_token_files(
        documents(spark, rows), path, tokenizer_file(name), 2, by_word, 2_000
    )

    actual = read_token_files(spark, path).orderBy("start").collect()
    assert spark.read.parquet(path).count() > 16
    assert_same_rows(
        [(row.doc_id, *row.ids) for row in actual],
        [
            (n, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
            for n, text in rows
        ],
    )
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    for row in actual:
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_path, 2, by_word=True
        )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, tmp_path):
    # The first document intentionally contains invalid UTF-8.
    docs = spark.sql(
        "FROM VALUES (1, string(X'61FF')), (2, 'a\ufffd') AS docs(doc_id, text)"
    )
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), 2, by_word=True)
    invalid_row, replacement_row = read_token_files(spark, path).collect()
    assert invalid_row.ids == replacement_row.ids


def test_empty_input_writes_empty_files(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, []), path, tokenizer_file("word_bpe_49k.json"), 2
    )
    assert read_token_files(spark, path).collect() == []


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path):
    valid_path = str(tmp_path / "good")
    corrupt_path = str(tmp_path / "bad")
    docs = documents(spark, [(1, generate_text(1, 99))])
    write_token_files(docs, valid_path, tokenizer_file("word_bpe_49k.json"), 2)
    # Intentionally corrupt the block by overwriting two bytes.
    corrupt_expr = "overlay(block PLACING X'0102' FROM 40) AS block"
    spark.read.parquet(valid_path).selectExpr(
        "* EXCEPT (block)", corrupt_expr
    ).write.parquet(corrupt_path)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, corrupt_path, with_ids=False).collect()
