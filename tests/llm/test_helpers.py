"""Test the array, word and position helpers against plain Python reference implementations."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from codeledger.frames import local_frame
from codeledger.llm.arrays import Ragged
from codeledger.llm.positions import join_points_to_intervals, running_total
from codeledger.llm.words import hash_words, slice_bounds
from tests.llm.corpora import split_words
from tests.support.compare import assert_rows

_PIECES = st.sampled_from(
    ["a", "A", "é", "É", "\0", " ", "\n", "\x1c", "abcdefgh", "z" * 47]
)


@settings(deadline=None)
@given(st.lists(st.none() | st.lists(_PIECES).map("".join)))
def test_hashes_match_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert hashed.counts.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    hashes = hashed.values.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 5))))
def test_distinct_removes_duplicates_within_each_row(rows):
    distinct = Ragged.from_arrow(pa.array(rows, pa.list_(pa.int64()))).distinct()
    assert distinct.to_arrow().to_pylist() == [sorted(set(row)) for row in rows]


def test_slices_cover_every_text_once():
    bounds = list(slice_bounds(pa.array(["ab", None, "c" * 50, "", "def", "ghi"]), 4))
    assert len(bounds) > 1
    assert [row for start, n in bounds for row in range(start, start + n)] == list(
        range(6)
    )


def test_running_total_accumulates_across_buckets(spark, no_broadcast):
    rows = [
        (group, n, n % 7) for group in ("hot", None) for n in range(200 if group else 5)
    ]
    df = local_frame(spark, rows, {"part": "string", "n": "bigint", "size": "bigint"})
    expected = [(*row, sum(k % 7 for k in range(row[1]))) for row in rows]
    assert_rows(
        running_total(df, "before", "size", ["part"], "n DIV 9", ["n"]), expected
    )


def test_joins_points_to_containing_intervals(spark):
    sizes = [1, 0, 300, 1, 1, 0, 40]
    rows = zip(range(7), accumulate(sizes, initial=0), sizes)
    intervals = local_frame(
        spark, rows, dict.fromkeys(["name", "first_point", "n_points"], "int")
    )
    actual = join_points_to_intervals(
        spark.range(343).toDF("point"), intervals, "name", 343
    )
    assert_rows(actual, enumerate(np.repeat(range(7), sizes).tolist()))
