"""Tests that the sharded, compressed language model matches a count-based reference model."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codeledger.llm.array_files import mmap_arrays, write_arrays
from codeledger.llm.language_model import (
    PRIOR_STRENGTH,
    score_texts,
    train_language_model,
)
from codeledger.llm.ngram_trie import STEPS_PER_DECADE
from codeledger.llm.succinct import (
    EliasFano,
    PackedIntegers,
    pack_integers,
    pack_elias_fano,
    pack_varints,
    unpack_varints,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text, split_words
from tests.support.compare import assert_rows

END = " "
NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 2**20) | st.integers(0, 2**63 - 1)
)


class ReferenceModel:
    """In-memory trigram model with hierarchical Dirichlet smoothing."""

    def __init__(self, texts: list[str | None]):
        trigrams = [gram for text in texts for gram in self.trigrams(text)]
        self.counts = Counter(gram[start:] for gram in trigrams for start in range(3))
        self.n_tokens = len(trigrams)
        self.words = {w for _, _, w in trigrams}

    @staticmethod
    def trigrams(text: str | None) -> list[tuple]:
        tokens = [END, END, *split_words(text), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def base(self, w: str) -> float:
        return (self.counts[w,] + 1) / (self.n_tokens + len(self.words) + 1)

    def probability(self, u: str, v: str, w: str) -> float:
        c, v_count = self.counts, max(self.counts[v,], 1)
        alpha2 = PRIOR_STRENGTH * v_count**0.75
        alpha3 = PRIOR_STRENGTH * v_count**0.5
        bigram = (c[v, w] + alpha2 * self.base(w)) / (c[v,] + alpha2)
        return (
            bigram if v == END else (c[u, v, w] + alpha3 * bigram) / (c[u, v] + alpha3)
        )


@settings(deadline=None)
@given(NUMBERS, NUMBERS)
def test_succinct_sequences_round_trip_and_find_successors(values, targets):
    values, targets = np.array(values, np.int64), np.array(targets + values, np.int64)
    indices = np.arange(len(values))
    sorted_values = np.sort(values)
    assert np.array_equal(unpack_varints(pack_varints(values)[0]), values)
    assert np.array_equal(PackedIntegers(pack_integers(values))[indices], values)
    sequence = EliasFano(pack_elias_fano("numbers", sorted_values), "numbers")
    assert np.array_equal(sequence[indices], sorted_values)
    positions, is_match = sequence.successor(targets)
    assert np.array_equal(positions, np.searchsorted(sorted_values, targets))
    assert np.array_equal(is_match, np.isin(targets, values))


def test_elias_fano_is_near_size_bound_and_reads_are_zero_copy(tmp_path):
    arrays = pack_elias_fano("numbers", np.arange(0, 256_000_000, 256))
    assert sum(array.nbytes for array in arrays.values()) * 8 < 10.1 * 1_000_000
    write_arrays(f"file:{tmp_path}/a b/numbers.arrow", arrays)
    mapped = mmap_arrays(f"{tmp_path}/a b/numbers.arrow")
    assert not any(
        array.flags.owndata or array.flags.writeable for array in mapped.values()
    )
    assert EliasFano(mapped, "numbers")[np.array([999_999])] == [255_999_744]


def training_rows() -> list[tuple]:
    skewed_rows = [
        (n, f"{generate_text(n, 9)} of the {generate_text(-n, 3)} Of The " * 3)
        for n in range(100, 400)
    ]
    return [
        *((n, generate_text(n, 3 * n)) for n in range(60)),
        *skewed_rows,
        *edge_case_rows(),
    ]


def test_scores_match_reference_within_quantization_error(spark, tmp_path):
    rows = training_rows()
    lexicon = train_language_model(
        documents(spark, rows), str(tmp_path), shard_tokens=7_000
    )
    reference = ReferenceModel([text for _, text in rows])
    assert (lexicon.n_tokens, lexicon.n_types) == (
        reference.n_tokens,
        len(reference.words),
    )
    assert lexicon.n_shards > 10 and len(lexicon.hot_pairs) > 0

    rows += [
        (500 + n, generate_text(f"unseen {n}", 50) + " zz zz of the zz")
        for n in range(20)
    ]
    rows += [(600, "zz " * 5_000)]
    expected = []
    for doc_id, text in rows:
        grams = reference.trigrams(text)
        base = sum(log10(reference.base(w)) for _, _, w in grams)
        score = sum(log10(reference.probability(*gram)) for gram in grams)
        expected.append(
            (
                doc_id,
                len(grams),
                sum(g[2] in reference.words for g in grams),
                base,
                score,
            )
        )

    def sort_key(row: tuple) -> tuple:
        return str(row[0]), row[3]

    actual = score_texts(documents(spark, rows), str(tmp_path)).collect()
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert row[:3] == expected_row[:3]
        assert row.base_score == pytest.approx(expected_row[3], rel=1e-9)
        assert row.score == pytest.approx(
            expected_row[4], abs=row.n_tokens / STEPS_PER_DECADE
        )


def test_high_frequency_trigram_score_matches_reference(spark, tmp_path):
    rows = [(1, "see the end")] * 20_000 + [(2, "end " * 100_000)]
    train_language_model(documents(spark, rows), str(tmp_path))
    reference = ReferenceModel([text for _, text in rows])
    expected = sum(
        log10(reference.probability(*gram))
        for gram in reference.trigrams("see the end")
    )
    actual = score_texts(documents(spark, rows[:1]), str(tmp_path)).first()
    assert actual.score == pytest.approx(expected, abs=4 / STEPS_PER_DECADE)


def test_scores_are_independent_of_shard_size(spark, tmp_path):
    docs = documents(spark, training_rows())
    results = []
    for shard_tokens in (5_000, 1 << 20):
        model_dir = str(tmp_path / str(shard_tokens))
        lexicon = train_language_model(
            docs, model_dir, 20.0, shard_tokens, max_common_words=300
        )
        assert len(lexicon.words) <= 301 < lexicon.n_types
        results.append(score_texts(docs.repartition(shard_tokens % 7), model_dir))
    assert_rows(results[0], results[1].collect())
    assert results[0].filter("n_known != n_tokens").isEmpty()


def test_next_word_probabilities_sum_to_one():
    reference = ReferenceModel([text for _, text in training_rows()[:100]])
    for u, v in [(END, END), ("of", "the"), ("zz", "the"), ("the", "zz")]:
        total = sum(
            reference.probability(u, v, w) for w in [*reference.words, "unknown"]
        )
        assert total == pytest.approx(1)


def test_word_order_affects_scores_of_unseen_texts(spark, tmp_path):
    phrases = [generate_text(n, 6) for n in range(30)]
    rows = [
        (n, " ".join(phrases[(n * k + k * k) % 30] for k in range(8)))
        for n in range(200)
    ]
    train_language_model(documents(spark, rows), str(tmp_path))
    fluent_text = " ".join(phrases[::-1])
    unseen_df = documents(
        spark, [(1, fluent_text), (2, " ".join(fluent_text.split()[::-1]))]
    )
    fluent_row, reversed_row = (
        score_texts(unseen_df, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert (
        fluent_row.score
        > fluent_row.base_score
        == reversed_row.base_score
        > reversed_row.score
    )


def test_handles_empty_corpus_and_refuses_to_overwrite_model(spark, tmp_path):
    train_language_model(documents(spark, []), str(tmp_path))
    assert_rows(
        score_texts(documents(spark, [(1, "a b")]), str(tmp_path)),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert score_texts(documents(spark, []), str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, []), str(tmp_path))
