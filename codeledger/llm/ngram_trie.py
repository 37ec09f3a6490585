"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

The trie stores n-grams in reverse: the predicted word w, then the preceding word v, then u. The
model uses hierarchical Dirichlet smoothing (MacKay and Peto, 1995) over an add-one unigram p(w):

    P(w | u, v) = (p(w) + a(v) c(v, w) + b(v) c(u, v, w)) / (1 + a(v) c(v) + b(v) c(u, v))

The numerator depends only on n-grams ending in w, and the denominator only on those ending in v.
Each node therefore stores the numerator as ``mass`` and the next token's denominator as
``backoff``. Shards are independent, and scoring a text takes one trie traversal per token.
"""

from typing import NamedTuple

import numpy as np

from codeledger.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    run_lengths,
    run_starts,
    hashes_to_buckets,
)
from codeledger.llm.succinct import (
    Arrays,
    EliasFano,
    PackedIntegers,
    pack_integers,
    pack_elias_fano,
)

# Marks both the start and the end of a text.
BOUNDARY_TOKEN = 0
# Words missing from the lexicon are encoded as their hash with this bit set.
RARE_WORD_FLAG = 1 << 62
# Logarithms are quantized to this many steps per power of ten.
STEPS_PER_DECADE = 64


class Trigrams(NamedTuple):
    """Trigrams as word codes, each either a lexicon index or the hash of a rare word."""

    u: np.ndarray
    v: np.ndarray
    w: np.ndarray


class Lexicon(NamedTuple):
    """Data shared by all shards: the common words and the n-grams too frequent for one shard."""

    n_tokens: int
    n_types: int
    n_shards: int
    prior_strength: float
    # The boundary token, then the common words by descending count. The first ``n_hot`` are hot.
    words: np.ndarray
    counts: np.ndarray
    n_hot: int
    # Hot bigrams, encoded as w << 32 | v and sorted.
    hot_pairs: np.ndarray
    hot_pair_counts: np.ndarray

    def shards_of(self, trigrams: Trigrams) -> np.ndarray:
        """Assign each trigram to a shard by hashing its shortest suffix that is not a hot key."""
        hashes = mix64(trigrams.w)
        hot_idx = np.flatnonzero(trigrams.w < self.n_hot)
        hashes[hot_idx] = mix64(
            hashes[hot_idx] * GOLDEN_GAMMA + trigrams.v[hot_idx].view(np.uint64)
        )
        hot_idx = hot_idx[trigrams.v[hot_idx] < self.n_hot]
        pairs = trigrams.w[hot_idx] << 32 | trigrams.v[hot_idx]
        hot_idx = hot_idx[
            np.append(self.hot_pairs, -1)[np.searchsorted(self.hot_pairs, pairs)]
            == pairs
        ]
        hashes[hot_idx] = mix64(
            hashes[hot_idx] * GOLDEN_GAMMA + trigrams.u[hot_idx].view(np.uint64)
        )
        return hashes_to_buckets(hashes, self.n_shards)

    def unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.n_tokens + self.n_types + 1)

    def count_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a(v) and b(v) for each common word, plus a final entry for all rare words.

        A frequent word has many distinct successors, so its priors are stronger (Heaps' law).
        """
        counts = np.append(self.counts, self.counts[-1]).clip(1)
        bigram_weights = 1 / (self.prior_strength * counts**0.75)
        trigram_weights = (1 + bigram_weights * counts) / (
            self.prior_strength * counts**0.5
        )
        trigram_weights[BOUNDARY_TOKEN] = 0
        return bigram_weights, trigram_weights


class LookupResult(NamedTuple):
    """Per trigram: the count of w and the quantized log values of the longest matching suffix."""

    count: np.ndarray
    mass: np.ndarray
    backoff: np.ndarray


def build_trie(trigrams: Trigrams, counts: np.ndarray, lexicon: Lexicon) -> Arrays:
    """Build a shard's arrays from counts of ``trigrams``, which may repeat and are modified in place."""
    n_common = len(lexicon.words)
    rare_codes = np.sort(
        np.concatenate([codes[codes >= RARE_WORD_FLAG] for codes in trigrams])
    )
    rare_codes = rare_codes[run_starts(rare_codes)]
    for codes in trigrams:
        rare_idx = np.flatnonzero(codes >= RARE_WORD_FLAG)
        codes[rare_idx] = n_common + np.searchsorted(rare_codes, codes[rare_idx])

    # Hot words and pairs are replicated to every shard with their global counts.
    pairs, pair_idx = _union_with_inverse(
        trigrams.w << 32 | trigrams.v, lexicon.hot_pairs
    )
    pair_counts = np.bincount(pair_idx, counts, len(pairs))
    pair_counts[np.searchsorted(pairs, lexicon.hot_pairs)] = lexicon.hot_pair_counts
    words, word_idx = _union_with_inverse(pairs >> 32, np.arange(lexicon.n_hot))
    word_counts = np.bincount(word_idx, pair_counts, len(words))
    word_counts[: lexicon.n_hot] = lexicon.counts[: lexicon.n_hot]
    triples, triple_idx = np.unique(pair_idx << 32 | trigrams.u, return_inverse=True)
    triple_counts = np.bincount(triple_idx, counts, len(triples))
    del pair_idx, triple_idx

    bigram_weights, trigram_weights = lexicon.count_weights()
    w = np.minimum(words, n_common)
    v = np.minimum(pairs & 0xFFFFFFFF, n_common)
    word_mass = lexicon.unigram_probability(word_counts)
    word_denominator = 1 + bigram_weights[w] * word_counts
    pair_mass = word_mass[word_idx] + bigram_weights[v] * pair_counts
    pair_denominator = (
        word_denominator[word_idx] + trigram_weights[w][word_idx] * pair_counts
    )
    parents = triples >> 32
    triple_mass = pair_mass[parents] + trigram_weights[v][parents] * triple_counts

    min_log_mass = _quantize_log10(lexicon.unigram_probability(np.zeros(1)))
    node_values = {
        "words.count": pack_integers(word_counts),
        "words.mass": pack_integers(_quantize_log10(word_mass) - min_log_mass),
        "pairs.mass": pack_integers(_quantize_log10(pair_mass) - min_log_mass),
        "triples.mass": pack_integers(_quantize_log10(triple_mass) - min_log_mass),
        "words.backoff": pack_integers(_quantize_log10(word_denominator)),
        "pairs.backoff": pack_integers(_quantize_log10(pair_denominator)),
    }
    del pair_counts, pair_mass, pair_denominator, triple_counts, triple_mass
    return {
        **node_values,
        **pack_elias_fano("rare", rare_codes - RARE_WORD_FLAG),
        **_pack_level("words", np.zeros(len(words), np.int64), words, 1),
        **_pack_level("pairs", word_idx, pairs & 0xFFFFFFFF, len(words)),
        **_pack_level("triples", parents, triples & 0xFFFFFFFF, len(pairs)),
    }


class Trie:
    def __init__(self, arrays: Arrays, lexicon: Lexicon):
        self._arrays, self._lexicon = arrays, lexicon
        self._rare = EliasFano(arrays, "rare")
        self._levels = {
            name: _TrieLevel(arrays, name) for name in ("words", "pairs", "triples")
        }

    def look_up(self, trigrams: Trigrams) -> LookupResult:
        results = {
            field: np.zeros(len(trigrams.w), np.int64) for field in LookupResult._fields
        }
        matched_idx = np.arange(len(trigrams.w))
        nodes = np.zeros(len(trigrams.w), np.int64)
        for (name, level), codes in zip(self._levels.items(), reversed(trigrams)):
            nodes, found = level.children(nodes, self._ids(codes[matched_idx]))
            matched_idx = matched_idx[found]
            nodes = nodes[found]
            for field, values in results.items():
                if f"{name}.{field}" in self._arrays:
                    values[matched_idx] = PackedIntegers(
                        self._arrays[f"{name}.{field}"]
                    )[nodes]
        min_log_mass = _quantize_log10(self._lexicon.unigram_probability(np.zeros(1)))
        return LookupResult(
            results["count"], results["mass"] + min_log_mass, -results["backoff"]
        )

    def _ids(self, codes: np.ndarray) -> np.ndarray:
        """Map rare word codes to shard-local ids. Unknown words get an id that matches no node."""
        rare_idx = np.flatnonzero(codes >= RARE_WORD_FLAG)
        positions, found = self._rare.successor(codes[rare_idx] - RARE_WORD_FLAG)
        codes[rare_idx] = len(self._lexicon.words) + np.where(
            found, positions, self._rare.size
        )
        return codes


class _TrieLevel:
    def __init__(self, arrays: Arrays, name: str):
        self._pointers = EliasFano(arrays, f"{name}.pointers")
        self._ids = EliasFano(arrays, f"{name}.ids")

    def children(
        self, parents: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each id in its parent's child range, offset by the value preceding that range."""
        start = self._pointers[parents]
        end = self._pointers[parents + 1]
        positions, found = self._ids.successor(self._ids[start] + ids + 1)
        return positions - 1, found & (positions <= end)


def _pack_level(
    name: str, parents: np.ndarray, ids: np.ndarray, n_parents: int
) -> Arrays:
    """Encode nodes sorted by parent and id, offsetting each sibling group to keep ids increasing."""
    group_starts = run_starts(parents)
    group_sizes = run_lengths(group_starts, len(ids))
    id_offsets = np.repeat(
        counts_to_offsets(ids[group_starts + group_sizes - 1] + 1)[:-1], group_sizes
    )
    return {
        **pack_elias_fano(
            f"{name}.pointers",
            counts_to_offsets(np.bincount(parents, minlength=n_parents)),
        ),
        **pack_elias_fano(f"{name}.ids", np.concatenate([[0], id_offsets + ids + 1])),
    }


def _union_with_inverse(
    keys: np.ndarray, extra_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted union of both arrays and the indices of ``keys`` in it."""
    union, inverse = np.unique(np.concatenate([keys, extra_keys]), return_inverse=True)
    return union, inverse[: len(keys)]


def _quantize_log10(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) * STEPS_PER_DECADE).astype(np.int64)
