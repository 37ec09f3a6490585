"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting reduces
to solving fixed-size normal equations. Each task computes partial sums over its partition and Spark
aggregates them. Every labelled row is used, and only aggregates are collected to the driver.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeledger.frames import summarize
from codeledger.llm.arrays import Ragged
from codeledger.llm.steps import fits_broadcast, checkpoint_to_storage
from codeledger.llm.words import hash_ngrams, hash_words, slice_bounds, to_utf8_buffer

N_FEATURES = 384
RIDGE_PENALTY = 1.0
QUALITY_THRESHOLD = 0.5
# Bin width used to group ridge scores for calibration.
CALIBRATION_STEP = 1 / 256

# Unlisted bytes, mostly parts of non-ASCII letters, fall into one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = bytes(
    next(
        (n for n, members in enumerate(_BYTE_CLASSES) if chr(byte) in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
N_STATISTICS = len(_BYTE_CLASSES) + 6
# Clip statistics to this many standard deviations from their mean.
_CLIP = 5.0
_MIN_STDDEV = 0.05


class KernelFeatures(NamedTuple):
    """Maps statistics to features whose dot products approximate a Gaussian kernel."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def of(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip((statistics - self.mean) / self.deviation, -_CLIP, _CLIP)
        return np.cos(z_scores @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


class QualityModel(NamedTuple):
    features: KernelFeatures
    weights: np.ndarray
    base_rate: float
    # Non-decreasing calibration curve that maps ridge scores to probabilities.
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, texts: Column | str) -> Column:
        """Return the probability that each text is high quality. Nulls are scored as empty text."""

        @F.arrow_udf("double")
        def quality_score(values: pa.Array) -> pa.Array:
            scores = (
                self.base_rate
                + self.features.of(compute_text_statistics(values)) @ self.weights
            )
            return pa.array(np.interp(scores, self.knots, self.probabilities))

        # Mark the UDF nondeterministic so that filtering on the score does not evaluate it twice.
        return quality_score.asNondeterministic()(texts)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = N_FEATURES,
    ridge_penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels`` (``doc_id, quality`` of 0 or 1) from document text only.

    Labels with a null id, a null quality or no matching document are ignored. Multiple labels for
    an id are averaged and applied to every row with that id. With no labels, every text scores 0.5.
    """

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return Ragged(
            compute_text_statistics(texts).ravel(), np.full(len(texts), N_STATISTICS)
        ).to_arrow()

    targets = summarize(
        labels.filter("quality IS NOT NULL"), ["doc_id"], "avg(quality) AS target"
    )
    targets = checkpoint_to_storage(targets, "quality-labels")
    texts = docs.select("doc_id", "text")
    stats_col = statistics_udf("text").alias("statistics")
    if fits_broadcast(targets, "48"):
        examples = texts.join(F.broadcast(targets), "doc_id").select(
            stats_col, "target"
        )
    else:
        # Compute statistics for all documents before the join to avoid shuffling their text.
        examples = (
            texts.select("doc_id", stats_col).join(targets, "doc_id").drop("doc_id")
        )
    examples = checkpoint_to_storage(examples, "quality-examples")

    columns = [f"statistics[{n}]" for n in range(N_STATISTICS)]
    base_rate, mean, stddev = examples.selectExpr(
        "coalesce(avg(target), 0.5D)",
        f"array({', '.join(f'coalesce(avg({column}), 0)' for column in columns)})",
        f"array({', '.join(f'coalesce(stddev_pop({column}), 0)' for column in columns)})",
    ).first()
    rng = np.random.default_rng(seed)
    features = KernelFeatures(
        np.array(mean),
        np.maximum(stddev, _MIN_STDDEV),
        rng.normal(scale=N_STATISTICS**-0.5, size=(N_STATISTICS, n_features)),
        rng.uniform(0, 2 * np.pi, n_features),
    )
    equations = _build_normal_equations(examples, features, base_rate)
    inverse = np.linalg.inv(equations[:, :-1] + ridge_penalty * np.eye(n_features))
    weights = inverse @ equations[:, -1]
    curve = _fit_calibration_curve(examples, features, base_rate, weights, inverse)
    return QualityModel(features, weights, base_rate, *curve)


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows whose text scores at least ``QUALITY_THRESHOLD``, preserving all columns."""
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of length, character class and repetition statistics per full text."""
    parts = [
        _compute_batch_statistics(texts.slice(*bounds))
        for bounds in slice_bounds(texts)
    ]
    return np.concatenate([np.empty((0, N_STATISTICS)), *parts])


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit the closest non-decreasing sequence to ``values`` using pool adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values.tolist(), weights.tolist()):
        size = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight = weight + prev_weight
            size = size + prev_size
        pools.append((mean, weight, size))
    return np.repeat([pool[0] for pool in pools], [pool[2] for pool in pools])


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(texts)
    n_bytes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bins = np.repeat(np.arange(len(texts)) * n_classes, n_bytes)
    bins += np.frombuffer(data.translate(_CLASS_OF_BYTE), np.uint8)
    class_counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    words = hash_words(texts)
    row_ids = words.owners()
    trigrams = hash_ngrams(words, 3)
    is_repeat = (words.values[1:] == words.values[:-1]) & (row_ids[1:] == row_ids[:-1])
    return np.column_stack(
        [
            np.sqrt(class_counts / n_bytes[:, None]),
            1 / np.log2(words.counts + 2),
            np.log(n_bytes / np.maximum(words.counts, 1)),
            np.log(words.distinct().counts + 2) / np.log(words.counts + 2),
            (trigrams.distinct().counts + 1) / (trigrams.counts + 1),
            np.bincount(row_ids[1:][is_repeat], minlength=len(texts))
            / np.maximum(words.counts, 1),
        ]
    )


def _featurize_batches(
    batches: Iterable[pa.RecordBatch], features: KernelFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        statistics = np.asarray(batch["statistics"].flatten()).reshape(-1, N_STATISTICS)
        yield features.of(statistics), np.asarray(batch["target"])


def _build_normal_equations(
    examples: DataFrame, features: KernelFeatures, base_rate: float
) -> np.ndarray:
    """Return the augmented Gram matrix ``[X.T @ X | X.T @ y]``, where y is the centred target."""
    n_features = len(features.phases)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features + 1))
        for rows, targets in _featurize_batches(batches, features):
            total += rows.T @ np.column_stack([rows, targets - base_rate])
        # The Gram matrix is symmetric, so emit only the upper triangle.
        flat_indices = np.flatnonzero(np.triu(total))
        yield pa.record_batch({"cell": flat_indices, "value": total.flat[flat_indices]})

    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, value double")
    sums = summarize(partial_sums, ["cell"], "sum(value) AS value").toArrow()
    equations = np.zeros((n_features, n_features + 1))
    equations.flat[np.asarray(sums["cell"])] = np.asarray(sums["value"])
    equations[:, :-1] += np.triu(equations[:, :-1], 1).T
    return equations


def _fit_calibration_curve(
    examples: DataFrame,
    features: KernelFeatures,
    base_rate: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the isotonic calibration curve to leave-one-out scores."""

    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, targets in _featurize_batches(batches, features):
            leverage = np.einsum("ij,ij->i", rows @ inverse, rows)
            scores = targets - (targets - base_rate - rows @ weights) / (1 - leverage)
            bins = np.rint(np.clip(scores, -1, 2) / CALIBRATION_STEP).astype(np.int64)
            yield pa.record_batch({"step": bins, "target": targets})

    scored = examples.mapInArrow(score_leave_one_out, "step bigint, target double")
    bin_stats = sorted(summarize(scored, ["step"], "avg(target)", "count(*)").collect())
    bins, rates, counts = np.array(bin_stats or [(0, base_rate, 1)]).T
    return bins * CALIBRATION_STEP, isotonic_regression(rates, counts)
