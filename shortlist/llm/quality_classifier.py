"""A document quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as positives.

The corpus is a mixture of positive (high-quality) and negative (low-quality) text. Given the class prior, the negative
risk equals the risk on the corpus minus the prior-weighted risk on the trusted documents. A flexible model can drive
this difference below zero by overfitting the trusted documents, so it is clamped at zero: Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The prior is estimated as in Garg et al.,
"Mixture Proportion Estimation and PU Learning" (2021).

Each text is converted to a small feature vector once. Each training iteration then aggregates over all the vectors.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from shortlist.llm import corpus
from shortlist.llm.label_model import sigmoid
from shortlist.workspace import materialize, add_package_to_worker_path

ACCEPT_THRESHOLD = 0.7
# L2 regularisation strength, scaled by each feature's variance and divided by the number of trusted documents.
RIDGE = 30.0
MAX_STEPS = 25

_LOWER, _UPPER, _DIGIT, _SPACE, _NEWLINE, _PUNCTUATION, _SYMBOL = range(7)
_N_CLASSES = 7
_N_FEATURES = _N_CLASSES**2 + 11
_N_BINS = 400


@cache
def _character_classes() -> np.ndarray:
    """Return the character class of each BMP code point. Higher code points map to the last entry, a symbol."""

    def classify_character(character: str) -> int:
        category = unicodedata.category(character)
        if character.isspace():
            return _NEWLINE if character == "\n" else _SPACE
        if category[0] in "LM":
            return _UPPER if category in ("Lu", "Lt") else _LOWER
        if category[0] == "N":
            return _DIGIT
        return (
            _PUNCTUATION
            if category[0] == "P" and character not in "#%&*@\\_"
            else _SYMBOL
        )

    return np.array(
        [classify_character(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute character-class bigram frequencies and lexical diversity features for each UTF-8 text.

    All features are language-independent. The first is an intercept of 1; a text without words gets an all-zero vector.
    """
    features = np.zeros((len(texts), _N_FEATURES), np.float32)
    encoded_texts, vocabulary = corpus.dictionary_encode_words(texts)
    word_lengths = np.minimum(pc.binary_length(vocabulary).to_numpy(), 16)
    for row, text, word_ids in zip(features, corpus.decoded(texts), encoded_texts):
        if not (n := len(word_ids)):
            continue
        classes = _character_classes().take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32), mode="clip"
        )
        class_bigram_freqs = np.bincount(
            classes[:-1] * _N_CLASSES + classes[1:], minlength=_N_CLASSES**2
        ) / (len(classes) - 1)
        length_freqs = np.bincount(word_lengths[word_ids], minlength=17) / n
        # A single sort of the packed word bigrams gives both word counts and duplicate bigrams.
        bigrams = np.sort(
            word_ids.astype(np.int64) << 32 | np.append(word_ids[1:], len(vocabulary))
        )
        word_counts = np.diff(
            np.flatnonzero(np.diff(bigrams >> 32, prepend=-1, append=-1))
        )
        lines = text.split("\n")
        stats = [
            np.log(n) / 10,
            n**-0.5,
            length_freqs[1],
            length_freqs[2:5].sum(),
            length_freqs[12:].sum(),
        ]
        stats += [
            1 - len(word_counts) / n,
            (word_counts.max() - 1) / n,
            1 - len(set(lines)) / len(lines),
        ]
        stats += [
            np.count_nonzero(bigrams[1:] == bigrams[:-1]) / n,
            np.count_nonzero(word_ids[1:] == word_ids[:-1]) / n,
        ]
        row[:] = np.concatenate([[1.0], np.sqrt(class_bigram_freqs), stats])
    return features


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights for ``text_features`` and the class prior, the estimated fraction of high-quality documents."""

    weights: np.ndarray
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column in [0, 1]. Null text and text without words score 0."""
        add_package_to_worker_path(docs.sparkSession)
        return docs.withColumn("score", self._score())

    def accepted(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        add_package_to_worker_path(docs.sparkSession)
        return docs.filter(self._score() >= threshold)

    def _score(self) -> Column:
        weights = self.weights

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            features = np.concatenate(
                [text_features(chunk) for chunk in corpus.split_batch(texts)]
            )
            return pa.array(sigmoid(features @ weights) * features[:, 0])

        return predict_quality(corpus.text_bytes())


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    ridge: float = RIDGE,
) -> QualityModel:
    """Fit a quality model on all ``docs``, using those whose ``doc_id`` is in ``trusted`` as labelled positives.

    ``prior`` is the fraction of high-quality documents and is estimated if omitted. Duplicate rows in ``docs`` each
    count, ``trusted`` is deduplicated, and a null id is never trusted. Texts without words are excluded; all others
    are read in full, regardless of length. With no trusted documents there are no positives to learn from, and the
    model accepts every text that has words. Other columns are ignored.
    """

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = text_features(batch["data"])
        columns = [batch["doc_id"], pa.array(map(bytes, features), pa.binary())]
        return pa.record_batch(columns, ["doc_id", "features"]).filter(
            features[:, 0] > 0
        )

    texts = docs.select(col("doc_id").cast("long"), corpus.text_bytes().alias("data"))
    labels = trusted.select("doc_id", lit(True).alias("is_trusted")).distinct()
    with_labels = corpus.map_batches(
        texts, extract_features, "doc_id bigint, features binary"
    ).join(labels, "doc_id", "left")
    training_df = materialize(
        with_labels.select(
            "features", col("is_trusted").isNotNull().alias("is_trusted")
        ),
        "features",
    )

    weights = np.zeros(_N_FEATURES)
    trusted_loss, corpus_loss = _compute_losses(training_df, weights)
    if not trusted_loss.n:
        weights[0] = 10.0
        return QualityModel(weights, 1.0)
    # The Hessian at zero is a quarter of the second-moment matrix. A variance floor avoids amplifying rare features.
    covariance = 4 * corpus_loss.curvature - np.outer(
        corpus_loss.mean, corpus_loss.mean
    )
    variances = np.diag(np.append(1e-3, np.diag(covariance)[1:] + 1e-2))
    prior = prior or _estimate_prior(
        training_df, trusted_loss, corpus_loss, covariance + variances
    )
    return QualityModel(
        _minimise(
            training_df,
            trusted_loss,
            corpus_loss,
            prior,
            variances * ridge / trusted_loss.n,
        ),
        prior,
    )


@dataclass(frozen=True)
class _Loss:
    """Means over ``n`` documents of the features and of the negative-class loss, its gradient and its Hessian."""

    n: int
    mean: np.ndarray
    value: float
    slope: np.ndarray
    curvature: np.ndarray


def _aggregate_features(
    training_df: DataFrame, summarise: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum a vector-valued function of the feature rows over the trusted documents and over the full corpus."""
    size = len(summarise(np.zeros((0, _N_FEATURES))))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(2 * size)
        for batch in batches:
            features = np.frombuffer(
                b"".join(batch["features"].to_pylist()), np.float32
            ).reshape(-1, _N_FEATURES)
            features = features.astype(np.float64)
            is_trusted = batch["is_trusted"].to_numpy(zero_copy_only=False)
            partial_sums += np.append(
                summarise(features[is_trusted]), summarise(features)
            )
        yield pa.record_batch({"cell": np.arange(2 * size), "value": partial_sums})

    cell_sums = (
        training_df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    totals = np.zeros(2 * size)
    totals[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return totals.reshape(2, size)


def _compute_losses(training_df: DataFrame, weights: np.ndarray) -> list[_Loss]:
    """Compute the logistic loss and its derivatives on the trusted documents and on the full corpus."""

    def sum_loss_terms(features: np.ndarray) -> np.ndarray:
        margins = features @ weights
        probabilities = sigmoid(margins)
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        loss = np.logaddexp(0, margins).sum()
        return np.concatenate(
            [features.sum(axis=0), [loss], probabilities @ features, hessian.ravel()]
        )

    losses = []
    for total in _aggregate_features(training_df, sum_loss_terms):
        mean, value, gradient, hessian = np.split(
            total / max(total[0], 1), np.cumsum([_N_FEATURES, 1, _N_FEATURES])
        )
        losses.append(
            _Loss(
                round(total[0]),
                mean,
                value[0],
                gradient,
                hessian.reshape(_N_FEATURES, -1),
            )
        )
    return losses


def _estimate_prior(
    training_df: DataFrame,
    trusted_loss: _Loss,
    corpus_loss: _Loss,
    covariance: np.ndarray,
) -> float:
    """Estimate the class prior, the fraction of high-quality documents.

    Documents are projected onto the direction that best separates trusted documents from the corpus, where the tail is
    assumed to contain only positives. The prior is the fraction of the corpus in that tail divided by the fraction of
    trusted documents in it. The tail cutoff is chosen by minimising an upper confidence bound.
    """
    direction = np.linalg.solve(covariance, trusted_loss.mean - corpus_loss.mean)
    direction /= np.sqrt(direction @ covariance @ direction) or 1
    centre = trusted_loss.mean @ direction

    def compute_histogram(features: np.ndarray) -> np.ndarray:
        return np.histogram(
            np.arctan(centre - features @ direction), _N_BINS, (-np.pi / 2, np.pi / 2)
        )[0]

    trusted_cdf, corpus_cdf = np.cumsum(
        _aggregate_features(training_df, compute_histogram), axis=1
    ) / [[trusted_loss.n], [corpus_loss.n]]
    error_bound = np.sqrt(np.log(40) / 2) * (trusted_loss.n**-0.5 + corpus_loss.n**-0.5)
    best_bin = np.argmin((corpus_cdf + error_bound) / np.maximum(trusted_cdf, 1e-12))
    return float(np.clip(corpus_cdf[best_bin] / trusted_cdf[best_bin], 0.01, 0.999))


def _minimise(
    training_df: DataFrame,
    trusted_loss: _Loss,
    corpus_loss: _Loss,
    prior: float,
    penalty: np.ndarray,
) -> np.ndarray:
    """Minimise ``positive risk + max(0, negative risk) + penalty`` by Newton's method, starting from the losses at zero.

    The objective is convex but not differentiable where the negative risk is zero. Each step therefore weights the
    negative risk by a multiplier in [0, 1], chosen so that the step doesn't push that risk below zero.
    """
    weights = best_weights = np.zeros(_N_FEATURES)
    best_objective, multiplier = np.inf, 1.0
    for _ in range(MAX_STEPS):
        neg_risk = corpus_loss.value - prior * trusted_loss.value
        objective = (
            prior * (trusted_loss.value - trusted_loss.mean @ weights)
            + max(0, neg_risk)
            + weights @ penalty @ weights / 2
        )
        if objective > best_objective:
            weights = (weights + best_weights) / 2
        else:
            best_weights, best_objective = weights, objective
            pos_gradient = (
                prior * (trusted_loss.slope - trusted_loss.mean) + penalty @ weights
            )
            neg_gradient = corpus_loss.slope - prior * trusted_loss.slope
            hessian = (
                (1 - multiplier) * prior * trusted_loss.curvature
                + multiplier * corpus_loss.curvature
                + penalty
            )
            pos_step, neg_step = np.linalg.solve(
                hessian, np.stack([pos_gradient, neg_gradient], axis=1)
            ).T
            multiplier = np.clip(
                (neg_risk - neg_gradient @ pos_step)
                / max(neg_gradient @ neg_step, 1e-12),
                0,
                1,
            )
            weights = weights - pos_step - multiplier * neg_step
        if (weights - best_weights) @ hessian @ (weights - best_weights) < 1e-4:
            break
        trusted_loss, corpus_loss = _compute_losses(training_df, weights)
    return best_weights
