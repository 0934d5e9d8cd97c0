"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted texts and the unlabelled corpus.

Given the class prior, the negative-class risk is the risk on the corpus minus the prior-weighted risk on the trusted
texts. Overfitting can make that estimate negative, so it is clamped at zero (Kiryo et al., 2017):

    risk = prior * E_trusted[loss(+)] + max(0, E_corpus[loss(-)] - prior * E_trusted[loss(-)])

With logistic loss this is the maximum of two convex functions, which Newton's method minimises in a few iterations.
Each iteration scans all documents and collects only aggregates whose size depends on the number of features.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, lit

from onblocks.errors import JobError
from onblocks.llm.arrays import Texts, to_list_array
from onblocks.llm.corpus import materialize, text_bytes

# The relative frequency of each byte class in a text is a feature.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+=^`~",
    "<>[\\]{|}",
    "/@_",
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES] for byte in range(256)], np.float64
)
N_FEATURES = len(_BYTE_CLASSES) + 8

# Smoothing terms added to the denominators, so that a single character cannot dominate a very short text.
_PADDING_BYTES, _PADDING_WORDS = 20, 3

# With fewer trusted texts than weights, the model would overfit and reject other good texts.
MIN_TRUSTED_DOCUMENTS = N_FEATURES + 1

_SCORE_BINS = 512
_ROWS_PER_TASK = 2**16
_MAX_PASSES = 40


@dataclass(frozen=True)
class QualityModel:
    """A linear model's feature weights and intercept, with the class prior used in training."""

    weights: np.ndarray
    prior: float

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text is high quality. Null text is scored as empty."""
        weights = self.weights

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    (extract_text_features(Texts.of(texts)) * weights[:-1]).sum(axis=1)
                    + weights[-1]
                )
            )

        return arrow_udf(predict_proba, "double")(text_bytes(text_col))


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return one row of language-agnostic features per text: byte class frequencies, word statistics and repetition."""
    compress = zstandard.ZstdCompressor(level=1).compress
    features = np.empty((len(texts), N_FEATURES))
    for row, text in zip(features, texts):
        words, lines = text.split(), text.splitlines()
        n_bytes = len(text) + _PADDING_BYTES
        n_words = len(words) + _PADDING_WORDS
        word_counts = Counter(words)
        row[: len(_BYTE_CLASSES)] = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
            / n_bytes
        )
        row[len(_BYTE_CLASSES) :] = (
            math.log(n_words),
            math.log(n_bytes / n_words),
            math.log(len(word_counts) + _PADDING_WORDS) / math.log(n_words),
            (max(word_counts.values(), default=1) - 1) / n_words,
            sum(map(operator.eq, words, words[1:])) / n_words,
            (len(lines) - len(set(lines))) / (len(lines) + 1),
            max(0, len(text) - len(compress(text))) / n_bytes,
            _PADDING_WORDS / n_words,
        )
    return features


def train_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    ridge: float = 3.0,
) -> QualityModel:
    """Train on all documents, using those whose doc_id is in `trusted` as positive examples.

    `prior` is the fraction of good documents and is estimated if omitted. `ridge` is the L2 penalty on the standardised
    weights, scaled down as the number of trusted texts grows. Duplicate documents each count, trusted ids are
    deduplicated, and null ids are never trusted. With fewer than MIN_TRUSTED_DOCUMENTS trusted documents, training is
    skipped and every text scores 0.5. The score depends only on `text`.
    """
    if prior is not None and not 0 < prior < 1:
        raise JobError("the share of good documents must lie between 0 and 1")
    examples = _build_training_examples(documents, trusted)
    n_rows, n_trusted = examples.agg(count("*"), count_if("trusted")).first()
    if n_trusted < MIN_TRUSTED_DOCUMENTS:
        return QualityModel(np.zeros(N_FEATURES + 1), prior or 0.5)
    examples = examples.coalesce(
        max(
            documents.sparkSession.sparkContext.defaultParallelism,
            n_rows // _ROWS_PER_TASK,
        )
    )

    moments = _sum_over_batches(
        examples,
        lambda x, labels: np.vstack([x.T @ x / n_rows, labels @ x / n_trusted]),
    )
    scaler = _build_standardisation_matrix(moments[:-1])
    penalty = np.diag([*[ridge / n_trusted + 1e-3] * N_FEATURES, 1e-6])
    if prior is None:
        # A least-squares fit of the trusted-to-corpus density ratio ranks texts without needing the prior.
        ratio_weights = np.linalg.solve(
            scaler.T @ moments[:-1] @ scaler + 10 * penalty, moments[-1] @ scaler
        )
        prior = _estimate_prior(examples, scaler @ ratio_weights)

    def evaluate_risks(weights: np.ndarray) -> np.ndarray:
        return _sum_over_batches(
            examples,
            lambda x, labels: _compute_risks(
                x @ scaler, weights, labels * prior / n_trusted, 1 / n_rows
            ),
        )

    return QualityModel(scaler @ _minimise_risk(evaluate_risks, penalty), prior)


def _build_training_examples(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = extract_text_features(Texts.of(batch["text"])).astype(np.float32)
            feature_lists = to_list_array(
                features.reshape(-1), np.arange(len(batch) + 1) * N_FEATURES
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "features": feature_lists}
            )

    texts = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    labels = materialize(
        trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    )
    labelled = texts.mapInArrow(
        extract_features, "doc_id long, features array<float>"
    ).join(labels, "doc_id", "left")
    return materialize(
        labelled.select("features", col("trusted").isNotNull().alias("trusted"))
    )


def _sum_over_batches(
    examples: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `batch_fn` over all batches, passing it the features (with an intercept column) and the trusted flags."""
    zero = batch_fn(np.empty((0, N_FEATURES + 1)), np.empty(0))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = zero.astype(np.float64)
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES)
            labels = batch["trusted"].to_numpy(zero_copy_only=False).astype(np.float64)
            total += batch_fn(np.column_stack([features, np.ones(len(batch))]), labels)
        yield pa.record_batch(
            {"entry": np.arange(total.size), "part": total.reshape(-1)}
        )

    sums = (
        examples.mapInArrow(sum_partition, "entry long, part double")
        .groupBy("entry")
        .agg(F.sum("part"))
        .collect()
    )
    return np.array([total for _, total in sorted(sums)]).reshape(zero.shape)


def _build_standardisation_matrix(second_moments: np.ndarray) -> np.ndarray:
    """Build the matrix that centres and scales features. Variance smoothing avoids amplifying near-constant ones."""
    mean = second_moments[-1, :-1]
    std = np.sqrt(np.maximum(np.diag(second_moments)[:-1] - mean**2, 0) + 0.02**2)
    matrix = np.diag(np.append(1 / std, 1))
    matrix[-1, :-1] = -mean / std
    return matrix


def _estimate_prior(examples: DataFrame, ranking_weights: np.ndarray) -> float:
    """Estimate the class prior by best bin estimation (Garg et al., 2021). Assuming all texts above some score are
    good, the prior is the fraction of the corpus above that score divided by the fraction of trusted texts above it.

    Overestimating the prior lets bad texts pass unpenalised, while underestimating it does little harm, so the estimate
    is reduced by two standard errors.
    """

    def compute_histograms(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        bins = np.clip(
            (2 - x @ ranking_weights) * _SCORE_BINS / 3, 0, _SCORE_BINS - 1
        ).astype(np.int64)
        return np.stack(
            [
                np.bincount(bins, sample_weight, _SCORE_BINS)
                for sample_weight in (None, labels)
            ]
        )

    corpus_cumulative, trusted_cumulative = np.cumsum(
        _sum_over_batches(examples, compute_histograms), axis=1
    )
    n_rows = corpus_cumulative[-1]
    n_trusted = trusted_cumulative[-1]
    has_min_coverage = trusted_cumulative >= n_trusted / 2
    # In expectation, the top k of n trusted texts cover k / (n + 1) of all good texts.
    coverage = trusted_cumulative[has_min_coverage] / (n_trusted + 1)
    estimate = corpus_cumulative[has_min_coverage] / n_rows / coverage
    std_error = np.sqrt((1 - coverage) / (coverage * n_trusted))
    # The ranking was fitted on the same texts, so narrow bins have an optimistic bias that grows with feature count.
    best_idx = np.argmin(estimate + (3 + math.sqrt(N_FEATURES)) * std_error)
    return float(
        np.clip(estimate[best_idx] * (1 - 2 * std_error[best_idx]), 0.01, 0.99)
    )


def _compute_risks(
    x: np.ndarray, weights: np.ndarray, pos_weight: np.ndarray, unlabelled_weight: float
) -> np.ndarray:
    """Compute the positive-class risk and the unbiased PU risk, each as [[Hessian, gradient], [gradient, value]]."""
    logits = x @ weights
    probs = _sigmoid(logits)
    negative_class_loss = np.logaddexp(0, logits)
    blocks = []
    for sample_weight in (pos_weight, unlabelled_weight):
        gradient = (sample_weight * probs - pos_weight) @ x
        hessian = (x.T * (sample_weight * probs * (1 - probs))) @ x
        value = np.sum(sample_weight * negative_class_loss - pos_weight * logits)
        blocks.append(np.block([[hessian, gradient[:, None]], [gradient, value]]))
    return np.stack(blocks)


def _minimise_risk(
    risk_fn: Callable[[np.ndarray], np.ndarray], penalty: np.ndarray
) -> np.ndarray:
    """Minimise the maximum of two risks plus a quadratic penalty, using Newton's method with step halving."""
    weights = step = np.zeros(len(penalty))
    best_loss = math.inf
    for _ in range(_MAX_PASSES):
        candidate = weights + step
        risks = risk_fn(candidate)
        loss = risks[:, -1, -1].max() + candidate @ penalty @ candidate / 2
        if loss > best_loss:
            step = step / 2
            continue
        weights, best_loss = candidate, loss
        step, predicted_loss = _newton_step(risks, weights, penalty)
        if best_loss - predicted_loss < 1e-4:
            return weights
    raise JobError(f"the quality model did not settle in {_MAX_PASSES} passes")


def _newton_step(
    risks: np.ndarray, weights: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the maximum of two quadratic models by bisecting on their mixing weight. Return the step and loss."""
    low, high = 0.0, 1.0
    for _ in range(40):
        alpha = (low + high) / 2
        mixture = (1 - alpha) * risks[0] + alpha * risks[1]
        step = -np.linalg.solve(
            mixture[:-1, :-1] + penalty, mixture[-1, :-1] + penalty @ weights
        )
        values = (
            risks[:, -1, -1]
            + risks[:, -1, :-1] @ step
            + risks[:, :-1, :-1] @ step @ step / 2
        )
        low, high = (alpha, high) if values[1] > values[0] else (low, alpha)
    return step, values.max() + (weights + step) @ penalty @ (weights + step) / 2


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
