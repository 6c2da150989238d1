"""Toxicity classification with a factorization machine over hashed terms (Rendle, "Factorization Machines", 2010).

Each term has a linear weight and a short vector of latent factors. A text's log-odds sum its terms'
weights and the pairwise inner products of their factors, so an insult and the name of a group can raise
the score together even if neither does alone. Interactions are summed in time linear in the number of terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotwatch.llm.arrays import (
    find,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    concat_ranges,
    to_list_array,
)
from lotwatch.llm.text import split_alphanumeric, string_hashes, text_blocks
from lotwatch.llm.training import (
    Weights,
    collect_examples,
    minibatches,
    sigmoid,
    training_sample,
    with_scores,
)

HASH_BITS = 30
STEM_LETTERS = 5
# A term's salience ramps from 0 to its full value between these likelihood-ratio (G-test) thresholds.
SALIENT_FROM, SALIENT_AT = 12.0, 24.0
_MIN_STEPS = 200


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_documents`` and ``max_bytes`` limit the labelled sample and thus the model size."""

    max_documents: int = 16_000
    max_bytes: int = 48 << 20
    factors: int = 4
    passes: int = 12
    max_steps: int = 700
    batch_size: int = 48
    learning_rate: float = 0.2
    shrinkage: float = 0.0002
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    weights: Weights

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings | None = None,
    ) -> ToxicityModel:
        """Train on a bounded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

        If there are no labelled documents, the model classifies nothing as toxic.
        """
        settings = settings or ToxicitySettings()
        sample_df = training_sample(
            documents, labels, settings.max_documents, settings.max_bytes
        )
        examples_df = sample_df.mapInArrow(
            _featurize_batches, "doc_id long, label int, features array<int>"
        )
        return cls(_train(*collect_examples(examples_df), settings))

    def score(self, documents: DataFrame, column: str = "score") -> DataFrame:
        """Add ``column`` with the probability that each row's full ``text`` is toxic.

        Null or empty texts get the model's base rate. Duplicate rows get the same score.
        """
        return with_scores(documents, column, self.weights, _predict_probabilities)


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct term hashes, each text's distinct indices into them, and per-text offsets.

    Terms include both words and their stems, which lets the model generalize to unseen inflections.
    """
    words = split_alphanumeric(texts)
    stems = pc.utf8_slice_codeunits(words.distinct, 0, STEM_LETTERS)
    hashes = np.concatenate([string_hashes(words.distinct), string_hashes(stems)])
    terms, term_indices = np.unique(
        (mix64(hashes) >> np.uint64(64 - HASH_BITS)).astype(np.int32),
        return_inverse=True,
    )
    pairs = np.sort(
        offsets_to_row_indices(words.offsets) << 32
        | term_indices.reshape(2, -1)[:, words.codes],
        axis=None,
    )
    pairs = pairs[run_start_mask(pairs)]
    return (
        terms,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(texts) + 1) << 32),
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        terms, term_indices, offsets = hashed_terms(block["text"])
        yield block.select(["doc_id", "label"]).append_column(
            "features", to_list_array(terms[term_indices], offsets)
        )


def _predict_probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    terms, term_indices, offsets = hashed_terms(texts)
    return sigmoid(
        _forward(weights, find(weights["terms"], terms)[term_indices], offsets)[
            0
        ].astype(np.float64)
    )


def _forward(
    weights: Weights, feature_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass, returning per-text log-odds, per-term feature values and per-text factor sums.

    Each text's features are L2-normalized, so long texts are no noisier than short ones. Salience is
    added after normalization, so long texts do not dilute salient terms. Out-of-vocabulary terms have
    id -1, which selects the last row of the weights.
    """
    lengths = np.diff(offsets)
    feature_values = weights["salience"][feature_ids] + np.repeat(
        lengths.clip(1).astype(np.float32) ** -0.5, lengths
    )
    scaled_factors = (
        weights["factors"].take(feature_ids, axis=0) * feature_values[:, None]
    )
    factor_sums = row_sums(scaled_factors, offsets)
    unary_scores = row_sums(
        weights["linear"][feature_ids] * feature_values
        - 0.5 * np.einsum("ij,ij->i", scaled_factors, scaled_factors),
        offsets,
    )
    return (
        weights["bias"]
        + unary_scores
        + 0.5 * np.einsum("ij,ij->i", factor_sums, factor_sums),
        feature_values,
        factor_sums,
    )


def _salience(
    toxic_counts: np.ndarray, doc_counts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Score each term from 0 to 1 by the significance and effect size of its association with the label."""
    positives, total = labels.sum(), len(labels)
    observed = (
        np.array(
            [
                [toxic_counts, doc_counts - toxic_counts],
                [
                    positives - toxic_counts,
                    total - positives - doc_counts + toxic_counts,
                ],
            ]
        )
        + 0.1
    )
    expected = (
        observed.sum(0, keepdims=True)
        * observed.sum(1, keepdims=True)
        / observed.sum((0, 1))
    )
    g_statistic = 2 * (observed * np.log(observed / expected)).sum((0, 1))
    log_odds_ratio = np.log(
        observed[0, 0] * observed[1, 1] / (observed[0, 1] * observed[1, 0])
    )
    return (
        np.interp(g_statistic, [SALIENT_FROM, SALIENT_AT], [0, 1])
        * np.tanh(np.abs(log_odds_ratio) / 3) ** 2
    )


def _train(
    terms: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> Weights:
    """Minimize log loss with AdaGrad, updating only the terms present in each minibatch."""
    rng = np.random.default_rng(settings.seed)
    lengths = np.diff(offsets)
    vocab, doc_counts = np.unique(terms, return_counts=True)
    vocab = vocab[doc_counts > 1]
    doc_counts = doc_counts[doc_counts > 1]
    toxic_counts = np.bincount(
        find(vocab, terms[np.repeat(labels == 1, lengths)]) + 1,
        minlength=len(vocab) + 1,
    )[1:]
    params = rng.normal(0, 0.01, (len(vocab) + 1, 1 + settings.factors)).astype(
        np.float32
    ) * bool(len(vocab))
    weights = {
        "terms": vocab,
        "salience": np.append(_salience(toxic_counts, doc_counts, labels), 0).astype(
            np.float32
        ),
        "bias": np.log(
            [(labels.sum() + 1) / (len(labels) - labels.sum() + 9)], dtype=np.float32
        ),
        "linear": params[:, 0],
        "factors": params[:, 1:],
    }
    grad_sq_sums = np.full_like(params, 0.1)
    bias_grad_sq_sum = 0.1
    num_steps = np.clip(
        settings.passes * len(labels) // settings.batch_size,
        _MIN_STEPS,
        settings.max_steps,
    )
    for batch in minibatches(len(labels), settings.batch_size, num_steps, rng):
        batch_terms, term_indices = np.unique(
            terms[concat_ranges(offsets[batch], lengths[batch])], return_inverse=True
        )
        active_ids = find(vocab, batch_terms)
        feature_ids = active_ids[term_indices]
        batch_offsets = lengths_to_offsets(lengths[batch])
        log_odds, feature_values, factor_sums = _forward(
            weights, feature_ids, batch_offsets
        )
        errors = sigmoid(log_odds) - labels[batch]
        text_indices = offsets_to_row_indices(batch_offsets)

        linear_grads = errors[text_indices] * feature_values
        other_factor_sums = (
            factor_sums.take(text_indices, axis=0)
            - params.take(feature_ids, axis=0)[:, 1:] * feature_values[:, None]
        )
        gradient = np.stack(
            [
                np.bincount(term_indices, linear_grads * factor, len(active_ids))
                for factor in (1, *other_factor_sums.T)
            ],
            axis=1,
        )
        gradient, active_ids = gradient[active_ids >= 0], active_ids[active_ids >= 0]
        gradient = gradient + settings.shrinkage * len(batch) * params[active_ids]
        grad_sq_sums[active_ids] += gradient**2
        params[active_ids] -= (
            settings.learning_rate * gradient / np.sqrt(grad_sq_sums[active_ids])
        )
        bias_grad_sq_sum += errors.sum() ** 2
        weights["bias"] -= (
            settings.learning_rate * errors.sum() / np.sqrt(bias_grad_sq_sum)
        )
    return {name: np.ascontiguousarray(array) for name, array in weights.items()}
