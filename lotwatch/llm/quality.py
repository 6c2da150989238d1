"""Document quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages and only the bag has a label. Every passage is encoded, a gated
attention layer learns which passages determine the label, and the weighted mean of the encodings is
scored. A low-quality section can therefore fail a long document that would pass under mean pooling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    concat_ranges,
    to_list_array,
)
from lotwatch.llm.tables import select_texts
from lotwatch.llm.text import split_on_whitespace, text_blocks, to_utf8, ngram_hashes
from lotwatch.llm.training import (
    Weights,
    collect_examples,
    minibatches,
    sigmoid,
    training_sample,
    with_scores,
)

PASSAGE_BYTES = 400

# Passage features are the relative frequencies of byte buckets and word lengths, and the repetition rates
# of word 1-, 2- and 4-grams. Each ASCII character has its own bucket; other bytes are grouped eight per bucket.
_BYTE_BUCKET_TABLE = bytes(
    byte if byte < 128 else 112 + byte // 8 for byte in range(256)
)
_KINDS, _WORD_LENGTHS, _RUNS = 144, 24, (1, 2, 4)
_CHAR_CLASSES = np.array(
    [
        [
            bucket < 128 and predicate(chr(bucket))
            for predicate in (str.islower, str.isupper, str.isdigit)
        ]
        for bucket in range(_KINDS)
    ]
)
NUM_FEATURES = _KINDS + _CHAR_CLASSES.shape[1] + _WORD_LENGTHS + len(_RUNS) + 1


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters. ``max_documents`` and ``max_bytes`` limit the size of the labelled sample."""

    max_documents: int = 8000
    max_bytes: int = 24 << 20
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 1200
    batch_size: int = 64
    learning_rate: float = 0.01
    shrinkage: float = 0.0003
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: QualitySettings | None = None,
    ) -> QualityModel:
        """Train on a bounded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

        If there are no labelled documents, every document scores 0.9.
        """
        settings = settings or QualitySettings()
        sample = training_sample(
            documents, labels, settings.max_documents, settings.max_bytes
        )
        examples = sample.mapInArrow(
            _featurize_batches, "doc_id long, label int, features array<float>"
        )
        features, offsets, targets = collect_examples(examples)
        return cls(
            _train(
                features.reshape(-1, NUM_FEATURES),
                offsets // NUM_FEATURES,
                targets,
                settings,
            )
        )

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Return every row with ``output_col`` set to the probability that its entire ``text`` is high quality.

        A null or empty text is treated as a bag of one empty passage. Duplicate rows get the same score.
        """
        return with_scores(documents, output_col, self.weights, _predict_probabilities)

    def attention(self, documents: DataFrame) -> DataFrame:
        """Return each passage's ``doc_id``, ``first_byte`` and attention ``weight``, to explain document scores."""
        weights = self.weights

        def compute_attention(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches):
                features, bag_offsets, start_bytes = extract_passage_features(
                    block["text"]
                )
                attention_weights = _forward(weights, features, bag_offsets)[
                    "attention"
                ].astype(np.float64)
                doc_ids = block["doc_id"].take(offsets_to_row_indices(bag_offsets))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "first_byte": start_bytes,
                        "weight": attention_weights,
                    }
                )

        return select_texts(documents).mapInArrow(
            compute_attention, "doc_id long, first_byte long, weight double"
        )


def extract_passage_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text into equal-sized passages and compute their features.

    Returns the feature matrix, each text's row offset into it, and each passage's byte offset in its text.
    """
    data, offsets = to_utf8(texts)
    text_sizes = np.diff(offsets)
    bag_sizes = np.maximum(1, np.rint(text_sizes / PASSAGE_BYTES).astype(np.int64))
    bag_offsets = lengths_to_offsets(bag_sizes)
    bag_ids = offsets_to_row_indices(bag_offsets)
    start_bytes = (
        concat_ranges(np.zeros_like(bag_sizes), bag_sizes)
        * text_sizes[bag_ids]
        // bag_sizes[bag_ids]
    )
    passage_offsets = np.append(offsets[bag_ids] + start_bytes, len(data))

    def count_per_passage(
        passage_ids: np.ndarray, buckets: np.ndarray | int, n_buckets: int
    ) -> np.ndarray:
        return np.bincount(
            passage_ids * n_buckets + buckets, minlength=bag_offsets[-1] * n_buckets
        ).reshape(-1, n_buckets)

    byte_counts = count_per_passage(
        offsets_to_row_indices(passage_offsets),
        np.frombuffer(data.tobytes().translate(_BYTE_BUCKET_TABLE), np.uint8),
        _KINDS,
    )
    byte_frequencies = (
        np.hstack([byte_counts, byte_counts @ _CHAR_CLASSES])
        / np.diff(passage_offsets).clip(1)[:, None]
    )

    words = split_on_whitespace(texts)
    word_offsets = np.searchsorted(words.starts, passage_offsets)
    word_passage_ids = offsets_to_row_indices(word_offsets)
    hashes = words.hashes()
    length_buckets = (
        pc.utf8_length(words.distinct).to_numpy().clip(1, _WORD_LENGTHS) - 1
    )
    word_counts = [
        count_per_passage(word_passage_ids, length_buckets[words.codes], _WORD_LENGTHS)
    ]
    for ngram_size in _RUNS:
        end_passage_ids = word_passage_ids[ngram_size - 1 :]
        keys = end_passage_ids << 32 | (
            ngram_hashes(hashes, ngram_size) >> np.uint64(32)
        ).view(np.int64)
        keys = np.sort(
            keys[word_passage_ids[: len(end_passage_ids)] == end_passage_ids]
        )
        word_counts.append(count_per_passage(keys[~run_start_mask(keys)] >> 32, 0, 1))
    word_frequencies = np.hstack(word_counts) / np.diff(word_offsets).clip(1)[:, None]

    length_ratio = np.minimum(np.diff(passage_offsets) / PASSAGE_BYTES, 1)[:, None]
    return (
        np.sqrt(
            np.hstack([byte_frequencies, word_frequencies, length_ratio]),
            dtype=np.float32,
        ),
        bag_offsets,
        start_bytes,
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        features, bag_offsets, _ = extract_passage_features(block["text"])
        yield block.select(["doc_id", "label"]).append_column(
            "features", to_list_array(features.ravel(), bag_offsets * NUM_FEATURES)
        )


def _predict_probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    features, bag_offsets, _ = extract_passage_features(texts)
    return sigmoid(_forward(weights, features, bag_offsets)["log_odds"])


def _forward(
    weights: Weights, features: np.ndarray, bag_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Run the forward pass and return the activations of every layer."""
    bag_ids = offsets_to_row_indices(bag_offsets)
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    signal = np.tanh(encoded @ weights["signal"])
    gate = sigmoid(encoded @ weights["gate"])
    attention_logits = (signal * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits
        - np.maximum.reduceat(attention_logits, bag_offsets[:-1])[bag_ids]
    )
    attention /= row_sums(attention, bag_offsets)[bag_ids]
    pooled = row_sums(encoded * attention[:, None], bag_offsets)
    log_odds = pooled @ weights["output"] + weights["output_bias"]
    return dict(
        encoded=encoded,
        signal=signal,
        gate=gate,
        attention=attention,
        pooled=pooled,
        log_odds=log_odds,
    )


def log_loss_gradient(
    weights: Weights, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean log loss over bags by backpropagation."""
    activations = _forward(weights, features, bag_offsets)
    bag_ids = offsets_to_row_indices(bag_offsets)
    encoded = activations["encoded"]
    signal = activations["signal"]
    gate = activations["gate"]
    errors = (sigmoid(activations["log_odds"]) - labels) / len(labels)
    weighted_errors = errors[bag_ids] * activations["attention"]
    grad_attention_logits = weighted_errors * (
        (encoded - activations["pooled"][bag_ids]) @ weights["output"]
    )
    grad_product = np.outer(grad_attention_logits, weights["attention"])
    grad_signal = grad_product * gate * (1 - signal**2)
    grad_gate = grad_product * signal * gate * (1 - gate)
    grad_encoded = (
        np.outer(weighted_errors, weights["output"])
        + grad_signal @ weights["signal"].T
        + grad_gate @ weights["gate"].T
    )
    grad_encoder = grad_encoded * (1 - encoded**2)
    return {
        "encoder": features.T @ grad_encoder,
        "encoder_bias": grad_encoder.sum(0),
        "signal": encoded.T @ grad_signal,
        "gate": encoded.T @ grad_gate,
        "attention": (signal * gate).T @ grad_attention_logits,
        "output": activations["pooled"].T @ errors,
        "output_bias": errors.sum(keepdims=True),
    }


def _train(
    features: np.ndarray,
    bag_offsets: np.ndarray,
    labels: np.ndarray,
    settings: QualitySettings,
) -> Weights:
    """Minimise the log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    bag_sizes = np.diff(bag_offsets)
    encoding_size = settings.encoding_size
    attention_size = settings.attention_size
    weights = {
        "encoder": rng.normal(0, 0.1, (NUM_FEATURES, encoding_size)),
        "encoder_bias": np.zeros(encoding_size),
        "signal": rng.normal(0, encoding_size**-0.5, (encoding_size, attention_size)),
        "gate": rng.normal(0, encoding_size**-0.5, (encoding_size, attention_size)),
        "attention": rng.normal(0, attention_size**-0.5, attention_size),
        "output": np.zeros(encoding_size),
        "output_bias": np.log([(labels.sum() + 9) / (len(labels) - labels.sum() + 1)]),
    }
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step, batch in enumerate(
        minibatches(len(labels), settings.batch_size, settings.steps, rng), 1
    ):
        batch_features = features[
            concat_ranges(bag_offsets[batch], bag_sizes[batch])
        ].astype(np.float64)
        step_size = (
            settings.learning_rate
            * (1 - (step - 1) / settings.steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in log_loss_gradient(
            weights, batch_features, lengths_to_offsets(bag_sizes[batch]), labels[batch]
        ).items():
            if not name.endswith("bias"):
                gradient += settings.shrinkage * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
