"""Score text quality with a two-layer network over pooled word vectors, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from orderlake.llm.arrays import to_list_array
from orderlake.llm.tasks import map_texts
from orderlake.llm.training import descend, sample_labelled_texts, sigmoid
from orderlake.llm.word_vectors import WordVectors

_FOLDS = 4
_STEPS, _STEP_EXAMPLES, _RATE = 600, 256, 0.01
_INPUT_NOISE, _WEIGHT_DECAY = 0.3, 1e-4
_MAX_DEVIATIONS = 6
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class QualityNetwork:
    """A network with standardised inputs, one ReLU hidden layer, and an output logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, hidden_dim: int, seed: int
    ) -> QualityNetwork:
        """Train on all examples, and fit the temperature on out-of-fold logits."""
        if not len(labels):
            return cls(
                np.zeros(1),
                np.ones(1),
                (np.zeros((features.shape[1], 1)), *np.zeros((3, 1))),
            )
        rng = np.random.default_rng(seed)
        network = cls._train(features, labels, hidden_dim, rng)
        if np.bincount(labels, minlength=2).min() < _FOLDS:
            return network
        fold_ids = labels.argsort(stable=True).argsort() % _FOLDS
        logits = np.zeros(len(labels))
        for held_out in (fold_ids == fold for fold in range(_FOLDS)):
            logits[held_out] = cls._train(
                features[~held_out], labels[~held_out], hidden_dim, rng
            ).logits(features[held_out])
        return replace(network, temperature=fit_temperature(logits, labels))

    @classmethod
    def _train(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        hidden_dim: int,
        rng: np.random.Generator,
    ) -> QualityNetwork:
        input_dim = features.shape[1]
        weights = (
            rng.normal(0, input_dim**-0.5, (input_dim, hidden_dim)),
            np.zeros(hidden_dim),
            np.zeros(hidden_dim),
            np.zeros(1),
        )
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
        inputs, (w1, b1, w2, b2) = network._standardised(features), weights

        def compute_gradients() -> tuple[np.ndarray, ...]:
            batch_indices = rng.integers(len(inputs), size=_STEP_EXAMPLES)
            noisy_inputs = inputs[batch_indices] + rng.normal(
                0, _INPUT_NOISE, (len(batch_indices), input_dim)
            )
            activations = np.maximum(noisy_inputs @ w1 + b1, 0)
            d_logits = (sigmoid(activations @ w2 + b2) - labels[batch_indices]) / len(
                batch_indices
            )
            d_hidden = np.outer(d_logits, w2) * (activations > 0)
            d_w1 = noisy_inputs.T @ d_hidden + _WEIGHT_DECAY * w1
            d_w2 = d_logits @ activations + _WEIGHT_DECAY * w2
            return d_w1, d_hidden.sum(axis=0), d_w2, d_logits.sum()

        descend(weights, compute_gradients, _STEPS, _RATE)
        return network

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.centre) / self.scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        activations = np.maximum(self._standardised(features) @ w1 + b1, 0)
        return (activations @ w2 + b2) / self.temperature


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest log loss. Platt's target smoothing avoids extremes on separable data."""
    negatives, positives = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda t: (np.logaddexp(0, logits / t) - targets * logits / t).sum(),
        )
    )


@dataclass(frozen=True)
class QualityClassifier:
    vectors: WordVectors
    network: QualityNetwork

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 30_000,
        hidden_dim: int = 32,
        seed: int = 0,
    ) -> QualityClassifier:
        """Fit word vectors on all ``documents``, and the network on at most ``max_examples`` labelled ones.

        Only the examples' pooled vectors are collected. See ``sample_labelled_texts`` for label edge cases. With no
        labels every score is 0.5, and with labels from a single class every score is biased towards that class.
        """
        vectors = WordVectors.fit(documents)
        vectors_bc = documents.sparkSession.sparkContext.broadcast(vectors)
        pooled = map_texts(
            "text",
            lambda texts: to_list_array(vectors_bc.value.pool(texts), np.float32),
            "array<float>",
        )
        examples = sample_labelled_texts(documents, labels, label_col, max_examples)
        examples = (
            examples.select("doc_id", "label", pooled.alias("pooled"))
            .toArrow()
            .sort_by("doc_id")
        )
        vectors_bc.destroy()
        features = (
            pc.list_flatten(examples["pooled"])
            .to_numpy()
            .reshape(-1, vectors.pooled_size)
        )
        return cls(
            vectors,
            QualityNetwork.fit(
                features, examples["label"].to_numpy(), hidden_dim, seed
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the whole text, of any length. A null text is scored as empty."""
        classifier_bc = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text,
            lambda texts: pa.array(classifier_bc.value.probabilities(texts)),
            "double",
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.network.logits(self.vectors.pool(texts)))
