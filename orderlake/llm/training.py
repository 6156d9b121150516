"""Shared training utilities for the text classifiers: sampling labelled texts and gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from orderlake.llm.tables import select_document_texts
from orderlake.sources.scratch import materialize


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a binary ``label`` for a sample of the documents labelled in ``label_col``.

    The sample is deterministic and capped at ``max_examples``, so its labels can be broadcast and no text is shuffled.
    Null labels and ids are ignored, any nonzero label counts as 1, and a document with conflicting labels gets 1.
    """
    texts = select_document_texts(documents)
    doc_labels = labels.select(
        col("doc_id").cast("long"),
        col(label_col).cast("boolean").cast("int").alias("label"),
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sampled = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return texts.join(broadcast(materialize(sampled)), "doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def descend(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Optimize ``parameters`` in place with Adam (Kingma and Ba, 2015), decaying ``learning_rate`` linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
