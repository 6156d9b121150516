"""Sample distinct SentencePiece segmentations of each text, and decode them.

Sampling without replacement means taking the segmentations with the highest log probability plus Gumbel noise
(Kool, van Hoof and Welling, ICML 2019). They are found by A* search with the noise sampled top-down
(Maddison, Tarlow and Minka, NeurIPS 2014), which avoids enumerating all segmentations.
"""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from orderlake.llm.arrays import to_list_array
from orderlake.llm.piece_lattice import NONE, Lattice, load_vocabulary
from orderlake.llm.tasks import map_batches, distribute_package, iter_text_slices

# When two log values differ by this much, the smaller term no longer changes their sum in double precision.
_NEGLIGIBLE_LOG_MARGIN = 37.0


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Return up to ``samples`` distinct segmentations of each whole text, one per row with the text's ``key``.

    Each row has a zero-based ``sample`` index, the piece ``ids``, the ``log_prob`` of drawing them first, and whether
    they ``round_trip`` to the text. ``log_inclusion`` is the log inclusion probability; weighting by
    ``exp(log_prob - log_inclusion)`` gives unbiased estimates. A smaller ``alpha`` gives more diverse samples.

    Sampling depends only on ``seed``, the key and the text, so task retries are deterministic and duplicate rows get
    identical samples. Null keys are treated like any other key. Texts are not normalised and have no length limit,
    and out-of-vocabulary characters use byte fallback. A null or empty text yields one sample with no ids. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    seeded = documents.select(
        col(key).alias("key"), xxhash64(key, lit(seed)).alias("seed"), "text"
    )
    fields = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
    sample_fn = partial(_sample_batch, _broadcast_model(model_path), samples, alpha)
    return map_batches(
        seeded, sample_fn, f"key {seeded.dtypes[0][1]}, {fields}"
    ).withColumnRenamed("key", key)


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode ``ids`` to text. Special and null ids are skipped, and invalid UTF-8 is replaced with U+FFFD.

    A null list decodes to an empty string. An id outside the model's vocabulary raises an error.
    """
    model = _broadcast_model(model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        text_bytes = load_vocabulary(model.value).decode(id_lists)
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    distribute_package()
    return arrow_udf(decode, "string")(ids)


def _broadcast_model(model_path: str) -> Broadcast:
    return SparkSession.active().sparkContext.broadcast(Path(model_path).read_bytes())


def _sample_batch(
    model: Broadcast, samples: int, alpha: float, batch: pa.RecordBatch
) -> Iterator[dict]:
    vocabulary = load_vocabulary(model.value)
    for rows in (batch[row_slice] for row_slice in iter_text_slices(batch["text"])):
        lattice = Lattice(vocabulary, rows["text"], alpha)
        rngs = [
            np.random.default_rng(seed % 2**64) for seed in rows["seed"].to_pylist()
        ]
        searches, splits = [
            _AStarSearch(lattice, rng) for rng in rngs
        ], lattice.text_bounds[1:-1]
        for _ in range(samples):
            uniforms = [
                rng.random(size)
                for rng, size in zip(rngs, np.diff(lattice.text_bounds))
            ]
            for search, path, row_uniforms in zip(
                searches,
                np.split(lattice.descend(np.concatenate(uniforms)), splits),
                uniforms,
            ):
                search.take_best(path, row_uniforms)
        results = [
            (row, *sample)
            for row, search in enumerate(searches)
            for sample in search.results()
        ]
        row_indices, sample_indices, pieces, log_prob, log_inclusion = zip(*results)
        ids = to_list_array(pieces, np.int32)
        texts = rows["text"].cast(pa.large_binary()).fill_null(b"")
        yield {
            "key": rows["key"].take(list(row_indices)),
            "sample": pa.array(sample_indices, pa.int32()),
            "ids": ids,
            "log_prob": pa.array(log_prob),
            "log_inclusion": pa.array(log_inclusion),
            "round_trip": pc.equal(
                vocabulary.decode(ids), texts.take(list(row_indices))
            ),
        }


class _SearchRegion(NamedTuple):
    """The paths that follow sample ``parent`` for ``first`` steps and diverge from it before step ``stop``.

    If ``edge`` is set, only those that diverge via that edge. ``score`` is their maximum perturbed log probability.
    """

    score: float
    parent: int = NONE
    first: int = NONE
    stop: int = NONE
    edge: int = NONE


class _Sample(NamedTuple):
    """A byte-indexed ``path``, its steps' ``starts`` and ``pieces``, and each prefix's negative log probability."""

    path: np.ndarray
    starts: np.ndarray
    pieces: np.ndarray
    surprise: np.ndarray


class _AStarSearch:
    """The A* search for one text. Its priority queue, ``_agenda``, partitions all unsampled paths into regions.

    The lattice's transition probabilities are an exact heuristic. The subregion that inherits a region's score can
    therefore be sampled directly, and remains the best entry until its path is complete. Every other subregion gets
    new Gumbel noise, truncated at that score.
    """

    def __init__(self, lattice: Lattice, rng: np.random.Generator) -> None:
        self._lattice, self._random = lattice, rng
        self._agenda = [_SearchRegion(rng.gumbel())]
        self._samples: list[_Sample] = []

    def take_best(self, path: np.ndarray, uniforms: np.ndarray) -> None:
        """Draw a sample from the best region, taking its suffix from ``path``, a new path sampled with ``uniforms``."""
        if not self._agenda:
            return
        best = self._agenda.pop()
        if best.parent != NONE:
            best, parent = (
                self._narrow(best) if best.edge == NONE else best
            ), self._samples[best.parent]
            offset = parent.starts[best.first]
            path[:offset] = parent.path[:offset]
            self._lattice.detour(path, offset, best.edge, uniforms)
        starts = np.flatnonzero(path != NONE)
        edges = path[starts].astype(np.int64)
        surprisal = np.zeros(len(starts) + 1)
        np.cumsum(-self._lattice.log_chance[edges], out=surprisal[1:])
        self._samples.append(
            _Sample(path, starts, self._lattice.piece[edges], surprisal)
        )
        self._add_stretch(
            best.score, len(self._samples) - 1, best.first + 1, len(edges)
        )

    def _narrow(self, region: _SearchRegion) -> _SearchRegion:
        """Sample the step and edge at which the region's best path diverges, and enqueue the other subregions."""
        lattice, (score, parent, first, stop, _) = self._lattice, region
        path, starts, _, surprisal = self._samples[parent]
        draw = surprisal[first] - math.log1p(
            self._random.random() * math.expm1(surprisal[first] - surprisal[stop])
        )
        step = (
            int(
                surprisal.searchsorted(
                    min(draw, math.nextafter(surprisal[stop], 0)), "right"
                )
            )
            - 1
        )
        self._add_stretch(score, parent, first, step)
        self._add_stretch(score, parent, step + 1, stop)

        parent_edge = path[starts[step]]
        node = lattice.source[parent_edge]
        candidates = {
            edge: lattice.log_chance[edge]
            for edge in range(*lattice.first_edge[node : node + 2])
        }
        del candidates[parent_edge]
        sampled_edge = max(
            candidates, key=lambda edge: self._random.gumbel(candidates[edge])
        )
        del candidates[sampled_edge]
        for edge, log_prob in candidates.items():
            self._add(score, log_prob - surprisal[step], parent, step, step + 1, edge)
        return _SearchRegion(score, parent, step, step + 1, sampled_edge)

    def _add_stretch(
        self, max_score: float, parent: int, first: int, stop: int
    ) -> None:
        surprisal = self._samples[parent].surprise
        if diverge_prob := -math.expm1(surprisal[first] - surprisal[stop]):
            self._add(
                max_score,
                math.log(diverge_prob) - surprisal[first],
                parent,
                first,
                stop,
            )

    def _add(self, max_score: float, log_prob: float, *region_fields: int) -> None:
        insort(
            self._agenda,
            _SearchRegion(
                -np.logaddexp(-max_score, -self._random.gumbel(log_prob)),
                *region_fields,
            ),
        )

    def results(self) -> Iterator[tuple[int, np.ndarray, float, float]]:
        """Yield each sample's index, pieces, log probability and log inclusion probability.

        The inclusion probability is the probability that its perturbed score exceeds the best remaining score.
        """
        threshold = self._agenda[-1].score if self._agenda else -math.inf
        for index, sample in enumerate(self._samples):
            log_prob = 0.0 - float(sample.surprise[-1])
            yield index, sample.pieces, log_prob, _gumbel_log_survival(
                log_prob - threshold
            )


def _gumbel_log_survival(margin: float) -> float:
    """Return the log probability that ``margin`` plus Gumbel noise is positive."""
    if margin < -_NEGLIGIBLE_LOG_MARGIN:
        return margin
    return math.log(-math.expm1(-math.exp(min(margin, _NEGLIGIBLE_LOG_MARGIN))))
