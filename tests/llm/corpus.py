"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two words",
    "123 456 !!!",
    "naïve 中文 😀 ▁ İ \x00 ǅ",
    "a" * 3000,
    "ab " * 2000,
]

# Column names that the operators use internally.
CLASHING_NAMES = [
    "id",
    "count",
    "size",
    "score",
    "label",
    "spans",
    "rank",
    "row",
    "region",
    "length",
    "key",
    "seed",
]


def generate_text(seed: int, num_words: int, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) pairs, with extra columns to test name collisions."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    columns = pa.array([row[0] for row in rows], pa.int64()), pa.array(
        [row[1] for row in rows], pa.string()
    )
    return with_clashing_columns(
        spark.createDataFrame(pa.table(columns, ["doc_id", "text"])).repartition(3)
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[name] for name in columns) for row in rows}


def brute_force_components(
    items: Mapping[int, object], is_linked: Callable[[object, object], bool]
) -> dict:
    """Map each id to its link count and the smallest id in its connected component."""
    link_counts = dict.fromkeys(items, 0)
    components = {key: {key} for key in items}
    for left_id, right_id in combinations(items, 2):
        if is_linked(items[left_id], items[right_id]):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            if components[left_id] is not components[right_id]:
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return {key: (link_counts[key], min(components[key])) for key in items}
