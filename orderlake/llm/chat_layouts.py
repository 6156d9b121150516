"""Normalize prompt, instruction and message records into one turn table: ``conv_id``, ``turn``, ``role``, ``text``.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. The fingerprint selects
a ``Layout``, which maps source fields to turns. Layouts compile to built-in column expressions.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    nullif,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from orderlake.llm.tasks import map_texts

_ARRAY_MARKER = "[]"
_FINGERPRINT_CACHE_SIZE = 2**16


@dataclass(frozen=True)
class Say:
    """A single turn with a fixed ``role``, built by joining the non-empty fields at ``paths`` with blank lines."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n",
            *(nullif(_extract_text(record, path), lit("")) for path in self.paths),
        )
        return array(_build_turn(lit(self.role), text))


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at path ``within``, or one turn per record if ``within`` is None."""

    within: str | None
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        prefix = f"{self.within}{_ARRAY_MARKER}." if self.within else ""
        return prefix + self.role, prefix + self.text

    def turns(self, record: Column) -> Column:
        if self.within is None:
            return array(self._turn_of(record))
        return coalesce(
            transform(_get_nested_field(record, self.within), self._turn_of), array()
        )

    def _turn_of(self, message: Column) -> Column:
        role = raw_role = _extract_text(message, self.role)
        for alias, canonical_role in self.role_names.items():
            role = when(raw_role == alias, canonical_role).otherwise(role)
        return _build_turn(role, _extract_text(message, self.text))


@dataclass(frozen=True)
class Layout:
    """A record format whose ``parts`` produce turns in order.

    For formats with one turn per record, ``numbered_by`` is the path of the turn number field.
    """

    name: str
    parts: tuple[Say | Messages, ...]
    numbered_by: str | None = None

    @property
    def paths(self) -> frozenset[str]:
        return frozenset(
            filter(
                None,
                [
                    self.numbered_by,
                    *(path for part in self.parts for path in part.paths),
                ],
            )
        )

    def turns(self, record: Column) -> Column:
        def add_turn_number(turn: Column, position: Column) -> Column:
            turn_number = (
                _get_nested_field(record, self.numbered_by)
                if self.numbered_by
                else position
            )
            content = [turn[name].alias(name) for name in ("role", "text")]
            return struct(turn_number.try_cast("long").alias("turn"), *content)

        return transform(
            concat(*(part.turns(record) for part in self.parts)), add_turn_number
        )


def _build_single_turn_layout(
    name: str, user: tuple[str, ...], assistant: str, system: str | None = None
) -> Layout:
    system_parts = (Say("system", (system,)),) if system else ()
    return Layout(
        name, (*system_parts, Say("user", user), Say("assistant", (assistant,)))
    )


_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS = (
    Layout("turn_rows", (Messages(None, "role", "text"),), numbered_by="turn"),
    Layout("messages", (Messages("messages", "role", "content"),)),
    Layout(
        "system_and_messages",
        (Say("system", ("system",)), Messages("messages", "role", "content")),
    ),
    Layout("message_parts", (Messages("messages", "role", "content[].text"),)),
    Layout(
        "content_parts", (Messages("contents", "role", "parts[].text", _ROLE_ALIASES),)
    ),
    Layout("speakers", (Messages("conversations", "from", "value", _ROLE_ALIASES),)),
    _build_single_turn_layout("prompt_completion", ("prompt",), "completion"),
    _build_single_turn_layout("prompt_response", ("prompt",), "response"),
    _build_single_turn_layout("question_answer", ("question",), "answer"),
    _build_single_turn_layout(
        "system_question_response", ("question",), "response", system="system_prompt"
    ),
    _build_single_turn_layout("instruction_output", ("instruction",), "output"),
    _build_single_turn_layout(
        "instruction_input_output", ("instruction", "input"), "output"
    ),
    _build_single_turn_layout("instruction_response", ("instruction",), "response"),
    _build_single_turn_layout(
        "instruction_context_response", ("instruction", "context"), "response"
    ),
)


def fingerprint(paths: Iterable[str]) -> str:
    """Return an order-independent hash of the field paths."""
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(set(paths))))


class LayoutRegistry:
    """Registry of layouts keyed by fingerprint. ``pinned`` explicitly maps fingerprints to layout names.

    An unknown fingerprint resolves to the layout whose paths form the largest subset of the record's paths, with
    ties going to the first registered. Records with extra fields therefore need no separate registration.
    """

    def __init__(
        self,
        layouts: Iterable[Layout] = LAYOUTS,
        pinned: Mapping[str, str] | None = None,
    ) -> None:
        self.layouts = {layout.name: layout for layout in layouts}
        self._selected = {
            fingerprint(layout.paths): layout
            for layout in reversed(self.layouts.values())
        }
        self._selected |= {
            schema_hash: self.layouts[name]
            for schema_hash, name in (pinned or {}).items()
        }

    def select(self, paths: frozenset[str]) -> tuple[str, Layout | None]:
        schema_hash = fingerprint(paths)
        if schema_hash in self._selected:
            return schema_hash, self._selected[schema_hash]
        candidates = (
            layout for layout in self.layouts.values() if layout.paths <= paths
        )
        layout = max(candidates, key=lambda layout: len(layout.paths), default=None)
        if len(self._selected) < _FINGERPRINT_CACHE_SIZE:
            self._selected[schema_hash] = layout
        return schema_hash, layout


def canonical_turns(
    records: DataFrame, key: str = "conv_id", registry: LayoutRegistry | None = None
) -> DataFrame:
    """Explode typed ``records`` into one row per turn, with the ``key`` column renamed to ``conv_id``.

    Raises ``ValueError`` if no layout matches the schema. A null role or text becomes an empty string, and a null
    array produces no turns. Null keys, null turn numbers and duplicate rows are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    paths = frozenset(_iter_schema_paths(records.schema))
    schema_hash, layout = (registry or LayoutRegistry()).select(paths)
    if layout is None:
        raise ValueError(
            f"no layout fits the schema {schema_hash} with the fields {', '.join(sorted(paths))}"
        )
    record = struct(*_schema_from_paths(layout.paths).names)
    return records.select(col(key).alias("conv_id"), inline(layout.turns(record)))


def json_conversations(
    records: DataFrame,
    key: str = "conv_id",
    column: str = "json",
    registry: LayoutRegistry | None = None,
) -> DataFrame:
    """Parse JSON records of mixed layouts into ``conv_id``, ``fingerprint``, ``layout`` and a ``turns`` array.

    Null fields are treated as missing. Records that are null, are not JSON objects or match no layout are kept
    with a null layout and null turns so they can be reported. Use ``select("conv_id", inline("turns"))`` to get
    one row per turn.
    """
    registry = registry or LayoutRegistry()

    def detect_layouts(texts: pa.Array) -> pa.Array:
        matches = (
            registry.select(_extract_json_paths(text))
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        rows = [
            (schema_hash, layout and layout.name) for schema_hash, layout in matches
        ]
        return pa.array(
            rows, pa.struct({"fingerprint": pa.string(), "layout": pa.string()})
        )

    layout_info = map_texts(column, detect_layouts, "fingerprint string, layout string")
    tagged_df = records.select(
        col(key).alias("conv_id"), col(column).alias("json"), layout_info.alias("shape")
    )
    turns = None
    for layout in registry.layouts.values():
        parsed_turns = layout.turns(from_json("json", _schema_from_paths(layout.paths)))
        turns = when(col("shape.layout") == layout.name, parsed_turns).otherwise(turns)
    return tagged_df.select("conv_id", "shape.*", turns.alias("turns"))


def _iter_schema_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for child in data_type:
            yield from _iter_schema_paths(
                child.dataType, f"{path}.{child.name}" if path else child.name
            )
    elif isinstance(data_type, ArrayType):
        yield from _iter_schema_paths(data_type.elementType, path + _ARRAY_MARKER)
    else:
        yield path


def _extract_json_paths(text: bytes | None) -> frozenset[str]:
    def iter_leaf_paths(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for name, child in value.items():
                yield from iter_leaf_paths(child, f"{path}.{name}" if path else name)
        elif isinstance(value, list):
            for child in value:
                yield from iter_leaf_paths(child, path + _ARRAY_MARKER)
        elif value is not None:
            yield path

    try:
        return frozenset(iter_leaf_paths(json.loads(text or b""), ""))
    except (ValueError, RecursionError):
        return frozenset()


def _schema_from_paths(paths: Iterable[str]) -> StructType:
    """Build the minimal schema with a string field at each of ``paths``."""
    subpaths_by_segment: dict[str, list[str]] = {}
    for segment, _, subpath in (path.partition(".") for path in sorted(paths)):
        subpaths_by_segment.setdefault(segment, []).extend(filter(None, [subpath]))
    schema = StructType()
    for segment, subpaths in subpaths_by_segment.items():
        data_type = _schema_from_paths(subpaths) if subpaths else StringType()
        schema.add(
            segment.removesuffix(_ARRAY_MARKER),
            ArrayType(data_type) if segment.endswith(_ARRAY_MARKER) else data_type,
        )
    return schema


def _get_nested_field(record: Column, path: str) -> Column:
    for segment in path.split("."):
        record = record[segment.removesuffix(_ARRAY_MARKER)]
    return record


def _extract_text(record: Column, path: str) -> Column:
    """Extract the text at ``path``, concatenating the elements if the path contains an array."""
    value = _get_nested_field(record, path)
    return coalesce(
        array_join(value, "") if _ARRAY_MARKER in path else value.cast("string"),
        lit(""),
    )


def _build_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
