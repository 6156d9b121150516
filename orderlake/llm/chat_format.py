"""Render turns as training text with a loss mask, and read them back. All of it is built-in expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, its role, ``middle``, its text and ``closing``. Only ``trained_roles`` are learnt from.

    Inside a role or text, a backslash is doubled, and one is put after the first character of each marker and
    each ``reserved`` string. No text can then forge a turn or a special token, and every text can be restored.
    """

    opening: str = "<|turn|>"
    middle: str = "<|text|>"
    closing: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control
            for control in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters and may not hold a backslash"
            )
        tails = [
            marker[start:] for marker in self.markers for start in range(len(marker))
        ]
        if (
            sum(
                marker.startswith(tail) or tail.startswith(marker)
                for tail in tails
                for marker in self.markers
            )
            > 3
        ):
            raise ValueError("the markers may not overlap each other or themselves")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.middle, self.closing

    def escape(self, text: Column) -> Column:
        starts = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in (*self.markers, *self.reserved)
        ]
        return regexp_replace(text, "|".join([r"\\", *starts]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, each with its original ``role`` and ``text``."""

        def turn(rendered: Column) -> Column:
            role = substring_index(rendered, self.middle, 1)
            text = substring_index(
                substring_index(rendered, self.middle, -1), self.closing, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.opening)), ""), turn
        )

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """The original text under the loss mask, with nothing between its turns."""
        spans = transform(
            loss_spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["stop"] - span["start"]
            ),
        )
        return self.unescape(array_join(spans, ""))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 256,
    part_chars: int = 2**20,
) -> DataFrame:
    """Each ``conv_id`` as ``formatted`` text, with its ``loss_spans`` from code point ``start`` to before ``stop``.

    A conversation is normally one row. A huge one continues in further rows, to be read in the order of ``part``:
    a new one begins at every multiple of ``part_turns`` in the turn numbers, which lets tasks share it, and with
    the first turn after each ``part_chars`` characters. No turn is cut.

    Turns go by number with null last, then by role and text. A null role or text is empty. Repeated rows stay,
    and rows without an id form one conversation. Other columns are ignored, and no rows give no rows.
    """
    role, text = (coalesce(col(name), lit("")) for name in ("role", "text"))
    rendered = turns.select(
        "conv_id",
        coalesce(floor(col("turn") / part_turns), lit(2**63 - 1)).alias("stretch"),
        struct("turn", role, text).alias("order"),
        concat(
            lit(template.opening), template.escape(role), lit(template.middle)
        ).alias("head"),
        template.escape(text).alias("body"),
        role.isin(*template.trained_roles).alias("trained"),
    )
    size = length("head") + length("body") + len(template.closing)
    so_far = (
        Window.partitionBy("conv_id", "stretch")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_start = col("start") + length("head")
    turn = struct(
        "start",
        concat("head", "body", lit(template.closing)).alias("rendered"),
        when(
            col("trained"),
            struct(body_start.alias("start"), length("body").alias("size")),
        ).alias("loss"),
    )
    parts = (
        rendered.withColumn("start", F.sum(size).over(so_far) - size)
        .groupBy("conv_id", "stretch", floor(col("start") / part_chars).alias("page"))
        .agg(
            F.min("start").alias("origin"),
            sort_array(collect_list(turn)).alias("turns"),
        )
    )

    def within_part(loss: Column) -> Column:
        start = (loss["start"] - col("origin")).cast("int")
        return struct(start.alias("start"), (start + loss["size"]).alias("stop"))

    return parts.select(
        "conv_id",
        struct("stretch", "page").alias("part"),
        array_join("turns.rendered", "").alias("formatted"),
        transform(array_compact("turns.loss"), within_part).alias("loss_spans"),
    )
