"""Chat formatting from event logs: replay each conversation's events to get its final messages, then render them.

An event has `conv_id`, `turn` (its message's position in the conversation), `seq` (its sequence
number in the log), `kind`, `role` and `text`. The kinds are:

    message      starts the message with this text
    delta        appends this text, as in a streamed response
    edit         replaces the text
    regenerate   discards the current response and restarts it with this text
    delete       removes the message, unless a later event restarts it
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from linelake.llm.corpus import text_or_empty
from linelake.operators.ordered import OrderedGroups, group_max, sum_before

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

_MESSAGE_KEY = ("conv_id", "turn")
_EVENT_ORDER = ("seq", "is_delta", "kind", "role")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `start`, the role, `body`, the text and `end`.

    Within a role or text, these control tokens and the `reserved` ones are escaped with a backslash
    after their first character, as are tokens that already look escaped. This prevents turn
    injection, leaves all other content unchanged, and is exactly reversed by unescaping.
    """

    start: str = "<s>"
    body: str = "[INST]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[/INST]",)

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        suffixes = "".join(token[1:] for token in self.controls)
        if (
            min(map(len, self.controls)) < 2
            or "\\" in first_chars
            or (first_chars | {"\\"}) & set(suffixes)
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no first character further on"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_characters(r"\\*"), r"$0\\")

    def unescape(self, text: str) -> str:
        return re.sub("(" + self._first_characters(r"\\+") + r")\\", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into the original (role, text) pair of each turn."""
        pattern = "(.*?)".join(map(re.escape, (self.start, self.body, self.end)))
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in re.findall(pattern, formatted, re.DOTALL)
        ]

    def _first_characters(self, escape_pattern: str) -> str:
        return "|".join(
            f"{re.escape(token[0])}(?={escape_pattern}{re.escape(token[1:])})"
            for token in self.controls
        )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    part_turns: int = 256,
) -> DataFrame:
    """Run `replay_events` and `render` the resulting messages. An empty log gives an empty result."""
    return render(replay_events(events), template, loss_role, part_turns)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert a finished transcript (`conv_id`, `turn`, `role`, `text`) to a log with one message event per row.

    Rows are ordered by turn (nulls last), with ties broken by role and then full text (nulls as empty strings).
    Duplicate rows become separate turns. Long conversations are split into slices for numbering.
    """
    df = turns.select(
        "conv_id", isnull("turn").alias("is_last"), "turn", "role", text_or_empty()
    )
    # Salt with the source partition ID so that large runs of identical short rows can be sliced too.
    df = df.withColumns(
        {"speaker": coalesce("role", lit("")), "origin": spark_partition_id()}
    )
    # Slice boundaries use text prefixes to stay small. Rows are still compared against them by full text.
    prefixes = df.withColumn("text", substring("text", 1, 64))
    ordered_groups = OrderedGroups(
        prefixes, ["conv_id"], ["is_last", "turn", "speaker", "text", "origin"]
    )
    numbered = ordered_groups.scan(df, seq=sum_before(lit(1)))
    return numbered.select(
        "conv_id",
        col("seq").alias("turn"),
        "seq",
        lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay the event log and return the final messages as `conv_id`, `turn`, `role` and `text`.

    Events are applied in `seq` order, nulls first. Ties put deltas last, then sort ascending by
    kind, role and text. Duplicate events are applied once. Each message takes its latest non-null
    role. Null roles and texts become empty strings, and texts are never truncated.
    A null `conv_id` or `turn` is a valid key. Unknown kinds and extra columns are ignored.

    However often a message was edited or regenerated, only the fragments of its final text are collected in one task.
    """
    valid_events = events.filter(
        col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    )
    event_log = valid_events.withColumn("is_delta", col("kind") == DELTA).select(
        *_MESSAGE_KEY, *_EVENT_ORDER, text_or_empty()
    )
    sort_key = struct(*_EVENT_ORDER)
    salt = xxhash64("text")
    annotated = OrderedGroups(
        event_log.withColumn("spread", salt), _MESSAGE_KEY, ["seq", "spread"]
    ).scan(
        _compact_event_log(event_log).withColumn("spread", salt),
        last_start=group_max(when(~col("is_delta"), sort_key)),
        last_named=group_max(when(col("role").isNotNull(), sort_key)),
    )
    fragments = annotated.filter(
        col("last_start").isNull() | (sort_key >= col("last_start"))
    )
    messages = fragments.groupBy(*_MESSAGE_KEY).agg(
        coalesce(F.max("last_named.role"), lit("")).alias("role"),
        array_join(
            sort_array(collect_list(struct(*_EVENT_ORDER, "text")))["text"], ""
        ).alias("text"),
        bool_or(col("kind") == DELETE).alias("is_deleted"),
    )
    return messages.filter(~col("is_deleted")).drop("is_deleted")


def _compact_event_log(event_log: DataFrame) -> DataFrame:
    """Deduplicate deltas, and keep each message's latest non-delta event with a role and its latest without one.

    Using an aggregation lets each task pre-aggregate its rows before the shuffle.
    """
    event = struct(*_EVENT_ORDER, "text")
    is_delta = col("is_delta")
    grouped = event_log.groupBy(
        *_MESSAGE_KEY, isnull("role"), when(is_delta, event).alias("delta")
    )
    compacted = grouped.agg(F.max(when(~is_delta, event)).alias("start"))
    return compacted.withColumn("event", coalesce("delta", "start")).select(
        *_MESSAGE_KEY, "event.*"
    )


def render(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    part_turns: int = 256,
) -> DataFrame:
    """Apply the chat template and return `conv_id`, `part`, `formatted` and `loss_spans`.

    Each part covers `part_turns` turn numbers, so row size doesn't grow with conversation length.
    Concatenating the parts in order, null first, gives the full text. Each loss span is the zero-based
    `start` and the `length`, in code points, of one `loss_role` message's text within the part.
    """
    header = concat(
        lit(template.start), template.escape(col("role")), lit(template.body)
    )
    turns = messages.withColumns(
        {
            "part": floor(col("turn") / part_turns),
            "head": header,
            "body": template.escape(col("text")),
        }
    ).withColumn("formatted", concat("head", "body", lit(template.end)))
    end = F.sum(length("formatted")).over(
        Window.partitionBy("conv_id", "part").orderBy("turn")
    ) - len(template.end)
    span = struct(
        (end - length("body")).alias("start"),
        length("body").cast("bigint").alias("length"),
    )
    return (
        turns.withColumn("span", when(col("role") == loss_role, span))
        .groupBy("conv_id", "part")
        .agg(
            concat_ws(
                "", sort_array(collect_list(struct("turn", "formatted"))).formatted
            ).alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )
