"""Convert chat event logs into training text with a loss mask, using only DataFrame functions.

A log has the columns `conv_id`, `turn`, `seq`, `kind`, `role` and `text`. Events are applied in
`seq` order to the latest message of their turn:

    message      starts a message with a role and text
    delta        appends streamed text
    edit         replaces the text
    regenerate   restarts the response with the given text
    delete       removes the message, unless it is later edited or regenerated

The log is shuffled once, by conversation and `part` (a range of consecutive turns). Message
resolution and rendering reuse that partitioning, and very long conversations span many tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import text_or_empty
from tillhouse.operators.joins import Lookup
from tillhouse.operators.projection import with_pushdown_barrier

# Events with the same `seq` are applied in this order.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
MESSAGE, EDIT, REGENERATE, DELTA, DELETE = EVENT_KINDS

TURNS_PER_PART = 1024

_PART_KEY = ["conv_id", "part"]
_TURN_KEY = [*_PART_KEY, "turn"]
_CONTROL_TOKEN_PATTERN = r"<[^<>\[\]&]+>|\[[^<>\[\]&]+\]"


@dataclass(frozen=True)
class Template:
    """Chat template: `opening`, then `role_start`, role, `role_end`, text and `end` for each turn.

    Each control token is a name in angle or square brackets. Within roles and message text, its
    opening bracket is escaped as a character reference such as `&#60;`, and `&` as `&amp;`. This
    prevents text from injecting a turn and keeps the escaping reversible.
    """

    opening: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    end: str = "</s>"
    trained_role: str = "assistant"

    def __post_init__(self):
        tokens = self._controls()
        if len({t for t in tokens if re.fullmatch(_CONTROL_TOKEN_PATTERN, t)}) < len(
            tokens
        ):
            raise ValueError(
                f"Control strings must be different names in brackets: {tokens}"
            )

    def escape(self, text: Column) -> Column:
        """Escape ampersands and control tokens in `text`."""
        for raw, escaped in self._escapes():
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        for raw, escaped in reversed(self._escapes()):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    def _controls(self) -> list[str]:
        return [self.opening, self.role_start, self.role_end, self.end]

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("&", "&amp;"),
            *((t, f"&#{ord(t[0])};{t[1:]}") for t in self._controls()),
        ]


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) into `message` events."""
    return turns.selectExpr(
        "conv_id", "turn", "0 AS seq", f"'{MESSAGE}' AS kind", "role", "text"
    )


def format_chats(
    events: DataFrame,
    template: Template = Template(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format an event log as one row per conversation: `conv_id`, `formatted` and `loss_spans`.

    Only conversations with turns outside part 0 are shuffled again, to concatenate their rendered
    parts; `turns_per_part` does not affect the result. See `resolve_messages` and `render` for
    edge cases, and `format_parts` for conversations too large for a single row.
    """
    log = events.select("conv_id", "turn", "seq", "kind", "role", "text")
    overflow_events = log.filter(~_part_index(turns_per_part).eqNullSafe(0))
    long_chats = Lookup(
        overflow_events.groupBy("conv_id").count(), ["conv_id"], weight="count"
    )
    single_part, multi_part = (
        format_parts(long_chats.join(log, how), template, turns_per_part)
        for how in ("anti", "semi")
    )
    return single_part.drop("part").union(_concat_parts(multi_part, template))


def format_parts(
    events: DataFrame,
    template: Template = Template(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Like `format_chats`, but format each `part` as a standalone chat in its own row."""
    return render(resolve_messages(events, turns_per_part), template)


def resolve_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final messages: `conv_id`, `part`, `turn`, `number` (in the turn), `role`, `text`.

    Every `message` event starts a new message, even if it is a duplicate. A delta with the same
    `seq` and text as the previous one is a redelivery and is deduplicated. Events of an unknown
    kind, or before the first message of their turn, are ignored. A null `seq` sorts last, ties are
    broken by kind, role and text, and a null role or text is treated as empty.
    """
    valid_events = (
        events.filter(F.col("kind").isin(*EVENT_KINDS))
        .withColumns(
            {"part": _part_index(turns_per_part), "role": F.coalesce("role", F.lit(""))}
        )
        .select(*_TURN_KEY, "seq", "kind", "role", text_or_empty().alias("text"))
        .repartition(*_PART_KEY)
        .withColumn(
            "precedence", F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
        )
    )
    turn_window = Window.partitionBy(*_TURN_KEY).orderBy(
        F.asc_nulls_last("seq"), "precedence", "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    kind = F.col("kind")
    event = F.struct("seq", "kind", "text")
    is_duplicate = F.col("seq").isNotNull() & event.eqNullSafe(
        F.lag(event).over(turn_window)
    )
    numbered = valid_events.withColumns(
        {
            "step": F.row_number().over(turn_window),
            "number": F.count_if(kind == MESSAGE).over(running_window),
            "version": F.count_if(kind != DELTA).over(running_window),
            "speaker": F.last(F.when(kind == MESSAGE, F.col("role")), True).over(
                running_window
            ),
            "is_resent": (kind == DELTA) & is_duplicate,
        }
    )
    final_version = F.max("version").over(Window.partitionBy(*_TURN_KEY, "number"))
    latest_events = numbered.withColumn("final_version", final_version).filter(
        "number > 0 AND version = final_version AND NOT is_resent"
    )
    chunks = F.sort_array(F.collect_list(F.struct("step", "text")))
    messages = latest_events.groupBy(
        *_TURN_KEY, "number", F.col("speaker").alias("role")
    ).agg(
        F.array_join(chunks["text"], "").alias("text"),
        F.bool_or(kind == DELETE).alias("is_deleted"),
    )
    return messages.filter("NOT is_deleted").drop("is_deleted")


def render(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """Render the output of `resolve_messages` as `conv_id`, `part`, `formatted` and `loss_spans`.

    Spans are given as `start` and `length` in UTF-8 bytes and cover only the trained role's text.
    Messages are ordered by turn, nulls last. Those with a null `conv_id` form one conversation.
    """
    role = template.escape(F.col("role"))
    escaped_messages = messages.withColumns(
        {
            "head": F.concat(
                F.lit(template.role_start), role, F.lit(template.role_end)
            ),
            "body": template.escape(F.col("text")),
        }
    )
    part_window = Window.partitionBy(*_PART_KEY).orderBy(
        F.asc_nulls_last("turn"), "number"
    )
    running_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    body_length = F.octet_length("body")
    end_token_length = len(template.end.encode())
    end_offset = F.sum(F.octet_length("head") + body_length + end_token_length).over(
        running_window
    )
    start = len(template.opening.encode()) + end_offset - end_token_length - body_length
    span = F.struct(start.cast("int").alias("start"), body_length.alias("length"))
    with_offsets = escaped_messages.select(
        *_PART_KEY,
        end_offset.alias("written"),
        F.concat("head", "body", F.lit(template.end)).alias("piece"),
        F.when(F.col("role") == template.trained_role, span).alias("span"),
    )
    segments = F.sort_array(F.collect_list(F.struct("written", "piece")))["piece"]
    return with_offsets.groupBy(*_PART_KEY).agg(
        F.concat(F.lit(template.opening), F.array_join(segments, "")).alias(
            "formatted"
        ),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def parse_rendered_chats(
    chats: DataFrame, template: Template = Template()
) -> DataFrame:
    """Parse the output of `render`, adding `turns` (`role`, `text`) and `loss_text`."""

    def parse_turn(segment: Column) -> Column:
        content = F.substring(segment, len(template.role_start) + 1, F.length(segment))
        fields = (
            F.substring_index(content, template.role_end, count) for count in (1, -1)
        )
        role, text = map(template.unescape, fields)
        return F.struct(role.alias("role"), text.alias("text"))

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.substring("utf8", span.start + 1, span["length"]).cast("string")
        )

    body = F.substring("formatted", len(template.opening) + 1, F.length("formatted"))
    segments = F.array_remove(F.split(body, re.escape(template.end)), "")
    encoded = with_pushdown_barrier(
        chats.select("conv_id", "formatted", "loss_spans"), utf8="binary(formatted)"
    )
    return encoded.withColumns(
        {
            "turns": F.transform(segments, parse_turn),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span_text), ""),
        }
    ).drop("utf8")


def _part_index(turns_per_part: int) -> Column:
    return F.expr(f"turn DIV {turns_per_part}")


def _concat_parts(parts: DataFrame, template: Template) -> DataFrame:
    """Concatenate each conversation's parts, keeping one opening token and shifting the spans."""
    body = F.substring("formatted", len(template.opening) + 1, F.length("formatted"))
    chat_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("part"))
    offset = F.sum(F.octet_length("body")).over(chat_window) - F.octet_length("body")
    with_offsets = parts.withColumn("body", body).withColumn(
        "before", offset.cast("int")
    )
    spans = F.transform(
        "loss_spans", lambda s: s.withField("start", s.start + F.col("before"))
    )
    bodies = F.sort_array(F.collect_list(F.struct("before", "body")))["body"]
    return with_offsets.groupBy("conv_id").agg(
        F.concat(F.lit(template.opening), F.array_join(bodies, "")).alias("formatted"),
        F.sort_array(F.flatten(F.collect_list(spans))).alias("loss_spans"),
    )
