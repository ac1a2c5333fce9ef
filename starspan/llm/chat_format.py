"""Build training text from the event logs of a chat service.

Logs record when each message is sent, streamed in chunks, edited, regenerated or deleted.
`replay_events` reconstructs the final messages. `render_chats` applies the chat template and
computes the loss mask spans, and `parse_chats` parses the rendered text back into turns.
`format_chats` converts logs to text with a single shuffle.

To keep a very long conversation from overloading a task, conversations are processed by *part*: a
range of consecutive turn numbers. A conversation's text is its parts concatenated in order.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starspan.functions.numbers import int_div
from starspan.operators.skew import HotKeys
from starspan.sources.tables import union_all

SEND, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "send",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

# Chat template: the opening and closing markers for each role.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Other roles are rendered by name, with markers before the name, before the text and after it.
NAMED_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    *(marker for pair in MARKERS.values() for marker in pair),
    *NAMED_MARKERS,
)
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256

_PART_KEY = ["conv_id", "part"]
_LAST_PART = 2**63 - 1
_DIGEST_BATCH_SIZE = 4_096
_DIGEST_COLUMNS = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}


def format_chats(
    events: DataFrame, *, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Partition, replay and render logs. See `replay_events` (input) and `render_chats` (output)."""
    logs = partition_logs(events, turns_per_part=turns_per_part)
    return union_all(
        render_chats(replay_events(log, turns_per_part=turns_per_part)) for log in logs
    )


def turn_to_part(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the part number for a row's ``turn``. Null turns map to the last part."""
    return F.coalesce(int_div(F.col("turn"), turns_per_part), F.lit(_LAST_PART))


def partition_logs(
    events: DataFrame, *, turns_per_part: int = TURNS_PER_PART
) -> list[DataFrame]:
    """Repartition events by conversation, or by conversation and part for hot keys.

    Each conversation, including a null ``conv_id``, is in exactly one of the returned DataFrames.
    Replaying and rendering them needs no further shuffle, nor does auditing the non-skewed one.
    """
    if not (hot_keys := HotKeys.of(events, "conv_id")):
        return [events.repartition("conv_id")]
    return [
        events.where(~hot_keys.hold_row().eqNullSafe(True)).repartition("conv_id"),
        events.where(hot_keys.hold_row()).repartition(
            "conv_id", turn_to_part(turns_per_part)
        ),
    ]


def replay_events(
    events: DataFrame, *, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay each message's events in ``seq`` order and return the final, non-deleted messages.

    A ``delta`` appends its text. ``send``, ``edit`` and ``regenerate`` replace the accumulated
    text. ``delete`` removes the message until one of those three follows. Other event kinds are
    ignored. A message takes the last non-null role of its events, or an empty string if none.

    Null text is treated as empty. Identical events are treated as redeliveries and deduplicated.
    Ties on ``seq`` are broken by kind, role and text, and a null ``seq`` sorts first.
    Null is a valid conversation, turn or message key. A null turn sorts last.

    Args:
        events: DataFrame with the message key (``conv_id``, ``turn``, ``message_id``) plus
            ``seq``, ``kind``, ``role`` and ``text``. Other columns are ignored.

    Returns:
        DataFrame with ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.
    """
    part = turn_to_part(turns_per_part)
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    logs = (
        events.where(F.col("kind").isin(*KINDS))
        .select(
            "conv_id", part.alias("part"), "turn", "message_id", event.alias("event")
        )
        .groupBy(*_PART_KEY, "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("log"))
    )
    restart_indices = F.transform(
        "log.kind", lambda kind, i: F.when(kind != DELTA, i).otherwise(0)
    )
    role = F.try_element_at(F.array_compact("log.role"), F.lit(-1))
    text = F.array_join(F.slice("log.text", F.col("restart") + 1, F.size("log")), "")
    return (
        logs.withColumn("restart", F.array_max(restart_indices))
        .where(F.get("log.kind", "restart") != DELETE)
        .withColumns({"role": F.coalesce(role, F.lit("")), "text": text})
        .drop("log", "restart")
    )


def escape(text: Column) -> Column:
    """Double each backslash, then insert one after the first character of each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for marker in CONTROL_STRINGS:
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """Remove the backslash escapes added by `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render_chats(messages: DataFrame) -> DataFrame:
    """Apply the chat template to the output of `replay_events`, ordered by turn and message ID.

    Returns:
        DataFrame with ``conv_id``, ``part``, ``text`` and the loss mask ``loss_spans``. Each span
        holds the ``start`` and ``end`` code point offsets of an assistant message's escaped text.
        The closing marker starts at ``end``.
    """
    role = F.col("role")
    role_prefix, text_prefix, text_suffix = map(F.lit, NAMED_MARKERS)
    open_marker, close_marker = (
        F.coalesce(
            *(F.when(role == name, pair[i]) for name, pair in MARKERS.items()), fallback
        )
        for i, fallback in enumerate(
            [F.concat(role_prefix, escape(role), text_prefix), text_suffix]
        )
    )
    running_window = Window.partitionBy(*_PART_KEY).orderBy("turn", "message_id")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.col("reached") - F.length(close_marker)
    span = F.struct((end - F.length("body")).alias("start"), end.alias("end"))
    return (
        messages.withColumn("body", escape(F.col("text")))
        .withColumn("piece", F.concat(open_marker, "body", close_marker))
        .withColumn("reached", F.sum(F.length("piece")).over(running_window))
        .groupBy(*_PART_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("reached", "piece")))["piece"].alias(
                "text"
            ),
            F.sort_array(F.collect_list(F.when(role == TRAINED_ROLE, span))).alias(
                "loss_spans"
            ),
        )
        .withColumn("text", F.array_join("text", ""))
    )


def parse_chats(chats: DataFrame) -> DataFrame:
    """Parse rendered chats, adding ``turns`` (structs of role and text) and ``loss_text``."""
    role_prefix, text_prefix, text_suffix = map(re.escape, NAMED_MARKERS)
    open_re, close_re = (
        "|".join(map(re.escape, markers)) for markers in zip(*MARKERS.values())
    )
    turn_re = rf"(?s)({open_re}|{role_prefix}.*?{text_prefix})(.*?)(?:{close_re}|{text_suffix})"

    def parse_turn(open_marker: Column, body: Column) -> Column:
        known_roles = (
            F.when(open_marker == pair[0], name) for name, pair in MARKERS.items()
        )
        custom_role = F.regexp_extract(
            open_marker, rf"(?s){role_prefix}(.*){text_prefix}", 1
        )
        role = F.coalesce(*known_roles, unescape(custom_role))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    def extract_span_text(span: Column) -> Column:
        start, end = (span[field].cast("int") for field in ("start", "end"))
        return unescape(F.substring("text", start + 1, end - start))

    captures = (F.regexp_extract_all("text", F.lit(turn_re), group) for group in (1, 2))
    loss_text = F.array_join(F.transform("loss_spans", extract_span_text), "")
    return chats.withColumns(
        {"turns": F.zip_with(*captures, parse_turn), "loss_text": loss_text}
    )


def audit_chats(chats: DataFrame) -> DataFrame:
    """Parse rendered chats and compute per-conversation metrics to reconcile against the source.

    ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans. Hashing is
    order-dependent, so a conversation's parts stream through a single task in small batches.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return (
        parse_chats(chats)
        .select(
            F.col("conv_id").cast("long"),
            "part",
            F.size("turns").alias("turns"),
            F.array_join(lines, "").alias("transcript"),
            "loss_text",
            F.length("text").alias("chars"),
        )
        .repartition("conv_id")
        .sortWithinPartitions(*_PART_KEY)
        .mapInArrow(
            _digest_conversations, ", ".join(map(" ".join, _DIGEST_COLUMNS.items()))
        )
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
        conv_ids, *metrics = zip(*rows)
        columns = [pa.array(conv_ids, pa.int64()), *map(pa.array, metrics)]
        yield pa.record_batch(columns, list(_DIGEST_COLUMNS))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = 0
    for part in parts:
        transcript_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["turns"]
        loss_chars += len(part["loss_text"])
        n_chars += part["chars"]
    return (
        conv_id,
        n_turns,
        transcript_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
    )
