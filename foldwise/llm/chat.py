"""Render chat logs as training text, dropping conversations that are prefixes of longer ones.

Services often log a conversation again after every reply, so its early turns would be trained on
many times. Each turn gets a rolling hash of the conversation prefix. A conversation whose final
hash matches a prefix of a longer one is a snapshot, and an anti-join removes it before rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.frames import (
    digest,
    sort_with_rank,
    join_on_keys,
    null_to_empty,
    stage,
)
from foldwise.operators.joins import lookup

UNKNOWN_ROLE = "unknown"
# The 128-bit rolling hash is stored in two columns, each derived from half of the message digest.
_HASH_HALF_OFFSETS = {"high": 1, "low": 17}
_PREFIX_KEY_COLUMNS = ["position", *_HASH_HALF_OFFSETS]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: start, role, separator, text, end and a newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def _harmless(self, text: Column) -> Column:
        """Escape markers with a space after their first character to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def pieces(self, message: Column) -> Column:
        """Render a message as a ``head`` (context) and a ``body`` (possible training target)."""
        head = F.concat(
            F.lit(self.start), self._harmless(message.role), F.lit(self.separator)
        )
        return F.struct(
            head.alias("head"),
            F.concat(self._harmless(message.text), F.lit(self.end)).alias("body"),
            message.role.isin(*self.trained_roles).alias("trained"),
        )


def _hash_messages(turns: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role")
    valid_turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", role, null_to_empty("text")
    )
    return valid_turns.withColumn(
        "message", digest(F.concat_ws(":", F.length("role"), "role", "text"))
    )


def _compute_prefix_hashes(messages: DataFrame, part_turns: int) -> DataFrame:
    """Compute the ``position``, ``part`` and conversation prefix hash of each distinct turn.

    The prefix hash is a cumulative XOR of per-turn hashes of message and position. It is computed
    within each part and combined with the totals of earlier parts, so no window holds more than
    one part's turns.
    """
    distinct_turns = messages.select("conv_id", "turn", "message").distinct()
    ranked = sort_with_rank(
        distinct_turns, ["conv_id", F.asc_nulls_last("turn"), "message"]
    )
    conv_stats = ranked.groupBy("conv_id").agg(
        F.min("rank").alias("first"), F.count("*").alias("n")
    )
    turn_hashes = (
        lookup(ranked, conv_stats, ["conv_id"])
        .withColumn("position", F.col("rank") - F.col("first"))
        .withColumn("part", F.expr(f"position div {part_turns}"))
        .withColumns(
            {
                h: F.xxhash64(F.substring("message", offset, 16), "position")
                for h, offset in _HASH_HALF_OFFSETS.items()
            }
        )
    )
    part_hashes = turn_hashes.groupBy("conv_id", "part").agg(
        *(F.bit_xor(h).alias(h) for h in _HASH_HALF_OFFSETS)
    )
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_hashes = part_hashes.select(
        "conv_id",
        "part",
        *(
            F.zeroifnull(F.bit_xor(h).over(preceding_window)).alias(f"carried_{h}")
            for h in _HASH_HALF_OFFSETS
        ),
    )
    running_window = Window.partitionBy("conv_id", "part").orderBy("position")
    return turn_hashes.join(carried_hashes, ["conv_id", "part"]).select(
        *distinct_turns.columns,
        "position",
        "part",
        (F.col("position") == F.col("n") - 1).alias("is_last"),
        *(
            F.bit_xor(h).over(running_window).bitwiseXOR(F.col(f"carried_{h}")).alias(h)
            for h in _HASH_HALF_OFFSETS
        ),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id``, last ``position`` and ``n_copies`` of each non-snapshot conversation."""
    by_final_hash = prefixes.filter("is_last").groupBy(*_PREFIX_KEY_COLUMNS)
    deduplicated = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefixes.filter("NOT is_last").select(*_PREFIX_KEY_COLUMNS).distinct()
    )
    return deduplicated.join(proper_prefixes, _PREFIX_KEY_COLUMNS, "left_anti")


def _compute_training_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.at + F.length(segment.head)
        end = start + F.length(segment.body)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(segment.trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    acc_type = "struct<at: long, spans: array<struct<start: long, end: long>>>"
    return F.aggregate(
        segments, F.struct(F.lit(0), F.array()).cast(acc_type), accumulate_spans
    ).spans


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by their
    roles and texts in turn order, regardless of the actual turn numbers. Duplicate conversations
    are reduced to the one with the smallest id, and ``n_copies`` counts them.

    Returns one row per conversation: ``conv_id``, ``part`` 0, ``n_turns``, ``n_copies``, ``text``
    and the ``trained_spans`` of the text that count towards the loss (code points, end exclusive).
    Every ``part_turns`` turns, a conversation continues in a new row with the next ``part``, so
    nothing is truncated and no task holds a conversation of unbounded length.

    Duplicate rows count once. Different messages with the same turn number are all kept, ordered
    by digest, and null turn numbers sort last. A null role becomes "unknown" and a null text is
    treated as empty. Rows with a null ``conv_id`` are dropped. Empty input returns no rows.
    Extra columns are ignored, regardless of their names.
    """
    messages = _hash_messages(turns)
    prefixes = stage(_compute_prefix_hashes(messages, part_turns))
    part_index = F.explode(F.expr(f"sequence(0L, position div {part_turns})")).alias(
        "part"
    )
    maximal_conv_parts = _find_maximal_conversations(prefixes).select(
        "conv_id", part_index, "n_copies"
    )

    join_keys = {name: F.col(name) for name in ("conv_id", "turn", "message")}
    overflow_turns = prefixes.filter("part > 0").select(*join_keys, "part")
    message = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", "message", "role", "text"
    )
    parts = (
        join_on_keys(messages, overflow_turns, join_keys, "left")
        .groupBy("conv_id", F.zeroifnull("part").alias("part"))
        .agg(F.collect_set(message).alias("messages"))
        .join(maximal_conv_parts, ["conv_id", "part"])
        .withColumn("pieces", F.transform(F.sort_array("messages"), template.pieces))
    )
    rendered_turns = F.transform(
        "pieces", lambda segment: F.concat(segment.head, segment.body, F.lit("\n"))
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("pieces").alias("n_turns"),
        "n_copies",
        F.array_join(rendered_turns, "").alias("text"),
        _compute_training_spans(F.col("pieces")).alias("trained_spans"),
    )
