"""Reconstruct threads from messages that quote each other with `>`, as in mailing lists and forums.

Each quoted passage is matched to the most recent earlier message that contains it unquoted. A message's parent is
the source of its least deeply nested quotes. This module uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.columns import text_or_empty
from lodgeline.operators.joins import broadcast_if_small, join_lookup
from lodgeline.operators.ordered import max_before, build_ordered_groups, previous
from lodgeline.operators.skew import repartition_if_small
from lodgeline.storage.scratch import materialize

THREAD_COLUMNS = ("thread_id", "position", "depth", "parent_id", "quote_level")

# Treat a fenced code block as one line, so that a prompt such as `>>>` inside it isn't parsed as a quote.
_LINE = r"(?dms)^```[^`\n]*\n.*?^```[^\n]*|^[^\n]*"
_INDENT = " \t"
_ATTRIBUTION = r"(?i)\b(wrote|writes|said|a écrit|schrieb|escribió) ?:\s*$"
_SENTENCE_ENDS = ".!?。"
_IGNORED_CHARACTERS = rf"[^\p{{L}}\p{{M}}\p{{N}}\n{_SENTENCE_ENDS}]+"


def _parse_lines(text: Column) -> Column:
    """Split text into lines, each with its quote `level` and `body`."""

    def parse_line(line: Column) -> Column:
        body = F.ltrim(line, F.lit(_INDENT + ">"))
        prefix = F.left(line, F.octet_length(line) - F.octet_length(body))
        level = F.length(F.translate(prefix, _INDENT, ""))
        quoted = F.struct(level.alias("level"), body.alias("body"))
        unquoted = F.struct(F.lit(0).alias("level"), line.alias("body"))
        return F.when(F.ltrim(line, F.lit(_INDENT)).startswith(">"), quoted).otherwise(
            unquoted
        )

    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    lines = F.when(
        text.contains("```"), F.regexp_extract_all(normalized, F.lit(_LINE), 0)
    )
    return F.transform(lines.otherwise(F.split(normalized, "\n")), parse_line)


def _without_attributions(lines: Column) -> Column:
    """Drop attribution lines such as `Ann wrote:` if a deeper quote follows, directly or after one blank line."""

    def is_attribution(line: Column, index: Column) -> Column:
        next_line = F.get(lines, index + 1)
        line_after_next = F.get(lines, index + 2)
        next_text = F.when(next_line["body"].rlike(r"\S"), next_line).otherwise(
            line_after_next
        )
        return F.coalesce(
            (next_text["level"] > line["level"]) & line["body"].rlike(_ATTRIBUTION),
            F.lit(False),
        )

    return F.filter(lines, lambda line, index: ~is_attribution(line, index))


def _paragraph_bounds(lines: Column) -> Column:
    """Return the index of each paragraph's first line, followed by the line count.

    A paragraph ends at a blank line or a change in quote level.
    """

    def starts_paragraph(index: Column) -> Column:
        prev_line = F.get(lines, index - 1)
        line = F.get(lines, index)
        return ~prev_line["level"].eqNullSafe(line["level"]) | ~prev_line["body"].rlike(
            r"\S"
        )

    return F.filter(F.sequence(F.lit(0), F.size(lines)), starts_paragraph)


def _extract_passages(
    lines: Column, bounds: Column, scope: Column, min_characters: int
) -> Column:
    """Return the scoped `digest`, quote `level` and `weight` of each paragraph, line and sentence.

    A rewrapped quote still matches the original by paragraph, and a trimmed quote by line or sentence.
    """

    def normalize_paragraph(start: Column, index: Column) -> Column:
        bodies = F.slice(
            lines, start + 1, F.coalesce(F.get(bounds, index + 1), start) - start
        )["body"]
        normalized = F.regexp_replace(
            F.lower(F.array_join(bodies, "\n")), _IGNORED_CHARACTERS, ""
        )
        return F.struct(
            F.get(lines, start)["level"].alias("level"), normalized.alias("text")
        )

    def hash_passages(paragraph: Column) -> Column:
        text = paragraph["text"]
        level = paragraph["level"].alias("level")
        parts = F.concat(
            F.array(text), F.split(text, "\n"), F.split(text, f"[{_SENTENCE_ENDS}]")
        )
        parts = F.transform(
            parts, lambda part: F.regexp_replace(part, f"[\n{_SENTENCE_ENDS}]", "")
        )
        return F.transform(
            F.array_distinct(
                F.filter(parts, lambda part: F.length(part) >= min_characters)
            ),
            lambda part: F.struct(
                F.xxhash64(scope, part).alias("digest"),
                level,
                F.length(part).alias("weight"),
            ),
        )

    return F.flatten(
        F.transform(F.transform(bounds, normalize_paragraph), hash_passages)
    )


def _unquoted_text(lines: Column) -> Column:
    unquoted = F.array_join(
        F.filter(lines, lambda line: line["level"] == 0)["body"], "\n"
    )
    return F.btrim(F.regexp_replace(unquoted, r"\n{3,}", "\n\n"), F.lit("\n"))


def _parse_messages(
    messages: DataFrame, within: Sequence[str], min_characters: int
) -> DataFrame:
    """Extract each `row`'s unquoted text and passages up front, so later stages shuffle digests instead of quotes."""
    lines = F.col("lines")
    parsed = (
        repartition_if_small(messages.drop(*THREAD_COLUMNS))
        .select(
            F.struct("*").dropFields("text").alias("message"),
            F.xxhash64("text").alias("version"),
            F.xxhash64(F.lit(0), *within).alias("scope"),
            _parse_lines(text_or_empty("text")).alias("lines"),
        )
        .withColumn("lines", _without_attributions(lines))
        .withColumn("bounds", _paragraph_bounds(lines))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "message",
            "version",
            "scope",
            _unquoted_text(lines).alias("text"),
            _extract_passages(
                lines, F.col("bounds"), F.col("scope"), min_characters
            ).alias("passages"),
        )
    )
    return materialize(parsed, "parsed-messages")


def _build_nodes(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages and return each one's `row`, `message_id` and a `node` id that increases with send time."""
    key_cols = ["sent_at", "message_id", "version", "scope"]
    message_keys = parsed.select(
        "message.sent_at", "message.message_id", "version", "scope", "row"
    )
    ordered = (
        message_keys.groupBy(key_cols).agg(F.min("row").alias("row")).orderBy(key_cols)
    )
    return materialize(
        ordered.select(
            "row", "message_id", F.monotonically_increasing_id().alias("node")
        ),
        "nodes",
    )


def _find_replies(parsed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `node`, `parent` and `quote_level` for each message that quotes an earlier one."""
    level = F.col("level")
    passages = parsed.join(
        broadcast_if_small(nodes.select("row", "node")), "row"
    ).select("node", F.inline("passages"))
    matched_quotes = (
        build_ordered_groups(
            passages, ["digest"], ["node", level.desc()], DataFrame.distinct
        )
        .scan(parent=max_before(F.when(level == 0, F.col("node"))))
        .rows()
        .where((level > 0) & F.col("parent").isNotNull())
    )
    scores = matched_quotes.groupBy("node", "level", "parent").agg(
        F.sum("weight").alias("weight")
    )
    best = scores.groupBy("node").agg(
        F.max(F.struct((-level).alias("nearness"), "weight", "parent")).alias("best")
    )
    return materialize(
        best.select(
            "node", "best.parent", (-F.col("best.nearness")).alias("quote_level")
        ),
        "replies",
    )


def _build_euler_tour(nodes: DataFrame, replies: DataFrame) -> DataFrame:
    """Build each thread's Euler tour: depth-first steps that enter or exit a message, linked by `back` pointers.

    Each step holds its `position` and `depth` increments. The first step has a null `back` and holds the `thread_id`.
    """

    def entry_id(node_col: str) -> Column:
        return 2 * F.col(node_col)

    def exit_id(node_col: str) -> Column:
        return entry_id(node_col) + 1

    def make_step(*values: Column) -> Column:
        names = ("step", "back", "position", "depth", "thread_id")
        return F.struct(*[value.alias(name) for value, name in zip(values, names)])

    siblings = (
        build_ordered_groups(replies, ["parent"], ["node"])
        .scan(elder=previous(F.col("node")))
        .rows()
    )
    last_replies = (
        replies.groupBy("parent").agg(F.max("node")).toDF("node", "last_reply")
    )
    tree = nodes.join(siblings, "node", "left").join(last_replies, "node", "left")
    is_reply = F.col("parent").isNotNull().cast("bigint")
    message_id = F.col("message_id")
    entry_step = make_step(
        entry_id("node"),
        F.coalesce(exit_id("elder"), entry_id("parent")),
        is_reply,
        is_reply,
        message_id,
    )
    exit_step = make_step(
        exit_id("node"),
        F.coalesce(exit_id("last_reply"), entry_id("node")),
        F.lit(0),
        F.lit(-1),
        message_id,
    )
    return materialize(tree.select(F.inline(F.array(entry_step, exit_step))), "walk")


def _compute_thread_positions(steps: DataFrame) -> DataFrame:
    """Compute each `node`'s `thread_id`, `position` and `depth` by pointer jumping (Wyllie's list ranking).

    Each iteration doubles the distance a pointer spans. No two steps share a predecessor, so the join has no hot key
    regardless of thread size.
    """
    is_entry = F.col("step") % 2 == 0
    while not steps.where(is_entry & F.col("back").isNotNull()).isEmpty():
        predecessors = broadcast_if_small(
            steps.select(F.col("step").alias("back"), F.struct("*").alias("earlier"))
        )
        jumped = steps.join(predecessors, "back").select(
            "step",
            "earlier.back",
            *[
                (F.col(name) + F.col(f"earlier.{name}")).alias(name)
                for name in ("position", "depth")
            ],
            "earlier.thread_id",
        )
        steps = materialize(
            steps.where(F.col("back").isNull()).unionByName(jumped), "walk"
        )
    return steps.where(is_entry).select(
        F.shiftright("step", 1).alias("node"), "thread_id", "position", "depth"
    )


def link_quotations(
    messages: DataFrame, within: Sequence[str] = (), min_characters: int = 8
) -> DataFrame:
    """Group messages (`message_id`, `sent_at`, `text`) into threads and strip quotes and attributions from `text`.

    Adds `thread_id` (the id of the root message), the zero-based `position` in depth-first order (each message is
    followed by its replies, oldest first), `depth`, `parent_id`, and the `quote_level` at which the parent matched.
    That level is above 1 if the direct parent is missing. If several messages are quoted, the one with the most
    quoted text is the parent, with ties going to the latest. Passages are compared on their lowercased letters and
    digits and need at least `min_characters` of them. They only match between messages with equal values in the
    `within` columns, such as a mailing list name.

    A message with no matched quotes or with null text starts a new thread. Messages with the same timestamp are
    ordered by id, and null timestamps and ids sort first. Rows with the same id, timestamp and text are deduplicated.
    """
    parsed = _parse_messages(messages, within, min_characters)
    nodes = _build_nodes(parsed)
    replies = _find_replies(parsed, nodes)
    parents = join_lookup(
        replies,
        nodes.select("node", "message_id").toDF("parent", "parent_id"),
        ["parent"],
    )
    threaded = nodes.join(
        _compute_thread_positions(_build_euler_tour(nodes, replies)), "node"
    ).join(parents, "node", "left")
    threaded = materialize(threaded.select("row", *THREAD_COLUMNS), "placed-messages")
    return parsed.join(broadcast_if_small(threaded), "row").select(
        "message.*", "text", *THREAD_COLUMNS
    )


def render_chats(
    threaded: DataFrame, speaker_col: str = "role", turns_per_part: int = 64
) -> DataFrame:
    """Render threads from `link_quotations` as ChatML, returning `thread_id`, a zero-based `part` and `chat`.

    Long threads are split into parts to bound the row size. A null speaker defaults to `user`.
    """
    turn = F.format_string(
        "<|im_start|>%s\n%s<|im_end|>", F.coalesce(speaker_col, F.lit("user")), "text"
    )
    turns = F.sort_array(F.collect_list(F.struct("position", turn.alias("turn"))))[
        "turn"
    ]
    part = F.floor(F.col("position") / turns_per_part).alias("part")
    return threaded.groupBy("thread_id", part).agg(
        F.array_join(turns, "\n").alias("chat")
    )
