"""Format conversations as chats, using quotes to reconstruct reply threads.

In email and forums a reply quotes its parent, which is not necessarily the previous message. Hashes of quoted
passages are joined to hashes of the unquoted text in the same conversation. These links form the reply tree, and
the conversation is rendered in tree order with quotes removed. No step collects an entire conversation.

All functions take ``messages`` (conv_id, turn, role, text) and ignore other columns. Rows with a null ``conv_id`` form
one conversation. Arrival order is defined by ``turn``, nulls last, with a hash of role and text as the tie-breaker.
Duplicate rows count as one message. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.frames import sift
from placelink.llm.quotes import (
    hash_fragments,
    extract_quoted_passages,
    spelling,
    strip_quoted_lines,
)
from placelink.llm.reply_order import depth_first_positions
from placelink.operators.frames import attach
from placelink.operators.numbering import with_group_row_numbers
from placelink.sources.scratch import materialize

# ChatML template for one message, with placeholders for its role and text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_MESSAGE_KEY = ["conversation", "message"]


def format_conversations(
    messages: DataFrame, template: str = CHAT_TEMPLATE, part_messages: int = 256
) -> DataFrame:
    """Render each conversation in reply order without quotes, split into parts of at most ``part_messages`` messages.

    The output columns are ``conv_id``, ``part`` (1-based), ``n_messages``, ``n_quotes`` (quoted passages), ``n_linked``
    (those with a known source), ``turns`` (the ``turn``, ``role`` and ``reply_to`` of each message) and ``text``.
    A null text is rendered as empty and a null role as ``unknown``. In both, ``<|`` is escaped as ``< |`` so that a
    message cannot inject special tokens to spoof another message.
    """

    def sanitize(col_name: str, default: str) -> Column:
        return F.replace(
            F.coalesce(col_name, F.lit(default)), F.lit("<|"), F.lit("< |")
        )

    rendered = F.format_string(
        template, sanitize("role", UNKNOWN_ROLE), sanitize("text", "")
    ).alias("rendered")
    entry = F.struct(
        "position", F.struct("turn", "role", "reply_to").alias("about"), rendered
    )
    parts = order_replies(messages).groupBy(
        "conv_id", F.ceil(F.col("position") / part_messages).alias("part")
    )
    parts = parts.agg(
        F.count("*").alias("n_messages"),
        F.sum("n_quotes").alias("n_quotes"),
        F.sum("n_linked").alias("n_linked"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    content_cols = {
        "turns": F.col("entries.about"),
        "text": F.concat_ws("", "entries.rendered"),
    }
    return parts.withColumns(content_cols).drop("entries")


def order_replies(messages: DataFrame) -> DataFrame:
    """Return each message with its ``position`` in reply order, its parent's turn, and its ``text`` without quotes.

    The parent (``reply_to``) is the latest message quoted at the shallowest linked quote level, falling back to the
    previous message. ``n_quotes`` counts the quoted passages, which are all removed, and ``n_linked`` those with a source.
    """
    keyed = _with_message_keys(messages)
    nodes = with_group_row_numbers(
        keyed.select(*_MESSAGE_KEY).distinct(), ["conversation"], ["message"]
    )
    nodes = materialize(nodes.toDF(*_MESSAGE_KEY, "node", "size"), "arrivals")

    parent_message = F.max(F.struct(-F.col("level"), "source"))["source"].alias(
        "source"
    )
    reply_links = (
        link_quotes(messages)
        .groupBy(*_MESSAGE_KEY)
        .agg(parent_message, F.count("*").alias("n_linked"))
    )
    sources = nodes.selectExpr("conversation", "message AS source", "node AS parent")
    reply_links = materialize(reply_links, "answers").join(
        sources, ["conversation", "source"]
    )
    previous = nodes.selectExpr(
        "conversation", "node + 1 AS node", "message AS previous"
    )
    tree = attach(nodes, reply_links, _MESSAGE_KEY, "left").join(
        previous, ["conversation", "node"], "left"
    )
    tree = tree.selectExpr(
        *nodes.columns,
        "coalesce(parent, node - 1) AS parent",
        "coalesce(source, previous).turn AS reply_to",
        "coalesce(n_linked, 0) AS n_linked",
    )
    tree = materialize(tree, "replies")

    # Only branching conversations need reordering. In a linear thread, arrival order is already reply order.
    branching = tree.filter("parent != node - 1").select("conversation").distinct()
    dfs_positions = depth_first_positions(
        attach(tree, branching, ["conversation"], "left_semi")
    )
    positions = tree.join(dfs_positions, ["conversation", "node"], "left").withColumn(
        "position", F.coalesce("position", "node")
    )

    text = F.col("text")
    quote_count = (
        F.when(text.contains(">"), F.size(extract_quoted_passages(text)))
        .otherwise(0)
        .cast("long")
        .alias("n_quotes")
    )
    unquoted = keyed.select(
        *_MESSAGE_KEY, "role", strip_quoted_lines(text).alias("text"), quote_count
    ).dropDuplicates(_MESSAGE_KEY)
    return unquoted.join(positions, _MESSAGE_KEY).select(
        "conversation.conv_id",
        "position",
        "message.turn",
        "role",
        "reply_to",
        "text",
        "n_quotes",
        "n_linked",
    )


def link_quotes(messages: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Return each quoted passage (``conversation``, ``message``, ``quote_no``, ``level``) that has a ``source`` message.

    Each sentence or line is attributed to the first message in the conversation that contains it unquoted. A passage's
    source is the earlier message covering the largest fraction of it, at least ``min_overlap``. Ties go to the later one.
    """
    keyed = _with_message_keys(messages).withColumn("scope", F.xxhash64("conversation"))
    passages = keyed.filter(F.col("text").contains(">")).select(
        "*", F.inline(extract_quoted_passages(F.col("text")))
    )
    passages = passages.withColumn(
        "passage_chars", F.length(spelling(F.col("passage")))
    )
    quote_key = [*_MESSAGE_KEY, "quote_no", "level"]
    quoted = passages.select(
        *quote_key,
        "scope",
        "passage_chars",
        F.inline(hash_fragments(F.col("passage"), F.col("scope"))),
    )
    quoted = materialize(quoted, "quoted")

    unquoted = F.inline(
        hash_fragments(strip_quoted_lines(F.col("text")), F.col("scope"))
    )
    unquoted = sift(
        sift(keyed, quoted, "scope").select(*_MESSAGE_KEY, unquoted), quoted, "fragment"
    )
    fragment_sources = unquoted.groupBy("conversation", "fragment").agg(
        F.min("message").alias("source")
    )

    matches = attach(quoted, fragment_sources, ["conversation", "fragment"]).filter(
        "source < message"
    )
    overlaps = matches.groupBy(*quote_key, "source", "by_line").agg(
        (F.sum("chars") / F.max("passage_chars")).alias("share")
    )
    best_source = F.max(F.struct("share", "source"))["source"].alias("source")
    return (
        overlaps.filter(F.col("share") >= min_overlap)
        .groupBy(*quote_key)
        .agg(best_source)
    )


def _with_message_keys(messages: DataFrame) -> DataFrame:
    """Build struct keys for null-safe joins. The ``message`` key sorts in arrival order."""
    content_hash = F.xxhash64(F.isnull("role"), "role", "text").alias("content")
    message_key = F.struct(F.isnull("turn").alias("last"), "turn", content_hash)
    return messages.select(
        F.struct("conv_id").alias("conversation"),
        message_key.alias("message"),
        "role",
        "text",
    )
