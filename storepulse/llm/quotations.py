"""Convert email and forum threads into chats, using quotations to infer reply links and then stripping them.

Implemented entirely with built-in Spark functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    max_by,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)

from storepulse.llm.frames import prefix_sums
from storepulse.operators.sequences import running
from storepulse.storage.scratch import save

# A single ">" in a line's quote prefix, including the surrounding whitespace.
QUOTE_MARKER_PATTERN = r"(?md)(?:^[ \t]*+|\G(?!^))>[ \t]*+"
# An attribution line, such as "On Monday, Kim wrote:", that introduces a deeper quote level.
ATTRIBUTION_PATTERN = r"(?md)^(>*+).*wrote:[ \t]*+\n(?=(?:\1\n)?\1>)"
# Consecutive non-blank lines at the same quote level.
PARAGRAPH_PATTERN = r"(?md)^(>*+)[ \t]*+\S.*+(?:\n\1(?!>)[ \t]*+\S.*+)*+"
QUOTED_LINE_PATTERN = r"(?md)^>.*+\n?"
MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text")


def _normalise_quoting(text: Column) -> Column:
    """Normalise line endings, collapse each quote prefix to a run of ">", and remove attribution lines."""
    lf_text = regexp_replace(coalesce(text.cast("string"), lit("")), r"\r\n?", "\n")
    return regexp_replace(
        regexp_replace(lf_text, QUOTE_MARKER_PATTERN, ">"), ATTRIBUTION_PATTERN, ""
    )


def strip_quotations(text: Column) -> Column:
    """Remove quoted lines, their attribution lines and any leftover blank lines from a message."""
    unquoted = regexp_replace(_normalise_quoting(text), QUOTED_LINE_PATTERN, "")
    return btrim(regexp_replace(unquoted, r"\n{3,}+", "\n\n"), lit(" \t\n"))


def passages(messages: DataFrame) -> DataFrame:
    """Return the quote ``level`` and normalised ``length`` and ``hash`` of each paragraph and line of a ``message``.

    Case and whitespace are normalised, so paragraphs still match when a reply rewraps them. Lines are also hashed
    individually, so they match when only part of a paragraph is quoted.
    """
    id_cols = ["message", "conv_id", "turn"]
    paragraph = explode(
        regexp_extract_all(_normalise_quoting(col("text")), lit(PARAGRAPH_PATTERN), 0)
    ).alias("paragraph")
    paragraphs = messages.select(*id_cols, paragraph).select(
        *id_cols,
        length(regexp_extract("paragraph", "^>*+", 0)).alias("level"),
        lower(regexp_replace("paragraph", r"(?md)^>++", "")).alias("words"),
    )
    paragraph_and_lines = explode(
        array_union(array("words"), split("words", "\n"))
    ).alias("words")
    normalised = trim(regexp_replace("words", r"\s++", " "))
    return paragraphs.select(*id_cols, "level", paragraph_and_lines).select(
        *id_cols,
        "level",
        length(normalised).alias("length"),
        xxhash64(normalised).alias("hash"),
    )


def _find_reply_parents(messages: DataFrame) -> DataFrame:
    """Return the ``parent`` and its turn for each ``message`` with a quotation that matches an earlier message.

    Quotations are matched to their sources with an as-of join, which avoids a join explosion on repeated passages.
    """
    is_original = col("level") == 0
    passage_hashes = save(
        passages(messages.filter(col("turn").isNotNull())).distinct(), "passages"
    ).rows
    # Sort quotations first within a turn so that they only match strictly earlier turns.
    ordered = passage_hashes.withColumn(
        "step", 2 * col("turn").cast("long") + is_original.cast("int")
    )
    source = when(is_original, struct("turn", "message"))
    with_source = running(
        ordered,
        ["conv_id", "hash"],
        before={"source": (F.max, source)},
        position="step",
    )
    matched_quotes = with_source.filter(~is_original & col("source").isNotNull())
    best_source = max_by("source", struct(-col("level"), "length", "source")).alias(
        "source"
    )
    parents = matched_quotes.groupBy("message").agg(best_source)
    return parents.select(
        "message",
        col("source.message").alias("parent"),
        col("source.turn").alias("reply_to"),
    )


def _resolve_thread_roots(replies: DataFrame) -> DataFrame:
    """Return ``message``, ``reply_to``, the thread ``root`` and the ``depth`` below it for each reply.

    Uses pointer jumping, so a chain of ``n`` replies takes ``log2(n)`` joins.
    """
    pending = replies.selectExpr(
        "message", "reply_to", "parent AS root", "1L AS depth", "false AS arrived"
    )
    resolved: list[DataFrame] = []
    while not resolved or not pending.isEmpty():
        ancestors = reduce(DataFrame.union, resolved, pending).alias("above")
        updated = pending.alias("own").join(
            ancestors, col("own.root") == col("above.message"), "left"
        )
        updated = updated.selectExpr(
            "own.message",
            "own.reply_to",
            "coalesce(above.root, own.root) AS root",
            "own.depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.arrived, true) AS arrived",
        )
        checkpoint = save(updated, "ancestors").rows
        resolved.append(checkpoint.filter("arrived"))
        pending = checkpoint.filter("NOT arrived")
    return reduce(DataFrame.union, resolved).drop("arrived")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Assign each message ``(conv_id, turn, role, text)`` to a conversation based on the text it quotes.

    ``conv_id`` identifies the thread, list or mailbox within which quotations are matched, and ``turn`` is a sequence
    number or send time. The source of a quoted passage is the latest earlier message that contains it unquoted. A
    message's parent is the source of its least nested matching quotation, with ties going to the longest. A message
    with no matching quotation starts a new conversation.

    Returns the four input columns, with quotations stripped from ``text``, plus ``conversation`` (a digest of the root
    message), ``reply_to`` (the parent's turn), ``depth`` and ``position``. Positions are zero-based and ordered by
    depth and then turn, so a reply always comes after its parent.

    Identical rows are deduplicated. Distinct messages with the same turn are all kept but cannot reply to each other.
    A message with a null turn forms its own conversation, a null ``conv_id`` or ``role`` is treated as a regular value,
    and null text is treated as empty. Long texts are not truncated.
    """
    digest = md5(to_json(struct(*MESSAGE_COLUMNS))).alias("message")
    messages = messages.select(digest, *MESSAGE_COLUMNS)
    ancestry = _resolve_thread_roots(
        save(_find_reply_parents(messages), "replies").rows
    )
    threaded = (
        messages.select("message", "turn").distinct().join(ancestry, "message", "left")
    )
    threaded = save(
        threaded.withColumn("root", coalesce("root", "message")).fillna(0, ["depth"]),
        "placed",
    ).rows
    numbered = save(
        prefix_sums(threaded, ["root", "depth", "turn", "message"], {"number": lit(1)}),
        "numbered",
    ).rows
    root_offsets = numbered.filter("depth = 0").selectExpr("root", "number AS opening")
    positions = numbered.join(root_offsets, "root").selectExpr(
        "message",
        "root AS conversation",
        "reply_to",
        "depth",
        "number - opening AS position",
    )
    unquoted = messages.withColumn(
        "text", strip_quotations(col("text"))
    ).dropDuplicates(["message"])
    return unquoted.join(positions, "message").drop("message")


def build_chats(linked_messages: DataFrame, part_messages: int = 256) -> DataFrame:
    """Group linked messages by ``conv_id``, ``conversation`` and ``part`` into a ``messages`` array in reply order.

    To bound row size, conversations longer than ``part_messages`` are split into multiple parts, numbered from 0.
    """
    part = call_function("div", col("position"), lit(part_messages)).alias("part")
    message = struct(
        "position", "turn", "reply_to", "role", col("text").alias("content")
    )
    return linked_messages.groupBy("conv_id", "conversation", part).agg(
        sort_array(collect_list(message)).alias("messages")
    )
