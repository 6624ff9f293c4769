"""Conversations from messages that quote each other: link quotes to their originals, then leave them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.components import connected_components
from orderflow.operators.sequences import latest_within_key, running_within_key
from orderflow.session import checkpoint_root

# A line's quote marks: one '>' for each level, spaces between them.
MARKS = r"^\s*((?:>\s?)*)"


def message_lines(messages: DataFrame) -> DataFrame:
    """message_id, line_no, level (0: the message's own words) and the line without its quote marks."""
    lines = messages.select("message_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), r"\r?\n")).alias("line_no", "line"))
    marks = F.regexp_extract("line", MARKS, 1)
    return lines.select(
        "message_id", "line_no",
        F.length(F.regexp_replace(marks, r"\s", "")).alias("level"),
        F.when(marks == "", F.col("line")).otherwise(F.regexp_replace("line", MARKS, "")).alias("line"),
    )


def passage_hash(line: Column) -> Column:
    """A hash of a line's letters and digits, small letters only; null if it has none."""
    plain = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", "")
    return F.when(plain != "", F.xxhash64(plain))


def message_passages(lines: DataFrame) -> DataFrame:
    """message_id, level, chars, in_context and key of each line that has letters or digits.

    A line has one key of its own, and one together with all that its message quotes one
    level deeper, if anything: a message and its quote in a reply then share both.
    """
    hashed = lines.select("message_id", "line_no", "level", F.length("line").alias("chars"), passage_hash(F.col("line")).alias("passage"))
    whole = hashed.where("passage is not null").groupBy("message_id").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "level", "chars", "passage"))).alias("lines"))

    def quoted_at(level: Column) -> Column:
        return F.xxhash64(F.transform(F.filter("lines", lambda x: x.level == level), lambda x: x.passage))

    levels = whole.withColumn("levels", F.array_distinct(F.transform("lines", lambda x: x.level)))
    placed = levels.select(
        "message_id", F.map_from_arrays("levels", F.transform("levels", quoted_at)).alias("blocks"), F.explode("lines").alias("x"))
    deeper = F.try_element_at("blocks", F.col("x.level") + 1)
    keys = F.array(F.col("x.passage"), F.when(deeper.isNotNull(), F.xxhash64("x.passage", deeper)))
    return placed.select("message_id", "x.level", "x.chars", F.posexplode(keys).alias("in_context", "key")).where("key is not null")


def quote_parents(lines: DataFrame) -> DataFrame:
    """message_id and parent_id: the earlier message whose own lines a message quotes at the first level that has any known.

    If the answered message is missing or empty, what it quoted itself stands one level
    deeper and still names the conversation. A passage belongs to the latest earlier
    message that has it as its own words. If a level quotes several, the parent is the one with the most quoted characters whose
    own quotes are those of the next level, then with the most quoted characters, then
    the latest. The originals are found by one pass over the sorted passages, so one that
    many messages share adds one original to each quote, not all of them.
    """
    passages = message_passages(lines).withColumns({
        # A message's quotes come before its own words, which they cannot stem from.
        "depth": -F.col("level"), "original": F.when(F.col("level") == 0, F.col("message_id"))})
    found = latest_within_key(passages, "key", ["message_id", "depth"], "original")
    quotes = found.where("level > 0").where("_latest is not null")
    shared = quotes.groupBy("message_id", "depth", F.col("_latest").alias("parent_id")).agg(
        F.sum(F.col("chars") * F.col("in_context")).alias("context_chars"),
        F.sum(F.col("chars") * (1 - F.col("in_context"))).alias("chars"))
    best = F.max(F.struct("depth", "context_chars", "chars", "parent_id"))
    return shared.groupBy("message_id").agg(best.alias("best")).select("message_id", "best.parent_id")


def own_texts(lines: DataFrame) -> DataFrame:
    """Each message's own lines in order, without the blank lines around them."""
    own = F.array_sort(F.collect_list(F.when(F.col("level") == 0, F.struct("line_no", "line"))))
    joined = F.array_join(F.transform(own, lambda x: x.line), "\n")
    return lines.groupBy("message_id").agg(F.regexp_replace(joined, r"^\s+|\s+$", "").alias("text"))


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order: conversation_id, turn, message_id, parent_id, role and text without quotes.

    ``messages`` has message_id, which rises with time, role and text. A message
    replies to the one it quotes (see quote_parents); a conversation is all that
    hangs together, named after its first message, and turn counts from 1 so that
    every message follows the one it replies to. A message that quotes nothing known
    starts a conversation. One with only quotes, or a null text, has an empty text.
    Rows without a message_id take no part; a repeated id counts once, with the
    role and text that sort first.
    """
    checkpoint_root(messages.sparkSession)
    single = messages.where("message_id is not null").groupBy("message_id").agg(
        F.min(F.struct("role", "text")).alias("x")).select("message_id", "x.*").checkpoint()
    lines = message_lines(single)
    parents = quote_parents(lines).checkpoint()
    found = connected_components(parents).withColumnRenamed("node", "message_id")
    placed = (
        single.select("message_id", "role")
        .join(parents, "message_id", "left")
        .join(found, "message_id", "left")
        .withColumn("conversation_id", F.coalesce("component", "message_id"))
        .join(own_texts(lines), "message_id")
    )
    ordered = running_within_key(placed, "conversation_id", ["message_id"])
    return ordered.select("conversation_id", F.col("_seq").alias("turn"), "message_id", "parent_id", "role", "text")
