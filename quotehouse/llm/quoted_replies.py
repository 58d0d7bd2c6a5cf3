"""Conversations rebuilt from messages that quote each other.

Replies in mail and forum archives carry what they answer as lines that start with ">", once
per level of quotation, and often nothing else says what they answer. Each message is parsed
into its own text and its quoted passages; the normalised hash of a passage, or of its longest
paragraph, leads to the newest earlier message that wrote it; the replies so found form
conversations, which are returned in order and without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.llm.components import connected_components
from quotehouse.llm.staging import stage

# The line that mail programs put above a quotation, such as "On Monday Ann wrote:".
ATTRIBUTION = r"^(On|Am|Le|El) .*(wrote|schrieb|a écrit|escribió).*:\s*$"


# Ranks the match of a message's entire text above that of any paragraph.
WHOLE = (1 << 31) - 1


def plain(body: Column) -> Column:
    """A passage without its case, line breaks and spacing."""
    return F.trim(F.regexp_replace(F.lower(body), r"\s+", " "))


def normal_hash(text: Column, whole: bool) -> Column:
    """Hash of a plain text, either an entire one or a paragraph; null when it is blank."""
    return F.when(text != "", F.xxhash64(text, F.length(text), F.lit(whole)))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Own text and quoted passages of each message: adds own, parts and quotes.

    `parts` are the hashes of the own paragraphs. `quotes` (level, size, hash) has two entries for
    each passage: all of it, and its longest paragraph. Shorter ones, such as greetings and
    signatures, are shared by unrelated messages.
    """
    marks = F.regexp_extract("line", r"^((?:>[ ]?)*)", 1)
    lines = (messages.select("message_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n", "line"))
             .select("message_id", "n", F.length(F.regexp_replace(marks, " ", "")).alias("level"),
                     F.expr("substring(line, length(regexp_extract(line, '^((?:>[ ]?)*)', 1)) + 1)").alias("body"))
             .withColumn("blank", F.trim("body") == ""))
    all_lines = Window.partitionBy("message_id").orderBy("n")
    # An attribution line belongs to the deeper quotation below it, next to it or after a blank line.
    below = F.when(F.lead("blank").over(all_lines), F.greatest(F.lead("level").over(all_lines), F.lead("level", 2).over(all_lines))
                   ).otherwise(F.lead("level").over(all_lines))
    attributes = F.col("body").rlike(ATTRIBUTION) & F.coalesce(F.col("below") > F.col("level"), F.lit(False))
    lines = lines.withColumn("below", below).where(~attributes)
    # A passage is a run of lines of one level: its lines have equal differences of the two ranks.
    level_lines = Window.partitionBy("message_id", "level").orderBy("n")
    runs = lines.withColumn("run", F.row_number().over(all_lines) - F.row_number().over(level_lines))
    passages = runs.groupBy("message_id", "level", "run").agg(
        F.min("n").alias("n"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "body"))),
                                                        lambda x: x["body"]), "\n").alias("body"))
    paragraphs = F.filter(F.transform(F.split("body", r"\n\s*\n"), plain), lambda p: p != "")
    passages = passages.withColumn("paragraphs", paragraphs).withColumn("longest", F.array_max(F.transform(
        "paragraphs", lambda p: F.struct(F.length(p).alias("size"), p.alias("plain")))))
    quotes = F.array(
        F.struct("level", F.lit(WHOLE).alias("size"), normal_hash(plain(F.col("body")), True).alias("hash")),
        F.struct("level", F.col("longest.size").alias("size"), normal_hash(F.col("longest.plain"), False).alias("hash")))
    parsed = passages.groupBy("message_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("level") == 0, F.struct("n", "body")))),
                                 lambda x: x["body"]), "\n").alias("own"),
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("level") == 0, F.transform(
            "paragraphs", lambda p: normal_hash(p, False)))))).alias("parts"),
        F.flatten(F.collect_list(F.when(F.col("level") > 0, quotes))).alias("quotes"))
    return messages.drop("text").join(parsed.withColumn("own", F.regexp_replace("own", r"^\s+|\s+$", "")), "message_id")


def link_replies(parsed: DataFrame) -> DataFrame:
    """The message that each message answers: message_id, parent_id.

    A quoted passage belongs to the newest earlier message with that own text or paragraph. The
    outermost level that leads to a message decides, then an entire text before a paragraph and a
    longer paragraph before a shorter one, then the newest message. Texts that very many
    people write, such as thanks, are looked up day by day, so that no task gathers them all.
    """
    day = F.to_date("sent_at")
    written = F.array_append("parts", normal_hash(plain(F.col("own")), True))
    wrote = parsed.select(F.explode(written).alias("hash"), "sent_at", day.alias("day"),
                          F.lit(1).alias("own"), F.lit(0).alias("level"), F.lit(0).alias("size"), "message_id")
    quoted = parsed.select(F.explode("quotes").alias("q"), "sent_at", "message_id").select(
        "q.hash", "sent_at", day.alias("day"), F.lit(0).alias("own"), "q.level", "q.size", "message_id")
    events = wrote.union(quoted).where("hash is not null and sent_at is not null")
    writer = F.when(F.col("own") == 1, F.struct("sent_at", "message_id"))
    earlier_days = Window.partitionBy("hash").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("hash", "day").agg(F.max(writer).alias("last")).select(
        "hash", "day", F.last("last", ignorenulls=True).over(earlier_days).alias("before"))
    # At equal times quotations come first: a message can't quote one sent at the same moment.
    this_day = Window.partitionBy("hash", "day").orderBy("sent_at", "own", "message_id").rowsBetween(
        Window.unboundedPreceding, -1)
    found = (events.withColumn("same_day", F.last(writer, ignorenulls=True).over(this_day)).where("own = 0")
             .join(days, ["hash", "day"]).withColumn("source", F.coalesce("same_day", "before"))
             .where("source is not null"))
    return found.groupBy("message_id").agg(
        F.max(F.struct(-F.col("level"), "size", "source")).alias("best")).select(
        "message_id", F.col("best.source.message_id").alias("parent_id"))


def conversations_from_quotes(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without quotes.

    `messages` has message_id (long), sent_at (timestamp), author and text. Returns
    conversation_id (its smallest message id), position (from 1, by time), message_id,
    parent_id (null where nothing earlier is quoted), author and text. Rows that share a
    message id are one message, the smallest row of them; rows without an id are left out. A
    null text counts as empty. A message without a time answers nothing and comes first.
    """
    messages = (messages.where("message_id is not null")
                .groupBy(F.col("message_id").cast("long").alias("message_id"))
                .agg(F.min(F.struct("sent_at", "author", "text")).alias("m")).select("message_id", "m.*"))
    parsed = stage(parse_messages(messages), "messages")
    replies = stage(link_replies(parsed), "replies")
    groups = connected_components(replies.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))
    in_order = Window.partitionBy("conversation_id").orderBy("sent_at", "message_id")
    return (parsed.join(replies, "message_id", "left")
            .join(groups.withColumnRenamed("node", "message_id"), "message_id", "left")
            .withColumn("conversation_id", F.coalesce("component", "message_id"))
            .select("conversation_id", F.row_number().over(in_order).alias("position"), "message_id", "parent_id",
                    "author", F.col("own").alias("text")))
