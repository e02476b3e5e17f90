"""Conversations from messages that quote each other.

A reply quotes what it answers in lines that begin with ``>``, once for each level of nesting.
All lines of one level are a passage.  Its lines are normalised, and the passage is hashed as
a whole and joined to the latest earlier message that wrote exactly this, if possible in answer
to the same quote.  Partial quotes are found by their lines and pairs of adjacent lines; the one
that the fewest messages wrote decides, so that shared greetings and signatures do not.
Following these links to their start gives the conversation and each message's place in it; the
quotes themselves are then cut out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Message ids searched together for a passage's author; one that many messages share is
#: spread over as many tasks as there are such ranges.
RANGE = 4096
_QUOTE = r"^(?:>[ \t]?)+"
_ATTRIBUTION = r"(?m)^((?:>[ \t]?)*)(?!>)[^\n]*:[ \t]*\n(?=\1>)"  # "On Monday Ada wrote:" above a quote, at any level
#: What two passages have in common, from weak to strong: some lines, all lines, and also the passage that they answer.
PART, WHOLE, IN_CONTEXT = 1, 2, 3


def own_text(text: Column) -> Column:
    """A message without quoted lines and the lines that introduce them."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, _ATTRIBUTION, ""), r"(?m)^>[^\n]*(?:\n|\z)", ""), F.lit(" \n\r\t"))


def _passages(messages: DataFrame) -> DataFrame:
    """message_id, level (0: written by the message itself), kind (``PART`` to ``IN_CONTEXT``),
    key (the hash to find it by) and size, for every passage and its parts."""
    def line(raw: Column) -> Column:
        plain = F.lower(F.trim(F.regexp_replace(F.regexp_replace(raw, _QUOTE, ""), r"\s+", " ")))
        level = F.length(F.regexp_replace(F.regexp_extract(raw, _QUOTE, 0), "[^>]", ""))
        return F.struct(level.alias("level"), F.xxhash64(plain).alias("hash"), F.length(plain).alias("size"))

    def at(level: Column) -> Column:
        return F.filter("lines", lambda x: x.level == level)

    def key(kind: int, size: Column, *of: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), *of).alias("key"), size.alias("size"))

    own, context = F.col("own"), F.col("context.hash")
    size = F.aggregate("own.size", F.lit(0), lambda n, x: n + x)
    following = F.slice(own, F.lit(2), F.size(own))
    pairs = F.filter(F.zip_with(own, following, lambda x, y: F.when(y.isNotNull(), key(PART, x.size + y.size, x.hash, y.hash))), F.isnotnull)
    keys = F.concat(F.array(key(WHOLE, size, own["hash"])), F.transform(own, lambda x: key(PART, x.size, x.hash)), pairs,
                    F.when(F.size(context) > 0, F.array(key(IN_CONTEXT, size, own["hash"], context))).otherwise(F.array()))
    return (messages.select("message_id", F.explode(F.array(F.split(F.regexp_replace("text", _ATTRIBUTION, ""), "\n"))).alias("raw"))
            .select("message_id", F.explode(F.array(F.filter(F.transform("raw", line), lambda x: x.size > 0))).alias("lines"))
            .select("message_id", "lines", F.explode(F.array_distinct("lines.level")).alias("level"))
            .select("message_id", "level", F.explode(F.array(F.struct(at(F.col("level")).alias("own"), at(F.col("level") + 1).alias("context")))).alias("x"))
            .select("message_id", "level", "x.*").select("message_id", "level", F.explode(F.array_distinct(keys)).alias("x"))
            .select("message_id", "level", "x.*"))


def link_replies(messages: DataFrame) -> DataFrame:
    """message_id and parent_id, for each message that quotes an earlier one."""
    passages = _passages(messages).withColumn("range", F.floor(F.col("message_id") / RANGE))
    written = F.when(F.col("level") == 0, F.col("message_id"))
    # Quotes sort before own passages, so that no message answers itself.
    earlier = (Window.partitionBy("key", "range").orderBy("message_id", F.desc("level"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = passages.withColumn("author", F.max(written).over(earlier)).where("level > 0")
    ranges = (Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    before = (passages.groupBy("key", "range").agg(F.max(written).alias("last"), F.count(written).alias("writers"))
              .select("key", "range", F.max("last").over(ranges).alias("before"), F.sum("writers").over(Window.partitionBy("key")).alias("writers")))
    found = (near.join(before, ["key", "range"]).withColumn("parent_id", F.coalesce("author", "before"))
             .where("parent_id is not null").groupBy("message_id", "parent_id", "level")
             .agg(F.max(F.struct("kind", -F.col("writers"))).alias("match"), F.sum("size").alias("size")))
    return found.groupBy("message_id").agg(F.max_by("parent_id", F.struct(-F.col("level"), "match", "size", "parent_id")).alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """One row per message: conversation_id (the id of its first message), depth (replies since
    then), message_id, parent_id and text without quotes, in reading order: by conversation,
    depth and id.

    ``messages`` has message_id, ascending in the order of sending, and text.  A message that
    quotes nothing known starts a conversation of its own; so do null and empty texts, whose
    text stays as it is.  Repeated rows count once; rows without an id are left out.
    """
    known = messages.where("message_id is not null").select("message_id", "text").dropDuplicates(["message_id"])
    links = known.select("message_id").join(link_replies(known), "message_id", "left")
    # Each step doubles how far up every message looks, until all look at a conversation's start.
    up = links.select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"),
                      F.col("parent_id").isNotNull().cast("long").alias("depth")).checkpoint()
    while True:
        above = up.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more")).where("more > 0")
        up = (up.join(above, "top", "left")
              .select("message_id", "parent_id", F.coalesce("next", "top").alias("top"),
                      (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved"))
              .checkpoint())
        if up.where("moved").isEmpty():
            break
        up = up.drop("moved")
    return (up.join(known, "message_id")
            .select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", own_text(F.col("text")).alias("text"))
            .orderBy("conversation_id", "depth", "message_id"))
