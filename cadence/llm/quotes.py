"""Conversations rebuilt from the quotations in their messages.

A message is parsed into its own words and into what it quotes, level by level. Both are cut into
sentences, which survive being wrapped anew or quoted in part, and sentences are compared by hash.
Each quoted sentence is taken to come from the last message before that has it among its own
words. The message that most of the outermost quotation comes from is the one replied to. Following
replies upwards gives the conversation, and its messages are put in reply order without quotes.
"""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.frames import stored
from cadence.session import ship_package

_MARKS = re.compile(r"\s{0,3}>(?:\s?>)*")
_INTRODUCTION = re.compile(r"\S.*(?:wrote|writes|said|schrieb|écrit|a écrit|escribió)\s*:\s*", re.I)
_SENTENCE_END = re.compile(r"(?<=[.!?…])\s+")
_PASSAGES = pa.list_(pa.struct([("level", pa.int32()), ("key", pa.int64()), ("length", pa.int32())]))


def quote_levels(text: str) -> tuple[str, list[tuple[int, str]]]:
    """The text without quotes, and its normalised sentences with the level they are quoted at.

    Level 0 are the message's own words. A line that introduces a quote ("... wrote:") goes with it.
    """
    lines = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        lines.append((marks[0].count(">") if marks else 0, line[marks.end() :] if marks else line))
    runs = [(level, [line for _, line in run]) for level, run in groupby(lines, key=lambda x: x[0])]
    own, sentences = [], []
    for k, (level, run) in enumerate(runs):
        while k + 1 < len(runs) and runs[k + 1][0] > level and run and not run[-1].strip():
            run.pop()
        if k + 1 < len(runs) and runs[k + 1][0] > level and run and _INTRODUCTION.fullmatch(run[-1]):
            run.pop()
        if level == 0:
            own.append("\n".join(run).strip("\n"))
        words = " ".join(" ".join(run).lower().split())
        sentences.extend((level, s) for s in _SENTENCE_END.split(words) if s)
    return "\n".join(part for part in own if part), sentences


def _parsed(messages: DataFrame) -> DataFrame:
    """``messages`` with their own words as ``text`` and the hashes of their sentences."""
    names = [c for c in messages.columns if c != "text"]

    def parse(batches):
        for batch in batches:
            texts, passages = [], []
            for text in batch.column("text").to_pylist():
                own, found = (None, []) if text is None else quote_levels(text)
                texts.append(own)
                passages.append([(level, int.from_bytes(hashlib.blake2b(s.encode(), digest_size=8).digest(), "little", signed=True), len(s)) for level, s in found])
            rows = [[{"level": a, "key": b, "length": c} for a, b, c in found] for found in passages]
            new = [pa.array(texts, pa.string()), pa.array(rows, _PASSAGES)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *new], [*names, "text", "passages"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in messages.schema if f.name != "text")
    return messages.mapInArrow(parse, fields + "text string, passages array<struct<level: int, key: long, length: int>>")


def _replies(parsed: DataFrame) -> DataFrame:
    """``(id, parent)`` for every message that quotes an earlier one."""
    rows = parsed.where("id is not null").select("id", "sent", F.explode("passages").alias("p")).select("id", "sent", "p.*")
    # Ranges of about equal size: a sentence that very many messages share is spread over several.
    rows = rows.repartitionByRange("key", "sent", "id").withColumn("part", F.spark_partition_id())
    rows = stored(rows, "quoted-sentences").withColumn("source", F.when(F.col("level") == 0, F.struct("sent", "id")))
    ends = rows.groupBy("key", "part").agg(F.max("source").alias("end"), F.max("level").alias("quoted"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("carried", F.max("end").over(earlier)).where("quoted > 0").select("key", "part", "carried")
    before = Window.partitionBy("key", "part").orderBy("sent", "id", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("near", F.max("source").over(before)).where("level > 0").join(ends, ["key", "part"])
    found = found.withColumn("source", F.coalesce("near", "carried")).where("source is not null")
    votes = found.groupBy("id", "level", "source").agg(F.sum("length").alias("length"))
    best = votes.groupBy("id").agg(F.max(F.struct(-F.col("level"), "length", "source")).alias("best"))
    return best.select("id", F.col("best.source.id").alias("parent"))


def _roots(replies: DataFrame) -> DataFrame:
    """``(id, root, depth)`` of every reply; each round doubles the steps taken upwards."""
    paths = replies.select("id", F.col("parent").alias("root"), F.lit(1).alias("depth"))
    while True:
        further = paths.select(F.col("id").alias("at"), F.col("root").alias("next"), F.col("depth").alias("more"))
        paths = paths.join(further, F.col("root") == F.col("at"), "left").select(
            "id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")
        )
        paths = stored(paths, "reply-paths")
        if paths.where("moved").isEmpty():
            return paths.select("id", "root", "depth")


def link_quotations(
    messages: DataFrame, id_column: str = "message_id", sent_column: str = "sent", text_column: str = "text"
) -> DataFrame:
    """Messages in reply order: ``conversation`` (id of its first message), ``depth`` (replies since),
    ``message_id``, ``reply_to``, ``sent``, ``text`` without quotes, and ``messages``' other columns.

    ``sent`` may have any type that can be sorted; ids settle ties. A message that quotes nothing, or
    nothing found in an earlier one, begins a conversation. Null and empty texts stay so and begin
    one too. Rows without an id are neither linked nor quoted and have a null conversation. Repeated rows
    are kept and stand in the same place. Other columns with names of the result are left out.
    """
    ship_package(messages.sparkSession)
    names = {id_column, sent_column, text_column, "conversation", "depth", "message_id", "reply_to", "sent", "text", "id", "passages"}
    others = [c for c in messages.columns if c not in names]
    columns = [F.col(id_column).alias("id"), F.col(sent_column).alias("sent"), F.col(text_column).alias("text")]
    # Under names of their own, the other columns cannot clash with those of the joined tables.
    carried = [F.col(c).alias(f"__other_{k}") for k, c in enumerate(others)]
    parsed = stored(_parsed(messages.select(*columns, *carried)), "parsed-messages")
    replies = stored(_replies(parsed), "replies")
    placed = parsed.join(replies, "id", "left").join(_roots(replies), "id", "left")
    return placed.select(
        F.coalesce("root", "id").alias("conversation"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.col("id").alias("message_id"),
        F.col("parent").alias("reply_to"),
        "sent",
        "text",
        *[F.col(f"__other_{k}").alias(c) for k, c in enumerate(others)],
    ).orderBy("conversation", "depth", "sent", "message_id")
