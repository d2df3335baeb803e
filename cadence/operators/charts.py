"""Weekly charts of the tracks that most listeners hold in their library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def library_weeks(saved: DataFrame) -> DataFrame:
    """For every snapshot file that is some listener's library for a week or more: the first week
    (a Monday) in which it is, ``begins``, and the first in which it no longer is, ``ends``.

    Of the files that arrive in one week only the last counts; it stays until a later week brings
    another. Files without an arrival time never count.
    """
    week = F.to_date(F.date_trunc("week", "file_modified"))
    arrived = saved.where(F.col("file_modified").isNotNull()).select("listener_id", "file_modified", "source_file", week.alias("begins"))
    last = arrived.groupBy("listener_id", "begins").agg(F.max(F.struct("file_modified", "source_file")).alias("file"))
    end = arrived.agg(F.date_add(F.max("begins"), 7)).first()[0]
    following = F.lead("begins").over(Window.partitionBy("listener_id").orderBy("begins"))
    ends = F.coalesce(following, F.lit(end).cast("date")).alias("ends")
    return last.select("listener_id", "file.file_modified", "file.source_file", "begins", ends)


def weekly_chart(saved: DataFrame, n: int = 10) -> DataFrame:
    """Per week, the ``n`` ids held by most listeners, with each one's rank of the week before.

    A library holds for many weeks, so it isn't repeated for each: every id gains a listener in
    the week a file begins and loses one in the week it ends, and running sums per id give the
    counts. Only these sums, not the libraries, are spread over weeks.
    """
    keys = ["listener_id", "file_modified", "source_file"]
    held = saved.where("spotify_id != ''").join(library_weeks(saved), keys)
    once = held.select("spotify_id", "listener_id", "begins", "ends").distinct()
    changes = (
        once.select("spotify_id", F.inline(F.expr("array(struct(begins as week, 1L as gain), struct(ends as week, -1L as gain))")))
        .groupBy("spotify_id", "week")
        .agg(F.sum("gain").alias("gain"))
    )
    by_id = Window.partitionBy("spotify_id").orderBy("week")
    counts = (
        changes.select("spotify_id", "week", F.sum("gain").over(by_id).alias("n_listeners"), F.lead("week").over(by_id).alias("until"))
        .where("n_listeners > 0")
        .select("spotify_id", "n_listeners", F.explode(F.expr("sequence(week, date_sub(until, 7), interval 7 days)")).alias("week_start"))
    )
    best = Window.partitionBy("week_start").orderBy(F.desc("n_listeners"), "spotify_id")
    chart = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)

    texts = held.join(chart.select("spotify_id", "week_start"), "spotify_id").where("week_start >= begins and week_start < ends")
    named = texts.groupBy("week_start", "spotify_id").agg(F.min(F.struct("title", "artist")).alias("track"))
    before = chart.select("spotify_id", F.date_add("week_start", 7).alias("week_start"), F.col("rank").alias("previous_rank"))
    return (
        chart.join(named, ["week_start", "spotify_id"])
        .join(before, ["week_start", "spotify_id"], "left")
        .select("week_start", "rank", "spotify_id", "track.title", "track.artist", "n_listeners", "previous_rank")
    )
