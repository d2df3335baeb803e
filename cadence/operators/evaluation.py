"""Measuring recommenders on what listeners saved later."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.kmeans import materialize


def popular_unknown_tracks(known: DataFrame, n: int = 10) -> DataFrame:
    """For every listener the ``n`` ids held by most listeners that are not among their own; ties go to the
    smallest id. ``known`` has one row per listener and id.

    A listener with m ids needs the m + n most popular ones at most, so each looks at only so many: together
    about as many rows as the libraries have. The ranking itself is no longer than the largest library and n.
    """
    sizes = known.groupBy("listener_id").agg((F.count("*") + n).alias("most"))
    longest = sizes.agg(F.max("most")).first()[0] or 0
    order = [F.desc("holders"), F.col("spotify_id")]
    ranking = known.groupBy("spotify_id").agg(F.count("*").alias("holders")).orderBy(*order).limit(longest)
    ranking = materialize(ranking.withColumn("place", F.row_number().over(Window.orderBy(*order))), "popular_ids")
    offered = sizes.select("listener_id", F.explode(F.sequence(F.lit(1), F.col("most").cast("int"))).alias("place")).join(ranking, "place")
    offered = offered.join(known, ["listener_id", "spotify_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("listener_id").orderBy("place"))
    return offered.withColumn("rank", rank).where(F.col("rank") <= n).select("listener_id", "rank", "spotify_id")


def recall_of_hidden(found: dict[str, DataFrame], hidden: DataFrame) -> DataFrame:
    """Per method of ``found`` the number of hidden ids, how many of them were recommended to their
    listener, and the share of these; null without hidden ids.

    ``hidden`` has one row per listener and id; recommendations may repeat, a hit counts once.
    """
    hidden = materialize(hidden.select("listener_id", "spotify_id"), "hidden_ids")
    offered = reduce(DataFrame.union, [df.select(F.lit(m).alias("method"), "listener_id", "spotify_id") for m, df in found.items()])
    hits = offered.distinct().join(hidden, ["listener_id", "spotify_id"]).groupBy("method").agg(F.count("*").alias("n"))
    methods = hidden.sparkSession.createDataFrame([(m,) for m in found], "method string")
    totals = methods.crossJoin(hidden.agg(F.count("*").alias("n_hidden"))).join(hits, "method", "left")
    n_hits = F.coalesce("n", F.lit(0)).cast("long")
    recall = F.when(F.col("n_hidden") > 0, n_hits / F.col("n_hidden"))
    return totals.select("method", "n_hidden", n_hits.alias("n_hits"), recall.alias("recall"))
