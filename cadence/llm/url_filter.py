"""URL filter: host and path rules first, character language models for all other addresses.

Two variable-order Markov models, one of accepted and one of rejected addresses, are learned from
the addresses that rules decide. A character's probability comes from the longest context seen,
smoothed towards shorter ones. An address is rejected when the log-likelihood ratio of the two
models, averaged over its characters, falls below a threshold calibrated on both kinds.

Everything is DataFrame work: the models are tables of character strings with their counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.frames import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_START, _END = "\x02", "\x03"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without a ``://``."""
    rest = _after_scheme(url)
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (``host/path``) that fits: the rule's host or a subdomain of it, and
    a path that begins with the rule's. Null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(texts: DataFrame, order: int) -> DataFrame:
    """All strings of ``order`` characters of the padded texts, with the other columns but no copy of the text."""
    padded = F.concat(F.lit(_START * (order - 1)), "text", F.lit(_END))
    # A one-item array binds the characters to a name, so that a text is split once.
    grams = F.transform(
        F.array(F.split(padded, "")),
        lambda c: F.transform(F.sequence(F.lit(0), F.size(c) - order), lambda at: F.concat(*[F.get(c, at + k) for k in range(order)])),
    )[0]
    return texts.select(*[c for c in texts.columns if c != "text"], F.explode(grams).alias("gram"))


def character_ratios(texts: DataFrame, order: int, weight: float) -> DataFrame:
    """Log ratio of the accepting to the rejecting model for the last character of every ``gram``
    that occurs, given those before it. ``texts`` has ``text``, ``accepted`` and ``rejected`` counts."""
    counts = _grams(texts, order).groupBy("gram").agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
    counts = stored(counts, "address-grams")
    sums = counts.agg(F.sum("a"), F.sum("r"), F.countDistinct(F.substring("gram", order, 1))).first()
    ratios = None
    for k in range(1, order + 1):
        own = counts.groupBy(F.expr(f"right(gram, {k})").alias("gram")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        if ratios is None:
            own = own.select("gram", "a", "r", *(F.lit(n or 0).alias(c) for c, n in zip(("ca", "cr"), sums)), *(F.lit(1 / max(sums[2] or 1, 1)).alias(c) for c in ("pa", "pr")))
        else:
            context = own.groupBy(F.expr(f"left(gram, {k - 1})").alias("context")).agg(F.sum("a").alias("ca"), F.sum("r").alias("cr"))
            shorter = ratios.withColumnRenamed("gram", "shorter")
            own = own.join(context, F.expr(f"left(gram, {k - 1})") == F.col("context")).join(shorter, F.expr(f"right(gram, {k - 1})") == F.col("shorter"))
        smoothed = [((F.col(n) + weight * F.col(p)) / (F.col(c) + weight)).alias(p) for n, c, p in (("a", "ca", "pa"), ("r", "cr", "pr"))]
        ratios = own.select("gram", *smoothed)
    return ratios.select("gram", F.ln(F.col("pa") / F.col("pr")).alias("ratio"))


def judge_urls(
    pages: DataFrame,
    block: Sequence[str],
    allow: Sequence[str],
    id_column: str = "page_id",
    url_column: str = "url",
    order: int = 5,
    weight: float = 2.0,
    tail: float = 0.01,
) -> DataFrame:
    """Verdict on every address: ``(id, host, path, rule, verdict, score)``.

    ``block`` and ``allow`` are rules like ``example.com/de/``; the longest that fits decides. All
    other addresses are blocked when their ``score``, the models' log ratio per character, is low both
    for an allowed and for a blocked address: below all but a share ``tail`` of the allowed ones, and
    not above all but that share of the blocked ones. ``score`` is null where a
    rule decided. Null and malformed addresses have empty host and path and are judged as empty text.
    Without allowed or without blocked examples nothing else is blocked. Repeated rows are kept.
    """
    url = F.col(url_column)
    host, path = host_and_path(url)
    rows = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), F.translate(_after_scheme(url), _UPPER, _LOWER).alias("text"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow]))
    accepted, rejected = F.col("rule").isin(*allow), F.col("rule").isin(*block)
    texts = rows.groupBy("text").agg(F.count_if(accepted).alias("accepted"), F.count_if(rejected).alias("rejected"))
    texts = stored(texts.withColumn("number", F.monotonically_increasing_id()), "addresses")
    scores = _grams(texts, order).join(character_ratios(texts, order, weight), "gram")
    scores = stored(scores.groupBy("number", "accepted", "rejected").agg(F.avg("ratio").alias("score")), "address-scores")
    edges = scores.agg(
        F.expr(f"percentile_approx(score, {tail}, 10000) filter (where accepted > 0)"),
        F.expr(f"percentile_approx(score, {1 - tail}, 10000) filter (where rejected > 0)"),
    ).first()
    threshold = float("-inf") if None in tuple(edges) else min(edges)
    judged = rows.where("rule is null").join(texts.join(scores.select("number", "score"), "number").select("text", "score"), "text")
    by_model = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return (
        rows.where("rule is not null")
        .select("id", "host", "path", "rule", F.when(rejected, "block").otherwise("allow").alias("verdict"), F.lit(None).cast("double").alias("score"))
        .union(judged.select("id", "host", "path", "rule", by_model, "score"))
    )
