"""From raw documents to a training corpus: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir) and returns the documents that go on, with the columns of the
``documents`` table; the last returns what is trained on. ``sf_dir`` is the folder of tables, read for
labels only. Columns that ``documents`` doesn't have are carried along unchanged. Null and empty texts are
no error: they are similar to nothing, hold no repeats, and stay out of the mix unless their source is taken
whole. Of repeated rows one stays, as of other similar texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import mixing, pieces, repeated_text, shingle_join, toxicity
from cadence.llm.frames import read_table, stored


_OWN = ("doc_id", "text", "lang", "source", "n_chars")


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with further columns renamed, so that an operator's added columns replace none of them."""
    return docs.withColumnsRenamed({c: f"__extra_{c}" for c in docs.columns if c not in _OWN})


def _together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows made of :func:`_apart`."""
    return rows.select(*[F.col(c if c in _OWN else f"__extra_{c}").alias(c) for c in docs.columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches the limit of their language."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    network, limits = toxicity.train(docs, labels)
    return _together(toxicity.score_toxicity(_apart(docs), network, limits).where(~F.col("rejected")), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a Jaccard similarity of 0.8 on five-word shingles."""
    # Document ids may repeat, so rows are numbered; stored, as the numbers depend on partitioning.
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    found = shingle_join.link_similar_texts(rows, id_column="__row", width=5, percent=80)
    kept = found.where("id = component").select(F.col("id").alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove strings of 200 bytes that occur more than once; texts that were all repeated become empty."""
    found = repeated_text.cut_repeats(_apart(docs).withColumn("__null", F.col("text").isNull()))
    text = F.when(~F.col("__null"), F.col("kept"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("n_chars"))}
    cut = found.withColumns({c: changed[c].cast(docs.schema[c].dataType) for c in changed if c in docs.columns})
    return _together(cut, docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    mixed = mixing.mix_sources(_apart(docs)).where("copies > 0")
    return _together(mixed.withColumn("__copy", F.explode(F.expr("sequence(1, copies)"))), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_texts(docs.select("doc_id", "source", "text"), pieces.default_model()).drop("text")


STAGES = [
    ("toxicity", reject_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated text", cut_repeated_text),
    ("mixing", mix_by_source),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order on the ``documents`` of a folder of tables, each written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
