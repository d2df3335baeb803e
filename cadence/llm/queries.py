"""The corpus operators applied to whole tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import binary_codes, collocations, main_text, manifest, mixing, multi_index, pieces, repeated_text, shingle_join, syncmers, toxicity, url_filter
from cadence.llm.frames import read_table


def similar_document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by three-word shingles at a Jaccard similarity of 0.9 or more."""
    docs = read_table(spark, tables_dir, "documents")
    found = shingle_join.link_similar_texts(docs, width=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once strings of 200 bytes that occur again are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_text.cut_repeats(docs, keep_text=False).drop("text")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every embedding whose id is divisible by 100."""
    rows = read_table(spark, tables_dir, "embeddings")
    found = multi_index.nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def similar_embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more; one of each component is kept."""
    found = binary_codes.link_similar_vectors(read_table(spark, tables_dir, "embeddings"))
    kept = F.coalesce(F.col("id") == F.col("component"), F.lit(False))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), kept.alias("kept"))


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of 150 % of all words, weighted by source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address, allowed or blocked by rule or by character models."""
    pages = read_table(spark, tables_dir, "pages")
    found = url_filter.judge_urls(pages, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"])
    return found.withColumnRenamed("id", "page_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    network, limits = toxicity.train(docs.where(~held_out), labels)
    found = toxicity.score_toxicity(docs, network, limits)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "rejected")


def documents_in_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, its next best segmentations, and whether the pieces spell the text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = pieces.default_model()
    found = pieces.decode_pieces(pieces.encode_texts(docs, model), model, text_column="decoded")
    return found.select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", "alternatives", F.col("text").eqNullSafe(F.col("decoded")).alias("exact")
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, tried on texts of which a third lost their capital letters."""
    docs = read_table(spark, tables_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found_leaf = F.when(tampered, manifest.row_digest([lowered if c == "text" else F.col(c) for c in columns]))
    found = manifest.build_manifest(docs.withColumn("__found", found_leaf), columns, keep=["__found"])
    root = manifest.folded(F.coalesce("__found", "leaf"), F.col("path"))
    found = found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), root.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    found = syncmers.compare_with_edits(read_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id").select("*", "stretch.from", "stretch.to").drop("stretch").withColumnsRenamed({"from": "shared_from", "to": "shared_to"})


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of each language of the documents."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))
