"""Each corpus operator over its whole table, with production parameters.

All functions take the session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.llm.forest import link_embeddings
from basketeer.llm.labelled import id_remainder
from basketeer.llm.lattice import fit_corpus_model, score_documents
from basketeer.llm.lines import without_repeated_lines
from basketeer.llm.packing import pack_pieces, token_pieces
from basketeer.llm.quality import fit_quality, quality_score
from basketeer.llm.sentencepieces import encode_documents
from basketeer.llm.simhash import simhash_components
from basketeer.llm.substrings import without_repeated_passages
from basketeer.llm.toxicity import fit_toxicity, toxicity_score
from basketeer.llm.warc import archive_history
from basketeer.llm.weighted import edit_robustness
from basketeer.session import scratch_path
from basketeer.sources.tables import read_table

GOOD_FROM = 0.3
TOXIC_FROM = 0.7


def _vocabulary(name: str) -> str:
    """A public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Where each document's tokens go: sequences of 2048 tokens, a checksum in place of the tokens."""
    pieces = token_pieces(docs, _vocabulary("byte_bpe_50k.json"), capacity)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, capacity, order_by=("doc_id", "piece", "start", "ids_crc32"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_sequences(read_table(spark, tables, "documents"))


def encode_document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as ids of subword pieces, decoded again as a check."""
    return encode_documents(read_table(spark, tables, "documents"), _vocabulary("piece_bpe_32k.model"))


def near_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return link_embeddings(read_table(spark, tables, "embeddings"))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """log10 probability of all documents; every seventh is held out from learning, by a hash of its id."""
    docs, held_out = read_table(spark, tables, "documents"), id_remainder("doc_id", 7) == 2
    model = fit_corpus_model(docs, _vocabulary("piece_bpe_32k.model"), held_out)
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, without lines that match an earlier line of any document."""
    return without_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to web archives and read back, with their place in the merged index."""
    records = archive_history(read_table(spark, tables, "pages"), scratch_path(spark, "archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                          "url_key", "captured_at", "url", "file", "at", "size", "place", "intact")


def _scored(docs: DataFrame, held_out, score, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is good; a fifth of the labels is held out."""
    docs, held_out = read_table(spark, tables, "documents"), id_remainder("doc_id", 5) == 0
    model = fit_quality(docs, read_table(spark, tables, "labels"), ~held_out)
    return _scored(docs, held_out, quality_score("text", model), GOOD_FROM)


def document_simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and the groups they form at four bits or fewer."""
    groups = simhash_components(read_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_edit_robustness(spark: SparkSession, tables: str) -> DataFrame:
    """Weighted fingerprints of all documents, and how near an edited and the next document are."""
    return edit_robustness(read_table(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is toxic; a third of the labels is held out."""
    docs, held_out = read_table(spark, tables, "documents"), id_remainder("doc_id", 3) == 1
    model = fit_toxicity(docs, read_table(spark, tables, "labels"), ~held_out)
    return _scored(docs, held_out, toxicity_score("text", model), TOXIC_FROM)


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of all documents without passages of 50 bytes or more that an earlier document holds."""
    return without_repeated_passages(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
