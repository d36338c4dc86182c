"""The operators applied to a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (conversation_trie, decontamination, fingerprints, language, line_dedup, near_duplicates, personal_data, pieces,
                            repetition, secret_scan, token_counts, toxicity, vector_search)
from ledgerlake.llm.batches import quoted

PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The piece model of a folder of tokenizers (default: the one that TOKENIZER_DIR names)."""
    return pieces.read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def fold(doc_id: str, folds: int):
    """A document's fold for training and testing: a checksum of its id."""
    return F.crc32(quoted(doc_id).cast("string")) % folds


def held_out(doc_id: str, folds: int, of: int):
    """Whether a document is kept from training; one without an id is not learned from, nor held out."""
    return F.coalesce(fold(doc_id, folds) == of, F.lit(False)).alias("held_out")


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four of five folds: ``doc_id, held_out, lang_pred, score, accepted``."""
    docs = read(spark, tables_dir, "documents")
    model = language.learn_languages(docs.where(fold("doc_id", 5) != 0))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out("doc_id", 5, 0), "lang_pred", "score", "accepted")


def tokens_of_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"), piece_model(tokenizer_dir))


def pieces_of_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encoding round trip of every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return digests(pieces.encode_documents(read(spark, tables_dir, "documents"), piece_model(tokenizer_dir)))


def digests(encoded: DataFrame) -> DataFrame:
    """Number and digest of the ids, and the digest of the decoded text."""
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def listed(spans, kinds=None):
    """``kind:start:end`` of the spans (of these kinds), joined by commas."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def span_report(found: DataFrame, kinds: tuple) -> DataFrame:
    """Spans of each kind counted, the digest of those of ``kinds``, and all of them as text."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in kinds],
                        F.sha2(listed(F.col("spans"), kinds), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, their digest, and all spans."""
    return span_report(secret_scan.find_secrets(read(spark, tables_dir, "documents")), secret_scan.KINDS[:3])


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, their digest, and all spans."""
    return span_report(personal_data.find_personal_data(read(spark, tables_dir, "documents")), personal_data.KINDS[:4])


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document at a similarity of 0.85."""
    return near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"), percent=85)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand on many sites, and how many were cut: the columns of documents, ``n_cut``."""
    return line_dedup.remove_boilerplate(read(spark, tables_dir, "documents"), count="n_cut")


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds: ``doc_id, held_out, score, predicted``."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(fold("doc_id", 4) != 2))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out("doc_id", 4, 2), "score", "predicted")


def nearest_vectors(vectors: DataFrame, scale: int = 64, every: int = 20, k: int = 20) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with the greatest inner product.

    Components are scaled and rounded down to whole numbers first, so that scores
    are exact: ``query_id, rank, vec_id, score``.  Vectors that are null, or hold
    a null, infinite or undefined component, take no part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    whole = usable.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("v"))
    found = vector_search.top_k(whole, f"id % {every} = 0", k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def neighbours_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read(spark, tables_dir, "embeddings"))


def benchmark_leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, n_words, n_matched, exact``."""
    return decontamination.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).drop("text_key")


def fingerprint_groups_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id that near fingerprints lead to: ``doc_id, fingerprint, component_id``."""
    found = fingerprints.fingerprint_groups(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def trie_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the conversation trie, with the digest of the conversations that end at each."""
    nodes, endings = conversation_trie.conversation_trie(turns, conversations)
    digests = conversation_trie.listing_digests(endings)
    return nodes.join(digests, "ending", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document counted, the longest described, and digests of all runs and of the text without repeats."""
    found = repetition.without_repeats(docs)
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    listed = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    length, start, period = (F.abs(longest[c]) for c in ("length", "col2", "col3"))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(F.encode(listed, "UTF-8"), 256).alias("runs_sha256"),
                        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))
