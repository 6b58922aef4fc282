"""Corpus jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventarc.llm.bpe import decode_bpe, encode_bpe
from eventarc.llm.html import extract_text
from eventarc.llm.packing import pack, token_pieces
from eventarc.llm.phrases import contamination
from eventarc.llm.postings import write_index
from eventarc.llm.quality import policy_keeps, quality_ledger
from eventarc.llm.ranking import rank_documents
from eventarc.llm.sharding import hilbert_shards
from eventarc.llm.similar import similar_texts
from eventarc.llm.tokenfile import read_token_file, write_token_file
from eventarc.llm.toxicity import fit_toxicity, toxicity_score
from eventarc.llm.urls import judge_urls, rule_table
from eventarc.llm.vectors import near_vectors
from eventarc.llm.whitening import whiten
from eventarc.storage import shared_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, and say which ones the quality rules keep."""
    ledger = quality_ledger(_table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = F.col("quality.failed")
    return ledger.select("doc_id", *[f"quality.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         (~policy_keeps(failed, version=1)).alias("base_failed"), policy_keeps(failed).alias("kept"), failed.alias("failed_rules"))


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's address by host and pattern rules."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page's main text."""
    pages = extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    ids = _table(spark, data_dir, "documents").select("doc_id", encode_bpe(F.col("text"), ranks).alias("ids"))
    texts = ids.withColumn("decoded", decode_bpe(F.col("ids"), ranks))
    return texts.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def _is_held_out(doc_id: str = "doc_id"):
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def toxicity_model(spark: SparkSession, data_dir: str):
    """Learn from the labelled documents; a fifth of the ids stays unseen."""
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(~_is_held_out())
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_toxicity(docs, labels=labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    model = toxicity_model(spark, data_dir)
    scored = _table(spark, data_dir, "documents").select("doc_id", _is_held_out().alias("held_out"), toxicity_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose 5-word shingles are alike by 0.8 or more."""
    return similar_texts(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the vectors of each label whose cosine is 0.93 or more."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's tokens into sequences of 2048."""
    return pack(token_pieces(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json")))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 16 shards along a curve through language, source and size."""
    text = F.col("text").cast("binary")
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", F.coalesce(F.octet_length("text") + 1, F.lit(1)).cast("long").alias("size"), F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    shards = hilbert_shards(docs, ["lang", "source", "size"], 16, ties=["text_crc32", "doc_id"])
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's tokens to compressed files and read them back."""
    path = f"{shared_root(spark)}/token-files/{uuid.uuid4().hex}"
    write_token_file(_table(spark, data_dir, "documents"), path, _vocabulary("byte_bpe_50k.json"))
    return read_token_file(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every sound vector on the four components with the most variance."""
    rows = whiten(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def _word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_index(_table(spark, data_dir, "documents"), f"{shared_root(spark)}/word-index/{uuid.uuid4().hex}")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten documents that match each benchmark text best."""
    ranked = rank_documents(_word_index(spark, data_dir), _table(spark, data_dir, "benchmark"))
    return ranked.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say how much of every document repeats ten words or more of a benchmark text, and of which ones."""
    found = contamination(_word_index(spark, data_dir), _table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
