"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and is written to
the shared folder before the next one reads it, so a lost executor never sets
the work back by more than a stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventarc.llm.packing import pack, token_pieces
from eventarc.llm.quality import keep_by_policy
from eventarc.llm.similar import similar_texts
from eventarc.llm.toxicity import fit_toxicity, toxicity_score
from eventarc.storage import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic, judged by a model of the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    return docs.where(toxicity_score(F.col("text"), fit_toxicity(docs, labels=labels), spark) < 0.5)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the latest policy of quality rules keeps."""
    return keep_by_policy(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are alike, also through others, the one with the smallest id.

    An id that comes more than once stays once. Documents without an id are alike to nothing and all stay.
    """
    kept = similar_texts(docs).where("doc_id = class_id").groupBy(F.col("doc_id").alias("kept_id")).agg(F.count(F.lit(1)).alias("n_rows")).checkpoint()
    same = F.col("doc_id") == F.col("kept_id")
    once = docs.join(kept.where("n_rows = 1"), same, "left_semi")
    repeated = docs.join(kept.where("n_rows > 1"), same, "left_semi").dropDuplicates(["doc_id"])
    return once.union(repeated).union(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", keep_good_quality),
    ("similar_documents", keep_one_of_each_class),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
