"""Clean a document table and encode it for training, stage by stage.

``STAGES`` lists the stages in order.  Each takes the session, the documents
its predecessor left and the folder of the stored tables.  All but the last
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import corpus, decontamination, near_duplicates, quality, secrets, tokens
from feedscope.session import work_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(docs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; of rows that repeat an id, one."""
    kept = near_duplicates.near_duplicate_components(docs).where("kept")
    known = docs.where("doc_id is not null").join(kept.select("doc_id"), "doc_id", "left_semi")
    return known.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark, whether they have an id or not."""
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    leaks = decontamination.find_passages(keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col="__key")
    return keyed.join(leaks.select("__key").distinct(), "__key", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    found = docs.withColumn("text", secrets.redacted("text", secrets.secrets_column("text", secrets.fit_ratio(docs))))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, packed token ids and their number."""
    packed = docs.select("doc_id", tokens.encode_column("text", corpus.rank_file()).alias("token_ids"))
    return packed.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is kept
    in the shared working folder, so a lost executor repeats one stage at most."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
