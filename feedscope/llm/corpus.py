"""The operations of this package applied to the stored tables.

Each function takes a session and the folder of the tables, reads a whole
table and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import (decontamination, extraction, licences, near_duplicates, packing, quality, repeats, secrets,
                           tokens, toxicity, vector_codes)
from feedscope.session import stored, work_path

RANK_FILE = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: The id that ends every packed document, in two bytes.
END_OF_DOCUMENT = b"\1\0"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document.  A third of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit(docs, labels=labels)
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       toxicity.score_column("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage: one row per document and item."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that came before."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences found in every document, with their places."""
    return _table(spark, data_dir, "documents").select("doc_id", licences.licences_column("text").alias("licences"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge(_table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rejected_by")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them."""
    ranks = rank_file()
    packed = _table(spark, data_dir, "documents").select("doc_id", tokens.encode_column("text", ranks).alias("ids"))
    return packed.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(tokens.decode_column("ids", ranks), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_text(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", secrets.secrets_column("text", secrets.fit_ratio(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(secrets.spans_text(F.filter("found", lambda s: s.kind != "random")), 256).alias("base_sha256"),
                        secrets.spans_text("found").alias("spans"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates.near_duplicate_components(_table(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code of every embedding, with its squared error and that of its label's embeddings together."""
    vectors = vector_codes.codeable(_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    books = vector_codes.fit(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(vectors.select("vec_id", "label", vector_codes.code_column("embedding", books).alias("c"))
                   .select("vec_id", "label", "c.*"), work_path(spark, "embedding_codes"))
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.components())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of 2048, related ones together: one row per piece of a document."""
    ids = F.concat(tokens.encode_column("text", rank_file(), SPECIAL_TOKENS, id_bytes=2), F.lit(END_OF_DOCUMENT))
    pieces = packing.pack(_table(spark, data_dir, "documents").select("doc_id", ids.alias("ids")), id_bytes=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         F.col("sequence").alias("sequence_id"), "offset")
