"""Runnable jobs over the tables of a training corpus.

Each takes (spark, tables_dir) and returns a DataFrame with one row per
document, page, piece or conversation.  ``TOKENIZER_DIR`` names the folder of
the tokenizer files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.llm import (article, chat, contamination, exactdup, neardup, packing, personal_data,
                           records, secret_scan, toxicity, urls, vector_codes)
from flocklens.session import shared_dir

RECORD_TOKENIZER, RECORD_END = "byte_bpe_50k.json", 2
PACKING_TOKENIZER, PACKING_END = "word_bpe_49k.json", 2

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids as record files and summarize what the files hold."""
    folder = out_dir or f"{shared_dir(spark)}/records-{uuid.uuid4().hex}"
    index = records.write_records(table(spark, tables_dir, "documents"), folder,
                                  tokenizer_file(RECORD_TOKENIZER), RECORD_END)
    return records.record_digests(records.read_records(index, folder))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's URL by the list of blocked and allowed sites."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, tables_dir, "pages"), rules)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack(table(spark, tables_dir, "documents"),
                        tokenizer_file(PACKING_TOKENIZER), PACKING_END)


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return (article.extract_articles(table(spark, tables_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the secrets of every document."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))

    def of_kind(*kinds: str) -> F.Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in secret_scan.BASE_KINDS),
        F.sha2(secret_scan.spans_text(of_kind(*secret_scan.BASE_KINDS)).cast("binary"), 256)
        .alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = contamination.find_contamination(table(spark, tables_dir, "documents"),
                                             table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", contamination.n_hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"), "hit_spans")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near copies of documents and count each one's links."""
    return neardup.near_duplicates(table(spark, tables_dir, "documents"))


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render all conversations that aren't snapshots of longer ones."""
    return chat.render_conversations(table(spark, tables_dir, "conversations"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The model learned from the labels outside the held-out third."""
    labels = table(spark, tables_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.fit_toxicity(table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = toxicity.score_toxicity(table(spark, tables_dir, "documents").select("doc_id", "text"),
                                     toxicity_model(spark, tables_dir))
    return scored.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.REJECT_FROM).cast("int").alias("predicted"),
        "toxic_segments")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each one among its exact copies."""
    return exactdup.exact_duplicates(table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    docs = table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs))

    def certain(*kinds: str) -> F.Column:
        return F.filter("personal_data", lambda s: ~s["inferred"] & s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(certain(k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(personal_data.spans_text(certain(*personal_data.KINDS)).cast("binary"), 256)
        .alias("base_sha256"),
        personal_data.spans_text(F.col("personal_data")).alias("spans"))


def vector_code_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress all vectors; each row has its code, its error and that of its label."""
    found = vector_codes.compress_vectors(table(spark, tables_dir, "embeddings"))
    return vector_codes.with_label_error(found.rows).select(
        "vec_id", "code", "error", "label_error",
        F.lit(vector_codes.codebooks_digest(found.codebooks)).alias("codebooks_sha256"))
