"""The operators applied to the tables of a corpus folder.

Each function takes the session and the folder that holds ``documents.parquet``
and its companions, works on whole tables, and returns one row per input row
(per query and rank for the vector search).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import byte_bpe, decontaminate, html_text, jaccard_join, language, quality, sharding, token_counts, top_k, vector_codes, warc
from shelfcast.llm.pieces import tokenizer_path
from shelfcast.llm.storage import stored
from shelfcast.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept from learning: a fifth of all ids."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into a web archive, read it back, and describe each record."""
    path = new_run_dir(spark, "web-archive")
    warc.write_archive(_table(spark, folder, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"), width=3, percent=90)


def quality_model(spark: SparkSession, folder: str) -> quality.FactorisationMachine:
    """The quality classifier, learned from the labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").where(~held_out()).select("doc_id", "quality")
    return quality.fit_quality(_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 0.3 and more counts as good."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shards of near-equal size."""
    shards = sharding.assign_shards(_table(spark, folder, "documents"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of which a twentieth of the words or more stand in benchmark passages."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated():
    """A benchmark passage covers at least a twentieth of the words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = _table(spark, folder, "embeddings")
    return top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and how much of it a budget of 512 tokens holds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), budget=512)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "fit_chars")


def language_model(spark: SparkSession, folder: str) -> language.LanguageModel:
    """The language automata, learned from the documents that are not held out."""
    return language.learn_languages(_table(spark, folder, "documents").where(~held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = language.identify_languages(docs, language_model(spark, folder))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids, decode them again, and return digests of both."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    both = byte_bpe.decode(byte_bpe.encode(docs, ranks).drop("text"), ranks)
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), byte_bpe.ids_digest().alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


#: With more labels than this their sums are not broadcast.
FEW_LABELS = 10_000


def vector_codes_with_errors(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every vector, with its error and that of all vectors of its label."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    codes, codebooks = vector_codes.compress_vectors(vectors)
    codes = stored(codes, "vector-codes")
    sums = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    sums = F.broadcast(sums) if sums.count() <= FEW_LABELS else sums
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
