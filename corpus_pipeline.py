"""Clean a raw text corpus for training, stage by stage, and encode it.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes
every stage's result as Parquet in the shared folder and reads it back for the
next one, so a lost executor costs at most the running stage. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import byte_bpe, decontaminate, jaccard_join, language, quality, queries
from shelfcast.llm.pieces import tokenizer_path
from shelfcast.llm.storage import stored

#: Texts that score lower are junk.
LEAST_QUALITY = 0.3


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that stages look at, and all others in one, so that no name clashes with a stage's own."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select("text", "document.*").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier takes for good."""
    scored = quality.score_quality(_packed(docs), queries.quality_model(spark, sf_dir))
    return _unpacked(scored.where(F.col("quality_score") >= LEAST_QUALITY), docs)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language: null, empty or letterless ones."""
    found = language.identify_languages(_packed(docs), queries.language_model(spark, sf_dir))
    return _unpacked(found.where("lang_pred != 'und'"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents link when they share four fifths of their five-word shingles.
    A document is known by its id and text, so different texts under one id
    or without an id stay. Those without an id come last in a group.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = _packed(docs).withColumn("document_key", key)
    groups = jaccard_join.near_duplicates(keyed, id_col="document_key", width=5, percent=80)
    kept = groups.where("document_key = component_id").select("document_key").distinct()
    return _unpacked(keyed.join(kept, "document_key", "left_semi").dropDuplicates(["document_key"]), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark."""
    found = decontaminate.find_contamination(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _unpacked(found.where(~queries.is_contaminated()), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each document."""
    return byte_bpe.encode(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
