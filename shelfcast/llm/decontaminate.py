"""Find benchmark passages in a corpus by winnowing, with DataFrame functions only.

A shared passage of ``window`` words holds window - K + 1 runs of K words.
Winnowing keeps the smallest run hash of every ``window - K + 1`` neighbouring
runs, so text and benchmark keep the same fingerprint for each shared window.
Texts without a fingerprint of the benchmark are done with; in the others each
hit is extended to the whole windows around it, and those are compared word by
word.

Benchmark items shorter than a window count as one window of their own length.
They are too short for winnowing and are found by their longest word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.prefilter import likely_in
from shelfcast.llm.storage import stored

#: What separates words once A-Z are lower-cased: ASCII other than digits and letters.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: Words in a fingerprinted run.
K = 7

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Lower-cased words of a text; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.filter(F.split(lowered, SEPARATORS), lambda w: w != "")


def _with_run_hashes(df: DataFrame, window: int) -> DataFrame:
    """Add ``runs``, the hash of the K words from each position on, for texts of a window at least."""
    df = df.withColumn("codes", F.transform("words", lambda w: F.xxhash64(w)))
    at = F.sequence(F.lit(1), F.size("words") - K + 1)
    runs = F.transform(at, lambda i: F.xxhash64(*(F.element_at("codes", i + k) for k in range(K))))
    return df.withColumn("runs", F.when(F.size("words") >= window, runs)).drop("codes")


def _fingerprints(window: int) -> Column:
    """The smallest hash of every ``window - K + 1`` neighbouring runs."""
    span = window - K + 1
    at = F.sequence(F.lit(1), F.size("runs") - span + 1)
    smallest = F.transform(at, lambda i: F.least(*(F.element_at("runs", i + k) for k in range(span))))
    return F.array_distinct(F.when(F.col("runs").isNotNull(), smallest))


def _phrases(lengths: Column) -> Column:
    """Each start in ``starts`` with the words from there on, joined by one space."""
    return F.transform("starts", lambda s: F.struct(s.alias("start"), F.array_join(F.slice("words", s, lengths), " ").alias("phrase")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Mark the words of each text that lie in a passage of the benchmark.

    Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased. A passage is ``window`` words in a row of a benchmark item,
    or all words of a shorter one. Returns one row per row of ``docs``: its
    columns, n_words long, n_hit long (words inside any passage) and item_ids
    (array<string>, sorted; the items with a passage in the text). Null and empty
    texts have no words and no items; items without words match nothing. Words
    in passages of items without an id count as hit, but add no item.
    Input columns with these names are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "item_ids")
    key = [F.xxhash64(id_col, text_col).alias("key")]
    corpus = docs.select(*key, words(F.col(text_col)).alias("words"))
    items = stored(benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).where("size(words) > 0"), "benchmark-words")

    prints = _with_run_hashes(items, window).select(F.explode(_fingerprints(window)).alias("print")).distinct()
    found = _with_run_hashes(corpus, window).select("key", F.explode(_fingerprints(window)).alias("print"))
    hits = found.join(prints, "print").groupBy("key").agg(F.collect_set("print").alias("prints"))
    hits = stored(hits, "fingerprint-hits")

    # Windows of the texts that hold a hit run, by their first word.
    texts = docs.select(*key, F.col(text_col).alias("text"))
    near = likely_in(texts, texts["key"], hits, hits["key"]).join(hits, "key").dropDuplicates(["key"])
    near = _with_run_hashes(near.select("key", "prints", words(F.col("text")).alias("words")), window)
    hit_at = F.filter(F.sequence(F.lit(1), F.size("runs")), lambda i: F.array_contains("prints", F.element_at("runs", i)))
    around = F.flatten(F.transform(hit_at, lambda i: F.sequence(F.greatest(F.lit(1), i - (window - K)), F.least(i, F.size("words") - window + 1))))
    near = near.select("key", "words", F.array_distinct(around).alias("starts")).select("key", F.explode(_phrases(F.lit(window))).alias("at"))
    near = near.select("key", "at.start", F.lit(window).alias("length"), "at.phrase")

    passages = items.where(F.size("words") >= window).withColumn("starts", F.sequence(F.lit(1), F.size("words") - window + 1))
    passages = passages.select("item", F.explode(_phrases(F.lit(window))["phrase"]).alias("phrase"))
    short = items.where(F.size("words") < window)
    if not short.isEmpty():
        passages = passages.union(short.select("item", F.array_join("words", " ")))
        near = near.union(_near_short_items(corpus, texts, short))
    passages = passages.groupBy("phrase").agg(F.collect_set("item").alias("items"))

    inside = F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))
    hit = near.join(passages, "phrase").groupBy("key").agg(
        F.size(F.array_distinct(inside)).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")
    )
    n_words = F.size(words(F.col(text_col))).cast("long")
    name = "key" + "_" * len(max(docs.columns, key=len))  # longer than any name of the input
    hit = stored(hit, "passages").withColumnRenamed("key", name)
    out = docs.withColumn("n_words", n_words).withColumn(name, key[0]).join(hit, name, "left").drop(name)
    return out.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))})


def _near_short_items(corpus: DataFrame, texts: DataFrame, short: DataFrame) -> DataFrame:
    """Phrases of the texts around the longest word of each short item."""
    numbered = short.select("words", F.posexplode("words").alias("place", "word"))
    longest = F.max_by(F.struct("place", "word"), F.struct(F.length("word"), -F.col("place")))
    anchors = numbered.groupBy("words").agg(longest.alias("a"), F.first(F.size("words")).alias("length")).select("a.word", "a.place", "length").distinct()
    at = corpus.select("key", F.posexplode("words").alias("at", "word")).join(anchors, "word").where("at >= place")
    at = at.groupBy("key", "length").agg(F.collect_set(F.col("at") - F.col("place") + 1).alias("starts"))
    near = texts.join(at, "key").dropDuplicates(["key", "length"]).select("key", "length", "starts", words(F.col("text")).alias("words"))
    near = near.withColumn("starts", F.filter("starts", lambda s: s + F.col("length") <= F.size("words") + 1))
    return near.select("key", "length", F.explode(_phrases(F.col("length"))).alias("at")).select("key", "at.start", "length", "at.phrase")
