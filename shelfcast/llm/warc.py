"""Content-addressed web archive: each payload once, every record's header exactly.

An archive is a folder with two tables. ``payloads`` stores each distinct
payload under its SHA-1 digest; ``headers`` stores the header block of every
record as the bytes that a WARC file would hold. Joining the two gives back
the records. A repeated payload is a ``revisit`` record that names the first
capture, so it takes no more room than its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    digits = F.sha1(data)
    quads = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header() -> Column:
    """The header block of a record, up to and with its empty line."""
    revisit = F.col("refers_to").isNotNull()
    url = F.regexp_replace(F.coalesce("url", F.lit("")), "[\\r\\n]", "")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n")).cast("binary")


def write_archive(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into the new archive ``path``.

    The payload is the html in UTF-8, empty if null. Among records with equal
    payloads of at least ``revisit_from`` bytes, the one with the smallest
    page_id is the response and the others are revisits of it; repeated rows
    of that page are responses too. A null page_id or url leaves its header
    field empty; if no record of a payload has an id, all are responses. Other columns are
    left out.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captures = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    # Partial aggregation leaves at most one row per task of a payload that very many pages share.
    captures.groupBy("digest").agg(F.first("payload").alias("payload"), F.min("page_id").alias("first_id")).write.parquet(f"{path}/payloads")
    first = spark.read.parquet(f"{path}/payloads").select("digest", "first_id")
    records = captures.select("page_id", "url", "digest", F.length("payload").alias("n_bytes")).join(first, "digest")
    revisit = (F.col("n_bytes") >= revisit_from) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records = records.withColumn("refers_to", F.when(revisit, F.col("first_id")))
    records.select("digest", _header().alias("header")).write.parquet(f"{path}/headers")


def _field(name: str) -> Column:
    return F.regexp_extract(F.col("header").cast("string"), f"\r\n{name}: ([^\r]*)\r\n", 1)


def _page(name: str) -> Column:
    """The page that a field names; null if it names none."""
    return F.regexp_extract(_field(name), "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct every record of an archive.

    Returns (page_id long, url, record_type, refers_to long, payload_digest,
    payload binary, header binary). The header's own fields are parsed back;
    a revisit gets the payload of the record that it refers to. Payloads are
    hashed again, and one that no longer has its digest raises an error.
    """
    sound = F.col("payload_digest") == base32_sha1(F.col("payload"))
    payloads = spark.read.parquet(f"{path}/payloads").select(F.col("digest").alias("payload_digest"), "payload")
    payloads = payloads.withColumn("payload", F.when(sound, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "payload_digest")).cast("binary")))
    headers = spark.read.parquet(f"{path}/headers").select(
        _page("WARC-Record-ID").alias("page_id"),
        _field("WARC-Target-URI").alias("url"),
        _field("WARC-Type").alias("record_type"),
        _page("WARC-Refers-To").alias("refers_to"),
        F.substring_index(_field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        "header",
    )
    return headers.join(payloads, "payload_digest").select("page_id", "url", "record_type", "refers_to", "payload_digest", "payload", "header")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Export reconstructed records as standard WARC files, one per task.

    Each is the header, the payload (none for a revisit) and two line ends.
    """
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    records.select(F.concat(F.col("header").cast("string"), body).alias("value")).write.option("lineSep", "\r\n\r\n").text(path)
