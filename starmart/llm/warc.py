"""WARC archives of web pages: written, read back and assembled into captures.

A capture is a response (or a revisit of an equal one) with the request and
metadata records that name it in WARC-Concurrent-To. Spark's text writer lays
records out with the blank lines that end a WARC record, so archives get the
same commit protocol, on any file system, as every other Spark output.
"""

from __future__ import annotations

import hashlib
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_run_dir

END = "\r\n\r\n"
SAME_PAYLOAD = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, block binary"
)


def _record(kind, record_id, headers: list, content_type: str, block):
    """One record as text; headers that are null are left out."""
    lines = ["WARC/1.1", F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [*headers, f"Content-Type: {content_type}"]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws("\r\n", *[F.lit(x) if isinstance(x, str) else x for x in lines]), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, file_bytes: int = 16 << 20, least_bytes: int = 100) -> None:
    """Write request, response or revisit, and metadata records of (page_id, url, html) rows.

    Among equal payloads of at least ``least_bytes`` the smallest page_id keeps the
    payload and the others revisit it. Files hold about ``file_bytes`` of payload and
    are compressed with gzip as a whole. A page_id repeated with another payload is a
    capture of its own under the same record id; its readers can't tell the two apart.
    Null html is an empty payload, a null url leaves its header out, and
    rows without page_id are left out, since no record could name them.
    """
    pages = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace("url", "[\\r\\n]+", " ").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    pages = pages.withColumns({"size": F.octet_length("html"), "digest": F.sha2("html", 256)})
    # Only page ids and digests meet by digest, so a payload that many pages share costs little.
    shared = pages.where(F.col("size") >= least_bytes).select("page_id", "digest")
    first = shared.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = shared.join(first, "digest").where("first != page_id").distinct()
    files = int(max(1, -(-(pages.agg(F.sum("size")).first()[0] or 0) // file_bytes)))
    key = ["page_id", "digest"]
    pages = pages.repartition(files, *key).join(revisits.repartition(files, *key), key, "left")

    def name(page, part=""):
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(f"{part}>"))

    revisit = F.col("first").isNotNull()
    uri = F.concat(F.lit("WARC-Target-URI: "), F.col("url"))
    date = F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    main = _record(
        F.when(revisit, "revisit").otherwise("response"),
        name("page_id"),
        [uri, date, F.when(revisit, F.concat(F.lit(f"{SAME_PAYLOAD}\r\nWARC-Refers-To: "), name("first"))), F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"))],
        "application/http;msgtype=response",
        F.when(revisit, http).otherwise(F.concat(http, F.col("html"))),
    )
    beside = [uri, date, F.concat(F.lit("WARC-Concurrent-To: "), name("page_id"))]
    get = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{END}"))
    request = _record(F.lit("request"), name("page_id", ":request"), beside, "application/http;msgtype=request", get)
    about = F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n"))
    metadata = _record(F.lit("metadata"), name("page_id", ":metadata"), beside, "application/warc-fields", about)
    records = pages.select(F.explode(F.array(request, main, metadata)).alias("value"))
    records.write.text(path, lineSep=END, compression="gzip")


def _parse(batches):
    for batch in batches:
        for content in batch["content"]:
            data, rows, at = zlib.decompress(content, wbits=31), [], 0
            while at < len(data):
                stop = data.index(b"\r\n\r\n", at)
                lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
                head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
                block = data[stop + 4 : stop + 4 + int(head["content-length"])]
                at = stop + 8 + len(block)
                kind, digest, size = head["warc-type"], None, None
                if kind in ("response", "revisit"):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    if kind == "revisit":
                        digest = head["warc-payload-digest"].removeprefix("sha256:")
                        size = int(http.lower().rpartition(b"content-length:")[2].split()[0])
                rows.append((kind, head["warc-record-id"], head.get("warc-concurrent-to"), head.get("warc-refers-to"), head.get("warc-target-uri"), digest, size, block))
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in RECORD_SCHEMA.split(", ")]).astype({"payload_bytes": "Int64"})


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit, with its request and metadata records nested in ``related``."""
    archives = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    records = archives.mapInPandas(_parse, RECORD_SCHEMA)
    related = records.where("concurrent_to IS NOT NULL").groupBy(F.col("concurrent_to").alias("record_id"))
    related = related.agg(F.sort_array(F.collect_list(F.struct("record_type", "record_id", "block"))).alias("related"))
    return records.where("record_type IN ('response', 'revisit')").drop("concurrent_to").join(related, "record_id", "left")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages table as WARC archives and report every capture read back from them."""
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)

    def page(column):
        return F.regexp_extract(column, "<urn:page:(-?\\d+)>", 1).cast("long")

    about = F.filter("related", lambda r: r["record_type"] == "metadata")[0]["block"].cast("string")
    return read_captures(spark, path).select(
        F.regexp_extract(about, "page-id: (-?\\d+)", 1).cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"),
    )
