"""Write pages as WARC archives and read them back, large ones in segments.

A payload is sent in chunked transfer framing.  What exceeds one segment goes on in
``continuation`` records, which name their origin and carry a segment number; the
last one states the total length.  Reading groups them by origin, orders them,
checks the length and takes the chunk framing away.

Records are lines of Spark's text format with the blank lines that end a record as
line separator.  So any store that Spark reaches can hold the archives, a lost task
is written again, and archives are read record by record.  That needs the first
line of a record to stand nowhere else, so the writer ends a chunk inside every
``WARC/1`` of a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir

VERSION = "WARC/1.1"
END = "\r\n\r\n"
CHUNK_CHARS = 1 << 15
SEGMENT_CHUNKS = 16


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a string or binary column."""
    digest = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _chunks(text: Column) -> Column:
    """The text in framed chunks, with the closing empty one."""
    parts = F.when(F.contains(text, F.lit("WARC/1")), F.split(text, "(?<=WAR)(?=C/1)")).otherwise(F.array(text))
    pieces = F.flatten(F.transform(parts, lambda part: F.transform(
        F.sequence(F.lit(0), F.greatest(F.floor((F.length(part) - 1) / CHUNK_CHARS), F.lit(0)).cast("int")),
        lambda i: F.substring(part, i * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)))))
    framed = F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.concat(
        F.lower(F.hex(F.octet_length(p))), F.lit("\r\n"), p, F.lit("\r\n")))
    return F.concat(framed, F.array(F.lit(f"0{END}")))


def _field(name: str, value: Column) -> Column:
    """A header line, left out where the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, refers_to`` of the pages whose payload another page with a larger id has too."""
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")).where(
        (F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull())
    first = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return digests.join(first, "digest").where("page_id < refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one ``response`` or ``revisit`` record for each row of ``pages`` (``page_id, url, html``) to a new ``folder``.

    Of equal payloads of ``least_bytes`` or more, the one with the largest
    ``page_id`` is the response and the others revisit it.  A NULL html is an empty
    payload.  Rows with a NULL or repeated ``page_id`` get records of their own.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html").join(_revisits(pages, least_bytes), "page_id", "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    F.when(revisit, F.concat(F.lit("Content-Length: "), F.octet_length(payload), F.lit("\r\n")))
                    .otherwise("Transfer-Encoding: chunked\r\n"), F.lit("\r\n"))
    chunks = F.when(revisit, F.array(F.lit(""))).otherwise(_chunks(payload))
    records = pages.select(
        "page_id", "refers_to", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"), http.alias("http"),
        F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("id"), base32_sha1(payload).alias("digest"), chunks.alias("chunks"))
    parts = records.withColumn("segments", F.transform(
        F.sequence(F.lit(0), F.floor((F.size("chunks") - 1) / SEGMENT_CHUNKS).cast("int")), lambda i: F.concat(
            F.when(i == 0, F.col("http")).otherwise(""),
            F.array_join(F.slice("chunks", i * SEGMENT_CHUNKS + 1, F.lit(SEGMENT_CHUNKS)), ""))))
    count = F.size("segments")
    total = F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.octet_length(s))
    parts = parts.withColumn("total", total).withColumn("n", count).select(
        "*", F.posexplode("segments").alias("place", "block")).drop("chunks", "segments")
    first, split = F.col("place") == 0, F.col("n") > 1
    header = F.concat(
        F.lit(f"{VERSION}\r\n"),
        _field("WARC-Type", F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.when(first, F.col("id")).otherwise(F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        _field("WARC-Date", F.lit(date)), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Page-ID", F.col("page_id")), _field("WARC-Refers-To-Page-ID", F.col("refers_to")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Segment-Number", F.when(split, F.col("place") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first, F.col("id"))),
        _field("WARC-Segment-Total-Length", F.when(split & (F.col("place") + 1 == F.col("n")), F.col("total"))),
        _field("Content-Length", F.octet_length("block")))
    # Pages are compressed fast rather than tightly: at the usual level this costs more than all the rest.
    parts.select(F.concat(header, F.lit("\r\n"), "block").alias("value")).write.option(
        "zlib.compress.level", "BEST_SPEED").text(folder, compression="gzip", lineSep=END)


def _unchunked(body: bytes | None) -> bytes | None:
    """The data of a chunked body; None where the framing is broken."""
    parts, at = [], 0
    while body is not None:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        start, at = line + 2, line + 2 + size + 2
        if size < 0 or body[at - 2:at] != b"\r\n":
            return None
        parts.append(body[start:at - 2])
    return None


def read_archives(spark, folder: str) -> DataFrame:
    """The pages in archives: ``page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest``.

    Continuation records are joined to their origin.  The payload is NULL for a
    revisit, and for a record that lacks a segment or whose length or framing is wrong.
    """
    # Ending lines at a record's first line keeps the blank lines before it; Content-Length takes them off.
    raw = spark.read.text(folder, lineSep=f"{VERSION}\r\n").where("value <> ''")
    split = F.instr("value", END)
    parts = raw.select(F.substring("value", F.lit(1), split + 1).alias("header"),
                       F.substring("value", split + 4, F.length("value")).alias("block"))

    def field(name: str) -> Column:
        value = F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1)
        return F.when(value != "", value)

    length = field("Content-Length").cast("long")
    parts = parts.select(
        field("WARC-Type").alias("record_type"), field("WARC-Page-ID").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"), field("WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("origin"),
        field("WARC-Segment-Number").cast("int").alias("number"), field("WARC-Segment-Total-Length").cast("long").alias("total"),
        F.substring(F.col("block").cast("binary"), F.lit(1), length.cast("int")).alias("block"), length.alias("length"))
    whole = parts.where("number is null").select("record_type", "page_id", "url", "refers_to", "payload_digest", F.when(
        F.octet_length("block") == F.col("length"), F.col("block")).alias("block"))
    ordered = F.array_sort(F.collect_list(F.struct("number", "block")))
    first = {c: F.min_by(c, "number").alias(c) for c in ("record_type", "page_id", "url", "refers_to", "payload_digest")}
    joined = parts.where("number is not null").groupBy("origin").agg(
        *first.values(), ordered.alias("segments"), F.max("total").alias("total"))
    body = F.aggregate("segments", F.lit(b""), lambda seen, s: F.concat(seen, s["block"]))
    joined = joined.withColumn("block", body).select("record_type", "page_id", "url", "refers_to", "payload_digest", F.when(
        F.octet_length("block") == F.col("total"), F.col("block")).alias("block"))

    records = whole.unionByName(joined)
    text = F.col("block").cast("string")
    head = F.substring_index(text, END, 1)
    body = F.substring(F.col("block"), F.octet_length(head) + 5, F.octet_length("block"))
    stated = F.regexp_extract(head, r"(?mi)^Content-Length: (\d+)", 1)
    response = F.col("record_type") == "response"
    decode = F.pandas_udf(lambda bodies: bodies.map(_unchunked), "binary", F.PandasUDFType.SCALAR)
    records = records.withColumn("payload", decode(F.when(response, body)))
    return records.select(
        "page_id", "url", "record_type", "refers_to", "payload",
        F.when(response, F.octet_length("payload")).otherwise(F.when(stated != "", stated).cast("int")).cast("long").alias("payload_bytes"),
        F.when(response, base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"))


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Write all pages to archives and list what reading them back gives."""
    folder = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
