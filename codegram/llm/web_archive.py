"""Web archives without repeated payloads.

Equal pages are stored once.  Only headers are shuffled, by payload digest: of
the pages with one digest, that with the smallest key becomes a ``response``
record with the whole page, and the others become ``revisit`` records that name
it and hold no page.  Reading an archive back joins each revisit to its
response.

An archive is a folder of gzip files of WARC 1.1 records, written and read by
Spark's text source: a record ends with two line ends, which the writer adds,
and the reader parts files at ``WARC/1.1``.  A page may hold that text as well,
so a piece is joined to the next until its record has the length that its
header states.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codegram.llm.tables import Work, broadcast_up_to, map_texts

VERSION = "WARC/1.1\r\n"
LINE = "\r\n"
END = LINE + LINE
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BROADCAST_BYTES = 1 << 25
RECORDS = (
    "record_id string, record_type string, key string, uri string, date string, "
    "payload_digest string, payload_bytes long, refers_to_record string, payload binary"
)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in base 32, as web archives write it: five bytes give eight letters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _described(pages: DataFrame, key: str, uri: str, html: str) -> DataFrame:
    """(key, uri, payload, size, digest, check, record_id); the last follows from key and payload."""
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(uri).alias("uri"), payload.alias("payload"))
    rows = rows.select(
        "*",
        F.octet_length("payload").cast("long").alias("size"),
        base32_sha1(F.col("payload").cast("binary")).alias("digest"),
        F.xxhash64("payload").alias("check"),
    )
    name = F.md5(F.concat_ws("/", F.col("key").cast("string"), F.coalesce("uri", F.lit("")), "digest"))
    parts = [F.substring(name, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return rows.withColumn("record_id", F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")))


def find_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The headers whose payload a smaller key has too, with that record's ``first`` key, id and address.

    A payload is the same if digest, size and a second hash agree.  Payloads of
    fewer than ``least_bytes`` bytes are never revisits, as a reference would
    take more room.
    """
    same = ["digest", "size", "check"]
    origin = F.min_by(F.struct("record_id", "uri"), F.struct(F.col("key").isNull(), "key"))
    firsts = headers.where(F.col("size") >= least_bytes).groupBy(*same)
    firsts = firsts.agg(F.min("key").alias("first"), origin.alias("origin"), F.count("*").alias("copies"))
    firsts = firsts.where("copies > 1 and first is not null").drop("copies")
    return headers.join(broadcast_up_to(firsts, BROADCAST_BYTES), same).where(~F.col("key").eqNullSafe(F.col("first")))


def _record(kind: str, block: Column, http: Column, *fields: tuple[str, Column]) -> Column:
    """One record without the two line ends that close it; fields that are null are left out."""
    clean = "[\\x00-\\x20\\x7F]"
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), clean, "%20")) for name, value in fields]
    http = F.concat(http, F.lit(END))
    size = F.octet_length(http) + F.octet_length(block)
    content = F.lit("Content-Type: application/http;msgtype=response")
    head = [F.lit(f"{VERSION}WARC-Type: {kind}"), *lines, content, F.concat(F.lit("Content-Length: "), size.cast("string"))]
    return F.concat(F.concat_ws(LINE, *head), F.lit(END), http, block)


def write_archive(
    pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", html: str = "html", least_bytes: int = 0
) -> None:
    """Write one record for each page to new files in the folder ``path``.

    A null page has an empty payload.  Rows with equal key, address and payload
    give equal records.  A null key is greater than all others; white space in
    an address becomes ``%20``, and a null address is left out.
    """
    work = Work(pages.sparkSession, "archive")
    described = _described(pages, key, uri, html)
    headers = work.keep(described.drop("payload"))
    revisits = work.keep(find_revisits(headers, least_bytes))
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("size").cast("string")
    )
    common = (
        ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", date),
        ("WARC-Target-URI", F.col("uri")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("Page-Key", F.col("key")),
    )
    repeated = broadcast_up_to(revisits.select("record_id").distinct(), BROADCAST_BYTES, "record_id")
    whole = described.join(repeated, "record_id", "left_anti").select(
        _record("response", F.col("payload"), http, *common).alias("value")
    )
    references = revisits.select(
        _record(
            "revisit",
            F.lit(""),
            http,
            *common,
            ("WARC-Profile", F.lit(REVISIT_PROFILE)),
            ("WARC-Refers-To", F.col("origin.record_id")),
            ("WARC-Refers-To-Target-URI", F.col("origin.uri")),
        ).alias("value")
    )
    whole.union(references).write.mode("append").option("lineSep", END).option("compression", "gzip").text(path)


def _fields(head: bytes) -> dict[str, str]:
    """The named fields of a header, names in lower case."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split(LINE))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _whole_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, from the text between the version marks."""
    held: list[bytes] = []
    size = need = 0
    for piece in pieces:
        if held:
            held += [VERSION.encode(), piece]
            size += len(VERSION) + len(piece)
        elif piece:
            fields = _fields(piece[: piece.index(END.encode())])
            held, size = [piece], len(piece)
            need = piece.index(END.encode()) + len(END) + int(fields["content-length"])
        if held and size >= need:
            record = b"".join(held)
            yield fields, record[need - int(fields["content-length"]) : need]
            held = []
    if held:
        raise ValueError("the archive ends inside a record")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of an archive.

    (``record_id``, ``record_type``, ``key``, ``uri``, ``date``,
    ``payload_digest``, ``payload_bytes``, ``refers_to_record``, ``payload``).
    Digest and size of a response are those of the page read, which must agree
    with its header; a revisit has them from its header, and a null payload.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "key", "uri", "date", "payload_digest")])
        for name, own in (("payload_bytes", pa.int64()), ("refers_to_record", pa.string()), ("payload", pa.binary())):
            kind = kind.append(pa.field(name, own))
        rows: list[tuple] = []
        size = 0
        for fields, block in _whole_records(piece.as_py() for batch in batches for piece in batch.column("value")):
            http, _, payload = block.partition(END.encode())
            digest, count = fields["warc-payload-digest"].removeprefix("sha1:"), int(_fields(http)["content-length"])
            if fields["warc-type"] == "revisit":
                payload = None
            elif (base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)) != (digest, count):
                raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
            names = ("warc-record-id", "warc-type", "page-key", "warc-target-uri", "warc-date")
            rows.append((*map(fields.get, names), digest, count, fields.get("warc-refers-to"), payload))
            size += len(block)
            if len(rows) == 1000 or size > 1 << 23:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kind, strict=True)], schema=kind)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kind, strict=True)], schema=kind)

    lines = spark.read.option("lineSep", VERSION).text(path)
    return map_texts(lines.select(F.col("value").cast("binary").alias("value")), parse, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``refers_to``, the key of the response that a revisit stands for, to records; null for responses."""
    origins = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_record"))
    origins = origins.agg(F.min("key").alias("refers_to"))
    named = records.where("refers_to_record is not null").select("refers_to_record").distinct()
    origins = origins.join(named, "refers_to_record", "left_semi")
    return records.join(broadcast_up_to(origins, BROADCAST_BYTES, "refers_to_record"), "refers_to_record", "left")
