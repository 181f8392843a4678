"""Writes pages as WARC archives and reads archives back.

Writing: each payload is framed as an HTTP response in chunked transfer
encoding. A payload that occurs more than once is stored with its largest id
only; the others become revisit records that refer to it. Every row gets a
record id of its own, made of the payload's digest and the page id, and for
further rows with the same id and payload a number. A response longer than a
segment is cut into continuation records, so no record is large.

Reading: continuation records are grouped by the record they continue, put in
order by segment number and checked against the total length before the
chunked framing is decoded. A response with a missing or repeated segment, a
wrong length or a wrong digest gets a null payload.

Records end in two line ends, which is what the text sink puts between its
rows, so Spark itself writes the archives, to any file system. Null payloads
count as empty.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.llm.batches import as_bytes, number_copies, read_table
from eventlearn.llm.components import store
from eventlearn.session import scratch_path

END = b"\r\n"
CHUNK_BYTES = 8_192
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
PREFIX = "urn:record:"
RECORDS = (
    "record_id string, kind string, refers_to string, digest string, "
    "segment int, origin string, total long, block binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_chunks(payload: bytes) -> bytes:
    """A payload in chunked transfer encoding."""
    chunks = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks) + b"0\r\n\r\n"


def decode_chunks(body: bytes) -> bytes | None:
    """The payload of a chunked body, or nothing if the framing is broken."""
    chunks, at = [], 0
    while True:
        line_end = body.find(END, at)
        try:
            size = int(body[at:line_end].split(b";")[0], 16) if line_end >= 0 else -1
        except ValueError:
            return None
        start = line_end + 2
        if size == 0:
            return b"".join(chunks)
        if size < 0 or body[start + size : start + size + 2] != END:
            return None
        chunks.append(body[start : start + size])
        at = start + size + 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without the two line ends after it."""
    lines = [f"{name}: {value}" for name, value in (fields | {"Content-Length": len(block)}).items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def record_name(digest: str, page_id: int, copy: int = 0) -> str:
    return f"{PREFIX}{digest}:{f'{copy}:' if copy else ''}{page_id}"


def page_records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    name = record_name(page["digest"], page["id"], page["copy"])
    head = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Target-URI": "".join((page["url"] or "").split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] != page["id"]:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        original = record_name(page["digest"], page["original"])
        refers = {"WARC-Type": "revisit", "WARC-Profile": profile, "WARC-Refers-To": f"<{original}>"}
        yield record(head | refers, HTTP_HEAD)
        return
    block = HTTP_HEAD + encode_chunks(page["payload"])
    if len(block) <= segment_bytes:
        yield record(head, block)
        return
    starts = range(0, len(block), segment_bytes)
    for number, start in enumerate(starts, 1):
        own = head | {"WARC-Segment-Number": number}
        if number > 1:
            own |= {"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:segment-{number}>"}
            own |= {"WARC-Segment-Origin-ID": f"<{name}>"}
        if number == len(starts):
            own |= {"WARC-Segment-Total-Length": len(block)}
        yield record(own, block[start : start + segment_bytes])


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16_384,
    records_per_file: int = 4_000,
) -> None:
    """Write every page to gzipped archives in a new folder.

    Payloads shorter than `min_revisit_bytes` are always stored. A file has at
    most `records_per_file` records, which bounds what a reader holds at once.
    """

    def add_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = as_bytes(batch["payload"])
            digests = pa.array([payload_digest(payload) for payload in payloads], pa.string())
            columns = [batch["id"], batch["copy"], batch["url"], pa.array(payloads, pa.binary()), digests]
            yield pa.RecordBatch.from_arrays(columns, ["id", "copy", "url", "payload", "digest"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([*page_records(page, segment_bytes)], pa.binary())], ["value"])

    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    numbered = number_copies(rows, "id", Window.partitionBy("id", "payload").orderBy("url"))
    named = numbered.mapInArrow(add_digest, "id long, copy long, url string, payload binary, digest string")
    shared = F.length("payload") >= min_revisit_bytes
    originals = named.where(shared).groupBy("digest").agg(F.max("id").alias("original"))
    linked = named.join(originals, "digest", "left").withColumn(
        "original", F.when(shared, F.col("original")).otherwise(F.col("id"))
    )
    lines = linked.mapInArrow(write, "value binary").select(F.col("value").cast("string").alias("value"))
    writer = lines.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file)
    writer.option("compression", "gzip").text(path)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        lines = data[at:head_end].decode().split("\r\n")[1:]
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start, size = head_end + 4, int(fields["content-length"])
        segment, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "kind": fields["warc-type"],
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "segment": int(segment) if segment else None,
            "origin": fields.get("warc-segment-origin-id", "").strip("<>") or None,
            "total": int(total) if total else None,
            "block": data[start : start + size],
        }
        at = start + size + 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzipped archives in a folder, as stored."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = zlib.decompress(content.as_buffer(), wbits=31)
                yield pa.RecordBatch.from_pylist([*parse_records(data)], schema)

    schema = pa.schema(
        [(name, pa.string()) for name in ("record_id", "kind", "refers_to", "digest")]
        + [("segment", pa.int32()), ("origin", pa.string()), ("total", pa.int64()), ("block", pa.binary())]
    )
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def reassemble(records: DataFrame) -> DataFrame:
    """Responses and revisits with whole blocks; a block that cannot be completed is null.

    Only segmented responses are shuffled. A group holds the segments of one
    response.
    """
    part = F.struct("segment", "total", "block", "kind", "refers_to", "digest")
    grouped = (
        records.where("segment is not null")
        .groupBy(F.coalesce("origin", "record_id").alias("record_id"))
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
    )
    # In this character set every byte is one character, so strings can be joined in one go and turned back.
    blocks = F.transform("parts", lambda part: F.decode(part["block"], "ISO-8859-1"))
    block = F.encode(F.array_join(blocks, ""), "ISO-8859-1")
    in_order = F.transform("parts", lambda part: part["segment"]) == F.sequence(F.lit(1), F.size("parts"))
    first, last = F.element_at("parts", 1), F.element_at("parts", -1)
    joined = grouped.select("record_id", in_order.alias("whole"), first.alias("first"), last["total"].alias("total"), block.alias("block"))
    complete = F.col("whole") & (F.length("block") == F.col("total"))
    return records.where("segment is null").select("record_id", "kind", "refers_to", "digest", "block").unionByName(
        joined.select(
            "record_id", F.lit("response").alias("kind"), "first.refers_to", "first.digest", F.when(complete, F.col("block")).alias("block")
        )
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit, responses with their decoded payload."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, block, digest in zip(*(batch[name].to_pylist() for name in ("kind", "block", "digest")), strict=True):
                payload = decode_chunks(block.partition(b"\r\n\r\n")[2]) if kind == "response" and block else None
                payloads.append(payload if payload is not None and payload_digest(payload) == digest else None)
            columns = [batch[name] for name in names[:4]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(payloads, pa.binary())], names)

    names = ["record_id", "kind", "refers_to", "digest", "payload"]
    schema = "record_id string, kind string, refers_to string, digest string, payload binary"
    return reassemble(read_records(spark, path)).mapInArrow(decode, schema)


def page_archive_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every page's record.

    A revisit takes the size of its payload from the response it refers to.
    """
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), path)

    def number(column: str) -> Column:
        return F.substring_index(column, ":", -1).cast("long")

    pages = read_pages(spark, path).select(
        number("record_id").alias("page_id"),
        F.length("payload").cast("long").alias("own_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"),
        number("refers_to").alias("refers_to"),
    )
    pages = store(pages, "pages")
    # Rows may share a page id; those with the same payload as well have one size.
    sizes = pages.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("own_bytes").alias("payload_bytes")
    )
    revisits = pages.where("record_type = 'revisit'").join(sizes.distinct(), ["refers_to", "payload_digest"], "left")
    responses = pages.where("record_type = 'response'").withColumnRenamed("own_bytes", "payload_bytes")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).unionByName(revisits.select(columns))
