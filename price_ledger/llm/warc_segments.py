"""WARC archives of pages, with segmented records put together again.

A record whose block is longer than ``SEGMENT_BYTES`` is written in segments: the record itself
and continuation records that name it as their origin.  Reading groups the segments by
origin, orders them by number, checks the total length and undoes the chunked framing of the
HTTP body.  A page whose payload an earlier page has already is a revisit record without a body.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_ledger.llm.shared import file_system, new_folder, stage

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
#: Payloads of fewer bytes are never written as revisits.
REVISIT_BYTES = 0
#: Fixed, so that equal pages give equal archives.
DATE = "2024-01-01T00:00:00Z"

_RECORD = (
    "record_id string, origin string, segment int, total long, type string, page_id long, "
    "digest string, refers_to long, block binary"
)
_NAMES = [c.split()[0] for c in _RECORD.split(", ")]
_KINDS = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Payload of a chunked body; extensions and trailers are skipped."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        if len(out[-1]) != size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("damaged chunk")
        at = end + 4 + size


#: Names the kind of revisit: the payload has the digest of an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def _records(page_id: int | None, url: str | None, payload: bytes, code: str, first: int | None) -> Iterator[bytes]:
    """The record of one page, in segments if it is long."""
    revisit = first is not None and first != page_id
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = head if revisit else head + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    origin = f"<{uuid.uuid4().urn}>"
    for number, part in enumerate(parts, 1):
        fields = {
            "WARC-Type": "continuation" if number > 1 else "revisit" if revisit else "response",
            "WARC-Record-ID": origin if number == 1 else f"<{uuid.uuid4().urn}>",
            "WARC-Date": DATE,
            "WARC-Target-URI": " ".join((url or "").split()) or None,
            "WARC-Segment-Number": number if len(parts) > 1 else None,
        }
        if number == 1:
            fields |= {
                "Content-Type": "application/http; msgtype=response",
                "WARC-Payload-Digest": f"sha1:{code}",
                "Page-ID": page_id,
                "Refers-To-Page-ID": first if revisit else None,
                "WARC-Profile": SAME_PAYLOAD if revisit else None,
            }
        else:
            fields["WARC-Segment-Origin-ID"] = origin
            fields["WARC-Segment-Total-Length"] = len(block) if number == len(parts) else None
        yield _record(fields, part)


def write_archives(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> str:
    """Write one record per page, one archive per partition; returns the list of archives.

    The list is a Parquet table (file).  Archives that a lost task left behind are not in it.
    A null html is an empty payload.
    """
    folder = new_folder(pages.sparkSession, "archives")
    fs, plain = file_system(folder)
    fs.create_dir(f"{plain}/data", recursive=True)
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("code", F.sha1("payload"))
    first = (
        rows.where(F.length("payload") >= revisit_bytes).groupBy("code")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("code", "first")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, plain = file_system(folder)
        name, out = f"data/{uuid.uuid4().hex}.warc.gz", None
        try:
            for batch in batches:
                out = out or fs.open_output_stream(f"{plain}/{name}", compression=None)
                for page_id, url, payload, code, first in zip(*batch.columns):
                    code = base64.b32encode(bytes.fromhex(code.as_py())).decode()
                    for record in _records(page_id.as_py(), url.as_py(), payload.as_py(), code, first.as_py()):
                        out.write(record)
        finally:
            if out is not None:
                out.close()
        yield pa.RecordBatch.from_pydict({"file": pa.array([name] if out is not None else [], pa.string())})

    written = rows.join(first, "code", "left").select("page_id", "url", "payload", "code", "first")
    written.mapInArrow(write, "file string").write.parquet(f"{folder}/list")
    return f"{folder}/list"


def _parse(stream) -> Iterator[tuple]:
    """Records of one archive, one at a time."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError("not a WARC record")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) != size or stream.read(4) != b"\r\n\r\n":
            raise ValueError("truncated WARC record")
        number = lambda key: int(fields[key]) if key in fields else None
        yield (
            fields["warc-record-id"], fields.get("warc-segment-origin-id"), number("warc-segment-number"),
            number("warc-segment-total-length"), fields["warc-type"], number("page-id"),
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, number("refers-to-page-id"), block,
        )


def read_records(spark: SparkSession, archives: str) -> DataFrame:
    """Every record of the listed archives with its whole block: segments are joined.

    A record fails the job if a segment is missing or the total length differs.
    """
    folder = archives.rpartition("/")[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, plain = file_system(folder)
        batch_of = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), _KINDS)], _NAMES
        )
        for file in (f for b in batches for f in b.column(0).to_pylist()):
            with fs.open_input_stream(f"{plain}/{file}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows, held = [], 0
                for row in _parse(stream):
                    rows.append(row)
                    held += len(row[-1])
                    if held > 8 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.schema("file string").parquet(archives)
    records = files.repartition(max(1, files.count())).mapInArrow(read, _RECORD)
    part = F.struct("segment", "block", "total", *[c for c in _NAMES if c not in ("segment", "block", "total")])
    joined = (
        records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("group"))
        .agg(F.array_sort(F.collect_list(part)).alias("parts"))
        .select(
            F.col("parts")[0].alias("head"), F.size("parts").alias("n"), F.element_at("parts", -1).alias("last"),
            F.expr("aggregate(parts, cast('' as binary), (whole, p) -> concat(whole, p.block))").alias("whole"),
        )
        .select(
            "head.type", "head.page_id", "head.digest", "head.refers_to",
            F.when(
                (F.col("head.segment") == 1) & (F.col("last.segment") == F.col("n"))
                & (F.col("last.total") == F.length("whole")), F.col("whole"),
            ).otherwise(F.raise_error(F.lit("a segmented record is incomplete"))).alias("block"),
        )
    )
    return records.where("segment is null").select("type", "page_id", "digest", "refers_to", "block").unionByName(joined)


def page_payloads(spark: SparkSession, archives: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every page.

    The payloads are read back, decoded and checked against their digests; a revisit takes
    its payload from the response it refers to.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for kind, code, block in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(4)):
                payload = None
                if kind == "response":
                    payload = unchunked(block.as_py().partition(b"\r\n\r\n")[2])
                    if digest(payload) != code:
                        raise ValueError("a payload differs from its digest")
                sizes.append(None if payload is None else len(payload))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), *(batch.column(i) for i in (2, 1, 3))]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    rows = read_records(spark, archives).select("page_id", "type", "digest", "refers_to", "block").mapInArrow(
        decode, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
    rows = stage(rows, "payloads")
    known = rows.where("record_type = 'response'").groupBy("page_id", "payload_digest").agg(F.max("payload_bytes").alias("known"))
    revisits = rows.where("record_type = 'revisit'").join(
        known.withColumnRenamed("page_id", "refers_to"), ["refers_to", "payload_digest"], "left"
    )
    return rows.where("record_type = 'response'").unionByName(
        revisits.select("page_id", F.col("known").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
    )
