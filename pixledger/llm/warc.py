"""Write and read WARC archives whose records Spark can split.

Each record is a gzip member of its own. The reader lets Spark scan byte ranges
of the files for the gzip magic number, as its text source scans for line ends:
a task owns the members that start in its range and reads the last one to its
end. Compressed data can hold the magic number by chance, so a piece counts as
a record only if it decodes to a WARC header, and pieces are joined until the
member is complete. The few members whose pieces fell to two tasks are put
together in a second step.

Archives are written and read by Spark's own file sources, in any store it can
reach. File names must not end in ``.gz``: Spark would unpack such files before
the scan, each in a single task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pixledger.llm.rows import broadcast_if_small, map_batches, map_values, read_table
from pixledger.sources.workspace import new_folder

MAGIC = b"\x1f\x8b\x08"
#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
#: Payload bytes of an archive file, about.
ARCHIVE_BYTES = 64 << 20
_LINE = re.compile(r"[\r\n]+")
_RECORD = "type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def pack_record(row: dict) -> bytes:
    """One gzip member holding the WARC record of a page."""
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    http = b"" if revisit else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = b"" if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{row['id']}>",
        "WARC-Target-URI": _LINE.sub(" ", row["uri"] or ""), "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "X-Payload-Length": row["size"], "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = packer.compress(header.encode() + block + b"\r\n\r\n") + packer.flush()
    # A member ends with its size, whose last byte is 0 below 16 MB; an empty member follows larger ones.
    return data if data[-1] == 0 else data + (empty := zlib.compressobj(6, zlib.DEFLATED, 31)).compress(b"") + empty.flush()


def unpack_record(data: bytes) -> tuple | None:
    """The fields of an unpacked WARC record; None if the data isn't one."""
    header, gap, block = data.partition(b"\r\n\r\n")
    if not gap or not header.startswith(b"WARC/"):
        return None
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    block = block[:int(fields.get("content-length") or len(block))]
    if "application/http" in fields.get("content-type", "") and block:
        block = block.partition(b"\r\n\r\n")[2]
    plain = lambda name: fields[name].strip("<>").removeprefix("urn:page:") if name in fields else None
    return (fields.get("warc-type"), plain("warc-record-id"), plain("warc-refers-to"), fields.get("warc-target-uri"),
            fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            int(fields.get("x-payload-length") or len(block)), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (key, URL, payload as binary) to new files in ``path``.

    Of records with equal payloads of at least ``LEAST_REVISIT_BYTES`` the one
    with the smallest key keeps the payload and the others refer to it. A null
    payload is empty.
    """
    key, uri, payload = pages.columns[:3]
    rows = pages.select(F.col(key).alias("id"), F.col(uri).alias("uri"), F.coalesce(F.col(payload), F.lit(b"")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    firsts = (rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    revisits = F.when(F.col("first") != F.col("id"), F.col("first"))
    told = rows.join(broadcast_if_small(firsts, 200_000), "digest", "left").withColumn("refers_to", revisits).drop("first")
    # A revisit's payload isn't needed any more.
    told = told.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    packed = map_values(told.select("id", F.struct("*").alias("row")), lambda: lambda row: (pack_record(row)[:-1],), "member binary")
    files = (rows.agg(F.sum("size")).first()[0] or 0) // ARCHIVE_BYTES + 1
    # Spark ends every row with the separator: here the zero byte that ends every member.
    packed.select(F.col("member").cast("string")).coalesce(files).write.option("lineSep", "\0").text(path)


def _records(pieces: Iterator[tuple[tuple, bytes]]) -> Iterator[tuple]:
    """``("record", fields)`` of complete members, ``("piece", place, data)`` of those that begin or end elsewhere.

    ``pieces``: the file and range they were found in, and the bytes after each magic number.
    """
    held: list[tuple[tuple, bytes]] = []
    opened, data, now = None, bytearray(), None
    for place, piece in pieces:
        if place[:2] != now:
            yield from (("piece", *h) for h in held)
            held, opened, now = [], None, place[:2]
        if opened is None:
            opened, data = zlib.decompressobj(31), bytearray()
        held.append((place, piece))
        try:
            data += opened.decompress(MAGIC + piece)
            valid = data[:5] == b"WARC/"[:len(data)]
        except zlib.error:
            valid = False
        if not valid:
            yield from (("piece", *h) for h in held)
        elif opened.eof and (record := unpack_record(bytes(data))):
            yield "record", record
        if opened.eof or not valid:
            held, opened = [], None
    yield from (("piece", *h) for h in held)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``: type, ids, URI, payload and its digest and size.

    Members that don't hold a complete WARC record are left out.
    """
    found = (spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
             .select("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("number"),
                     F.col("value").cast("binary").alias("piece")).where(F.octet_length("piece") > 0))
    schema = T.StructType.fromDDL(_RECORD + ", file_path string, file_block_start long, number long, piece binary")
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch], whole_file: bool = False) -> Iterator[pa.RecordBatch]:
        def pieces():
            for batch in batches:
                for name, start, number, piece in zip(*batch.columns, strict=True):
                    yield (name.as_py(), 0 if whole_file else start.as_py(), start.as_py(), number.as_py()), piece.as_py()

        rows, size = [], 0
        for kind, first, *rest in _records(pieces()):
            rows.append((*first, *[None] * 4) if kind == "record" else (*[None] * 7, first[0], first[2], first[3], rest[0]))
            size += len(rows[-1][6] or b"") + 200
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), arrow, strict=True)], schema=arrow)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), arrow, strict=True)], schema=arrow)

    own = map_batches(found, read, schema)
    pieces = own.where("piece is not null").select("file_path", "file_block_start", "number", "piece")
    joined = map_batches(pieces.repartition("file_path").sortWithinPartitions("file_path", "file_block_start", "number"),
                         lambda batches: read(batches, whole_file=True), schema)
    names = T.StructType.fromDDL(_RECORD).names
    return own.where("type is not null").select(names).unionByName(joined.where("type is not null").select(names))


def archive_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list what each record holds or refers to."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", F.col("html").cast("binary").alias("html"))
    path = new_folder(spark, "archives")
    write_archives(pages, path)
    key = pages.schema["page_id"].dataType
    digest = F.when(F.col("type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return read_archives(spark, path).select(
        F.col("record_id").cast(key).alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast(key).alias("refers_to"))
