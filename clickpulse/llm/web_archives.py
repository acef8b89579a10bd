"""Write web pages to WARC files compressed with Zstandard, and read such archives back.

An archive is one file. It starts with a skippable frame that holds the dictionary its records are compressed
with, then has one frame per record, so that a record can be read from its offset alone. Payloads that occur
more than once are stored once: later records refer to the first as revisits.

Spark writes the files, so they can go to any storage it reaches, and a lost task leaves nothing behind. Its text
writer puts a separator after every row; here that is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind of frame (a little-endian number) and size: a dictionary, and any frame that readers skip.
DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = (0x184D2A50).to_bytes(4, "little") + bytes(4)
ZSTD_FRAME = (0xFD2FB528).to_bytes(4, "little")

LEAST_SHARED = 1000  # bytes from which equal payloads are stored once
ARCHIVE_BYTES = 256 << 20  # payload of one archive, before compression
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20  # first records of an archive that its dictionary is made from
READ_AHEAD = 32 << 10

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = {
    "archive": "string",
    "position": "long",
    "record_type": "string",
    "record_id": "string",
    "target_uri": "string",
    "refers_to": "string",
    "payload_digest": "string",
    "payload_bytes": "long",
    "payload": "binary",
    "problem": "string",
}


def record_bytes(record_id: str, uri: str, date: str, digest: str, size: int, payload: bytes | None, refers_to: str | None) -> bytes:
    """One WARC record of a page: a response with its payload, or without one a revisit of ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        # Characters that a URI cannot hold are escaped, line ends among them.
        "WARC-Target-URI": quote(uri, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: its dictionary, unless the records are too few to make one, and every record."""
    import zstandard

    first, held = [], 0
    for record in records:
        first.append(record)
        held += len(record)
        if held > SAMPLE_BYTES:
            break
    if not first:
        return
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:DICTIONARY_BYTES] for r in first], k=256, d=8)
    except zstandard.ZstdError:
        dictionary = None
    if dictionary is not None:
        data = zstandard.compress(dictionary.as_bytes())
        yield DICTIONARY_FRAME.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data
    compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
    yield from map(compress, first)
    yield from map(compress, records)


def _originals(pages: DataFrame, least: int) -> DataFrame:
    """For every payload of at least ``least`` bytes on several pages, the largest page id that has it."""
    groups = pages.select("page_id", "digest", "size").where(F.col("size") >= least).groupBy("digest", "size")
    return groups.agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: datetime | None = None,
    least_shared: int = LEAST_SHARED,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` to archives in the new folder ``path``.

    A null page counts as an empty one, and a null URL is written as the record's own id. Of pages with equal
    payloads of at least ``least_shared`` bytes, the one with the largest id keeps the payload; a row repeated with
    that same id keeps it too. A null id never does, unless no page with that payload has one. Pages of one
    payload are dealt over all archives. An empty table writes no archive. Files have the names Spark gives them.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.encode(html, "UTF-8").alias("payload")
    ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    total = rows.agg(F.sum("size")).first()[0] or 0
    archives, salts = math.ceil((total + 1) / archive_bytes), 32
    date = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    originals = _originals(rows, least_shared).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(salts)).cast("int"))
    keys = ["digest", "size", "salt"]
    tasks = max(archives, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = salted.repartition(tasks, *keys).join(originals, keys, "left")
    revisits = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    records = placed.select(
        "page_id", "url", "digest", "size", F.when(~revisits, F.col("payload")).alias("payload"), F.when(revisits, F.col("original")).alias("original")
    )

    def name(page_id: int | None) -> str:
        return f"urn:page:{'' if page_id is None else page_id}"

    def write(batches):
        import pyarrow as pa

        def records_of():
            for batch in batches:
                for r in batch.to_pylist():
                    own = name(r["page_id"])
                    original = None if r["original"] is None else name(r["original"])
                    yield record_bytes(own, r["url"] or own, date, r["digest"], r["size"], r["payload"], original)

        for frame in archive_frames(records_of()):
            yield pa.RecordBatch.from_pydict({"frame": [frame]})

    frames = records.mapInArrow(write, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", EMPTY_FRAME.decode()).option("compression", "none").text(path)


def _fields(lines: list[str]) -> dict[str, str]:
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not re.fullmatch(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+", name):
            raise ValueError(f"no header field: {line[:80]!r}")
        fields[name.lower()] = value.strip()
    return fields


def _length(fields: dict[str, str]) -> int:
    value = fields.get("content-length", "")
    if not re.fullmatch("[0-9]+", value):
        raise ValueError(f"no valid Content-Length: {value[:80]!r}")
    return int(value)


def parse_record(data: bytes) -> dict:
    """The fields of one WARC record; raises ``ValueError`` where its headers, lengths or digest are wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1") or not gap:
        raise ValueError(f"no WARC header: {version[:80]!r}")
    fields = _fields(lines)
    missing = [f for f in ("warc-type", "warc-record-id", "warc-date", "content-length") if f not in fields]
    if missing:
        raise ValueError("missing " + ", ".join(missing))
    size = _length(fields)
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"block of {len(rest) - 4} bytes, not the {size} of its Content-Length")
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "")
    out = {
        "record_type": kind,
        "record_id": fields["warc-record-id"].strip("<>"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None,
    }
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = rest[:size].partition(b"\r\n\r\n")
        out["payload_bytes"] = _length(_fields(http.decode("utf-8", "replace").split("\r\n")[1:]))
        if kind == "response":
            if len(payload) != out["payload_bytes"]:
                raise ValueError(f"payload of {len(payload)} bytes, not the {out['payload_bytes']} of its Content-Length")
            if out["payload_digest"] not in (None, hashlib.sha1(payload).hexdigest()):
                raise ValueError("payload does not match its digest")
            out["payload"] = payload
    return out


def archive_records(data: bytes) -> Iterator[dict]:
    """Every record of one archive with its ``position``; what cannot be read has a ``problem`` instead.

    After a frame that cannot be decoded the next one cannot be found, so it is the last.
    """
    import zstandard

    view, at, dictionary = memoryview(data), 0, None
    while at < len(data):
        kind, size = (int.from_bytes(view[at + i : at + i + 4], "little") for i in (0, 4))
        if kind in SKIPPABLE:
            if kind == DICTIONARY_FRAME and at == 0:
                content = bytes(view[8 : 8 + size])
                content = zstandard.decompress(content) if content[:4] == ZSTD_FRAME else content
                dictionary = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        frame, read, pieces = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), at, []
        try:
            while not frame.eof:
                if read >= len(data):
                    raise zstandard.ZstdError("the archive ends inside a record")
                pieces.append(frame.decompress(view[read : read + READ_AHEAD]))
                read = min(len(data), read + READ_AHEAD)
        except zstandard.ZstdError as e:
            yield {"position": at, "problem": str(e)}
            return
        try:
            yield {"position": at, **parse_record(b"".join(pieces))}
        except ValueError as e:
            yield {"position": at, "problem": str(e)}
        at = read - len(frame.unused_data)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives at ``path``, in the columns of ``RECORD``.

    ``payload`` is the page of a response; a revisit has its size and digest only. A record whose frame, headers,
    lengths or digest are wrong has a ``problem``, which is null for all others. Each archive is read by one task.
    """

    def read(batches):
        import pyarrow as pa

        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in RECORD.items()])
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                waiting, held = [], 0
                for record in archive_records(data.as_buffer().to_pybytes()):
                    waiting.append({"archive": file.as_py(), **record})
                    held += len(record.get("payload") or b"") + 1000
                    if held > SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(waiting, schema)
                        waiting, held = [], 0
                yield pa.RecordBatch.from_pylist(waiting, schema)

    columns = ", ".join(f"{name} {kind}" for name, kind in RECORD.items())
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, columns)


def page_of(record_id: Column) -> Column:
    """The page id that a record id was made from, null where that was null."""
    return F.regexp_extract(record_id, r"^urn:page:(-?[0-9]+)$", 1).try_cast("long")
