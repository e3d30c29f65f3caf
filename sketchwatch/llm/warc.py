"""Write pages as a sharded web archive (WARC 1.1) and read it back.

Each shard is a range of page ids that one task writes in order, so the same pages always
give the same files. A page whose payload another page has too is written as a revisit: its
headers and a reference, without the payload. Notes on revisits travel with the pages
through the one shuffle that sorts them, so payloads move once.

A task writes to a temporary name of its own and starts a new file when the compressed size
is reached. Only files that finished tasks report get their final names; then the manifest
is written. Readers go by the manifest alone, so they never see what a lost task left.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchwatch.plans.workspace import exists, run_dir

#: Payload bytes of a shard: at least, at most, and the number of shards aimed at between them.
SHARD_BYTES, SHARDS = (16 << 20, 4 << 30), 1_000
FILE_BYTES = 1 << 30
#: Compressed bytes that a task reads at once.
BLOCK_BYTES = 64 << 20
#: Most tasks that read an archive.
READERS = 100_000
#: Page ids from which the bounds of the shards are taken, about.
SAMPLE = 100_000
#: Pages carry no capture time, so all records have this one unless told otherwise.
DATE = "1970-01-01T00:00:00Z"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(rb"<urn:page:(-?\d*):(\w+)>")
_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(),
          "array<struct<start:long,size:long>>": pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())]))}
_FILES = "file string, temporary string, bytes long, records long, first_id long, last_id long, blocks array<struct<start:long,size:long>>"
_RECORDS = "page_id long, uri string, record_type string, payload_bytes long, payload_digest string, refers_to long"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, _TYPES[kind]) for column, kind in zip(columns, types)], names=names)


def digest(data: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{payload_digest}>"


def _uri(url: str | None, page_id: int | None) -> str:
    """A url without the blanks and control characters that would break a header."""
    if not url:
        return f"urn:page:{'' if page_id is None else page_id}"
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a compressed member of its own, so that reading can start at any record."""
    lines = {**headers, "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "surrogatepass")) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: tuple[int, str | None] | None) -> bytes:
    """A response, or a revisit of the page that ``refers_to`` names by id and url."""
    own = digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(page_id, own), "WARC-Date": date,
               "WARC-Target-URI": _uri(url, page_id), "WARC-Payload-Digest": f"sha1:{own}",
               "Content-Type": "application/http;msgtype=response"}
    if refers_to is None:
        return record(headers, http + payload)
    return record({**headers, "WARC-Profile": _PROFILE, "WARC-Refers-To": _name(refers_to[0], own),
                   "WARC-Refers-To-Target-URI": _uri(refers_to[1], refers_to[0]), "WARC-Refers-To-Date": date}, http)


class _Files:
    """Writes the records of one shard after another into files of a bounded size."""

    def __init__(self, temporary: str, date: str, file_bytes: int):
        self.system, self.folder = FileSystem.from_uri(temporary)
        self.date, self.file_bytes = date, file_bytes
        self.shard, self.number, self.stream, self.done = None, 0, None, []

    def write(self, shard: int, page_id: int | None, data: bytes) -> None:
        if shard != self.shard:
            self.close()
            self.shard, self.number = shard, 0
        elif self.stream is not None and self.size + len(data) > self.file_bytes:
            self.close()
        if self.stream is None:
            self.file = f"pages-{shard:06d}-{self.number:04d}.warc.gz"
            self.number += 1
            self.temporary, self.size, self.records, self.first = f"{uuid.uuid4().hex}.part", 0, 0, page_id
            self.blocks = [0]
            self.stream = self.system.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            self._put(record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.file}>", "WARC-Date": self.date,
                              "WARC-Filename": self.file, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        if self.size - self.blocks[-1] >= BLOCK_BYTES:
            self.blocks.append(self.size)
        self._put(data)
        self.records, self.last = self.records + 1, page_id

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None
            blocks = [{"start": a, "size": b - a} for a, b in zip(self.blocks, [*self.blocks[1:], self.size])]
            self.done.append((self.file, self.temporary, self.size, self.records, self.first, self.last, blocks))


def _write(temporary: str, date: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(temporary, date, file_bytes)
        revisits, of = {}, None
        for batch in batches:
            shards, ids, urls, lasts = (batch.column(name).to_pylist() for name in ("shard", "page_id", "url", "last"))
            noted = batch.column("digest").to_pylist()
            html = batch.column("html")
            for i, (shard, page_id, url, note) in enumerate(zip(shards, ids, urls, noted)):
                if of != (shard, page_id):
                    revisits, of = {}, (shard, page_id)
                if note is not None:
                    revisits[note] = lasts[i], url
                    continue
                payload = html[i].as_buffer().to_pybytes() if html[i].is_valid else b""
                refers_to = revisits.get(hashlib.sha1(payload).hexdigest()) if revisits else None
                files.write(shard, page_id, page_record(page_id, url, payload, date, refers_to))
        files.close()
        yield _batch(files.done, _FILES)
    return run


def _publish(temporary: str, path: str):
    """Gives files their final names; a second attempt finds what the first one did."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, source = FileSystem.from_uri(temporary)
        target = FileSystem.from_uri(path)[1]
        for batch in batches:
            for file, part, size in zip(*(batch.column(name).to_pylist() for name in ("file", "temporary", "bytes"))):
                if system.get_file_info(f"{source}/{part}").is_file:
                    system.move(f"{source}/{part}", f"{target}/{file}")
                elif system.get_file_info(f"{target}/{file}").size != size:
                    raise FileNotFoundError(f"{target}/{file}")
            yield batch
    return run


def _bounds(marks: DataFrame) -> np.ndarray:
    """Page ids at which shards begin, from a sample that depends on the ids alone."""
    size = marks.agg(F.count("*").alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).first()
    shards = math.ceil(size.bytes / min(max(size.bytes / SHARDS, SHARD_BYTES[0]), SHARD_BYTES[1])) or 1
    if shards == 1:
        return np.zeros(0, dtype=np.int64)
    one_in = max(1, size.n // SAMPLE)
    some = marks.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(one_in)) == 0)).select("page_id").distinct()
    ids = np.sort(some.toPandas()["page_id"].to_numpy(dtype=np.int64))
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: str = DATE, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of all pages to a new folder and return its manifest.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    id is a response and the others revisit it. Payloads are equal if their SHA-1 is. Null
    html is an empty payload. Null ids come first and never hold a payload for others; rows
    that repeat the largest id are responses too. Other columns are ignored; without rows
    there are no files. A page's text must fit in a task's memory. ``path`` must be new and
    on storage that all executors share.
    """
    spark = pages.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    temporary = f"{path}/_temporary"
    system, folder = FileSystem.from_uri(temporary)
    system.create_dir(folder, recursive=True)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    text = F.coalesce("html", F.lit(""))
    pages.select("page_id", "url", F.sha1(text).alias("digest"), F.octet_length(text).cast("long").alias("bytes")).write.parquet(
        f"{temporary}/marks")
    marks = spark.read.parquet(f"{temporary}/marks")
    bounds = _bounds(marks)
    held = marks.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("last"), F.max_by("url", "page_id").alias("last_url"), F.count("*").alias("n")).where("n > 1 and last is not null")
    notes = marks.join(held, "digest").where(~F.col("page_id").eqNullSafe(F.col("last"))).select(
        "page_id", F.col("last_url").alias("url"), "digest", "last", F.lit(None).cast("string").alias("html"))

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        return pd.Series(np.where(known, np.searchsorted(bounds, ids.fillna(0).to_numpy(dtype=np.int64), side="right"), 0))

    rows = notes.unionByName(pages.select("page_id", "url", "html", F.lit(None).cast("string").alias("digest"),
                                          F.lit(None).cast("long").alias("last")))
    laid = rows.withColumn("shard", shard("page_id")).repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions(
        "shard", "page_id", F.col("digest").desc(), "url", "html")
    laid.mapInArrow(_write(temporary, date, file_bytes), _FILES).write.parquet(f"{temporary}/files")
    spark.read.parquet(f"{temporary}/files").mapInArrow(_publish(temporary, path), _FILES).drop("temporary").write.parquet(f"{path}/manifest")
    system.delete_dir(folder)
    return spark.read.parquet(f"{path}/manifest")


def members(stream, size: int) -> Iterator[bytes]:
    """Decompressed records from the next ``size`` bytes of a stream."""
    rest, unpack, parts = b"", zlib.decompressobj(31), []
    while size or rest:
        if not rest:
            rest = stream.read(min(size, 1 << 20))
            if not rest:
                raise EOFError("archive ends within a record")
            size -= len(rest)
        parts.append(unpack.decompress(rest))
        rest = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
    if parts:
        raise EOFError("archive ends within a record")


def parse(data: bytes) -> tuple[dict[bytes, bytes], bytes]:
    """Headers and block of a record, with the block's digest checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    block = rest[:int(headers[b"Content-Length"])]
    if headers[b"WARC-Block-Digest"] != f"sha1:{digest(block)}".encode():
        raise ValueError(f"damaged record {headers[b'WARC-Record-ID'].decode()}")
    return headers, block


def _read(path: str, schema: str, payloads: bool):
    def rows(headers: dict[bytes, bytes], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        page_id, own = _ID.fullmatch(headers[b"WARC-Record-ID"]).groups()
        other = _ID.fullmatch(headers.get(b"WARC-Refers-To", b""))
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        kind = headers[b"WARC-Type"].decode()
        if kind == "response" and (len(payload) != size or digest(payload).encode() != own):
            raise ValueError(f"damaged payload {headers[b'WARC-Record-ID'].decode()}")
        found = (int(page_id) if page_id else None, headers[b"WARC-Target-URI"].decode("utf-8", "replace"), kind, size, own.decode(),
                 int(other[1]) if other else None)
        return (*found, payload if kind == "response" else None) if payloads else found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = FileSystem.from_uri(path)
        for batch in batches:
            for file, start, size in zip(*(column.to_pylist() for column in batch.columns)):
                with system.open_input_file(f"{folder}/{file}") as stream:
                    stream.seek(start)
                    found, held = [], 0
                    for data in members(stream, size):
                        headers, block = parse(data)
                        if headers[b"WARC-Type"] == b"warcinfo":
                            continue
                        found.append(rows(headers, block))
                        held += len(block) if payloads else 1_000
                        if held > 8 << 20:
                            yield _batch(found, schema)
                            found, held = [], 0
                    if found:
                        yield _batch(found, schema)
    return run


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every page of an archive written by :func:`write_archive`, checked against its digests.

    Returns ``page_id``, ``uri``, ``record_type`` (response or revisit), ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``refers_to`` (page that a revisit refers to) and, if
    asked for, the ``payload`` of responses. Large files are read by several tasks.
    """
    blocks = spark.read.parquet(f"{path}/manifest").select("file", F.explode("blocks").alias("block")).select("file", "block.*")
    # A fixed number of tasks, as rows this short would otherwise all be read by one.
    spread = blocks.repartition(max(1, min(blocks.count(), READERS)), "file", "start")
    schema = _RECORDS + ", payload binary" * payloads
    return spread.mapInArrow(_read(path, schema, payloads), schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list what the archive holds."""
    path = run_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archive(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
