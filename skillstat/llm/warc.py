"""Write web pages to sharded WARC archives and read them back.

Pages are split into ranges of their ids and written in that order.  A file
ends when its compressed size reaches a limit.  Headers and digests are made
anew from the pages.  A payload that a later page repeats is stored once: the
other records refer to it.  Files appear under their final names only when
complete, and the manifest, written last, lists the files that count.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir, ship_package
from ..sources.tables import read_table
from ..storage import opened_file, written_file
from .common import saved

FILE_BYTES = 128 << 20      # compressed size from which a file is full
SHARD_BYTES = 64 << 20      # payload bytes per range of ids
REVISIT_BYTES = 1000        # shorter payloads are always stored
BOUND_SAMPLE = 20_000       # ids from which the ranges are derived
DATE = "2024-01-01T00:00:00Z"
MANIFEST_TYPE = "file string, first_id long, records long, compressed_bytes long, sha256 string"


def record(page_id, url: str | None, payload: bytes, refers_to) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit of another page's payload.

    Both carry the HTTP header with the full payload's length and the digest
    of the full payload.
    """
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(payload))
    revisit = refers_to is not None
    block = http if revisit else http + payload

    def digest(data: bytes) -> str:
        return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()

    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", DATE)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~-._")))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("WARC-Payload-Digest", digest(payload)), ("WARC-Block-Digest", digest(block)),
               ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_shard(rows: Iterator[tuple], folder: str, shard: int, file_bytes: int) -> Iterator[tuple]:
    """Write one range of (page_id, url, html, refers_to), in order, and yield a manifest row per file."""
    rows = iter(rows)
    row = next(rows, None)
    number = 0
    while row is not None:
        name = f"pages-{shard:06d}-{number:05d}.warc.gz"
        first, records, size, checksum = row[0], 0, 0, hashlib.sha256()
        with written_file(f"{folder}/{name}") as out:
            while row is not None and size < file_bytes:
                page_id, url, html, refers_to = row
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record(page_id, url, (html or "").encode(), refers_to)) + packer.flush()
                out.write(member)
                checksum.update(member)
                size, records = size + len(member), records + 1
                row = next(rows, None)
        yield name, first, records, size, checksum.hexdigest()
        number += 1


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a compressed archive, holding one record at a time."""
    unpacker, raw, plain = zlib.decompressobj(31), b"", bytearray()
    while True:
        raw = raw or stream.read(1 << 20)
        if not raw:
            break
        plain += unpacker.decompress(raw)
        raw = unpacker.unused_data
        if unpacker.eof:
            head, _, rest = bytes(plain).partition(b"\r\n\r\n")
            lines = head.decode().split("\r\n")
            if lines[0] != "WARC/1.1":
                raise ValueError(f"not a WARC record: {lines[0][:40]}")
            headers = dict(line.split(": ", 1) for line in lines[1:])
            yield headers, rest[:int(headers["Content-Length"])]
            unpacker, plain = zlib.decompressobj(31), bytearray()
    if plain:
        raise ValueError("the archive ends within a record")


def page_of(headers: dict[str, str], block: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of a record, its digests checked."""
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = headers["WARC-Type"]
    if kind == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")

    def number(field: str) -> int | None:
        text = headers.get(field, "").removeprefix("<urn:page:").removesuffix(">")
        return int(text) if text else None

    return number("WARC-Record-ID"), length, digest, kind, number("WARC-Refers-To")


def _bounds(pages: DataFrame) -> list[int]:
    """First ids of all ranges but the first: equal shares of a sample of ids picked by their hash.

    The same pages always give the same ranges.
    """
    size = pages.agg(F.count("page_id").alias("rows"), F.sum(F.octet_length("html")).alias("bytes")).first()
    shards = (size.bytes or 0) // SHARD_BYTES + 1
    every = size.rows // BOUND_SAMPLE + 1
    if shards == 1:
        return []
    ids = sorted(r.page_id for r in pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
                 .where("page_id is not null").select("page_id").collect())
    return sorted({ids[len(ids) * i // shards] for i in range(1, shards)}) if ids else []


def revisits(pages: DataFrame) -> DataFrame:
    """Payloads that another page stores: (page_id, digest, refers_to), the largest id of equal payloads.

    Payloads below REVISIT_BYTES never count.  Repeated rows of the largest id
    store their own.
    """
    long = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha1("html").alias("digest"))
    last = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return (long.join(last, "digest").where("refers_to is not null and (page_id is null or page_id < refers_to)")
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every page (page_id, url, html) below ``folder`` and return the manifest.

    A null html is an empty payload and a null url leaves out its header.
    Pages without an id are spread by payload and come first in their files.
    Rows that share an id are told apart by payload; repeated rows give
    repeated records.  An empty table gives an empty manifest.  Other columns
    are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    bounds = _bounds(pages)
    shards = len(bounds) + 1
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>") if bounds else F.array()
    shard = F.when(F.col("page_id").isNull(), F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")).otherwise(
        F.size(F.filter(known, lambda b: b <= F.col("page_id"))))
    # A revisit's reference travels as a row of its own, sorted just before the page: the pages move only once.
    rows = (pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"),
                         F.lit(None).cast("long").alias("refers_to"), F.lit(1).alias("part"))
            .unionByName(revisits(pages).withColumn("part", F.lit(0)), allowMissingColumns=True))
    ranged = (rows.withColumn("shard", shard).repartitionById(shards, "shard")
              .sortWithinPartitions("shard", "page_id", "digest", "part", "url"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in _write_partition(batches, folder, file_bytes):
            yield pd.DataFrame([files], columns=["file", "first_id", "records", "compressed_bytes", "sha256"]).astype(
                {"first_id": "Int64"})

    return saved(ranged.mapInPandas(write, MANIFEST_TYPE), f"{folder}/manifest")


def _write_partition(batches: Iterator[pd.DataFrame], folder: str, file_bytes: int) -> Iterator[tuple]:
    """Write the shards of one partition, joining each reference with the pages that follow it."""
    def joined() -> Iterator[tuple]:
        known, target = None, None
        for batch in batches:
            ids, targets = ([None if pd.isna(i) else int(i) for i in batch[c]] for c in ("page_id", "refers_to"))
            for page_id, url, html, digest, refers_to, part, shard in zip(
                    ids, batch["url"], batch["html"], batch["digest"], targets, batch["part"], batch["shard"]):
                if part == 0:
                    known, target = (page_id, digest), refers_to
                else:
                    yield shard, (page_id, url, html, target if known == (page_id, digest) else None)

    rows = joined()
    ahead = next(rows, None)
    while ahead is not None:
        current = ahead[0]

        def one_shard() -> Iterator[tuple]:
            nonlocal ahead
            while ahead is not None and ahead[0] == current:
                yield ahead[1]
                ahead = next(rows, None)

        yield from write_shard(one_shard(), folder, int(current), file_bytes)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the archives that a manifest lists: one row per record.

    Columns: page_id, payload_bytes and payload_digest (of the full payload,
    also for a revisit), record_type and refers_to.  A damaged archive raises.
    """
    ship_package(manifest.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for name in batch["file"]:
                rows: list[tuple] = []
                with opened_file(f"{folder}/{name}") as stream:
                    for headers, block in read_records(stream):
                        rows.append(page_of(headers, block))
                        if len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                            rows = []
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    # A task per file; the manifest is small, one row for many megabytes.
    number = F.row_number().over(Window.orderBy("file"))
    files = manifest.select("file", number.alias("number")).repartitionById(max(manifest.count(), 1), "number")
    return files.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in a fresh folder and report every record read back."""
    target = run_dir(spark, "page-archives")
    return read_archives(write_archives(read_table(spark, folder, "pages"), target), target)
