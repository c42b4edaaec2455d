"""Web pages in WARC archives, found again through a two-level capture index.

Every task writes its pages to gzip-compressed archives, one member per record,
and notes where each record lies.  These notes are sorted by address, with the
host name reversed so that a site's pages lie together, and stored in compressed
blocks.  Each index file ends with a sparse directory: the first key of every
block.  A lookup finds the file and the block by binary search, reads that one
block, and then reads the byte ranges of the records.

Edge cases: a null page is an empty payload; a null address is an empty one;
pages with equal addresses are captures of the same address; repeated rows get a
record each; an empty table gives no archives and an empty result.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.store import open_folder, shared_folder, stored
from equilens.session import read_table

# Equal payloads below this size are stored each time.
LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = "url_key string, page_id long, archive string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: Column) -> Column:
    """The address with its host name reversed: ``com,example)/path``."""
    url = F.coalesce(url, F.lit(""))
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?s:(.*))$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2))


def _revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload an earlier page (by id) already holds."""
    sizes = pages.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes"))
    small = stored(sizes.filter(F.col("bytes") >= LEAST_REVISIT_BYTES).drop("bytes"), "payload-digests")
    first = small.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    again = small.join(first.drop("n"), "digest").filter("page_id > refers_to")
    return stored(again.select("page_id", "digest", "refers_to").distinct(), "revisits")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id, url, html`` as archives; returns where each record lies.

    A payload that occurs again is written once, in the record of its smallest
    page id; the other pages refer to that record.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    revisits = _revisits(pages).withColumnsRenamed({"page_id": "_page", "digest": "_digest"})
    same = (F.col("page_id") == F.col("_page")) & (F.sha2("payload", 256) == F.col("_digest"))
    rows = pages.join(revisits, same, "left").select(url_key(F.col("url")).alias("url_key"), "page_id", "url", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        stream, name, at = None, "", 0
        for batch in batches:
            found = []
            for key, page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if stream is None or at >= ARCHIVE_BYTES:
                    if stream:
                        stream.close()
                    # A repeated attempt writes files of its own; only those in the returned rows are read.
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    stream = store.open_output_stream(posixpath.join(path, name), compression=None)
                member = gzip.compress(_record(page_id, url, payload, refers_to, date), 6, mtime=0)
                stream.write(member)
                found.append((key, page_id, name, at, len(member)))
                at += len(member)
            yield _captures(found)
        if stream:
            stream.close()

    return stored(rows.mapInArrow(write, CAPTURES), "captures")


def _captures(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["url_key", "page_id", "archive", "offset", "length"])


class CaptureIndex:
    """Sorted captures in index files with sparse directories.

    Only the first key of every file is held here: one short string per task
    that wrote the index.
    """

    def __init__(self, folder: str, files: list[tuple[str, str, str, int]]):
        self.folder, self.files = folder, sorted(files)

    @classmethod
    def write(cls, captures: DataFrame, folder: str) -> CaptureIndex:
        ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id", "archive", "offset")

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
            if (first := next(rows, None)) is None:
                return
            store, path = open_folder(folder)
            store.create_dir(path, recursive=True)
            name = f"index-{uuid.uuid4().hex}"
            directory: list[tuple[str, int, int]] = []
            with store.open_output_stream(posixpath.join(path, name)) as stream:
                block, at, last = [first], 0, first[0]

                def close_block() -> int:
                    packed = zlib.compress(json.dumps(block).encode())
                    directory.append((block[0][0], at, len(packed)))
                    stream.write(packed)
                    return at + len(packed)

                for row in rows:
                    if len(block) == BLOCK_LINES:
                        at, block = close_block(), []
                    block.append(row)
                    last = row[0]
                at = close_block()
                stream.write(zlib.compress(json.dumps(directory).encode()))
            yield pa.RecordBatch.from_arrays([pa.array([first[0]]), pa.array([last]), pa.array([name]), pa.array([at])], names=["first", "last", "file", "directory_at"])

        # One row per index file.
        files = ordered.mapInArrow(write, "first string, last string, file string, directory_at long").collect()
        return cls(folder, [tuple(r) for r in files])

    def find(self, keys: DataFrame) -> DataFrame:
        """All captures of the distinct addresses in column ``url_key``."""
        folder, files = self.folder, self.files
        firsts, lasts = [f[0] for f in files], [f[1] for f in files]

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # A key may have captures in several neighbouring files.
                pairs = [(key, n) for key in batch["url_key"].to_pylist() for n in range(bisect_left(lasts, key), bisect_right(firsts, key))]
                yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.int64())], names=["url_key", "file"])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, path = open_folder(folder)
            current, directory, heads, stream = None, [], [], None
            held, block, block_keys = None, [], []
            for batch in batches:
                for key, number in zip(batch["url_key"].to_pylist(), batch["file"].to_pylist(), strict=True):
                    if number != current:
                        name, at = files[number][2:]
                        stream = store.open_input_file(posixpath.join(path, name))
                        stream.seek(at)
                        directory = json.loads(zlib.decompress(stream.read()))
                        current, heads, held = number, [d[0] for d in directory], None
                    for n in range(max(0, bisect_left(heads, key) - 1), bisect_right(heads, key)):
                        if n != held:
                            stream.seek(directory[n][1])
                            block = json.loads(zlib.decompress(stream.read(directory[n][2])))
                            held, block_keys = n, [row[0] for row in block]
                        found = block[bisect_left(block_keys, key) : bisect_right(block_keys, key)]
                        if found:
                            yield _captures(found)

        wanted = keys.select("url_key").distinct().mapInArrow(choose, "url_key string, file long")
        return wanted.repartitionByRange("file", "url_key").sortWithinPartitions("file", "url_key").mapInArrow(search, CAPTURES)


def _header(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if line)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read and parse the records at the given byte ranges, archive by archive."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        current, stream = None, None
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def number(urn: str | None) -> int | None:
            digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
            return int(digits) if digits else None

        def batch_of(rows: list) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            rows, size = [], 0
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if archive != current:
                    current, stream = archive, store.open_input_file(posixpath.join(path, archive))
                stream.seek(offset)
                head, _, block = gzip.decompress(stream.read(length)).partition(b"\r\n\r\n")
                warc = _header(head)
                http, _, payload = block[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
                digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
                revisit = warc["WARC-Type"] == "revisit"
                if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record in {archive} at {offset}")
                full = int(_header(http)["Content-Length"])
                rows.append((number(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], warc["WARC-Type"], number(warc.get("WARC-Refers-To")), full, digest, None if revisit else payload))
                size += len(payload)
                if size > 16 << 20:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    ordered = captures.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all ``pages``, index them, and read every page back by its address."""
    pages = read_table(spark, root, "pages")
    folder = shared_folder(spark, "warc")
    captures = write_archives(pages, folder)
    index = CaptureIndex.write(captures, f"{folder}/index")
    found = index.find(pages.select(url_key(F.col("url")).alias("url_key")))
    return read_records(found, folder).drop("payload", "url")
