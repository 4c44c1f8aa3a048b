"""WARC archives in seekable Zstandard bundles."""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm.tables import read, staged
from climalake.session import scratch_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
# Numbers of the Zstandard seekable format: skippable frame, end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, bundle string, frame int, at long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def sha1_label(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP header of the page but not its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[4:4] = [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


class BundleWriter:
    """A file of independent frames that ends in a seek table."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=1)
        self.frame, self.held, self.table, self.size = [], 0, [], 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame number of the record and its offset in the unpacked frame."""
        place = len(self.table), self.held
        self.frame.append(data)
        self.held += len(data)
        if self.held >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.frame))
        self.out.write(packed)
        self.table.append((len(packed), self.held))
        self.size += len(packed)
        self.frame, self.held = [], 0

    def close(self) -> None:
        if self.held:
            self.end_frame()
        entries = b"".join(struct.pack("<II", *x) for x in self.table)
        footer = struct.pack("<IBI", len(self.table), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.out.close()


def _write(folder: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    bundle = None
    for batch in batches:
        rows = []
        for page_id, url, html, refers_to in batch.itertuples(index=False):
            payload = (html or "").encode("utf-8", "replace")
            data = record(int(page_id), url, payload, sha1_label(payload), None if pd.isna(refers_to) else int(refers_to))
            bundle = bundle or BundleWriter(folder)
            rows.append((page_id, bundle.name, *bundle.add(data), len(data)))
            if bundle.size >= BUNDLE_BYTES:
                bundle.close()
                bundle = None
        yield pd.DataFrame(rows, columns=["page_id", "bundle", "frame", "at", "length"])
    if bundle:
        bundle.close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for every page under ``folder`` and returns their index.

    The index maps each ``page_id`` to its bundle, frame and offset in the
    unpacked frame.  Of pages with equal html the one with the smallest id is
    archived whole, also when its row comes repeatedly; the others refer to it.
    Null html is an empty page; rows without an id are left out.  A repeated task writes bundles with new names;
    only bundles named in the stored index count.
    """
    pages, html = pages.where("page_id is not null"), F.coalesce("html", F.lit(""))
    ids = staged(pages.select("page_id", F.sha1(F.encode(html, "UTF-8")).alias("digest")), "digests")
    first = ids.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = ids.join(first, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    repeated = pages.select("page_id", "url", "html", F.sha1(F.encode(html, "UTF-8")).alias("digest")).join(
        revisits, ["page_id", "digest"], "left"
    )
    return staged(repeated.select("page_id", "url", "html", F.col("first").cast("string")).mapInPandas(partial(_write, folder), INDEX), "index")


class BundleReader:
    """Frames of one bundle, found by its seek table; keeps the last frame."""

    def __init__(self, folder: str, name: str):
        store, path = fs.FileSystem.from_uri(folder)
        self.file = store.open_input_file(f"{path}/{name}")
        size = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        self.sizes = list(struct.iter_unpack("<II", self.file.read_at(8 * n, size - 9 - 8 * n)))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)
        self.number, self.data = -1, b""

    def frame(self, number: int) -> bytes:
        if number != self.number:
            packed, plain = self.sizes[number]
            self.data = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, self.starts[number]), max_output_size=plain)
            self.number = number
        return self.data


def _read(folder: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    name, bundle = "", None
    for batch in batches:
        rows = []
        for _, wanted, frame, at, length in batch.itertuples(index=False):
            if wanted != name:
                name, bundle = wanted, BundleReader(folder, wanted)
            fields, http, payload = parse_record(bundle.frame(frame)[at : at + length])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            kind, target = fields["WARC-Type"], fields.get("WARC-Refers-To")
            if kind == "response" and sha1_label(payload) != digest:
                raise ValueError(f"{wanted}: damaged record {fields['WARC-Record-ID']}")
            number = lambda urn: int(urn.strip("<>").rpartition(":")[2])
            rows.append((number(fields["WARC-Record-ID"]), int(http["Content-Length"]), digest, kind, target and number(target)))
        out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
        # Whole numbers from the start, since ids over 2**53 lose digits as fractions.
        yield out.assign(refers_to=pd.array([row[-1] for row in rows], "Int64"))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records of an index, or of chosen rows of it, read from their bundles.

    Each frame is unpacked once, and the payload of every response is checked
    against its digest.
    """
    ordered = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "at")
    return ordered.mapInPandas(partial(_read, folder), RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages archived and read back: payload size and digest, and which page a revisit refers to."""
    store = scratch_path(spark, "warc")
    return read_archives(write_archives(read(spark, folder, "pages"), store), store)
