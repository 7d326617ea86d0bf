"""Web archives: WARC records packaged in ZIP files, read back by byte ranges.

Each archive is a ZIP file with two stored (not deflated) members: ``archive/data.warc.gz``, one gzip
member per record, and ``indexes/index.cdxj``, a line with the place of each record.  The reader
parses the central directory, with its ZIP64 fields, finds where the members' bytes start, and reads
single records from there; nothing is extracted.

Files are opened through ``pyarrow.fs``, so they can lie in any store that it supports.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.spool import Spool
from riskframe.session import table_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PAGE_URN = "urn:page:"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC digests are written, without the algorithm's name."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_archives(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One archive per task.  A repeated task writes a file of another name, and only the files
        in the written list count."""
        store, root = _open_store(folder)
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is None:
            return
        name, at, index = f"{uuid.uuid4().hex}.wacz", 0, []
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as member:
                while first is not None:
                    for page_id, url, html, refers_to in first[["page_id", "url", "html", "refers_to"]].itertuples(index=False):
                        ids = [None if pd.isna(x) else int(x) for x in (page_id, refers_to)]
                        record = gzip.compress(warc_record(ids[0], url, (html or "").encode(), ids[1]), 6, mtime=0)
                        member.write(record)
                        index.append(json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
                    first = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [len(index)]})
    return run


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Start and length of the bytes of every stored member of an open ZIP file."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if tail[end - 20:end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack("<Q", tail[end - 12:end - 4])[0])
        count, length, start = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, plain, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: 64-bit values for those fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            file.seek(header + 26)
            found[name] = (header + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def parse_record(record: bytes) -> tuple:
    """``page_id``, payload bytes and digest, type, ``refers_to`` and URL of one record.

    The digest of a response is taken from its payload and must equal the header's.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    ids = [fields.get(name, "").removeprefix(f"<{PAGE_URN}").rstrip(">") for name in ("WARC-Record-ID", "WARC-Refers-To")]
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return int(ids[0]) if ids[0] else None, length, digest, kind, int(ids[1]) if ids[1] else None, fields["WARC-Target-URI"]


def _read_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in _RECORDS.split(", ")]
    for batch in batches:
        for archive in batch["archive"]:
            store, path = _open_store(archive)
            with store.open_input_file(path) as file:
                members = zip_members(file)
                file.seek(members[INDEX][0])
                places, rows = file.read(members[INDEX][1]).decode().splitlines(), []
                for k, place in enumerate(map(json.loads, places), 1):
                    file.seek(members[DATA][0] + place["offset"])
                    rows.append(parse_record(gzip.decompress(file.read(place["length"]))))
                    if k % 2000 == 0 or k == len(places):
                        out = pd.DataFrame(rows, columns=columns)
                        yield out.astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows = []


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` and return the list of archives.

    Of the records with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    ``page_id`` is a response and the others revisit it.  A null ``html`` is an empty payload; a row
    without ``page_id`` has an empty record id.  Reads ``page_id``, ``url`` and ``html``.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8")).alias("digest"))
    last = rows.groupBy("digest").agg(F.max("page_id").alias("last"))
    long_enough = F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes
    linked = rows.join(last, "digest").select("page_id", "url", "html", F.when(
        long_enough & ~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")).alias("refers_to"))
    return linked.mapInPandas(_write_archives(folder), "archive string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the listed archives, read by about as many tasks as there are archives."""
    # The list is small but the archives are not; a set number keeps Spark from merging the tasks.
    tasks = max(1, archives.count())
    return archives.select("archive").repartition(tasks).mapInPandas(_read_archives, _RECORDS)


def archived_pages(spark: SparkSession, data_root: str) -> DataFrame:
    """Write all ``pages`` to archives and return what the archives hold."""
    spool = Spool(spark, "warc")
    pages = spark.read.parquet(table_path(data_root, "pages"))
    archives = spool.write(write_archives(pages, f"{spool.root}/archives"), "list")
    return read_archives(archives).drop("url")
