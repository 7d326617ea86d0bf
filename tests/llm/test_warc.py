"""Archives: exact round trips and the ZIP directory."""

from __future__ import annotations

import base64
import hashlib
import zipfile

from pyarrow import fs

from riskframe.llm.warc import read_archives, write_archives, zip_members

#: Made-up pages: equal payloads, line breaks that look like headers, nulls and repeated rows.
PAGES = [(1, "http://a/ b\r\nX: y", "<p>é</p>", 0), (2, None, "<p>é</p>", 0), (3, "http://c", None, 0), (4, "http://d", "", 0),
         (5, "http://e", "a\r\n\r\nWARC-Type: x\r\n\r\n" * 3000, 0), (6, "http://f", "alone", 0), (6, "http://f", "alone", 0),
         (None, "http://g", "no id", 0), (None, "http://h", "alone", 0)]
SCHEMA = "page_id long, url string, html string, archive int"


def expected(least):
    rows = []
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        last = max((p[0] for p in PAGES if (p[2] or "") == (html or "") and p[0] is not None), default=None)
        revisit = len(data) >= least and page_id != last
        rows.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if revisit else "response", last if revisit else None))
    return sorted(rows, key=str)


def test_round_trip(spark, tmp_path):
    for least in (0, 6):
        listed = write_archives(spark.createDataFrame(PAGES, SCHEMA), f"file:{tmp_path}/{least}", least)
        listed.write.parquet(f"{tmp_path}/list-{least}")
        got = read_archives(spark.read.parquet(f"{tmp_path}/list-{least}")).drop("url").collect()
        assert sorted(map(tuple, got), key=str) == expected(least)
    assert write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0


def test_zip_directory(tmp_path):
    path = str(tmp_path / "x.zip")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("a/é.txt", b"first" * 10)
        z.writestr("packed", b"x" * 1000, zipfile.ZIP_DEFLATED)
        with z.open("wide", "w", force_zip64=True) as f:
            f.write(b"second")
        z.comment = b"a comment"
    with fs.LocalFileSystem().open_input_file(path) as f:
        members = zip_members(f)
        assert set(members) == {"a/é.txt", "wide"}
        f.seek(members["wide"][0])
        assert f.read(members["wide"][1]) == b"second"


def test_zip64_directory(tmp_path, monkeypatch):
    """With its limits lowered, the writer uses the 64-bit fields that huge archives need."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = str(tmp_path / "x.zip")
    with zipfile.ZipFile(path, "w") as z:
        for name in ("one", "two"):
            with z.open(name, "w", force_zip64=True) as f:
                f.write(name.encode() * 20)
    with fs.LocalFileSystem().open_input_file(path) as f:
        for name, (start, length) in zip_members(f).items():
            f.seek(start)
            assert f.read(length) == name.encode() * 20
