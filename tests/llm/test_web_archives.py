"""Round trips of pages through archives."""

from __future__ import annotations

import io
from hashlib import sha1

import zstandard
from pyarrow.fs import FileSystem

from salesmart.llm import web_archives as wa
from salesmart.session import fresh_folder

LONG = "<p>é\r\n\r\n</p>" * 200


def made_up_pages():
    rows = [(i, f"http://example.com/{i}", f"<html>{i}</html>" * (i * 9)) for i in range(60)]
    rows += [(100 + i, "http://example.com/a b\r\nX: y", LONG) for i in range(7)]
    return rows + [(200, None, None), (201, "", ""), (202, "u", "short"), (203, "u", "short"), (106, "again", LONG), (None, "n", LONG)]


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(wa, "FRAME_BYTES", 20_000)
    rows = made_up_pages()
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id bigint, url string, html string, digest int")
    index = wa.write_archives(pages, fresh_folder(spark, "archives"))
    got = sorted(tuple(r) for r in wa.read_archives(index).fillna(-1).collect())
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        refers = 106 if html == LONG and page not in (None, 106) else -1
        want.append((-1 if page is None else page, len(data), sha1(data).hexdigest(), "revisit" if refers > 0 else "response", refers))
    assert got == sorted(want)
    assert index.where("frame > 0").count()
    one = index.where("page_id = 42").first()
    record = wa.BundleReader(one.bundle).frame(one.frame)[one.start : one.start + one.length]
    assert record.endswith(rows[42][2].encode() + b"\r\n\r\n")
    # Readers that know nothing of the seek table get all records in a row.
    files, path = FileSystem.from_uri(one.bundle)
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(files.open_input_file(path).read()), read_across_frames=True).read()
    assert plain.count(b"WARC/1.1\r\n") == index.where(index.bundle == one.bundle).count()


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert wa.read_archives(wa.write_archives(pages, fresh_folder(spark, "archives"))).count() == 0
