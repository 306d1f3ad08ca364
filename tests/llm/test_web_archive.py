"""Web archives: exact round trips, and packages that another program wrote."""

from __future__ import annotations

import base64
import glob
import hashlib
import io
import zipfile

import pytest

from loanworks.llm.web_archive import package_members, read_archives, write_archives

PAGES = "page_id long, url string, html string, payload string, digest string, refers_to string"


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize(("min_bytes", "package_bytes", "range_bytes"), [(0, 1 << 30, 1 << 27), (0, 2_000, 700), (5, 1, 1)])
def test_pages_survive_the_archive(spark, tmp_path, min_bytes, package_bytes, range_bytes):
    pages = [(i, f"http://a.example/{i}", f"<p>{'é' * (i % 7)} {i}") for i in range(60)]
    pages += [(i, "http://b.example/", "same\r\n\r\n") for i in range(100, 160)]
    pages += [(200, None, None), (201, "http://c.example/a b\r\nc: ü?x=%20'", ""), (202, "", None), (203, "x", "ab"), (204, "x", "ab"), (205, "x", "z" * 300_000)]
    pages += [(None, "x", "same\r\n\r\n"), (None, "x", None), (7, "http://again.example/", "other")]
    table = spark.createDataFrame([(*p, "x", None, "y") for p in pages], PAGES).repartition(3)
    packages = write_archives(spark, table, str(tmp_path / "out"), min_bytes, package_bytes)
    found = read_archives(spark, packages, range_bytes=range_bytes).collect()

    last = {}
    for page, _, html in pages:
        if page is not None and len((html or "").encode()) >= min_bytes:
            last[html or ""] = max(page, last.get(html or "", page))
    want = []
    for page, _, html in pages:
        to = last.get(html or "")
        to = to if to is not None and page is not None and page < to else None
        want.append((page, "revisit" if to else "response", len((html or "").encode()), digest(html), to, None if to else (html or "").encode()))
    key = lambda r: tuple(str(v) for v in r)
    got = [(r.page_id, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=key) == sorted(want, key=key)
    urls = {r.page_id: r.url for r in found}
    assert (urls[3 * 50], urls[200], urls[201]) == ("http://b.example/", None, "http://c.example/a%20b%0D%0Ac:%20%C3%BC?x=%20'")
    assert sum(r.n_records for r in packages.collect()) == len(pages)
    for path in glob.glob(str(tmp_path / "out" / "*.zip")):
        assert zipfile.ZipFile(path).testzip() is None


def test_no_pages(spark, tmp_path):
    packages = write_archives(spark, spark.createDataFrame([], PAGES), str(tmp_path / "out"))
    assert read_archives(spark, packages).count() == 0


@pytest.mark.parametrize("entries", [0, 3, 66_000])
def test_directories_of_packages(entries):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        with package.open("é/large", "w", force_zip64=True) as member:
            member.write(b"first")
        for i in range(entries):
            package.writestr(f"n{i}", str(i))
        package.writestr("packed", b"x" * 1_000, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment with PK\x05\x06 in it, and more than twenty-two bytes after that"
    members = package_members(file)
    assert [m.name for m in members] == ["é/large", *(f"n{i}" for i in range(entries)), "packed"]
    assert not members[-1].stored
    content = file.getvalue()
    assert all(content[m.start : m.start + m.size] == str(i).encode() for i, m in enumerate(members[1:-1]))
    assert content[members[0].start :].startswith(b"first")


def test_large_members_have_their_size_in_the_extra_field():
    """A member of over 4 GB, of which the test writes the directory but not the bytes."""
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a", b"abc")
        package.writestr("b", b"def")
        package.filelist[1].file_size = package.filelist[1].compress_size = 5 << 30
    assert [(m.name, m.size) for m in package_members(file)] == [("a", 3), ("b", 5 << 30)]


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="not a ZIP package"):
        package_members(io.BytesIO(b"PK\x05\x06 plain text"))
