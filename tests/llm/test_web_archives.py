"""Tests for WACZ web archives: round trips and reading ZIP files written by `zipfile`."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from dockcast.llm import warc_records, zip_directory
from dockcast.llm.queries import web_archive_round_trip
from dockcast.llm.queries_sql import ARCHIVED_PAGES_SQL
from dockcast.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    write_packages,
)
from dockcast.workspace import create_local_df
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.made_up_corpus import make_text, run_sql, save, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: http://example.com/\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def read_archive_members(source):
    members = zip_directory.read_members(source)
    return {member.name: b"".join(member.content(source)) for member in members}


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_when_zip_comment_contains_eocd_signature(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {"é.txt": b"stored as it is", "empty": b"", "big": b"ab" * 2**21}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + bytes(30)
        for name, content in members.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name == "big" else None
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    assert read_archive_members(pa.BufferReader(buffer.getvalue())) == members
    with pytest.raises(ValueError, match="cut off"):
        read_archive_members(pa.BufferReader(buffer.getvalue()[:-60]))


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    # The file is sparse, so the gap before the member uses no disk space.
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(2**32 + 5)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away")
    assert read_archive_members(pa.memory_map(str(tmp_path / "sparse.zip"))) == {
        "far": b"away"
    }


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_third_party_package_requires_zip_stored_archives(spark, tmp_path, method):
    entry = {
        "url": "http://example.com/",
        "offset": str(len(WARC_RECORD)),
        "length": str(len(WARC_RECORD)),
    }
    lines = [
        f"com,example)/ 2020 {json.dumps(entry | {'filename': name})}\n"
        for name in "ab"
    ]
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        index = b"".join(
            gzip.compress(line.encode()) for line in ["!meta 0 {}\n", *lines]
        )
        package.writestr("indexes/index.cdx.gz", index)
        package.writestr("archive/a", WARC_RECORD * 2, method)
        package.writestr(
            "archive/b", WARC_RECORD + WARC_RECORD.replace(b"hello", b"world"), method
        )
    packages_df = create_local_df(
        spark, [(str(tmp_path / "other.wacz"),), (None,)], "package string"
    )
    records_df = read_records(read_index(packages_df)).select("record_type", "payload")
    if method == zipfile.ZIP_STORED:
        assert sorted(collect_tuples(records_df)) == [
            ("resource", b"hello"),
            ("resource", b"world"),
        ]
    else:
        with pytest.raises(PythonException, match="not stored"):
            records_df.collect()


def test_rejects_truncated_record_and_digest_mismatch():
    with pytest.raises(ValueError, match="whole"):
        warc_records.decode_record(WARC_RECORD[:-6])
    bad_digest_header = (
        b"WARC-Payload-Digest: sha256:" + b"0" * 64 + b"\r\nContent-Length"
    )
    with pytest.raises(ValueError, match="damaged"):
        warc_records.decode_record(
            WARC_RECORD.replace(b"Content-Length", bad_digest_header)
        )


def test_round_trip_matches_reference_sql(spark, small_dir, tmp_path):
    rows = [
        (n, None, ["é" * 50, "x" * 99, None, make_text(n, 50)][n % 4])
        for n in range(200)
    ]
    for input_dir in (
        small_dir,
        save(create_local_df(spark, rows[::-1], PAGES_SCHEMA), tmp_path, "pages"),
    ):
        expected = run_sql(ARCHIVED_PAGES_SQL, input_dir, "pages")
        assert_same_rows(web_archive_round_trip(spark, input_dir), expected)


def test_edge_case_rows_round_trip_through_valid_packages(spark, tmp_path):
    duplicate_html = "\r\n\r\nWARC/1.1\r\n" * 10
    long_html = make_text(0, 400_000)
    rows = [
        (None, "", duplicate_html),
        (1, "http://example.com/é b\r\nX: y", None),
        (2, None, long_html),
    ]
    rows += [(3, "http://example.com/", duplicate_html)] * 2 + [
        (4, "http://example.org/", duplicate_html)
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, PAGES_SCHEMA).coalesce(1), "digest", "payload"
    )
    write_packages(pages_df, str(tmp_path), package_bytes=1000)
    index_df = read_index(list_packages(spark, str(tmp_path)))
    records_df = read_records(index_df).select(
        "page_id", "url", "record_type", "refers_to", "payload"
    )
    assert collect_tuples(records_df, "page_id") == [
        (None, "urn:page:None", "revisit", 3, None),
        (1, "http://example.com/%C3%A9%20b%0D%0AX:%20y", "response", None, b""),
        (2, "urn:page:2", "response", None, long_html.encode()),
        *[(3, "http://example.com/", "response", None, duplicate_html.encode())] * 2,
        (4, "http://example.org/", "revisit", 3, None),
    ]
    assert collect_tuples(
        read_records(index_df.filter("url LIKE '%.org/'")).select("page_id")
    ) == [(4,)]

    paths = list(tmp_path.glob("*.wacz"))
    assert len(paths) > 1
    for path in paths:
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"


def test_round_trip_handles_empty_table(spark, tmp_path):
    input_dir = save(create_local_df(spark, [], PAGES_SCHEMA), tmp_path, "pages")
    assert web_archive_round_trip(spark, input_dir).count() == 0
