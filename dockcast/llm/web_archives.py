"""Write web archives as WACZ (ZIP) packages and read them without extraction.

A package holds WARC files as stored (uncompressed) ZIP members under `archive/`, and CDXJ indexes
under `indexes/`. `read_index` loads the indexes as a DataFrame of byte ranges in the packages. It
can be filtered or joined as usual, and `read_records` then fetches only the remaining ranges,
distributing even a single large package across many tasks.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.names import quoted_col
from dockcast.llm import storage, warc_records, zip_directory
from dockcast.llm.columns import text_or_empty
from dockcast.llm.tasks import map_batches
from dockcast.operators.joins import lookup_join
from dockcast.sources import files
from dockcast.workspace import materialize

_WARC_NAME = "data.warc.gz"
_INDEX_SCHEMA = (
    "package string, url string, timestamp string, mime string, digest string, "
    "offset bigint, length bigint"
)
# Cap the records per package because the writer sorts each package's index in memory.
_MAX_PACKAGE_RECORDS = 100_000
_MAX_READ_BYTES = 1024 * 1024
_ROWS_PER_BATCH = 500


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    package_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per row to WACZ packages in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is written as a response, and the others as revisits of it. All rows with that id, including
    duplicates, are responses. A page with a null id can be a revisit but never a revisit's target.
    Null html becomes an empty payload, a null or empty url becomes `urn:page:ID`, and characters
    not allowed in a URI are percent-encoded. An empty DataFrame produces no packages. Other columns
    are ignored.
    """
    output_uri = storage.prepare_output_folder(pages.sparkSession, folder)
    payloads = pages.select(
        quoted_col(page_id).cast("bigint").alias("page_id"),
        text_or_empty(url).alias("url"),
        F.coalesce(quoted_col(html).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns(
        {"payload_bytes": F.octet_length("payload"), "digest": F.sha2("payload", 256)}
    )
    candidate = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    canonical_pages = materialize(
        payloads.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(candidate).alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .selectExpr(
            "digest", "first.page_id AS refers_to", "first.url AS refers_to_url"
        ),
        "repeated-payloads",
    )
    records = (
        lookup_join(payloads, canonical_pages, ["digest"])
        .withColumn("refers_to", F.nullif("refers_to", "page_id"))
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    )
    captured_at = (captured_at or datetime.now()).astimezone(UTC)
    write_fn = partial(_write_partition, output_uri, captured_at, package_bytes)
    storage.write_manifest(
        map_batches(records, write_fn, "name string, n_records bigint"), folder
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _write_partition(
    folder: str,
    captured_at: datetime,
    package_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[dict]]:
    pages = _rows(batches)
    for package_number, first_page in enumerate(pages):
        name = f"{storage.task_attempt_name()}-{package_number:05d}.wacz"
        with storage.create(f"{folder}/{name}") as sink, zipfile.ZipFile(
            sink, "w"
        ) as package:
            n_records = _fill_package(
                package, chain([first_page], pages), captured_at, package_bytes
            )
        yield [{"name": name, "n_records": n_records}]


def _fill_package(
    package: zipfile.ZipFile,
    pages: Iterator[dict],
    captured_at: datetime,
    package_bytes: int,
) -> int:
    """Write pages until the package reaches its size or record limit; return the record count."""
    index_lines = []
    warc_size = 0
    warc_hash = hashlib.sha256()
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]
    with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
        for page in pages:
            record = warc_records.encode_record(page, captured_at)
            index_lines.append(
                warc_records.format_index_line(
                    page, captured_at, _WARC_NAME, warc_size, len(record)
                )
            )
            if page["url"]:
                page_entries.append({"url": page["url"], "ts": captured_at.isoformat()})
            warc_size += warc.write(record)
            warc_hash.update(record)
            if warc_size >= package_bytes or len(index_lines) >= _MAX_PACKAGE_RECORDS:
                break
    resources = [
        _resource_descriptor(f"archive/{_WARC_NAME}", warc_hash.hexdigest(), warc_size)
    ]
    for path, lines in (
        ("indexes/index.cdxj", sorted(index_lines)),
        ("pages/pages.jsonl", (json.dumps(entry) + "\n" for entry in page_entries)),
    ):
        content = "".join(lines).encode()
        package.writestr(path, content, zipfile.ZIP_DEFLATED, compresslevel=1)
        resources.append(
            _resource_descriptor(
                path, hashlib.sha256(content).hexdigest(), len(content)
            )
        )
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _resource_descriptor(path: str, digest: str, size: int) -> dict:
    name = posixpath.basename(path)
    return {"name": name, "path": path, "hash": f"sha256:{digest}", "bytes": size}


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return a `package` column with the URI of each package `write_packages` committed to a folder."""
    uri = F.concat(F.lit(f"{files.get_qualified_uri(spark, folder)}/"), "name")
    return storage.read_manifest(spark, folder).select(uri.alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record of the files in `package`, including third-party packages.

    `offset` and `length` give the record's byte range within the package file. Null URIs are
    skipped, and duplicate URIs are read again. Fails if a package has no index or has a
    ZIP-compressed WARC member, which does not support range reads.
    """
    return map_batches(
        packages.select("package").dropna(), _read_index_entries, _INDEX_SCHEMA
    )


def _read_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for row in _rows(batches):
        with storage.open_random_access(row["package"]) as source:
            yield from map(
                list,
                batched(_read_package_entries(row["package"], source), _ROWS_PER_BATCH),
            )


def _read_package_entries(package: str, source: pa.NativeFile) -> Iterator[dict]:
    members = zip_directory.read_members(source)
    warc_members = {
        member.name.removeprefix("archive/"): (member, member.data_offset(source))
        for member in members
        if member.name.startswith("archive/")
    }
    index_members = [
        member
        for member in members
        if member.name.startswith("indexes/")
        and member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not index_members:
        raise ValueError(f"{package} has no index")
    for line in chain.from_iterable(
        _read_index_lines(index, source) for index in index_members
    ):
        _, timestamp, entry_json = line.decode().split(" ", 2)
        entry = json.loads(entry_json)
        warc, warc_offset = warc_members[entry["filename"].removeprefix("archive/")]
        offset = int(entry["offset"])
        length = int(entry["length"])
        if warc.method != zip_directory.STORED:
            raise ValueError(f"{warc.name} of {package} is not stored as it is")
        if not 0 <= offset < offset + length <= warc.size:
            raise ValueError(f"the index of {package} points outside {warc.name}")
        location = {
            "package": package,
            "offset": warc_offset + offset,
            "length": length,
        }
        yield entry | location | {"timestamp": timestamp}


def _read_index_lines(
    index: zip_directory.Member, source: pa.NativeFile
) -> Iterator[bytes]:
    chunks = index.content(source)
    if index.name.endswith(".gz"):
        chunks = zip_directory.inflate(chunks, warc_records.GZIP_WBITS)
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!")
        )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each index row, with the schema `warc_records.RECORD_SCHEMA`.

    `payload` is the raw HTTP body. A revisit has a null payload, but reports the original payload's
    size and digest, and `refers_to` is the id of the page that contains it.
    """
    # Index rows are tiny compared to their records, so stop AQE from coalescing partitions by size.
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = (
        index.select("package", "offset", "length")
        .repartition(
            n_partitions, "package", F.floor(F.col("offset") / _MAX_READ_BYTES)
        )
        .sortWithinPartitions("package", "offset")
    )
    return map_batches(ranges, _fetch_records, warc_records.RECORD_SCHEMA)


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for package, ranges in groupby(_rows(batches), itemgetter("package")):
        with storage.open_random_access(package) as source:
            for spans in _coalesce_ranges(ranges):
                read_offset = spans[0][0]
                data = source.read_at(
                    max(end for _, end in spans) - read_offset, read_offset
                )
                records = (
                    data[start - read_offset : end - read_offset]
                    for start, end in spans
                )
                yield [warc_records.decode_record(record) for record in records]


def _coalesce_ranges(ranges: Iterable[dict]) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges so that each group can be fetched in one size-bounded read."""
    spans = []
    for row in ranges:
        end = row["offset"] + row["length"]
        if spans and (
            end - spans[0][0] > _MAX_READ_BYTES or len(spans) >= _ROWS_PER_BATCH
        ):
            yield spans
            spans = []
        spans.append((row["offset"], end))
    yield spans
