"""Web archives stored as seekable Zstandard bundles, with an index from record id to location.

    <folder>/bundles/<digest>.warc.zst   WARC records in independent frames, then a seek table
    <folder>/index/                      Parquet: record_id, page_id, bundle, frame, offset, length

Tasks write the bundles and Spark commits the index. Bundles are content-addressed and written
atomically, so task retries are idempotent. Only data referenced by the index is ever read.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnull,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    sha1,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from balcao.files import FileSystemClient
from balcao.llm.batches import Batches, slice_batches
from balcao.llm.seekable import BundleReader, BundleWriter
from balcao.llm.warc_records import WarcRecord, base32, parse, serialize
from balcao.operators.joins import lookup
from balcao.scratch import materialize
from balcao.session import get_shuffle_partitions

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)
_BYTES_PER_BATCH = 4 << 20


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from a column of record ids."""
    return regexp_extract(record_id_col, r"^urn:page:(-?\d+):", 1).try_cast("long")


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Keep each `payload` only on its canonical record, which duplicates link via `refers_to`."""
    payload = coalesce("html", lit("")).cast("binary")
    content_hash = unhex(sha2(payload, 256))
    record_id = format_string("urn:page:%s:%016x", "page_id", xxhash64("url", payload))
    records = pages.select(
        record_id.alias("record_id"),
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        content_hash.alias("content"),
    )
    keys = materialize(records.select("content", "page_id", "record_id"))
    canonical_id = F.max(struct("page_id", "record_id"))["record_id"]
    payload_counts = keys.groupBy("content").agg(
        canonical_id.alias("holder"), count("*").alias("copies")
    )
    duplicates = materialize(payload_counts.where("copies > 1").drop("copies"))
    refers_to = nullif("holder", "record_id")
    return lookup(
        records, duplicates, "content", spread_by=["record_id"], profile=keys
    ).select(
        "record_id",
        "page_id",
        "url",
        octet_length("payload").alias("payload_bytes"),
        unhex(sha1("payload")).alias("sha1"),
        refers_to.alias("refers_to"),
        when(refers_to.isNull(), col("payload")).alias("payload"),
    )


def _resolve_bundle_store(folder: str) -> tuple[FileSystem, str]:
    """Resolve an archive's Hadoop URI to the Arrow file system and path of its bundles."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@") + "/bundles"
    )


def _write_bundle(
    folder: str, bundle: BundleWriter, entries: list[dict]
) -> pa.RecordBatch:
    """Write a bundle and return its index entries."""
    data = bundle.finish()
    name = f"{hashlib.sha256(data).hexdigest()[:32]}.warc.zst"
    fs, path = _resolve_bundle_store(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(data)
    fs.move(temp_path, f"{path}/{name}")
    return pa.RecordBatch.from_pylist(
        [entry | {"bundle": name} for entry in entries], _INDEX_SCHEMA
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 64 << 20,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` into a new archive.

    Among pages with identical payloads, the one with the largest id becomes a response record and
    the others become revisit records that refer to it. Null html is written as an empty payload, a
    null URL as `about:blank`, and a null id ranks lowest. Duplicate rows produce identical records.
    Other columns are ignored.

    Args:
        pages: Pages to archive. Empty input produces an archive with an empty index.
        folder: Output directory. Must be writable by all executors and not yet contain an index.
        captured_at: Capture timestamp of the records. Defaults to the current time.
        frame_bytes: Approximate number of bytes a reader must decompress to fetch one record.
        bundle_bytes: Approximate uncompressed size of a bundle, which a task buffers in memory.
    """
    fs_client = FileSystemClient(pages.sparkSession, folder)
    folder = fs_client.absolute(folder)
    fs_client.make_folder(f"{folder}/bundles")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        bundle, entries = BundleWriter(frame_bytes), []
        for batch in slice_batches(batches, "payload", _BYTES_PER_BATCH):
            for row in batch.to_pylist():
                entry = {"record_id": row["record_id"], "page_id": row.pop("page_id")}
                digest = base32(row.pop("sha1"))
                data = serialize(WarcRecord(**row, payload_digest=digest), date)
                frame, offset = bundle.add(data)
                entries.append(
                    entry | {"frame": frame, "offset": offset, "length": len(data)}
                )
                if bundle.size >= bundle_bytes:
                    yield _write_bundle(folder, bundle, entries)
                    bundle, entries = BundleWriter(frame_bytes), []
        if entries:
            yield _write_bundle(folder, bundle, entries)

    index = _deduplicate_payloads(pages).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of each record's bundle, frame, and offset and length within the frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def _fetch_records(folder: str, batches: Batches) -> Iterator[bytes]:
    fs, path = _resolve_bundle_store(folder)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{name}") as file:
            bundle = BundleReader(file)
            for entry in bundle_entries:
                yield bundle.read(entry["frame"], entry["offset"], entry["length"])


def read_records(
    spark: SparkSession, folder: str, index_entries: DataFrame | None = None
) -> DataFrame:
    """Read all records of an archive, or only those listed in `index_entries`.

    The columns are `record_id`, `url`, `payload_bytes`, `payload_digest`, `refers_to`, `payload`
    and `record_type`. Revisit records have a payload size and digest but no payload. Only frames
    containing requested records are fetched. Every payload is verified against its digest.
    """
    folder = FileSystemClient(spark, folder).absolute(folder)

    def read_partition(batches: Batches) -> Batches:
        records, buffered_bytes = [], 0
        for data in _fetch_records(folder, batches):
            records.append(parse(data)._asdict())
            buffered_bytes += len(data)
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return (
        (read_index(spark, folder) if index_entries is None else index_entries)
        .select("bundle", "frame", "offset", "length")
        .repartition(get_shuffle_partitions(spark), "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
        .withColumn(
            "record_type", when(isnull("refers_to"), "response").otherwise("revisit")
        )
    )


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return every record's `page_id`, `url` and `html`, resolving the payloads of revisits."""
    canonical_id = coalesce("refers_to", "record_id")
    records = materialize(
        read_records(spark, folder).withColumn("holder", canonical_id)
    )
    payloads = records.where(isnull("refers_to")).select("holder", "payload")
    restored = lookup(
        records.drop("payload"),
        payloads.dropDuplicates(["holder"]),
        "holder",
        spread_by=["record_id"],
    )
    html = col("payload").cast("string").alias("html")
    return restored.select(extract_page_id("record_id").alias("page_id"), "url", html)
