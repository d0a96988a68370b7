"""The pages in this file are synthetic test data."""

import base64
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.sql.functions import arrow_udf, lit

from balcao.llm import warc
from balcao.llm.queries import archive_round_trip
from balcao.llm.seekable import BundleReader, BundleWriter
from balcao.llm.warc_records import WarcRecord, parse, serialize
from tests.llm.support import make_edge_case_rows, generate_text, write_corpus
from tests.support.frames import collect_multiset, create_df

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_WITH_WARC_HEADER = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
ROWS = [
    (n, f"https://example.org/{n}", html)
    for n, html in make_edge_case_rows(HTML_WITH_WARC_HEADER)
]
ROWS += [
    (n, f"https://example.org/{n}", generate_text(n % 20)) for n in range(100, 160)
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark_at_scale, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "with space"
    pages_df = create_df(spark_at_scale, PAGES_SCHEMA, ROWS).selectExpr(
        "*", "1 AS payload", "2 AS holder"
    )
    captured_at = datetime(2026, 1, 1, tzinfo=UTC)
    warc.write_archive(
        pages_df, str(archive_dir), captured_at, frame_bytes=2000, bundle_bytes=10_000
    )
    return archive_dir


def test_reads_record_without_decompressing_other_frames():
    writer = BundleWriter(frame_bytes=10)
    records = [b"first", b"next", b"x" * 50, b"last"]
    locations = [writer.add(record) for record in records]
    assert locations == [(0, 0), (0, 5), (1, 0), (2, 0)]
    reader = BundleReader(pa.BufferReader(b"spoilt" + writer.finish()[6:]))
    assert reader.read(2, 0, 4) == b"last"
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 5, 4)


@pytest.mark.parametrize("kept", [0, -1])
def test_rejects_truncated_bundle(kept):
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(pa.BufferReader(BundleWriter(10).finish()[:kept]))


def test_prevents_url_header_injection_and_detects_digest_mismatch():
    record = WarcRecord(
        "urn:a", "http://x/ é\r\nWARC-Type: no", 4, digest(b"html"), None, b"html"
    )
    data = serialize(record, "2026-01-01T00:00:00Z")
    assert parse(data) == record._replace(url="http://x/%20%C3%A9%0D%0AWARC-Type:%20no")
    assert parse(serialize(record._replace(url=None), "")).url == "about:blank"
    with pytest.raises(ValueError, match="digest"):
        parse(data.replace(b"\nhtml", b"\nHTML"))


def test_bundles_are_readable_by_standard_zstd_decoder(archive):
    bundles = list((archive / "bundles").iterdir())
    decoder = zstandard.ZstdDecompressor()
    record_count = 0
    for bundle in bundles:
        content = decoder.stream_reader(
            bundle.read_bytes(), read_across_frames=True
        ).read()
        record_count += content.count(b"\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n")
    assert record_count == len(ROWS) and len(bundles) > 1


def test_index_supports_random_access_to_records(spark, archive):
    index_df = warc.read_index(spark, str(archive)).filter("page_id IN (100, 159)")
    records_df = warc.read_records(spark, str(archive), index_df)
    assert collect_multiset(
        records_df.selectExpr("record_type", "string(payload)")
    ) == Counter([("revisit", None), ("response", generate_text(19))])


def test_restores_all_pages_including_revisit_records(spark, archive):
    expected = Counter((page_id, url, html or "") for page_id, url, html in ROWS)
    assert collect_multiset(warc.restore_pages(spark, str(archive))) == expected


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    @arrow_udf("string")
    def fail_first_attempt(ids: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0 and ids[-1].as_py() > 2500:
            raise OSError("executor lost")
        return pa.array([f"<p>{page_id}</p>" * 50 for page_id in ids.to_pylist()])

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    pages_df = session.range(3000, numPartitions=1).select(
        "id", lit("u"), fail_first_attempt("id")
    )
    warc.write_archive(
        pages_df.toDF("page_id", "url", "html"), str(tmp_path), bundle_bytes=100_000
    )

    index_df = warc.read_index(spark, str(tmp_path))
    assert collect_multiset(index_df, "page_id") == Counter(zip(range(3000)))
    assert {(file.name,) for file in tmp_path.glob("bundles/*.zst")} == set(
        collect_multiset(index_df, "bundle")
    )


def test_max_page_id_among_duplicate_payloads_is_response_record(spark, tmp_path):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    expected = Counter()
    for page_id, payload in payloads:
        canonical_id = max(
            n for n, other in payloads if other == payload and n is not None
        )
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected[page_id, len(payload), digest(payload), *type_and_reference] += 1
    assert (
        collect_multiset(
            archive_round_trip(
                spark, write_corpus(tmp_path, pages=(PAGES_SCHEMA, ROWS))
            )
        )
        == expected
    )
