"""Test the WARC round trip from pages to a single gzip stream to indexed gzip members."""

import gzip
import json
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tallyhouse.llm import queries, queries_sql, warc
from tests.llm.corpus import assert_corpus_sql
from tests.support.compare import assert_rows

PAGES = "page_id long, url string, html string"


def build_warc_record(block: bytes, extra_headers: bytes = b"") -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\n%bcontent-length: %d\r\n\r\n" % (
        extra_headers,
        len(block),
    )
    return header + block + b"\r\n\r\n"


def create_paths_df(spark, *paths):
    return spark.createDataFrame(
        [(path and f"file:{path}",) for path in paths], "path string"
    )


def round_trip(pages, output_dir):
    archives = warc.write_monolithic(
        warc.build_page_records(pages), f"{output_dir}/whole files", 2000
    )
    warc.normalise_archives(archives, f"{output_dir}/seekable")
    return warc.read_records(
        warc.read_index(pages.sparkSession, f"{output_dir}/seekable")
    )


def test_warc_round_trip_query_matches_sql(spark, samples):
    result = queries.warc_round_trip(spark, str(samples / "sf0.01"))
    assert_corpus_sql(result, queries_sql.WARC_ROUND_TRIP, samples / "sf0.01")


def test_round_trip_preserves_payloads_and_writes_duplicates_as_revisits(
    spark, tmp_path
):
    html_100_bytes = "é" * 50
    warc_like_html = build_warc_record(b"inner").decode() * 3
    rows = [
        (7, "u", html_100_bytes, 2),
        (2, None, html_100_bytes, None),
        (2, None, html_100_bytes, None),
        (None, "u", html_100_bytes, 2),
        (3, "u", "x" * 99, None),
        (4, "u", "x" * 99, None),
        (5, "a\r\nContent-Length: 1", None, None),
        (6, "u", "", None),
        (8, "u", warc_like_html, None),
        (9, "u", Random(1).randbytes(1_500_000).hex(), None),
    ]
    pages = spark.createDataFrame([row[:3] for row in rows], PAGES)
    records = round_trip(
        pages.withColumns({"digest": lit(1), "record": lit(2)}), tmp_path
    )
    payloads = [
        (page_id, (html or "").encode(), refers_to)
        for page_id, _, html, refers_to in rows
    ]
    assert_rows(
        warc.summarise_archived_pages(records),
        [
            (
                page_id,
                len(body),
                sha256(body).hexdigest(),
                "revisit" if refers_to else "response",
                refers_to,
            )
            for page_id, body, refers_to in payloads
        ],
    )
    assert_rows(
        records.select("payload"),
        [(b"" if refers_to else body,) for _, body, refers_to in payloads],
    )


def test_handles_empty_input(spark, tmp_path):
    assert_rows(
        warc.summarise_archived_pages(
            round_trip(spark.createDataFrame([], PAGES), tmp_path)
        ),
        [],
    )


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    records = [
        build_warc_record(b""),
        build_warc_record(b"\r\n\r\n", b"Folded: a\r\n b\r\n"),
        build_warc_record(bytes(3_000_000)),
    ]
    stream = b"".join(records)
    source = tmp_path / "crawl 10:00.warc.gz"
    source.write_bytes(gzip.compress(stream[:70]) + gzip.compress(stream[70:]))
    for _ in range(2):
        [result] = warc.normalise_archives(
            create_paths_df(spark, source, source, None), f"{tmp_path}/out"
        ).collect()
    assert result.n_records == 3 and len(list((tmp_path / "out").iterdir())) == 2

    archive = Path(result.path.removeprefix("file:"))
    compressed = archive.read_bytes()
    index = [
        *map(json.loads, Path(f"{archive}{warc.INDEX_SUFFIX}").read_text().splitlines())
    ]
    assert [
        gzip.decompress(compressed[entry["offset"] :][: entry["length"]])
        for entry in index
    ] == records
    assert gzip.decompress(compressed) == stream

    second_entry = warc.read_index(spark, f"{tmp_path}/out").filter(
        col("offset") == index[1]["offset"]
    )
    second_record = warc.read_records(second_entry).select("fields.folded", "payload")
    assert_rows(second_record, [("a b", b"\r\n\r\n")])


def test_truncated_archive_raises_with_filename_and_leaves_no_index(spark, tmp_path):
    # The archive is intentionally truncated for this test.
    source = tmp_path / "torn.warc.gz"
    source.write_bytes(
        gzip.compress(
            build_warc_record(b"whole") + build_warc_record(b"cut off here")[:-10]
        )
    )
    with pytest.raises(PythonException, match="torn.warc.gz is damaged"):
        warc.normalise_archives(create_paths_df(spark, source), f"{tmp_path}/out")
    assert not list((tmp_path / "out").glob("[!.]*"))
