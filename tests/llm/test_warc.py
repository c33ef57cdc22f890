import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest

from backhaul.llm.capture_index import search_part, write_part
from backhaul.llm.queries import archive_round_trip
from backhaul.llm.warc import Archive, ArchiveLayout, write_archive
from backhaul.llm.warc_files import (
    MemberReader,
    digest_label,
    format_record,
    parse_record,
    target_uri,
    url_key,
)
from backhaul.runtime import create_local_df
from backhaul.sources.store import Store
from tests.llm.samples import generate_text, add_conflicting_columns
from tests.support import SKEW_CONF, run_sql, get_sample_data_dir, settings

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "é" * 499 + "e"

# Synthetic pages. A third share one URL and a third share one payload; one HTML body mimics a WARC record boundary.
ROWS = [
    *[(i, "https://busy.example.org/", f"<p>{i}") for i in range(100, 160)],
    *[(i, f"http://site{i % 7}.example.net/{i}", LARGE) for i in range(200, 260)],
    *[(i, f"http://small.example.com/{i}", SMALL) for i in range(300, 350)],
    (1, None, None),
    (2, "", ""),
    (None, "not a url\r\nWARC-Type: x", LARGE),
    (3, "http://ü.example.com/" + "long/" * 500, "a\r\n\r\nWARC/1.1\r\n\x00😀\r\n\r\n"),
    *[(4, "http://example.com/twice", generate_text(1, 200_000))] * 2,
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("archives"))
    with settings(spark, SKEW_CONF):
        pages_df = add_conflicting_columns(create_local_df(spark, ROWS, PAGES_SCHEMA))
        write_archive(
            pages_df, store, layout=ArchiveLayout(file_bytes=4_000, block_lines=4)
        )
    return store


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.org/a?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://user@blog.example.org:80", "org,example,blog)/"),
        ("http://example.org.:8080/a b", "org,example:8080)/a%20b"),
        (None, "about:blank"),
        ("#top", "about:blank"),
    ],
)
def test_url_key_reverses_host_and_canonicalizes_url(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip_and_only_large_duplicates_are_revisits(
    spark, store, crowded
):
    archive = Archive.open(store)
    actual = archive.fetch(
        add_conflicting_columns(create_local_df(spark, ROWS, PAGES_SCHEMA))
    ).collect()

    def make_expected_record(page_id, url, html) -> tuple:
        type_and_ref = (
            ("revisit", 259) if html == LARGE and page_id != 259 else ("response", None)
        )
        return page_id, target_uri(url), *type_and_ref, (html or "").encode()

    assert Counter((*row[:-1], bytes(row.payload)) for row in actual) == Counter(
        make_expected_record(*row) for row in ROWS
    )
    assert (
        sum(
            part.first_key <= "org,example,busy)/" <= part.last_key
            for part in archive.parts
        )
        > 1
    )


def test_fetch_resolves_revisit_payload_and_skips_unknown_urls(spark, store):
    urls = [
        "https://WWW.site4.example.net/200#x",
        "http://site4.example.net/20",
        "a",
        "zzz://z",
    ]
    (row,) = (
        Archive.open(store)
        .fetch(create_local_df(spark, zip(urls), "url string"))
        .collect()
    )
    assert (row.page_id, row.refers_to, bytes(row.payload)) == (
        200,
        259,
        LARGE.encode(),
    )


def test_files_are_readable_as_standard_warc_without_index(store):
    headers = []
    for path in Path(store.location("archive")).glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            assert raw_header.startswith(b"WARC/1.1\r\n")
            remaining = remaining[int(headers[-1]["Content-Length"]) + 4 :]

    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert len(headers) == len(ROWS)
    assert [
        header["WARC-Refers-To"] in response_ids
        for header in headers
        if header["WARC-Type"] == "revisit"
    ] == [True] * 60


def test_search_reads_only_block_directory_and_matching_blocks(tmp_path):
    lines = [f"key{i // 3:04} {i}" for i in range(3_000)]
    part = write_part(lines, str(tmp_path), "index", 10)
    reader = MemberReader(str(tmp_path))

    assert (
        list(search_part(reader, part, ["key0003", "key0004", "key0499x"]))
        == lines[9:15]
    )
    assert reader.read.cache_info().misses == 3
    assert (
        write_part(lines, str(tmp_path), "index", 10) == part
        and len(list(tmp_path.iterdir())) == 1
    )


def test_rejects_corrupt_record():
    record = format_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": digest_label(b"payload")},
        b"payload",
    )
    assert parse_record(record)[1] == b"payload"
    for corrupt_record in (record.replace(b"payload", b"paylord"), record[:-3]):
        with pytest.raises(ValueError, match="damaged"):
            parse_record(corrupt_record)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = write_archive(
        create_local_df(spark, [], PAGES_SCHEMA), Store(spark, tmp_path)
    )
    assert archive.fetch(create_local_df(spark, ROWS[:1], PAGES_SCHEMA)).isEmpty()


def test_sample_pages_round_trip_with_matching_digests(spark):
    html_by_id = {
        row["page_id"]: row["html"].encode()
        for row in run_sql("FROM pages", get_sample_data_dir("sf0.01"))
    }
    actual = archive_round_trip(spark, get_sample_data_dir("sf0.01")).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (page_id, len(html), hashlib.sha1(html).hexdigest())
        for page_id, html in html_by_id.items()
    )
