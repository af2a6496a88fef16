import gzip
import hashlib
import http.client
import itertools
import random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from batchgate.llm import queries, warc, warc_records
from batchgate.llm.files import qualify_path
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows, table

CAPTURE_DATE = "2024-01-01T00:00:00Z"


def make_warc_record(page_id, payload):
    return warc_records.build_record(
        page_id, "http://example.org/", payload, CAPTURE_DATE
    )


def stored(data):
    """Wrap data in an uncompressed gzip member, so its bytes appear verbatim."""
    return gzip.compress(data, compresslevel=0)


@pytest.mark.parametrize(
    "wrap, split_bytes",
    [(bytes, 700), (stored, 1500), (warc_records.compressed, 1 << 20)],
)
def test_nested_archives_are_not_parsed_as_records(spark, tmp_path, wrap, split_bytes):
    rng = random.Random(0)
    # Synthetic payloads with complete archives, bare magic bytes, and a record sharing the outer record's terminator.
    nested_archive = b"".join(
        wrap(make_warc_record(900 + n, b"inner")) for n in range(8)
    )
    suffixes = [
        nested_archive,
        b"WARC/1.1\r\nContent-Length: 99999\r\n\r\n",
        b"\x1f\x8b\x08",
        make_warc_record(999, b"x")[:-4],
        b"",
    ]
    payloads = [
        rng.randbytes(rng.randint(0, 300)) + rng.choice(suffixes) for _ in range(25)
    ]
    records = [wrap(make_warc_record(n, payload)) for n, payload in enumerate(payloads)]
    (tmp_path / "with space.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").write_bytes(b"")
    offsets = itertools.accumulate(map(len, records), initial=0)
    records_df = warc.read_warc(spark, str(tmp_path), split_bytes=split_bytes)
    assert rows(records_df, "offset", "payload") == list(zip(offsets, payloads))


def test_corrupt_record_is_reported_and_rest_of_file_is_skipped(spark, tmp_path):
    record = make_warc_record(1, b"a" * 400)
    # The third record is deliberately truncated.
    (tmp_path / "a.warc").write_bytes(record * 2 + record[:300] + record * 3)
    actual = rows(
        warc.read_warc(spark, str(tmp_path), split_bytes=1000), "offset", "record_type"
    )
    assert actual == [
        (0, "response"),
        (len(record), "response"),
        (2 * len(record), warc.UNREADABLE),
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_with_edge_case_rows(spark, tmp_path, compress):
    large_html = "é" * 500
    nested_record = make_warc_record(5, b"z" * 3_000_000).decode()
    urls = [
        (1, "http://a/\r\nWARC-Type: forged"),
        (1, None),
        (9, "http://é/ x"),
        (9, "http://b/"),
        (None, ""),
    ]
    other_bodies = [None, "", nested_record, "s" * 999, "s" * 999]
    input_rows = [(*page, large_html) for page in urls] + [
        (n, None, html) for n, html in enumerate(other_bodies, 2)
    ]
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, url string, html string", input_rows),
        "digest",
        "payload",
    )
    warc.write_warc(pages_df.repartition(3), str(tmp_path), gzip=compress)
    expected = []
    for page_id, _, html in input_rows:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 9) if page_id == 1 else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert sorted(
        rows(warc.build_page_index(warc.read_warc(spark, str(tmp_path)))), key=str
    ) == sorted(expected, key=str)
    if compress:
        assert all(
            gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
            for path in tmp_path.glob("part-*")
        )


def test_reachable_offsets_match_sequential_traversal():
    rng = np.random.default_rng(0)
    for n_candidates in (0, 1, 2, 7, 64, 200):
        offsets = np.sort(rng.choice(n_candidates + 2, n_candidates, replace=False))
        successors = offsets + rng.integers(1, 3, n_candidates)
        successor_by_offset = dict(zip(offsets, successors))
        visited = []
        offset = 1
        while offset in successor_by_offset:
            visited = [*visited, offset]
            offset = successor_by_offset[offset]
        assert offsets[warc.reached_from(1, offsets, successors)].tolist() == visited


def test_reads_only_reachable_records_even_from_small_file(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "small.warc").write_bytes(
        make_warc_record(1, b"a") + make_warc_record(2, b"b")
    )
    monkeypatch.setattr(
        warc, "reached_from", lambda entry, offsets, successors: offsets == entry
    )
    assert rows(warc.read_warc(spark, str(tmp_path)), "record_type") == [
        ("response",),
        (warc.UNREADABLE,),
    ]


def test_page_index_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(1, b"a") + make_warc_record(2, b"b")[:-9]
    )
    with pytest.raises(SparkRuntimeException, match="cut.warc is damaged"):
        warc.build_page_index(warc.read_warc(spark, str(tmp_path)))


def test_very_long_url_does_not_drop_pages(spark, tmp_path):
    pages = [
        (n, "http://a/" + "x" * (2 << 20) * (n == 3), f"page {n}") for n in range(8)
    ]
    table(spark, "page_id long, url string, html string", pages).coalesce(
        1
    ).write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (n, len(html), hashlib.sha1(html.encode()).hexdigest(), "response", None)
        for n, _, html in pages
    ]
    assert rows(queries.archived_pages(spark, str(tmp_path))) == expected


def test_independent_parser_reads_archives_in_path_with_special_characters(
    spark, tmp_path
):
    pages = [(n, f"http://a/{n}", "é" * 600 if n < 2 else "small") for n in range(3)]
    warc.write_warc(
        table(spark, "page_id long, url string, html string", pages),
        str(tmp_path / "é 100%"),
    )
    actual = {}
    for path in (tmp_path / "é 100%").glob("part-*"):
        with gzip.open(path) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                headers = http.client.parse_headers(stream)
                body = stream.read(int(headers["Content-Length"])).split(
                    b"\r\n\r\n", 1
                )[1]
                actual[headers["WARC-Target-URI"]] = (
                    headers["WARC-Type"],
                    body.decode(),
                    stream.read(4),
                )
    expected_records = [("revisit", ""), ("response", "é" * 600), ("response", "small")]
    assert actual == {
        url: (*record, b"\r\n\r\n")
        for (_, url, _), record in zip(pages, expected_records)
    }


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.defaultFS", "viewfs://shared/")
    session.conf.set("fs.viewfs.mounttable.shared.link./corpus", tmp_path.as_uri())
    assert (
        qualify_path(session, "/corpus/archives") == "viewfs://shared/corpus/archives"
    )
