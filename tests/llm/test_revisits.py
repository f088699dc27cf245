"""Tests for WARC parsing and revisit resolution. All records are synthetic."""

import gzip
import io
import random
import string
import tracemalloc

from tests.llm.texts import with_conflicting_columns
from trendlens.llm.archives import read_archives, split_archive
from trendlens.llm.revisits import resolve_revisits, with_payloads
from trendlens.llm.urls import canonicalize_url
from trendlens.llm.warc import parse_records


def record(name, url, second, status, headers=(), payload=b"", fields=()) -> bytes:
    http_block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "\r\n"]).encode() + payload
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {name}",
        f"warc-target-uri:{url}",
        f"WARC-Date: 2024-01-01T00:00:{second:02}Z",
        *fields,
        f"Content-Length: {len(http_block)}",
    ]
    return "\r\n".join([*warc_headers, "\r\n"]).encode() + http_block


def parse_raw_records(spark, records):
    return parse_records(
        spark.createDataFrame(
            [(content,) for content in records], "record binary"
        ).coalesce(2)
    )


def test_as_of_join_matches_brute_force_with_skewed_url(spark):
    rng = random.Random(0)
    visits = [
        (f"r{i:03}", f"http://{rng.choice('aaaabcdefg')}/", rng.randrange(40), status)
        for i, status in enumerate(
            rng.choices([200, 206, 404, 304], [2, 1, 1, 16], k=400)
        )
    ]
    expected = {}
    for record_id, url, second, status in visits:
        candidates = [
            (ts, other_id)
            for other_id, other_url, ts, code in visits
            if (other_url, code) == (url, 200) and ts < second
        ]
        if status == 304:
            expected[record_id] = max(candidates, default=(0, None))[1]
    resolved_df = resolve_revisits(
        parse_raw_records(spark, [record(*visit) for visit in visits]), run_length=5
    )
    assert sorted(resolved_df.select("record_id", "original_id").collect()) == sorted(
        expected.items()
    )


def test_validators_determine_revisit_outcome(spark):
    cases = [
        (
            ['ETag: "a"', "Last-Modified: 1"],
            ['etag: "a"', "Last-Modified: 2"],
            "validated",
        ),
        (['ETag: "a"'], ['ETag: W/"a"'], "validated"),
        (['ETag: W/"a"'], ['ETag: "a"'], "etag_mismatch"),
        (
            ['ETag: "a"', "Last-Modified: 1"],
            ['ETag: "b"', "Last-Modified: 1"],
            "etag_mismatch",
        ),
        (["Last-Modified: 1"], ['ETag: "a"', "Last-Modified: 1"], "validated"),
        (["Last-Modified: 1"], ["Last-Modified: 2"], "last_modified_mismatch"),
        (['ETag: "a"'], [], "unvalidated"),
    ]
    records = [
        record(f"o{i}", f"http://h/{i}", 1, 200, case[0])
        for i, case in enumerate(cases)
    ]
    records += [
        record(f"r{i}", f"http://h/{i}", 2, 304, case[1])
        for i, case in enumerate(cases)
    ]
    records += [
        record("o", "http://digest", 1, 200, fields=["WARC-Payload-Digest: sha1:A"]),
        record("s", "http://digest", 2, 304, fields=["WARC-Payload-Digest: sha1:B"]),
        record("o", "http://cut", 1, 200, fields=["WARC-Truncated: length"]),
        record("o", "http://cut", 1, 200, payload=b"whole")[:-1],
        record("t", "http://cut", 2, 304),
        record("o", "no url", 1, 200),
        record("u", "no url", 2, 304),
        record("v", "http://h/0", 99, 304),
        record("v", "http://h/0", 99, 304),
        None,
        b"",
        b"\xff\xfe not a record",
    ]
    resolved_df = resolve_revisits(
        with_conflicting_columns(
            parse_raw_records(spark, records), "url", "position", "capture"
        )
    )
    rows = resolved_df.orderBy("record_id").collect()
    assert [row.outcome for row in rows] == [case[2] for case in cases] + [
        "digest_mismatch"
    ] + ["no_original"] * 4
    assert all(
        (row.http_headers is not None) == row.outcome.endswith("validated")
        for row in rows
    )


def test_revisit_gets_original_payload_and_permitted_header_updates(spark, tmp_path):
    payload = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 20_000
    stored_headers = [
        "Content-Type: é",
        "Cache-Control: a",
        "cache-control: b",
        "Expires: old",
        "X: one\r\n two",
    ]
    header_updates = [
        "Content-Type: other",
        "CACHE-CONTROL: c",
        "Expires: new",
        "Connection: close, Expires",
        "Age: 1",
    ]
    original = (
        record("o", "HTTP://Host:80?b=2&a=1", 1, 200, stored_headers, payload)
        + b"\r\n\r\n"
    )
    (tmp_path / "first.warc.gz").write_bytes(gzip.compress(original) * 2)
    (tmp_path / "second.warc").write_bytes(
        record("r", "<http://host/?a=1&utm_source=x&b=2#top>", 2, 304, header_updates)
    )
    records_df = parse_records(read_archives(spark, str(tmp_path)))
    (row,) = with_payloads(resolve_revisits(records_df), records_df).collect()
    assert (row.url, row.original_id, row.payload) == (
        "http://host/?a=1&b=2",
        "o",
        payload,
    )
    expected_headers = [
        "Content-Type: é",
        "Expires: old",
        "X: one two",
        "CACHE-CONTROL: c",
        "Age: 1",
    ]
    assert [": ".join(header) for header in row.http_headers] == expected_headers


def test_filter_does_not_reparse_records(spark):
    responses_df = parse_raw_records(spark, [record("o", "http://h", 1, 200)]).where(
        "http_status = 200 AND NOT is_truncated"
    )
    assert (
        responses_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("substring_index")
        == 2
    )


def test_truncated_archive_yields_complete_records():
    complete_record = record("o", "http://h", 1, 200)
    assert list(
        split_archive(
            io.BytesIO(
                gzip.compress(complete_record) + gzip.compress(complete_record)[:40]
            )
        )
    ) == [complete_record]


def test_canonicalize_url_keeps_different_resources_distinct(spark):
    urls = [
        "https://h:80/",
        "http://h/",
        "https://h/",
        "http://h/A",
        "http://h/a",
        "http://h/a/",
        "http://h/?a",
    ]
    df = spark.createDataFrame([(url,) for url in urls], "url string")
    assert [row[0] for row in df.select(canonicalize_url(df.url)).collect()] == urls


def test_canonicalize_url_normalizes_percent_encoding_and_dot_segments(spark):
    paths = {
        "/a/b/../c/./d": "/a/c/d",
        "/../../a": "/a",
        "/a/b/..": "/a/",
        "/a/%2e%2E/.": "/",
        "/a//../.b/...?x=/../": "/a/.b/...?x=/../",
        "/%c3%a9%2541?%61=%26": "/%C3%A9%2541?a=%26",
        "/%%zz%4": "/%%zz%4",
    }
    unreserved = string.ascii_letters + string.digits + "-._~"
    for code in range(256):
        paths[f"/x%{code:02x}"] = "/x" + (
            chr(code) if chr(code) in unreserved else f"%{code:02X}"
        )
    df = spark.createDataFrame([(f"http://h{path}",) for path in paths], "url string")
    actual = [row[0] for row in df.select(canonicalize_url(df.url)).collect()]
    assert actual == [f"http://h{path}" for path in paths.values()]


def test_digest_mismatch_requires_same_algorithm_and_encoding(spark):
    digests = ["sha1:0123ab", "md5:bbbb", "SHA1:aaaa====", "sha1:BBBB"]
    records = [
        record("o", "http://h", 1, 200, fields=["WARC-Payload-Digest: sha1:AAAA"])
    ]
    records += [
        record(i, "http://h", 2, 304, fields=[f"WARC-Payload-Digest: {digest}"])
        for i, digest in enumerate(digests)
    ]
    rows = (
        resolve_revisits(parse_raw_records(spark, records))
        .orderBy("record_id")
        .collect()
    )
    assert [row.outcome for row in rows] == ["unvalidated"] * 3 + ["digest_mismatch"]


def test_empty_input(spark):
    assert (
        with_payloads(
            resolve_revisits(parse_raw_records(spark, [])), parse_raw_records(spark, [])
        ).collect()
        == []
    )


def test_corrupt_gzip_member_does_not_affect_other_records():
    # Synthetic corruption: a flipped byte, a bad checksum, a truncated member and padding between members.
    rng = random.Random(0)
    records = [
        record(f"r{i}", "http://a/", 1, 200, payload=rng.randbytes(50_000))
        for i in range(8)
    ]
    members = [bytearray(gzip.compress(content + b"\r\n\r\n")) for content in records]
    members[1][30_000] ^= 0xFF
    members[3][-6] ^= 0xFF
    del members[5][20_000:]
    members[6] += bytes(40_000)
    recovered = list(split_archive(io.BytesIO(b"".join(members))))
    assert [content for content in recovered if len(content) == len(records[0])] == [
        records[i] for i in (0, 2, 4, 6, 7)
    ]


def test_large_archive_is_streamed_with_bounded_memory():
    member = gzip.compress(
        record("r", "http://a/", 1, 200, payload=bytes(100_000)) * 400
    )
    tracemalloc.start()
    try:
        assert sum(1 for _ in split_archive(io.BytesIO(member * 2))) == 800
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()


def test_reads_same_records_from_local_and_hadoop_filesystems(spark, tmp_path):
    records = [record(f"r{i}", "http://a/", 1, 200) for i in range(3)]
    (tmp_path / "odd name %41.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:2]))
    )
    (tmp_path / "plain.warc").write_bytes(records[2])
    (tmp_path / "empty.warc").write_bytes(b"")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./files", tmp_path.as_uri()
    )
    for path in (str(tmp_path), f"{tmp_path}/*.warc*", "viewfs://crawl/files"):
        assert (
            sorted(bytes(row.record) for row in read_archives(spark, path).collect())
            == records
        )
