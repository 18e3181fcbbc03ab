"""Tests for WARC parsing and revisit resolution, using synthetic crawl data."""

import gzip

from pyspark.sql import functions as F

from tests.building import at, make_df, collect_tuples
from wakeline.llm.revisits import resolve_revisits
from wakeline.llm.urls import canonicalize_url
from wakeline.llm.warc import parse_archives

PAGE_URL = "http://example.org/page"
NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
)


def make_warc_record(warc_type, record_id, url, seconds, block, extra=""):
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": None if seconds is None else f"{at(seconds):%Y-%m-%dT%H:%M:%SZ}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{field}: {value}\r\n" for field, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}{extra}\r\n".encode() + block + b"\r\n\r\n"


def make_response(
    record_id, url, seconds, *headers, status=200, body=b"body", extra=""
):
    block = "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode() + body
    return make_warc_record("response", record_id, url, seconds, block, extra)


def make_revisit(record_id, url, seconds, *headers):
    block = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return make_warc_record(
        "revisit", record_id, url, seconds, block, NOT_MODIFIED_HEADER
    )


def parse_warc_files(spark, *files):
    records_df = parse_archives(
        make_df(spark, zip(files), "content binary").coalesce(2)
    )
    return records_df.withColumns(
        dict.fromkeys(["original", "capture", "outcome", "is_full"], F.lit("clash"))
    )


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTP://User@Example.ORG.:80": "http://example.org/",
        " <https://example.org:443/a/./b/../c#top> ": "https://example.org/a/c",
        "https://example.org:80/A//b/..": "https://example.org:80/A//",
        "http://example.org/../%7euser%2fx/%2E%2e/%zz%": "http://example.org/%zz%",
        "http://example.org/%7e%c3%a9?b=2&utm_source=x&a=%41&": "http://example.org/~%C3%A9?a=A&b=2",
        "http://[::1]:8080?gclid=1": "http://[::1]:8080/",
        "/relative": None,
        "": None,
        None: None,
    }
    urls_df = make_df(spark, zip(expected), "url string")
    assert (
        dict(collect_tuples(urls_df.select("url", canonicalize_url(F.col("url")))))
        == expected
    )


def test_parser_round_trips_records_and_tolerates_corrupt_archives(spark):
    body = b"\xff\r\n\r\nWARC/1.1\r\n" * 400_000
    first = make_response("a", PAGE_URL, 5, "X-Long: one\r\n  two", body=body)
    second = make_response("b", None, None)
    compressed = gzip.compress(first) + gzip.compress(second)
    records_df = parse_warc_files(
        spark, compressed, b"stray\n" + second[:-6], compressed[:40], None, b""
    )
    assert sorted(
        collect_tuples(
            records_df,
            "record_id",
            "payload",
            "warc_date",
            "truncated",
            "status",
            "headers",
        )
    ) == [
        ("a", body, at(5), None, 200, [{"name": "X-Long", "value": "one two"}]),
        ("b", b"bo", None, "unspecified", 200, []),
        ("b", b"body", None, None, 200, []),
    ]


def test_resolves_by_validator_and_updates_only_allowed_headers(spark):
    etag = 'ETag: "2"'
    last_modified = "Last-Modified: Mon, 01 Mar 2021 00:00:00 GMT"
    original = make_response(
        "new",
        PAGE_URL,
        20,
        etag,
        last_modified,
        "Content-Length: 3",
        "Vary: a",
        "vary: b",
        "X-Hop: 1",
        body=b"new",
    )
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "X-Hop: 2",
        "Age: 7",
    ]
    records = [
        *(
            make_response("old", PAGE_URL, 10, 'ETag: W/"1"', body=b""),
            original,
            original,
            make_response("lesser", PAGE_URL, 20, etag),
        ),
        make_response("error", PAGE_URL, 21, status=500),
        make_response("cut", PAGE_URL, 22, extra="WARC-Truncated: length\r\n"),
        make_warc_record(
            "revisit",
            "same digest",
            PAGE_URL,
            30,
            b"",
            "WARC-Profile: identical-payload-digest\r\n",
        ),
        make_warc_record(None, None, None, None, b""),
        make_revisit(
            "merged", "HTTP://example.org:80/page#x", 30, etag, *revisit_headers
        ),
        *[make_revisit("weak", PAGE_URL, 30, 'etag: W/"2"')] * 2,
        make_revisit("by date", PAGE_URL, 30, last_modified),
        make_revisit("stale", PAGE_URL, 30, 'ETag: W/"1"', last_modified),
        make_revisit("same instant", PAGE_URL, 20, 'ETag: W/"1"'),
        make_revisit("strong for weak", PAGE_URL, 15, 'ETag: "1"'),
        make_warc_record("revisit", "bare", PAGE_URL, 30, b"", NOT_MODIFIED_HEADER),
        make_revisit("early", PAGE_URL, 10, etag),
        make_revisit("elsewhere", f"{PAGE_URL}/other", 30, etag),
        make_revisit("undated", PAGE_URL, None, etag),
        make_revisit(None, None, 30, etag),
    ]
    result = resolve_revisits(parse_warc_files(spark, b"".join(records))).toArrow()
    expected = [
        *(
            (record_id, "resolved", "new", b"new")
            for record_id in ("merged", "weak", "weak", "by date")
        ),
        ("same instant", "resolved", "old", b""),
        ("stale", "validator_mismatch", "new", None),
        ("strong for weak", "validator_mismatch", "old", None),
        ("bare", "no_validator", "new", None),
        *(
            (record_id, "no_earlier_response", None, None)
            for record_id in ("early", "elsewhere")
        ),
        *((record_id, "unplaceable", None, None) for record_id in ("undated", None)),
    ]
    assert sorted(
        collect_tuples(result, "record_id", "outcome", "original_id", "payload"),
        key=str,
    ) == sorted(expected, key=str)
    merged_headers = [
        ": ".join(field.values())
        for field in dict(collect_tuples(result, "record_id", "headers"))["merged"]
    ]
    assert merged_headers == [
        last_modified,
        "Content-Length: 3",
        "X-Hop: 1",
        etag,
        "VARY: c",
        "Age: 7",
    ]


def test_resolves_latest_response_with_skewed_urls(spark, dice, tiny_slices):
    records, latest_payloads, expected = [], {}, []
    for seconds in range(900):
        url = f"{PAGE_URL}/{dice.choice([0, 0, dice.randrange(9)])}"
        if dice.random() < 0.03:
            latest_payloads[url] = str(seconds).encode()
            records.append(
                make_response(
                    str(seconds), url, seconds, "ETag: x", body=latest_payloads[url]
                )
            )
        else:
            records.append(make_revisit(str(seconds), url, seconds, "ETag: x"))
            expected.append((str(seconds), latest_payloads.get(url)))
    result_df = resolve_revisits(
        parse_warc_files(spark, *dice.sample(records, len(records)))
    )
    assert sorted(collect_tuples(result_df, "record_id", "payload")) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_warc_files(spark)).isEmpty()
