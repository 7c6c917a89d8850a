"""Tests for resolving WARC revisit records. All records are synthetic."""

import datetime as dt
import random

from pyspark.sql.functions import col

from tests.llm.support import max_partition_fraction, table, with_conflicting_columns
from tests.support import to_multiset, collect_rows
from tillmart.llm import revisits

URL = "http://example.com/"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
MONDAY = "Mon, 01 Jan 2024 00:00:00 GMT"


def response(record_id, second, headers=(), url=URL, **overrides):
    captured_at = second and dt.datetime.fromtimestamp(second, dt.timezone.utc)
    fields = {
        "record_id": record_id,
        "record_type": "response",
        "target_uri": url,
        "captured_at": captured_at,
        "profile": None,
        "truncated": None,
        "payload_digest": None,
        "http_status": 200,
        "http_headers": headers and list(headers),
        "payload": str(record_id).encode(),
    }
    return tuple((fields | overrides).values())


def revisit(*args, **overrides):
    defaults = {
        "record_type": "revisit",
        "profile": PROFILE,
        "http_status": 304,
        "payload": None,
    }
    return response(*args, **defaults | overrides)


def make_archive_df(spark, records):
    return with_conflicting_columns(table(spark, revisits.RECORD_SCHEMA, records))


def resolved(spark, *records):
    archive_df = make_archive_df(spark, records)
    return revisits.attach_payloads(revisits.resolve_revisits(archive_df), archive_df)


def test_canonical_url_normalizes_equivalent_urls(spark):
    expected_by_url = {
        "HTTP://user:pw@Example.COM:80#top": URL,
        " <https://example.com:443/a/./b/../C/..> ": "https://example.com/a/",
        "https://example.com:80/../x//y": "https://example.com:80/x//y",
        "http://example.com/%c3%a9%zz?b=2&utm_source=x&&a=%2f": f"{URL}%C3%A9%zz?a=%2F&b=2",
        "http://example.com?gclid=1": URL,
        "http://[::1]:8080/?": "http://[::1]:8080/",
        URL + "a/" * 50_000: URL + "a/" * 50_000,
        **dict.fromkeys(["", "example.com/a", "http:///a", None]),
    }
    urls_df = table(spark, "url string", [(url,) for url in expected_by_url])
    assert (
        dict(collect_rows(urls_df, "url", revisits.canonical_url(col("url"))))
        == expected_by_url
    )


def test_resolves_to_latest_strictly_earlier_full_response(spark):
    result_df = resolved(
        spark,
        revisit("first", 1),
        response("old", 2),
        *[
            response(record_id, 3, url="HTTP://example.com")
            for record_id in ("tie-a", "tie-b", "tie-b")
        ],
        response("cut", 4, truncated="length"),
        response("partial", 5, http_status=206),
        response("unknown status", 5, http_status=None),
        response("elsewhere", 5, url=URL + "other"),
        response("undated", None),
        response("nowhere", 1, url=None),
        revisit("same digest", 6, profile="/revisit/identical-payload-digest"),
        *[revisit("asks", 7, None)] * 2,
        response("simultaneous", 7),
        revisit("no time", None),
        revisit(None, 9, url=None),
    )
    assert to_multiset(
        result_df.select("record_id", "outcome", "source_record_id", "payload")
    ) == {
        ("first", "no_earlier_response", None, None): 1,
        ("asks", "resolved", "tie-b", b"tie-b"): 2,
        ("no time", "invalid_record", None, None): 1,
        (None, "invalid_record", None, None): 1,
    }


def test_validators_determine_outcome(spark):
    strong_etag = ("ETag", '"a"')
    weak_etag = ("etag", ' W/"a"')
    other_etag = ("ETag", '"b"')
    monday = ("Last-Modified", MONDAY)
    tuesday = ("last-modified", MONDAY.replace("01", "02"))
    cases = [
        ([strong_etag, monday], [strong_etag, tuesday], None, "resolved"),
        ([strong_etag], [weak_etag], None, "resolved"),
        ([weak_etag], [weak_etag], None, "resolved"),
        ([weak_etag], [strong_etag], None, "validator_mismatch"),
        ([strong_etag, monday], [other_etag, monday], None, "validator_mismatch"),
        (
            [strong_etag, monday],
            [("Last-Modified", "01 Jan 2024 00:00:00 +0000")],
            None,
            "resolved",
        ),
        ([monday], [tuesday], None, "validator_mismatch"),
        ([monday], [strong_etag], None, "unverifiable"),
        ([strong_etag], [(None, "x"), None, ("ETag", None)], None, "unverifiable"),
        ([strong_etag], [], "sha1:A", "resolved"),
        ([strong_etag], [strong_etag], "sha1:B", "validator_mismatch"),
    ]
    records = []
    for n, (stored_headers, revisit_headers, digest, _) in enumerate(cases):
        records += [
            response("older", 1, revisit_headers, f"{URL}{n}"),
            response("latest", 2, stored_headers, f"{URL}{n}", payload_digest="sha1:A"),
            revisit(f"{n:02}", 3, revisit_headers, f"{URL}{n}", payload_digest=digest),
        ]
    actual = collect_rows(
        resolved(spark, *records).orderBy("record_id"), "outcome", "payload"
    )
    assert actual == [
        (case[-1], b"latest" if case[-1] == "resolved" else None) for case in cases
    ]


def test_updates_only_allowed_headers(spark):
    unchanged = [("Content-Length", "9"), ("Server", "a"), ("X-Hop", "old")]
    stored_headers = [*unchanged, ("Link", "1"), ("Link", "2"), ("Date", "old")]
    updates = [("date", "new"), ("LINK", "3"), ("Vary", "a"), ("Vary", "b")]
    excluded = [
        ("content-length", "0"),
        ("Connection", "close, X-Hop"),
        ("x-hop", "new"),
        ("TE", ""),
    ]
    result_df = resolved(
        spark, response("r", 1, stored_headers), revisit("v", 2, excluded + updates)
    )
    assert collect_rows(result_df, "http_status", "http_headers") == [
        (200, unchanged + updates)
    ]


def test_hot_url_spans_partitions_and_matches_brute_force(spark, at_scale):
    rng = random.Random(0)
    events = [
        (
            f"{n:04}",
            rng.randrange(1, 500),
            f"{URL}{n % 2 * rng.randrange(40)}",
            rng.random() < 0.01,
        )
        for n in range(3000)
    ]
    records = [
        (response if is_response else revisit)(record_id, ts, url=url)
        for record_id, ts, url, is_response in events
    ]
    sources = sorted(
        (ts, record_id, url)
        for record_id, ts, url, is_response in events
        if is_response
    )

    def get_latest_payload(ts, url):
        return (
            [None]
            + [
                record_id.encode()
                for t, record_id, source_url in sources
                if source_url == url and t < ts
            ]
        )[-1]

    expected = {
        record_id: get_latest_payload(ts, url)
        for record_id, ts, url, is_response in events
        if not is_response
    }
    assert sorted(collect_rows(resolved(spark, *records), "record_id", "payload")) == [
        *expected.items()
    ]
    hot_url_df = revisits.resolve_revisits(make_archive_df(spark, records)).filter(
        f"target_uri = '{URL}0'"
    )
    assert max_partition_fraction(hot_url_df) < 0.8


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark).isEmpty()
