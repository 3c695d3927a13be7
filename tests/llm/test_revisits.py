"""All WARC records in these tests, including the malformed ones, are synthetic."""

import random

import pytest

from meterwell.llm.revisits import parse_records, resolve_revisits
from meterwell.llm.urls import canonical_url
from tests.rows import format_timestamp, values

PAGE_URL = "http://example.org/page"
NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def _make_warc_record(name, seconds, url, status, headers, body=b"", **fields) -> bytes:
    content_block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    )
    fields = {
        "Record-ID": name,
        "Target-URI": url,
        "Date": format_timestamp(seconds, "Z"),
        **fields,
    }
    header_lines = [
        f"WARC-{field}: {value}" for field, value in fields.items() if value is not None
    ]
    warc_header = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(content_block)}", "", ""]
    )
    return warc_header.encode() + content_block + b"\r\n\r\n"


def response(
    name, seconds, *headers, url=PAGE_URL, status=200, body=b"page", **fields
) -> bytes:
    return _make_warc_record(
        name, seconds, url, status, headers, body, Type="response", **fields
    )


def revisit(
    name, seconds, *headers, url=PAGE_URL, profile=NOT_MODIFIED_PROFILE
) -> bytes:
    return _make_warc_record(
        name, seconds, url, 304, headers, Type="revisit", Profile=profile
    )


@pytest.fixture
def resolve(spark, cluttered):
    def run(*records):
        raw_df = spark.createDataFrame(
            [(record,) for record in records], "record binary"
        )
        return resolve_revisits(cluttered(parse_records(cluttered(raw_df))))

    return run


def test_canonicalizes_urls(spark):
    expected = {
        "<HTTPS://me@WWW.Example.org:443?b=2&utm_source=x&a=1#top>": "example.org/?a=1&b=2",
        "http://example.org.:8080/A/b/?": "example.org:8080/A/b/",
        "http://[::1]/x#y?z": "[::1]/x",
        "example.org/page": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(values(urls_df.select("url", canonical_url("url")))) == expected


def test_revisits_resolve_to_latest_prior_response_with_skewed_urls(resolve, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    visits = [
        (rng.randrange(60), f"{n:03}", rng.choice("aaaab"), rng.random() < 0.06)
        for n in range(400)
    ]
    records = [
        (response if is_response else revisit)(
            record_id, seconds, url=f"{PAGE_URL}/{page}#{record_id}"
        )
        for seconds, record_id, page, is_response in visits
    ]

    def get_latest_response_id(cutoff: int, page: str) -> str | None:
        prior_responses = [
            visit for visit in visits if visit[2:] == (page, True) and visit[0] < cutoff
        ]
        return max(prior_responses)[1] if prior_responses else None

    expected = [
        (record_id, get_latest_response_id(seconds, page))
        for seconds, record_id, page, is_response in visits
        if not is_response
    ]
    assert values(resolve(*records), "record_id", "refers_to") == expected


def test_cache_validators_determine_outcome(resolve):
    monday = "Last-Modified: Mon"
    friday = "last-modified: Fri"
    cases = [
        (['ETag: "1"', monday], ['etag: "1"', friday], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', monday], ['ETag: "2"', monday], "validator_mismatch"),
        (['ETag: "1"', monday], [monday], "resolved"),
        ([monday], [friday], "validator_mismatch"),
        ([monday], ['ETag: "1"'], "no_common_validator"),
        ([], [], "resolved"),
    ]
    records = []
    for n, (response_headers, revisit_headers, _) in enumerate(cases):
        url = f"{PAGE_URL}{n}"
        records += [
            response("r", 0, *response_headers, url=url),
            revisit(n, 1, *revisit_headers, url=url),
        ]
    assert values(resolve(*records), "record_id", "outcome", "payload IS NOT NULL") == [
        (str(n), outcome, outcome == "resolved")
        for n, (*_, outcome) in enumerate(cases)
    ]


def test_merges_allowed_headers_and_preserves_payload(resolve):
    body = b"\xff\x00\r\n\r\n" * 300_000
    response_headers = [
        "Content-Length: 9",
        "Age: 1",
        "Link: a",
        "Link: b",
        "Vary: x,\r\n y",
        "Hop: old",
    ]
    revisit_headers = [
        "content-length: 0",
        "LINK: c",
        "Connection: close, Hop",
        "Hop: new",
    ]
    revisit_headers += ["New: 1", "New: 2"]
    (row,) = resolve(
        response("r", 0, *response_headers, body=body),
        revisit("v", 1, *revisit_headers),
    ).collect()
    assert [": ".join(field) for field in row.headers] == [
        "Content-Length: 9",
        "Age: 1",
        "Vary: x, y",
        "Hop: old",
        "LINK: c",
        "New: 1",
        "New: 2",
    ]
    assert row.payload == body


def test_handles_malformed_and_edge_case_records(resolve):
    result_df = resolve(
        *[response(None, 1, body=b"")] * 2,
        response("error", 2, status=500),
        response("cut by the crawler", 3, Truncated="length"),
        response("cut on disk", 3, body=b"long enough")[:-9],
        response("undated", "yesterday"),
        response("nowhere", 1, url=None),
        *[revisit("repeated", 4)] * 2,
        revisit("same time", 1),
        revisit("no date", None),
        revisit("no url", 4, url=None),
        revisit("other profile", 4, profile="identical-payload-digest"),
        None,
        b"",
        b"\xff not a record",
    )
    assert values(result_df, "record_id", "outcome", "payload") == [
        ("no date", "malformed", None),
        ("no url", "malformed", None),
        *[("repeated", "resolved", b"")] * 2,
        ("same time", "no_earlier_response", None),
    ]
    assert values(resolve()) == []
