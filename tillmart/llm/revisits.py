"""Resolve "server not modified" revisit records in a web archive (WARC, ISO 28500).

These records contain only the headers of a 304 response. Their content comes from the latest
earlier full response for the same URL, provided the validators match. The stored headers are then
updated from the 304 following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    get,
    last,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    row_number,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    upper,
    when,
)

from tillmart.llm.columns import create_broadcast_table, let
from tillmart.llm.ranges import materialize_range_partitions
from tillmart.operators.joins import SALT, HotKeys

RECORD_SCHEMA = """
    record_id string, record_type string, target_uri string, captured_at timestamp, profile string,
    truncated string, payload_digest string, http_status int,
    http_headers array<struct<name: string, value: string>>, payload binary
"""

# Suffix of the WARC-Profile field. The prefix differs between WARC 1.0 and 1.1.
NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# A 304 never updates hop-by-hop headers or headers that describe the stored body.
HOP_BY_HOP_HEADERS = (
    "connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization "
    "proxy-connection te trailer transfer-encoding upgrade"
).split()
BODY_HEADERS = (
    "content-digest content-encoding content-length content-md5 content-range content-type"
).split()

# Query parameters that track visitors and do not affect the content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

# Captures scheme, host with port, path and query, but not userinfo or fragment (RFC 3986).
_URL_PATTERN = r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#>\s]+)([^?#>]*)(?:\?([^#>]*))?"
_HTTP_DATE_PATTERN = r"(\d\d [A-Z][a-z][a-z] \d{4} \d\d:\d\d:\d\d) (GMT|UTC|\+0000)$"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Lower-cases the scheme and host, and upper-cases percent escapes. Removes default ports,
    userinfo, fragments, dot segments and tracking parameters, and sorts the remaining parameters.
    """

    def canonicalize(text: Column) -> Column:
        scheme, host, path, query = (
            regexp_extract(text, _URL_PATTERN, n) for n in range(1, 5)
        )
        origin = lower(concat(scheme, lit("://"), host))
        origin = regexp_replace(origin, r"^(http:.*):80$|^(https:.*):443$", "$1$2")
        full_url = concat(
            origin, let(path, _normalize_path), let(query, _normalize_query)
        )
        return when(host != "", full_url)

    return let(_normalize_percent_encoding(rtrim(url)), canonicalize)


def _normalize_percent_encoding(url: Column) -> Column:
    def uppercase_escape(part: Column, index: Column) -> Column:
        uppercased = concat(upper(left(part, lit(2))), substr(part, lit(3)))
        return when(index == 0, part).otherwise(uppercased)

    normalized = array_join(
        transform(split(url, r"%(?=\p{XDigit}{2})"), uppercase_escape), "%"
    )
    return when(url.contains("%"), normalized).otherwise(url)


def _normalize_path(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*$", "")
        child = concat(acc, lit("/"), segment)
        return when(segment == ".", acc).when(segment == "..", parent).otherwise(child)

    segments = split(substr(regexp_replace(path, r"/\.\.?$", "$0/"), lit(2)), "/")
    resolved = aggregate(segments, lit(""), apply_segment)
    return when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)


def _normalize_query(query: Column) -> Column:
    params = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
    )
    normalized = concat(lit("?"), array_join(sort_array(params), "&"))
    return when(query == "", "").otherwise(regexp_replace(normalized, r"^\?$", ""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records`` (see ``RECORD_SCHEMA``).

    A revisit's source is the latest strictly earlier, untruncated 200 response with the same
    ``canonical_url``. Ties are broken by the greatest ``record_id``. ``outcome`` is one of:

    - ``resolved``: the ETags match or, if the 304 has no ETag, the Last-Modified dates match. If
      it has neither, the payload digests match or the source also has no validators.
    - ``validator_mismatch``: the validators or digests differ. Older responses are not tried.
    - ``unverifiable``: there is nothing to compare.
    - ``no_earlier_response``: no source was found.
    - ``invalid_record``: the URL or capture time is null or cannot be parsed.

    ``http_status``, ``payload_digest`` and the merged ``http_headers`` are set only on resolved
    rows. Null headers are treated as empty. Revisits are not deduplicated. Empty input gives empty
    output.
    """
    pairs = _with_latest_response(_select_captures(records))
    return _with_validation_outcome(pairs).select(
        "capture.record_id",
        "capture.target_uri",
        "canonical_url",
        "capture.captured_at",
        "outcome",
        col("source.record_id").alias("source_record_id"),
        col("source.captured_at").alias("source_captured_at"),
        *[
            when(col("outcome") == "resolved", value).alias(name)
            for name, value in {
                "http_status": lit(200),
                "payload_digest": col("source.payload_digest"),
                "http_headers": _merge_headers(
                    col("source.headers"), col("capture.headers")
                ),
            }.items()
        ],
    )


def attach_payloads(revisits: DataFrame, records: DataFrame) -> DataFrame:
    """Add the source's ``payload`` to the resolved rows of ``resolve_revisits``; others get null.

    Payloads are shuffled once, and hot keys are salted to spread them over several tasks.
    Responses that share a ``record_id`` are deduplicated by keeping the payload that sorts first.
    """
    join_key = ["_source"]
    source_id = when(col("outcome") == "resolved", col("source_record_id"))
    revisits = revisits.drop("payload").withColumn("_source", source_id)
    hot_keys = HotKeys(revisits, join_key)
    payloads = (
        records.filter(_is_full_response())
        .select("record_id", "payload")
        .toDF(*join_key, "payload")
    )
    dedup_window = Window.partitionBy(*join_key, SALT).orderBy(
        asc_nulls_last("payload")
    )
    payloads = hot_keys.repeated(payloads, join_key)
    payloads = payloads.withColumn("_copy", row_number().over(dedup_window)).filter(
        col("_copy") == 1
    )
    return (
        hot_keys.salted(revisits, join_key)
        .join(payloads, [*join_key, SALT], "left")
        .drop(*join_key, SALT, "_copy")
    )


def _is_full_response() -> Column:
    is_ok = (col("record_type") == "response") & (col("http_status") == 200)
    return is_ok & col("truncated").isNull()


def _select_captures(records: DataFrame) -> DataFrame:
    """Select the revisits and their candidate source responses, without payloads."""
    is_revisit = col("record_type") == "revisit"
    headers = F.filter("http_headers", lambda field: field["name"].isNotNull())
    capture = struct(
        "record_id",
        "target_uri",
        "captured_at",
        "payload_digest",
        coalesce(headers, array()).alias("headers"),
    )
    is_relevant = _is_full_response() | (
        is_revisit & col("profile").endswith(NOT_MODIFIED_PROFILE)
    )
    return records.filter(is_relevant).select(
        canonical_url(col("target_uri")).alias("canonical_url"),
        (~is_revisit).alias("is_response"),
        capture.alias("capture"),
    )


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Match each revisit to its latest earlier response with a skew-tolerant as-of join.

    Captures are range-partitioned by URL and time, so one URL can span many tasks. The last
    response of the preceding ranges is carried into each range, which requires collecting one row
    index per range to the driver.
    """
    sort_keys = ["canonical_url", "capture.captured_at", "is_response", "capture"]
    ranges = materialize_range_partitions(captures, sort_keys, "captures")
    is_candidate = col("is_response") & col("capture.captured_at").isNotNull()
    last_positions = (
        ranges.groupBy("range_no")
        .agg(F.max(when(is_candidate, col("place"))))
        .collect()
    )
    carryovers, latest = [], None
    for range_no, row_index in sorted(last_positions):
        if latest:
            carryovers.append((*latest, range_no))
        latest = latest if row_index is None else (range_no, row_index)
    carryover_lookup = create_broadcast_table(
        captures.sparkSession, carryovers, "range_no", "place", "into"
    )
    carried = ranges.join(carryover_lookup, ["range_no", "place"])
    carried = carried.withColumns({"range_no": col("into"), "place": lit(-1)}).drop(
        "into"
    )
    url_window = Window.partitionBy("range_no", "canonical_url").orderBy("place")
    source = last(when(is_candidate, col("capture")), ignorenulls=True).over(url_window)
    source = when(col("canonical_url").isNotNull(), source)
    return (
        ranges.unionByName(carried)
        .withColumn("source", source)
        .filter(~col("is_response"))
    )


def _values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda field: lower(field["name"]) == name)["value"]


def _extract_validators(capture_col: str) -> Column:
    def get_header(name: str) -> Column:
        return trim(get(_values(col(f"{capture_col}.headers"), name), 0))

    def normalize_date(text: Column) -> Column:
        return when(
            text.rlike(_HTTP_DATE_PATTERN), regexp_extract(text, _HTTP_DATE_PATTERN, 1)
        ).otherwise(text)

    return struct(
        get_header("etag").alias("tag"),
        let(get_header("last-modified"), normalize_date).alias("date"),
    )


def _with_validation_outcome(pairs: DataFrame) -> DataFrame:
    """Compare validators and add the ``outcome`` column.

    A weak ETag in the 304 matches a weak or strong stored ETag. A strong one must match exactly.
    """
    new, old = col("new"), col("old")
    digests_match = col("capture.payload_digest") == col("source.payload_digest")
    validators_match = (
        when(new.tag.isNotNull(), new.tag.isin(old.tag, concat(lit("W/"), old.tag)))
        .when(new.date.isNotNull(), new.date == old.date)
        .when(digests_match | (old.tag.isNull() & old.date.isNull()), True)
    )
    is_invalid = col("canonical_url").isNull() | col("capture.captured_at").isNull()
    outcome = (
        when(is_invalid, "invalid_record")
        .when(col("source").isNull(), "no_earlier_response")
        .when(~validators_match | ~digests_match, "validator_mismatch")
        .when(validators_match, "resolved")
        .otherwise("unverifiable")
    )
    validators = {
        "new": _extract_validators("capture"),
        "old": _extract_validators("source"),
    }
    return pairs.withColumns(validators).withColumn("outcome", outcome)


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert the 304's allowed headers, replacing all stored headers with the same name."""
    connection_options = split(
        lower(array_join(_values(revisit_headers, "connection"), ",")), r"[\s,]+"
    )
    excluded_names = concat(lit(HOP_BY_HOP_HEADERS + BODY_HEADERS), connection_options)

    def drop_headers(headers: Column, names: Column) -> Column:
        def filter_headers(to_drop: Column) -> Column:
            return F.filter(
                headers, lambda field: ~array_contains(to_drop, lower(field["name"]))
            )

        return let(names, filter_headers)

    def apply_updates(updates: Column) -> Column:
        names = transform(updates, lambda field: lower(field["name"]))
        return concat(drop_headers(stored_headers, names), updates)

    return let(drop_headers(revisit_headers, excluded_names), apply_updates)
