"""Resolve a crawl's "304 Not Modified" revisit records to their original responses.

Input records use the schema returned by :func:`trendlens.llm.warc.parse_records`. Validators and header
updates follow RFC 9111, sections 4.3.4 and 3.2.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.corpus import stored
from trendlens.llm.urls import canonicalize_url
from trendlens.llm.warc import header_values
from trendlens.operators.joins import look_up
from trendlens.operators.ranking import first_per_key, number_rows

# Headers that a 304 may update. None of them describes the payload bytes or the connection.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
RESOLVED_OUTCOMES = ("validated", "unvalidated")


def resolve_revisits(
    records: DataFrame,
    permitted_headers: Sequence[str] = PERMITTED_HEADERS,
    run_length: int = 4096,
) -> DataFrame:
    """Join each not-modified revisit to the latest earlier full response with the same canonical URL.

    A full response has status 200 and is not truncated. It must be strictly earlier than the revisit, and
    timestamp ties go to the highest ``record_id``. Returns one row per revisit, including duplicates, with
    ``record_id``, ``url``, ``warc_date``, ``original_id``, ``original_date`` and an ``outcome``:

    - ``validated``: the ETags match or, if either ETag is missing, the Last-Modified dates match;
    - ``unvalidated``: there is no validator to compare;
    - ``etag_mismatch``, ``last_modified_mismatch``, ``digest_mismatch``: the crawl missed a version;
    - ``no_original``: there is no matching response, or the revisit lacks a URL or a date.

    For the first two outcomes, ``http_headers`` holds the original headers with ``permitted_headers``
    updated from the revisit; otherwise it is null. Payloads and other columns are not read.
    """
    is_revisit = (F.col("warc_type") == "revisit") & (
        F.col("profile").contains("/server-not-modified")
        | (F.col("http_status") == 304)
    )
    captures = records.where(is_revisit | _is_full_response()).select(
        canonicalize_url(F.col("target_uri")).alias("url"),
        (F.col("warc_type") == "response").alias("is_response"),
        F.struct("record_id", "warc_date", "payload_digest", "http_headers").alias(
            "capture"
        ),
    )
    pairs = _with_latest_response(stored(captures), run_length)
    revisit = F.col("capture")
    original = F.col("original")
    headers = _merge_headers(
        original["http_headers"], revisit["http_headers"], permitted_headers
    )
    return pairs.withColumn("outcome", _classify_revisit(original, revisit)).select(
        "capture.record_id",
        "url",
        "capture.warc_date",
        original["record_id"].alias("original_id"),
        original["warc_date"].alias("original_date"),
        "outcome",
        F.when(F.col("outcome").isin(*RESOLVED_OUTCOMES), headers).alias(
            "http_headers"
        ),
    )


def with_payloads(
    resolved: DataFrame, records: DataFrame, payload: Column | str = "payload"
) -> DataFrame:
    """Add the original's ``payload`` column or expression to each revisit, or null if it is unresolved."""
    originals = records.where(_is_full_response() & F.col("record_id").isNotNull())
    originals = originals.select(F.col("record_id").alias("source_id"), payload)
    originals = first_per_key(originals, ["source_id"], originals.columns[1:])
    join_key = F.when(F.col("outcome").isin(*RESOLVED_OUTCOMES), F.col("original_id"))
    return look_up(
        resolved.withColumn("source_id", join_key), originals, ["source_id"], "left"
    ).drop("source_id")


def _is_full_response() -> Column:
    is_complete = ~F.col("is_truncated").eqNullSafe(True)
    return (
        (F.col("warc_type") == "response") & (F.col("http_status") == 200) & is_complete
    )


def _with_latest_response(captures: DataFrame, run_length: int) -> DataFrame:
    """As-of join each revisit to the latest earlier response for its URL.

    Sorted captures are split into runs of ``run_length`` rows to avoid skew on frequently crawled URLs.
    A revisit matches a response in its own run, falling back to the last response from earlier runs.
    """
    sort_columns = ["url", "capture.warc_date", "is_response", "capture"]
    runs = number_rows(captures, sort_columns).withColumn(
        "run", F.expr(f"position DIV {run_length}")
    )
    is_candidate = (
        F.col("is_response")
        & F.col("url").isNotNull()
        & F.col("capture.warc_date").isNotNull()
    )
    latest_position = F.max(F.when(is_candidate, F.col("position")))

    preceding_runs = (
        Window.partitionBy("url")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallbacks = runs.groupBy("url", "run").agg(latest_position.alias("last"))
    fallbacks = fallbacks.select(
        "url", "run", F.max("last").over(preceding_runs).alias("carried")
    ).dropna()
    revisits = runs.withColumn(
        "nearby",
        latest_position.over(Window.partitionBy("url", "run").orderBy("position")),
    )
    revisits = look_up(
        revisits.where(~F.col("is_response")), fallbacks, ["url", "run"], "left"
    )
    # Unmatched revisits use their own position as the join key: it matches no response and avoids a hot key.
    revisits = revisits.select(
        "url", "capture", F.coalesce("nearby", "carried", "position").alias("position")
    )
    responses = runs.where("is_response").select(
        "position", F.col("capture").alias("original")
    )
    return look_up(revisits, responses, ["position"], "left")


def _classify_revisit(original: Column, revisit: Column) -> Column:
    def get_header_pair(name: str) -> list[Column]:
        return [
            F.get(header_values(capture["http_headers"], name), 0)
            for capture in (original, revisit)
        ]

    stored_etag, new_etag = get_header_pair("etag")
    # A weak ETag validates a weak or strong stored ETag; a strong ETag only validates a strong one.
    etags_match = (new_etag == stored_etag) | (
        new_etag == F.concat(F.lit("W/"), stored_etag)
    )
    stored_date, new_date = get_header_pair("last-modified")
    return (
        F.when(original.isNull(), "no_original")
        .when(
            _digests_differ(original["payload_digest"], revisit["payload_digest"]),
            "digest_mismatch",
        )
        .when(etags_match, "validated")
        .when(~etags_match, "etag_mismatch")
        .when(stored_date == new_date, "validated")
        .when(stored_date != new_date, "last_modified_mismatch")
        .otherwise("unvalidated")
    )


def _digests_differ(stored_digest: Column, new_digest: Column) -> Column:
    """Check whether two comparable digests differ.

    Both the algorithm and the length must match, because crawlers encode digests in either base32 or base16.
    """
    stored_digest, new_digest = (
        F.rtrim(F.lower(digest), F.lit("=")) for digest in (stored_digest, new_digest)
    )
    same_algorithm = F.substring_index(stored_digest, ":", 1) == F.substring_index(
        new_digest, ":", 1
    )
    return (
        same_algorithm
        & (F.length(stored_digest) == F.length(new_digest))
        & (stored_digest != new_digest)
    )


def _merge_headers(
    stored_headers: Column, new_headers: Column, permitted_headers: Sequence[str]
) -> Column:
    """Return the unchanged stored headers followed by the permitted updates.

    Hop-by-hop headers listed in ``Connection`` are never updated.
    """
    stored_headers, new_headers = (
        F.coalesce(headers, F.array()) for headers in (stored_headers, new_headers)
    )
    hop_by_hop = F.split(
        F.lower(F.array_join(header_values(new_headers, "connection"), ",")), r"\s*,\s*"
    )
    new_names = F.transform(new_headers["name"], lambda name: F.lower(name))
    names = F.array_except(
        F.array_intersect(
            new_names, F.lit(list(permitted_headers)).cast("array<string>")
        ),
        hop_by_hop,
    )

    def apply_updates(updated_names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return F.array_contains(updated_names, F.lower(header["name"]))

        unchanged_headers = F.filter(stored_headers, lambda header: ~is_updated(header))
        return F.concat(unchanged_headers, F.filter(new_headers, is_updated))

    return F.transform(F.array(names), apply_updates)[0]
