"""Reconstruct pagination order from the request log and assemble the pages into complete charts.

A fetch starts at the request without a cursor and follows each page's ``nextPageToken``. When a
cursor was requested more than once, the request with the lowest ``request_id`` is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.responses import decode_page, item_ids, items_to_videos
from trendlens.operators.chains import START, traverse_chains
from trendlens.schemas import CHART_KEY, FETCH_KEY
from trendlens.workspace import materialize_as_table

COMPLETE = "complete"
HTTP_OK = 200


def summarize_pages(requests: DataFrame) -> DataFrame:
    """Reduce each request to the fields needed for traversal, to avoid shuffling response bodies.

    ``trouble`` holds the error type: ``'request_failed'``, ``'bad_body'`` or null. Only pages without
    an error have an ``item_count``, ``item_ids`` and possibly a ``next_token``.
    """
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    items = F.col("page.items")
    next_token = F.col("page.nextPageToken")
    return requests.withColumn(
        "page", decode_page(F.when(is_http_ok, F.col("body")))
    ).select(
        *FETCH_KEY,
        "page_token",
        "request_id",
        "fetched_at",
        F.when(~is_http_ok, "request_failed")
        .when(items.isNull(), "bad_body")
        .alias("trouble"),
        F.when(items.isNotNull() & (next_token != ""), next_token).alias("next_token"),
        F.array_size(items).alias("item_count"),
        item_ids(items).alias("item_ids"),
    )


def traverse_page_summaries(pages: DataFrame) -> DataFrame:
    """Return the page summaries reachable in each fetch, with their position and the traversal outcome.

    Adds a zero-based ``page_no``, ``items_before`` and ``ending``; see :func:`traverse_chains`.
    """
    request_key = [*FETCH_KEY, "page_token"]
    value_columns = [name for name in pages.columns if name not in request_key]
    # The prefix distinguishes an empty cursor from the first page's null cursor.
    links = (
        pages.groupBy(*request_key)
        .agg(F.min_by(F.struct(*value_columns), "request_id").alias("first"))
        .select(*request_key, "first.*")
        .withColumns(
            {
                "link": F.coalesce(F.concat(F.lit("="), "page_token"), F.lit(START)),
                "next_link": F.concat(F.lit("="), "next_token"),
                "weight": F.coalesce("item_count", F.lit(0)),
            }
        )
    )
    return (
        traverse_chains(links, FETCH_KEY)
        .withColumnsRenamed({"step": "page_no", "weight_before": "items_before"})
        .drop("link", "next_link", "weight")
    )


def traverse_pages(requests: DataFrame) -> DataFrame:
    """Return the pages reachable in each fetch of the request log, without their content."""
    return traverse_page_summaries(summarize_pages(requests).drop("item_ids"))


def classify_fetches(requests: DataFrame, traversed_pages: DataFrame) -> DataFrame:
    """Return one row per fetch with its ``outcome``: ``'complete'`` or the first error in its traversal."""
    request_counts = requests.groupBy(*FETCH_KEY).agg(
        F.count_distinct("request_id").alias("requests")
    )
    traversal_stats = traversed_pages.groupBy(*FETCH_KEY, "ending").agg(
        F.max("trouble").alias("trouble"),
        F.count("item_count").cast("int").alias("good_pages"),
        F.sum("item_count").alias("items"),
    )
    outcome = (
        F.when(F.col("ending") == "end", F.coalesce("trouble", F.lit(COMPLETE)))
        .when(F.col("ending") == "loop", "loop")
        .otherwise("missing_page")
    )
    return request_counts.join(traversal_stats, FETCH_KEY, "left").select(
        *FETCH_KEY,
        outcome.alias("outcome"),
        F.coalesce("good_pages", F.lit(0)).alias("good_pages"),
        F.when(outcome == COMPLETE, F.col("items")).otherwise(0).alias("video_count"),
        "requests",
    )


def filter_failed_fetches(outcomes: DataFrame) -> DataFrame:
    """Return the fetches that did not produce a complete chart, with their ``outcome``."""
    return outcomes.where(F.col("outcome") != COMPLETE).select(*FETCH_KEY, "outcome")


def latest_complete_runs(traversed_pages: DataFrame) -> DataFrame:
    """Return each chart's highest ``run_id`` whose traversal reached a valid last page."""
    last_pages = traversed_pages.where(
        F.col("trouble").isNull() & F.col("next_token").isNull()
    )
    return last_pages.groupBy(*CHART_KEY).agg(F.max("run_id").alias("run_id"))


def assemble_charts(
    requests: DataFrame, traversed_pages: DataFrame, charts: DataFrame
) -> DataFrame:
    """Build each chart's ``videos`` array from the fetch with its ``run_id``; empty if ``run_id`` is null.

    Videos are ordered by page, then by item. Pages are decoded before aggregation.
    """
    selected_pages = traversed_pages.join(charts, FETCH_KEY, "left_semi").select(
        *FETCH_KEY, "request_id", "page_no"
    )
    videos = items_to_videos(decode_page(F.col("body"))["items"])
    pages = requests.join(selected_pages, [*FETCH_KEY, "request_id"]).select(
        *CHART_KEY, F.struct("page_no", videos.alias("videos")).alias("page")
    )
    return (
        pages.unionByName(charts.select(*CHART_KEY), allowMissingColumns=True)
        .groupBy(*CHART_KEY)
        .agg(F.flatten(F.sort_array(F.collect_set("page"))["videos"]).alias("videos"))
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate the log by ``request_id``, assuming rows with the same ID are identical.

    Duplicate IDs are found first. If they are few enough for Spark to broadcast, only their bodies are shuffled.
    """
    duplicate_ids = materialize_as_table(
        requests.groupBy("request_id").count().where("count > 1").drop("count")
    )
    duplicates = requests.join(duplicate_ids, "request_id", "left_semi")
    return requests.join(duplicate_ids, "request_id", "left_anti").union(
        duplicates.distinct()
    )


def page_videos(requests: DataFrame) -> DataFrame:
    """Return one flattened video row per item of each distinct valid page, with a 1-based ``item_no``."""
    pages = deduplicate_requests(
        requests.where(F.col("http_status") == HTTP_OK).select("request_id", "body")
    )
    videos = items_to_videos(decode_page(F.col("body"))["items"])
    return pages.select(
        "request_id", F.posexplode(videos).alias("index", "video")
    ).select("request_id", (F.col("index") + 1).alias("item_no"), "video.*")
