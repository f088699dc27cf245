"""Request log audits for fetch outcomes, quota usage and response schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.json_text import mask_json_values
from trendlens.functions.responses import decode_page
from trendlens.operators import fetches
from trendlens.operators.countries import expected_charts
from trendlens.operators.joins import look_up
from trendlens.schemas import CHART_KEY, FETCH_KEY, TEXT_LIST, record
from trendlens.sources.dataset import read_countries, read_pages
from trendlens.sources.tables import distinct_dates
from trendlens.workspace import materialize

# Maps the first character of a masked value (strings are empty) to its JSON type. Anything else is a number.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    "": "string",
    "t": "boolean",
    "f": "boolean",
}


def profile_json_fields(requests: DataFrame) -> DataFrame:
    """Return the count and share of items for each date, field path and JSON type.

    Items with the same masked JSON (shape) have the same fields, so they are counted in one pass and only
    the distinct shapes are flattened, level by level. For duplicate keys in an object, the last value is used.
    """
    body = F.col("body")
    pages = requests.where(
        (F.col("http_status") == fetches.HTTP_OK)
        & decode_page(body)["items"].isNotNull()
    )
    items = F.from_json(mask_json_values(body), record(items=TEXT_LIST))["items"]
    shapes = materialize(
        pages.select("request_id", "extract_date", items.alias("shapes"))
        .distinct()
        .select("extract_date", F.explode("shapes").alias("shape"))
        .where(F.col("shape").startswith("{"))
        .groupBy(
            "extract_date",
            F.regexp_replace("shape", r'\[(?:"",)*+""\]', "[]").alias("shape"),
        )
        .agg(F.count("*").alias("items"))
        .withColumn("shape_id", F.monotonically_increasing_id())
    )

    fields = level_fields = _explode_json_fields(
        shapes.withColumn("names", F.array().cast(TEXT_LIST))
    )
    while not (objects := level_fields.where(F.col("json_type") == "object")).isEmpty():
        level_fields = _explode_json_fields(objects)
        fields = fields.unionByName(level_fields)

    # Deduplicate, because a key containing a dot can produce the same path as a nested field.
    paths = (
        fields.withColumn("path", F.array_join("names", "."))
        .drop("names", "shape")
        .distinct()
    )
    counts = paths.groupBy("extract_date", "path", "json_type").agg(
        F.sum("items").alias("items")
    )
    totals = shapes.groupBy("extract_date").agg(F.sum("items").alias("all_items"))
    return look_up(counts, totals, ["extract_date"]).select(
        *counts.columns, (F.col("items") / F.col("all_items")).alias("share")
    )


def _explode_json_fields(objects: DataFrame) -> DataFrame:
    parent_cols = ["extract_date", "shape_id", "items"]
    exploded = F.posexplode(F.from_json("shape", "map<string, string>"))
    return materialize(
        objects.select(*parent_cols, "names", exploded)
        .groupBy(*parent_cols, F.array_append("names", F.col("key")).alias("names"))
        .agg(F.max_by("value", "pos").alias("shape"))
        .withColumn("json_type", _infer_json_type(F.col("shape")))
    )


def _infer_json_type(shape: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(value) for pair in _JSON_TYPES.items() for value in pair)
    )
    matched_type = F.try_element_at(type_map, F.substring(shape, 1, 1))
    return F.when(shape.isNull(), "null").otherwise(
        F.coalesce(matched_type, F.lit("number"))
    )


def find_charts_to_refetch(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each logged date's configured charts that have no complete fetch, with their latest outcome."""
    outcomes = fetches.classify_fetches(requests, fetches.traverse_pages(requests))
    attempts = outcomes.groupBy(*CHART_KEY).agg(
        F.count("*").alias("attempts"),
        F.max_by("outcome", "run_id").alias("last_outcome"),
        F.bool_or(F.col("outcome") == fetches.COMPLETE).alias("is_fetched"),
    )
    return (
        expected_charts(countries, distinct_dates(requests))
        .join(attempts, CHART_KEY, "left")
        .fillna({"attempts": 0, "last_outcome": "not_requested", "is_fetched": False})
        .where("NOT is_fetched")
        .drop("is_fetched")
    )


def summarize_request_usage(requests: DataFrame) -> DataFrame:
    """Return the distinct request count per date and the share that did not contribute to a chart.

    A request is ``used`` if it is a page of its chart's latest complete fetch.
    """
    pages = fetches.traverse_pages(requests)
    used_pages = pages.join(fetches.latest_complete_runs(pages), FETCH_KEY)
    used_counts = used_pages.groupBy("extract_date").agg(
        F.count_if(F.col("page_no") == 0).alias("charts"), F.count("*").alias("used")
    )
    return (
        requests.groupBy("extract_date")
        .agg(F.count_distinct("request_id").alias("requests"))
        .join(used_counts, "extract_date", "left")
        .fillna({"charts": 0, "used": 0})
        .withColumn("wasted_share", 1 - F.col("used") / F.col("requests"))
    )


def follow_page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages each fetch reached, numbered in pagination order, with their item offsets.

    One row per page reached, numbered from 0. An invalid page has a null ``item_count`` and ends
    its fetch; pages that no page token leads to are excluded.
    """
    return fetches.traverse_pages(read_pages(spark, data_dir)).select(
        "request_id", *FETCH_KEY, "page_no", "item_count", "items_before"
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of each fetch to distinguish failures from empty charts.

    One row per run, date and country. ``outcome`` is ``'complete'``, or the first error encountered:
    ``'request_failed'``, ``'bad_body'``, ``'missing_page'`` or ``'loop'``.
    """
    requests = read_pages(spark, data_dir)
    return fetches.classify_fetches(requests, fetches.traverse_pages(requests))


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed response schema to detect added fields, removed fields and type changes.

    One row per date, dotted field path and JSON type. Objects are flattened to any depth; arrays are not
    expanded. ``share`` is relative to that date's item count.
    """
    return profile_json_fields(read_pages(spark, data_dir))


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charts that a rerun of the extract still needs to request.

    One row per logged date and configured country without a complete fetch. ``last_outcome`` is
    ``'not_requested'`` if no fetch was attempted.
    """
    return find_charts_to_refetch(
        read_pages(spark, data_dir), read_countries(spark, data_dir)
    )


def request_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each day's request quota was used for charts and how much was wasted.

    One row per logged date. Failed, orphaned and superseded requests all count as wasted.
    """
    return summarize_request_usage(read_pages(spark, data_dir))
