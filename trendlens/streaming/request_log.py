"""Streaming jobs that consume the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.functions.dates import utc_date
from trendlens.functions.responses import concat_ids
from trendlens.operators.fetches import (
    HTTP_OK,
    summarize_pages,
    traverse_page_summaries,
)
from trendlens.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    FETCH_KEY,
    INT,
    TEXT,
    TIMESTAMP,
    record,
)
from trendlens.sources.dataset import stream_table
from trendlens.sources.tables import DatedTable
from trendlens.streaming.runs import StreamRun, recompute_affected_keys
from trendlens.workspace import new_scratch_path

# The API returns Forbidden or Too Many Requests when the quota is exhausted.
REFUSAL_STATUSES = (403, 429)

COMPLETE_CHART = record(
    run_id=BIGINT,
    extract_date=DATE,
    country_code=TEXT,
    pages=INT,
    video_count=BIGINT,
    video_ids=TEXT,
    completed_at=TIMESTAMP,
)

FAILURE_WINDOW = record(
    window_start=TIMESTAMP,
    requests=BIGINT,
    failures=BIGINT,
    unanswered=BIGINT,
    refused=BIGINT,
    failure_rate=DOUBLE,
    alert=BOOLEAN,
    day=DATE,
)


def chart_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the target table for :func:`track_whole_charts`."""
    return DatedTable(spark, path, COMPLETE_CHART)


def track_whole_charts(
    requests: DataFrame, target: DatedTable, run: StreamRun
) -> StreamingQuery:
    """Emit each chart once all its pages have arrived; a late page may update or retract it."""
    return recompute_affected_keys(
        summarize_pages(requests), "country_code", _complete_charts, target, run
    )


def _complete_charts(pages: DataFrame) -> DataFrame:
    sorted_pages = F.sort_array(F.collect_list(F.struct("page_no", "item_ids")))
    return (
        traverse_page_summaries(pages)
        .where(F.col("ending") == "end")
        .groupBy(*FETCH_KEY)
        .agg(
            F.count("trouble").alias("bad_pages"),
            F.count("*").cast("int").alias("pages"),
            F.sum("item_count").alias("video_count"),
            concat_ids(F.flatten(sorted_pages["item_ids"])).alias("video_ids"),
            F.max("fetched_at").alias("completed_at"),
        )
        .where(F.col("bad_pages") == 0)
    )


def failure_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the target table for :func:`track_failures`, partitioned by each window's UTC date."""
    return DatedTable(spark, path, FAILURE_WINDOW, "day")


def track_failures(
    requests: DataFrame, target: DatedTable, run: StreamRun
) -> StreamingQuery:
    """Count distinct requests and failures per five-minute window, flagging failure rates above 10%."""
    day = utc_date("fetched_at").alias("day")
    window_start = F.window("fetched_at", "5 minutes")["start"].alias("window_start")
    responses = requests.select("request_id", "http_status", window_start, day)
    return recompute_affected_keys(
        responses, "window_start", _failure_windows, target, run
    )


def _failure_windows(answers: DataFrame) -> DataFrame:
    status = F.col("http_status")
    return (
        answers.groupBy("day", "window_start")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~status.eqNullSafe(HTTP_OK)).alias("failures"),
            F.count_if(status.isNull()).alias("unanswered"),
            F.count_if(status.isin(*REFUSAL_STATUSES)).alias("refused"),
        )
        .withColumn("failure_rate", F.col("failures") / F.col("requests"))
        .withColumn("alert", F.col("failures") * 10 > F.col("requests"))
    )


def stream_assemble_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete charts assembled from the request log stream.

    One row per complete fetch, with its video IDs in chart order. ``completed_at`` is the latest
    fetch timestamp among its pages.
    """
    requests = stream_table(spark, data_dir, "chart_pages")
    run_dir = new_scratch_path(spark, "stream")
    target = chart_table(spark, f"{run_dir}/charts")
    track_whole_charts(requests, target, StreamRun(run_dir)).awaitTermination()
    return target.read()


def stream_request_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract job's failure rate and alerts in five-minute tumbling windows.

    One row per non-empty window. Any status other than 200 is a failure; ``unanswered`` counts null
    statuses, and ``refused`` counts 403 and 429 responses.
    """
    requests = stream_table(spark, data_dir, "chart_pages")
    run_dir = new_scratch_path(spark, "stream")
    target = failure_table(spark, f"{run_dir}/windows")
    track_failures(requests, target, StreamRun(run_dir)).awaitTermination()
    return target.read().drop("day")
