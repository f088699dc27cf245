"""Explicit schemas for every pipeline stage. Nothing is inferred, so empty inputs keep their columns."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

# A chart is one country's trending list for one date; a fetch is one run's attempt to download it.
CHART_KEY = ["extract_date", "country_code"]
FETCH_KEY = ["run_id", *CHART_KEY]
# An appearance is one video on one chart; a stay is all of a video's appearances in one country.
APPEARANCE_KEY = [*CHART_KEY, "video_id"]
STAY_KEY = ["country_code", "video_id"]


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable columns appended."""
    return StructType(schema.fields + record(**columns).fields)


class VideoField(NamedTuple):
    """Mapping from a flattened snapshot video field to its nested path in an API response item."""

    name: str
    item_path: str
    kind: DataType = TEXT


VIDEO_FIELDS = (
    VideoField("video_id", "id"),
    VideoField("publish_time", "snippet.publishedAt"),
    VideoField("channel_id", "snippet.channelId"),
    VideoField("title", "snippet.title"),
    VideoField("description", "snippet.description"),
    VideoField("thumbnail_url", "snippet.thumbnails.high.url"),
    VideoField("thumbnail_width", "snippet.thumbnails.high.width", BIGINT),
    VideoField("thumbnail_height", "snippet.thumbnails.high.height", BIGINT),
    VideoField("channel_name", "snippet.channelTitle"),
    VideoField("tags", "snippet.tags", TEXT_LIST),
    VideoField("category_id", "snippet.categoryId"),
    VideoField("live_status", "snippet.liveBroadcastContent"),
    VideoField("local_title", "snippet.localized.title"),
    VideoField("local_description", "snippet.localized.description"),
    VideoField("duration", "contentDetails.duration"),
    VideoField("dimension", "contentDetails.dimension"),
    VideoField("definition", "contentDetails.definition"),
    VideoField("caption", "contentDetails.caption"),
    VideoField("license_status", "contentDetails.licensedContent", BOOLEAN),
    VideoField("allowed_region", "contentDetails.regionRestriction.allowed", TEXT_LIST),
    VideoField("blocked_region", "contentDetails.regionRestriction.blocked", TEXT_LIST),
    VideoField("view", "statistics.viewCount"),
    VideoField("like", "statistics.likeCount"),
    VideoField("dislike", "statistics.dislikeCount"),
    VideoField("favorite", "statistics.favoriteCount"),
    VideoField("comment", "statistics.commentCount"),
)


def _item_schema() -> StructType:
    schema = StructType()
    for field in VIDEO_FIELDS:
        *parents, leaf_name = field.item_path.split(".")
        struct = schema
        for parent in parents:
            if parent not in struct.names:
                struct.add(parent, StructType())
            struct = struct[parent].dataType
        struct.add(leaf_name, field.kind)
    return schema


ITEM = _item_schema()

VIDEO = record(**{field.name: field.kind for field in VIDEO_FIELDS})

COUNTRY_ENTRY = record(entry_id=BIGINT, country_code=TEXT)

PAGE_REQUEST = record(
    request_id=BIGINT,
    run_id=BIGINT,
    extract_date=DATE,
    country_code=TEXT,
    page_token=TEXT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
    error=TEXT,
)

SNAPSHOT_DOCUMENT = record(
    country_code=TEXT, extract_date=TEXT, videos=ArrayType(VIDEO)
)

SNAPSHOT = StructType(
    record(object_key=TEXT, written_at=TIMESTAMP).fields + SNAPSHOT_DOCUMENT.fields
)

FACT = record(
    country_code=TEXT,
    extract_date=DATE,
    allowed_regions=TEXT_LIST,
    blocked_regions=TEXT_LIST,
    caption=TEXT,
    category_id=TEXT,
    channel_id=TEXT,
    channel_name=TEXT,
    comment=BIGINT,
    definition=TEXT,
    description=TEXT,
    image_dimension=TEXT,
    video_duration=TEXT,
    license_status=BOOLEAN,
    likes=BIGINT,
    local_description=TEXT,
    local_title=TEXT,
    publish_time=TIMESTAMP,
    tags=TEXT_LIST,
    thumbnail_height=INT,
    thumbnail_url=TEXT,
    thumbnail_width=INT,
    title=TEXT,
    video_id=TEXT,
    views=BIGINT,
)

# The three array columns are stored as JSON strings in the warehouse.
WAREHOUSE_VIDEO = record(
    video_id=TEXT,
    title=TEXT,
    views=BIGINT,
    country_code=TEXT,
    extract_date=DATE,
    allowed_regions=TEXT,
    blocked_regions=TEXT,
    caption=TEXT,
    category_id=TEXT,
    channel_id=TEXT,
    channel_name=TEXT,
    comment=BIGINT,
    definition=TEXT,
    description=TEXT,
    image_dimension=TEXT,
    dislikes=BIGINT,
    video_duration=TEXT,
    favorite=TEXT,
    license_status=BOOLEAN,
    likes=BIGINT,
    live_status=TEXT,
    local_description=TEXT,
    local_title=TEXT,
    publish_time=TIMESTAMP,
    tags=TEXT,
    thumbnail_height=INT,
    thumbnail_url=TEXT,
    thumbnail_width=INT,
)

ENGAGEMENT_MEASURES = {
    "total_views": BIGINT,
    "views_on_average": DOUBLE,
    "total_likes": BIGINT,
    "likes_on_average": DOUBLE,
}

CHANNEL_SUMMARY = record(
    channel_name=TEXT, **ENGAGEMENT_MEASURES, total_videos_in_trends=BIGINT
)

COUNTRY_SUMMARY = record(country_code=TEXT, **ENGAGEMENT_MEASURES)
