"""Expressions for parsing chart service response bodies and extracting their videos."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlens.functions.json_text import from_strict_json, quote_decimals
from trendlens.schemas import ITEM, TEXT, TEXT_LIST, VIDEO_FIELDS, record

# Keep items as JSON strings at first so that one malformed item can't invalidate the whole page.
_PAGE_SCHEMA = record(nextPageToken=TEXT, items=TEXT_LIST)


def decode_page(body: Column) -> Column:
    """Parse a body into a struct of ``nextPageToken`` and ``items``; ``items`` is null for an invalid page."""
    return from_strict_json(quote_decimals(body), _PAGE_SCHEMA)


def items_to_videos(items: Column) -> Column:
    """Parse and flatten each item into a snapshot video struct; missing fields become null."""

    def flatten(item: Column) -> Column:
        columns = (
            reduce(getitem, field.item_path.split("."), item) for field in VIDEO_FIELDS
        )
        return F.struct(
            *(column.alias(field.name) for column, field in zip(columns, VIDEO_FIELDS))
        )

    return F.transform(
        F.transform(items, lambda item_json: F.from_json(item_json, ITEM)), flatten
    )


def item_ids(items: Column) -> Column:
    """Extract only the video IDs, which is much cheaper than parsing the full items."""
    return F.transform(
        items, lambda item_json: F.from_json(item_json, record(id=TEXT))["id"]
    )


def concat_ids(ids: Column) -> Column:
    """Join IDs with commas, replacing nulls with empty strings."""
    return F.array_join(ids, ",", "")


def select_video_fields(videos: Column, *field_names: str) -> Column:
    """Project a snapshot's video array to the given fields so that no others are read."""
    return F.arrays_zip(*(videos[name].alias(name) for name in field_names))


def video_count(videos: Column) -> Column:
    """Return the size of a snapshot's video array, or 0 if it is null. Reads only one nested field."""
    return F.coalesce(F.array_size(videos["video_id"]), F.lit(0)).cast("bigint")
