"""Extract each video's set of terms for the text models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import tag_set, words
from trendlens.operators.facts import filter_not_null
from trendlens.operators.joins import look_up
from trendlens.workspace import materialize_as_table

TAG_PREFIX = "#"


def video_terms(facts: DataFrame, *text_columns: str) -> DataFrame:
    """Return one row per video and distinct ``term``: words from ``text_columns`` and prefixed tags."""
    return explode_terms(term_lists(facts, *text_columns))


def term_lists(facts: DataFrame, *text_columns: str) -> DataFrame:
    """Return each video's terms as ``terms`` arrays, which join by video much faster than one row per term.

    A video whose text was edited has multiple disjoint arrays.
    """
    tags = F.transform(tag_set("tags"), lambda tag: F.concat(F.lit(TAG_PREFIX), tag))
    terms = F.flatten(F.array_compact(F.array(*map(words, text_columns), tags)))
    versions = (
        filter_not_null(facts, "video_id")
        .select("video_id", *text_columns, "tags")
        .distinct()
    )
    term_arrays = materialize_as_table(
        versions.select("video_id", F.array_distinct(terms).alias("terms"))
    )
    edited_ids = materialize_as_table(
        term_arrays.groupBy("video_id").count().where("count > 1").drop("count")
    )
    merged_terms = explode_terms(
        look_up(term_arrays, edited_ids, ["video_id"])
    ).distinct()
    return look_up(term_arrays, edited_ids, ["video_id"], "left_anti").union(
        merged_terms.select("video_id", F.array("term"))
    )


def explode_terms(term_arrays: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per ``term``, keeping all other columns."""
    return term_arrays.withColumn("term", F.explode("terms")).drop("terms")
