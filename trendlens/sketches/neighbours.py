"""Approximate nearest neighbours of each channel, by Jaccard similarity of tag sets.

A popular tag is shared by a large fraction of channels, so comparing all pairs that share a tag is quadratic.
Instead, channels are sorted by their smallest tag hashes, which similar sets tend to share, and
scored exactly within short runs of consecutive rows. This is banded MinHash with oversized buckets
split by the next hash, so similarity within a run rises with the number of channels. More bands,
each with its own hash function, are added until the result converges.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.measures import total
from trendlens.operators.facts import explode_distinct_tags
from trendlens.operators.joins import look_up
from trendlens.operators.ranking import number_rows, top_k
from trendlens.sources.dataset import read_facts
from trendlens.workspace import materialize, materialize_as_table

_BANDS_PER_PASS = 6
_TAGS_PER_BATCH = 8192


def closest_channels(
    facts: DataFrame, k: int = 5, run_length: int = 512, tolerance: float = 0.02
) -> DataFrame:
    """Return up to ``k`` neighbours per channel. Similarities are exact, but a true neighbour may be missed.

    Stops after the first pass whose relative improvement in total similarity is at most ``tolerance``.
    """
    channels = materialize(_tag_sets(facts))
    best = None
    score = 0.0
    for first_band in count(0, _BANDS_PER_PASS):
        scored = _score_candidates_in_runs(
            channels, range(first_band, first_band + _BANDS_PER_PASS), k, run_length
        )
        scored = scored if best is None else scored.unionByName(best.drop("place"))
        best = top_k(
            scored.distinct(),
            ["channel_id"],
            [F.desc("similarity"), "other_channel_id"],
            k,
        )
        best = materialize_as_table(best)
        previous_score = score
        score = best.agg(total("similarity")).first()[0]
        if score <= previous_score * (1 + tolerance):
            return best.select("channel_id", "place", "other_channel_id", "similarity")


def _tag_sets(facts: DataFrame) -> DataFrame:
    """Return each channel's tag set ``size`` and shared ``tags``, dropping channels that share no tags."""
    channel_tags = explode_distinct_tags(facts, "channel_id")
    shared_tags = F.collect_list(F.when(F.col("count") > 1, F.col("tag")))
    return (
        look_up(channel_tags, channel_tags.groupBy("tag").count(), ["tag"])
        .groupBy("channel_id")
        .agg(F.count("*").alias("size"), shared_tags.alias("tags"))
        .where(F.size("tags") > 0)
    )


def _score_candidates_in_runs(
    channels: DataFrame, bands: range, k: int, run_length: int
) -> DataFrame:
    hashes = F.sort_array(F.transform("tags", lambda tag: F.xxhash64("band", tag)))
    banded = channels.withColumn("band", F.explode(F.lit(list(bands)))).withColumn(
        "hashes", hashes
    )
    numbered = number_rows(banded, ["band", "hashes", "size", "channel_id"])
    runs = numbered.select(
        "channel_id", "size", "tags", F.expr(f"position DIV {run_length}").alias("run")
    )
    schema = "channel_id string, other_channel_id string, similarity double"
    return runs.groupBy("run").applyInArrow(lambda run: _nearest_in_run(run, k), schema)


def _nearest_in_run(run: pa.Table, k: int) -> pa.Table:
    """Return each channel's ``k`` nearest neighbours in a run. A run spanning bands may have duplicate channels."""
    run = run.sort_by("channel_id")
    ids = run["channel_id"].combine_chunks().dictionary_encode()
    run = run.take(np.unique(ids.indices.to_numpy(), return_index=True)[1])
    tag_lists = run["tags"].combine_chunks()
    sizes = run["size"].to_numpy()
    rows = tag_lists.value_parent_indices().to_numpy()
    tags = tag_lists.flatten().dictionary_encode().indices.to_numpy()
    intersection = np.zeros((len(sizes), len(sizes)))
    for offset in range(0, tags.max() + 1, _TAGS_PER_BATCH):
        in_batch = (tags >= offset) & (tags < offset + _TAGS_PER_BATCH)
        has_tag = np.zeros((len(sizes), tags[in_batch].max() + 1 - offset), np.float32)
        has_tag[rows[in_batch], tags[in_batch] - offset] = 1
        intersection += has_tag @ has_tag.T
    np.fill_diagonal(intersection, 0)
    similarity = intersection / (sizes[:, None] + sizes - intersection)

    channel_indices = np.arange(len(sizes))
    results = []
    for _ in range(k):
        nearest = similarity.argmax(axis=1)
        scores, similarity[channel_indices, nearest] = (
            similarity[channel_indices, nearest],
            0,
        )
        pairs = {
            "channel_id": ids.dictionary,
            "other_channel_id": ids.dictionary.take(nearest),
        }
        results.append(pa.table({**pairs, "similarity": scores}).filter(scores > 0))
    return pa.concat_tables(results)


def approx_similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's five most similar channels, based on the tags of their trending videos.

    Channels without tags are omitted. Ties are broken by ascending channel id.
    """
    return closest_channels(read_facts(spark, data_dir))
