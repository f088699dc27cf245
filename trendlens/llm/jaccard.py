"""Exact Jaccard similarity self-join of documents on word shingles, using prefix filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Each document's shingles are sorted by ascending document frequency. Two similar documents must then
share a shingle in their short *prefixes*, so only prefixes are joined. The length, positional and suffix
filters prune most candidate pairs within the join, and the rest are verified once against the text.

Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle length yields
one shingle of all its words. Null or empty texts have no shingles and match nothing; rows with a null
``doc_id`` also match nothing. Duplicate rows get the same result, and different texts with the same id
may merge their groups. Only ``doc_id`` and ``text`` are read. Empty input produces empty output.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrays import KeySet, Records, sizes_to_offsets, distinct, hash_rows
from trendlens.llm.corpus import stored
from trendlens.llm.shards import SHARD_BYTES, Shards
from trendlens.llm.words import LOWER_CASE, Words, ngram_hashes
from trendlens.operators.graphs import connected_components
from trendlens.operators.joins import look_up
from trendlens.operators.ranking import first_per_key

_PROFILE_SCHEMA = (
    "doc_id long, size long, fingerprint binary, unshared long, "
    "prefix array<long>, suffix array<long>, text string"
)
_SUFFIX_PARTS = 512


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    The other settings only affect partitioning. To limit skew, a frequent prefix shingle is joined in
    tiles of ``tile_size`` documents per side.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_size: int = 1024
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1"
            )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all linked pairs of equivalence classes, and the class membership of each document.

        Documents with identical shingle sets form a class. Pairs have ``a`` < ``b``, the ``shared``
        shingle count and the ``jaccard`` similarity. Members have ``doc_id``, ``n_shingles`` and
        ``class_id``, the smallest id in the class.
        """
        members, classes = self._classes(docs)
        entries = _build_prefix_index(classes).withColumns(
            {"group": F.col("doc_id"), "is_led": F.lit(False)}
        )
        return (
            self._verified(self._pairs_across_groups(entries).drop("groups"), classes),
            members,
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's smallest id).

        A large cluster of near-duplicates has quadratically many links, but few are needed to connect it.
        The first pass therefore compares each document with only one leader per prefix shingle. The second
        pass joins all pairs that are still in different components, so no connection is missed.
        """
        members, classes = self._classes(docs)
        entries = _build_prefix_index(classes)
        leader_pairs = stored(self._pairs_with_leaders(entries))
        initial_components = connected_components(
            self._verified(leader_pairs, classes).select("a", "b")
        )

        entries = _relabel(
            _relabel(entries, "doc_id", initial_components, "group"),
            "leader",
            initial_components,
            "leader",
        )
        entries = stored(
            entries.withColumn("is_led", F.col("group") == F.col("leader"))
        )
        unverified_pairs = self._pairs_across_groups(entries).join(
            leader_pairs, ["a", "b"], "left_anti"
        )
        merged_components = connected_components(
            self._verified(unverified_pairs, classes).select("groups.*")
        )

        members = _relabel(members, "class_id", initial_components, "component_id")
        return _relabel(
            members, "component_id", merged_components, "component_id"
        ).drop("class_id")

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the rows with each group's smallest id. Duplicate rows are kept once."""
        duplicate_ids = (
            self.groups(docs)
            .where(F.col("doc_id") != F.col("component_id"))
            .select("doc_id")
        )
        canonical_docs = docs.join(stored(duplicate_ids), "doc_id", "left_anti").select(
            "doc_id", F.xxhash64("text").alias("content"), F.struct("*").alias("row")
        )
        return first_per_key(
            canonical_docs, ["doc_id", "content"], [F.xxhash64(F.to_json("row"))]
        ).select("row.*")

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _classes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's class, and the profile of each class with a shared shingle in its prefix."""
        rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        shards = Shards(rows, self.shard_bytes)
        frequencies = shards.totals(
            partial(_emit_shingle_counts, self.shingle_words, shards.short_key_mask),
            ["key"],
            {"docs": np.add},
            lambda _, totals: totals["docs"] > 1,
        )
        build_profiles = partial(
            _build_profiles, self.shingle_words, self._ratio, shards.short_key_mask
        )
        profiles = stored(
            shards.apply(build_profiles, _PROFILE_SCHEMA, known=frequencies)
        )

        candidates = profiles.where(
            (F.size("prefix") > 0) & F.col("doc_id").isNotNull()
        )
        classes = stored(first_per_key(candidates, ["fingerprint"], ["doc_id"]))
        class_lookup = classes.select("fingerprint", F.col("doc_id").alias("first"))
        class_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
        members = look_up(profiles, class_lookup, ["fingerprint"], "left")
        return (
            members.select(
                "doc_id", F.col("size").alias("n_shingles"), class_id.alias("class_id")
            ),
            classes,
        )

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        numerator, denominator = self._ratio
        return overlap * (numerator + denominator) >= (size + other_size) * numerator

    def _passes_filters(self, x: Column, y: Column) -> Column:
        """Check whether two prefix entries' documents can match, assuming this is their first common shingle."""
        numerator, denominator = self._ratio
        sizes = x["size"], y["size"]
        length_filter = F.least(*sizes) * denominator >= F.greatest(*sizes) * numerator
        positional_filter = self._is_enough(
            F.least(x["remaining"], y["remaining"]), *sizes
        )
        # A suffix bucket whose size parity differs has at least one shingle that is in only one document.
        parity_mismatches = sum(
            F.bit_count(x["suffix"][word].bitwiseXOR(y["suffix"][word]))
            for word in range(_SUFFIX_PARTS // 64)
        )
        total_suffix_size = x["size"] - x["unshared"] + y["size"] - y["unshared"]
        suffix_filter = self._is_enough(
            F.shiftright(total_suffix_size - parity_mismatches, 1), *sizes
        )
        return length_filter & positional_filter & suffix_filter

    def _pairs_with_leaders(self, entries: DataFrame) -> DataFrame:
        is_leader = F.col("doc_id") == F.col("leader")
        followers = entries.where(~is_leader).select(
            "shingle", F.struct("*").alias("x")
        )
        leaders = entries.where(is_leader).select("shingle", F.struct("*").alias("y"))
        pairs = look_up(followers, leaders, ["shingle"]).where(
            self._passes_filters(F.col("x"), F.col("y"))
        )
        return pairs.select(*_ordered_pair("doc_id")).distinct()

    def _pairs_across_groups(self, entries: DataFrame) -> DataFrame:
        """Return cross-group candidate pairs. Entries in their leader's group are never joined to each other."""
        posting_stats = entries.groupBy("shingle").agg(
            F.ceil(F.count_if(~F.col("is_led")) / self.tile_size).alias("rows"),
            F.ceil(F.count("*") / self.tile_size).alias("columns"),
            F.min("size").alias("least_size"),
        )
        entries = look_up(
            entries, posting_stats.where(F.col("rows") > 0), ["shingle"]
        ).where(self._is_enough(F.col("remaining"), F.col("size"), F.col("least_size")))

        def assign_tiles(
            df: DataFrame, alias: str, salt_col: str, replica_col: str
        ) -> DataFrame:
            return df.select(
                "shingle",
                F.pmod(F.xxhash64("doc_id"), F.col(salt_col)).alias(salt_col),
                F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)).alias(
                    replica_col
                ),
                F.struct(
                    "doc_id",
                    "group",
                    "is_led",
                    "size",
                    "remaining",
                    "unshared",
                    "suffix",
                ).alias(alias),
            )

        x, y = F.col("x"), F.col("y")
        return (
            assign_tiles(entries.where(~F.col("is_led")), "x", "rows", "columns")
            .join(
                assign_tiles(entries, "y", "columns", "rows"),
                ["shingle", "rows", "columns"],
            )
            .where(
                (x["group"] != y["group"]) & (y["is_led"] | (x["doc_id"] < y["doc_id"]))
            )
            .where(self._passes_filters(x, y))
            .select(
                *_ordered_pair("doc_id"),
                F.struct(*_ordered_pair("group")).alias("groups"),
            )
            .distinct()
        )

    def _verified(self, pairs: DataFrame, classes: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, comparing actual shingles rather than hashes."""
        shingle_words = self.shingle_words

        @F.arrow_udf("long")
        def shared_shingles(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
            text_pairs = zip(texts_a.cast(pa.binary()), texts_b.cast(pa.binary()))
            set_pairs = (
                [_build_shingle_set(text.as_py(), shingle_words) for text in pair]
                for pair in text_pairs
            )
            return pa.array(
                [len(set_a & set_b) for set_a, set_b in set_pairs], pa.int64()
            )

        pairs_with_text = pairs
        for side in "ab":
            texts = classes.select("doc_id", "text", "size").toDF(
                side, f"text_{side}", f"size_{side}"
            )
            pairs_with_text = look_up(pairs_with_text, texts, [side])
        # Mark the UDF nondeterministic so the optimiser doesn't inline it into the filter and run it twice.
        overlap_expr = shared_shingles.asNondeterministic()("text_a", "text_b")
        overlap = F.col("shared")
        sizes = (F.col("size_a"), F.col("size_b"))
        return (
            pairs_with_text.withColumn("shared", overlap_expr)
            .where(self._is_enough(overlap, *sizes))
            .select(
                *pairs.columns,
                overlap,
                (overlap / (sum(sizes) - overlap)).alias("jaccard"),
            )
        )


def with_link_counts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other rows each row links to, to the :meth:`JaccardJoin.links` members."""
    class_sizes = (
        members.where(F.col("class_id").isNotNull()).groupBy("class_id").count()
    )
    symmetric_pairs = (
        pairs.select("a", "b").union(pairs.select("b", "a")).toDF("linked", "class_id")
    )
    link_counts = (
        class_sizes.withColumn("count", F.col("count") - 1)
        .union(look_up(symmetric_pairs, class_sizes, ["class_id"]).drop("class_id"))
        .groupBy("class_id")
        .agg(F.sum("count").alias("n_links"))
    )
    return look_up(members, link_counts, ["class_id"], "left").fillna({"n_links": 0})


def _ordered_pair(field: str) -> list[Column]:
    endpoints = F.col("x")[field], F.col("y")[field]
    return [F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")]


def _relabel(
    df: DataFrame, node_col: str, components: DataFrame, label_col: str
) -> DataFrame:
    """Set ``label_col`` to the component of ``node_col``, defaulting to the node's own id."""
    labelled = look_up(df, components.toDF(node_col, "component"), [node_col], "left")
    return labelled.withColumn(label_col, F.coalesce("component", node_col)).drop(
        "component"
    )


def _build_prefix_index(classes: DataFrame) -> DataFrame:
    """Build an inverted index with one row per class and prefix shingle that can be a pair's first match.

    Among shingles with identical posting lists, only the earliest qualifies. ``remaining`` counts the
    class's shingles from this position on, and ``leader`` is the class where the shingle appears earliest.
    """
    position = F.col("unshared") + F.col("index")
    entries = classes.select(
        "*", F.posexplode("prefix").alias("index", "shingle")
    ).select("shingle", "doc_id", "size", position.alias("position"))
    posting_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("classes"),
        F.struct(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "doc_id")) for seed in (0, 1))
        ).alias("members"),
        F.min("position").alias("earliest"),
    )
    earliest_shingles = (
        posting_stats.where(F.col("classes") > 1)
        .groupBy("members")
        .agg(
            F.min_by("shingle", "earliest").alias("shingle"),
            F.min("earliest").alias("earliest"),
        )
    )
    entries = stored(entries.join(earliest_shingles.drop("members"), "shingle"))
    leaders = entries.where(F.col("position") == F.col("earliest")).groupBy("shingle")
    entries = look_up(
        entries, leaders.agg(F.min("doc_id").alias("leader")), ["shingle"]
    )
    entries = entries.join(
        classes.select("doc_id", "size", "unshared", "suffix"), ["doc_id", "size"]
    )
    return stored(
        entries.withColumn("remaining", F.col("size") - F.col("position")).drop(
            "earliest"
        )
    )


def _build_shingle_set(text: bytes, length: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(length, len(words))))))


def _hash_shingles(docs: pa.Table, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each document."""
    words = Words.of(docs["text"].combine_chunks(), LOWER_CASE)
    hashes = words.hashes()
    keys = ngram_hashes(hashes, length)
    bounds = words.bounds.tolist()
    return [
        (
            distinct(keys[start : end - length + 1])
            if end - start >= length
            else hash_rows([ngram_hashes(hashes[start:end], max(end - start, 1))])
        )
        for start, end in zip(bounds, bounds[1:])
    ]


def _emit_shingle_counts(
    length: int, key_mask: int, docs: pa.Table, _: Records
) -> Records:
    keys = np.concatenate(_hash_shingles(docs, length)) & key_mask
    return {"key": keys, "docs": np.ones(len(keys), np.int64)}


def _build_profiles(
    length: int,
    ratio: tuple[int, int],
    key_mask: int,
    docs: pa.Table,
    frequencies: Records,
) -> pa.Table:
    """Compute the per-document fields used by the candidate filters.

    In ascending frequency order, the ``unshared`` shingles unique to a document come first, and
    ``prefix`` lists the rest of the prefix. All shingles after the unshared ones are bucketed into fixed
    hash ranges, and ``suffix`` stores one bit per bucket: the parity of its size. Truncated keys can only
    overestimate a frequency, and do so consistently across documents, so they cause no false negatives.
    """
    numerator, denominator = ratio
    shingle_sets = _hash_shingles(docs, length)
    sizes = np.array([len(keys) for keys in shingle_sets])
    keys = np.concatenate(shingle_sets)
    shared_indices, frequency_indices = KeySet(frequencies["key"]).find(keys & key_mask)
    keys, counts = keys[shared_indices], frequencies["docs"][frequency_indices]
    bounds = np.searchsorted(shared_indices, sizes_to_offsets(sizes))
    unshared_counts = sizes - np.diff(bounds)
    prefix_sizes = (
        np.minimum(sizes * (denominator - numerator) // denominator + 1, sizes)
        - unshared_counts
    )

    prefixes = [keys[:0]] * len(shingle_sets)
    suffixes = [None] * len(shingle_sets)
    for doc_index in np.flatnonzero(prefix_sizes > 0):
        doc_slice = slice(bounds[doc_index], bounds[doc_index + 1])
        prefixes[doc_index] = keys[doc_slice][
            np.argsort(counts[doc_slice], kind="stable")[: prefix_sizes[doc_index]]
        ]
        bucket_sizes = np.bincount(
            keys[doc_slice] // (2**63 // _SUFFIX_PARTS), minlength=_SUFFIX_PARTS
        )
        suffixes[doc_index] = np.packbits(bucket_sizes % 2).view(np.int64)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": sizes,
            "fingerprint": [
                hashlib.blake2b(keys, digest_size=16).digest() for keys in shingle_sets
            ],
            "unshared": unshared_counts,
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "suffix": pa.array(suffixes, pa.list_(pa.int64())),
            "text": docs["text"].take(
                pa.array(np.arange(len(shingle_sets)), mask=prefix_sizes <= 0)
            ),
        }
    )
