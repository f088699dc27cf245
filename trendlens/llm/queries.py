"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import in_fold, read_corpus_table
from trendlens.llm.decontamination import LeakDetector
from trendlens.llm.jaccard import JaccardJoin
from trendlens.llm.language_model import LanguageModel
from trendlens.llm.packing import pack_pieces
from trendlens.llm.substrings import deduplicate_substrings
from trendlens.llm.tokenizing import tokenize_into_pieces, get_tokenizer_path
from trendlens.llm.toxicity import ToxicityModel
from trendlens.llm.url_filter import UrlFilter
from trendlens.llm.url_rules import ALLOW, BLOCK, Rule
from trendlens.llm.vector_index import find_nearest_neighbours
from trendlens.workspace import new_scratch_path

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate its most toxic sentence, holding out 25% from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_held_out = in_fold(2, folds=4)
    scored = ToxicityModel.train(
        docs.where(~is_held_out), labels.where(~is_held_out)
    ).score(docs)
    most_toxic = F.get(
        "offending",
        F.array_position("offending.score", F.array_max("offending.score")).cast("int")
        - 1,
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
        most_toxic["start"].alias("worst_start"),
        most_toxic["end"].alias("worst_end"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the closest matching item and its span."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    closest_match = F.get("leaks", 0)
    return (
        LeakDetector()
        .find(docs, benchmark)
        .select(
            "doc_id",
            (F.size("leaks") > 0).alias("contaminated"),
            F.size("leaks").alias("n_leaks"),
            *(
                closest_match[name].alias(name)
                for name in ("item_id", "distance", "start", "end")
            ),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a hash of the remaining text."""
    docs = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .fillna({"text": ""})
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = deduplicate_substrings(docs, window=13)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on 3-word shingles."""
    return JaccardJoin(shingle_words=3, threshold=0.9).groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its host's trust and distrust scores."""
    return UrlFilter(URL_RULES).judge(read_corpus_table(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences; return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(), SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, folds=5)
    model = LanguageModel.train(
        docs.where(~is_held_out), new_scratch_path(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )
