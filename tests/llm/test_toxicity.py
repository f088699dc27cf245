import math
import random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from trendlens.llm.toxicity import ToxicityModel

# Nonsense words used as placeholders for insults.
INSULTS = ["zorblat", "grumpkin", "snarfel"]
LABELS_SCHEMA = "doc_id long, toxic int"


def sentences(rng: random.Random, count: int) -> list[str]:
    return [
        " ".join(generate_words(rng, rng.randrange(3, 12), 300)) + rng.choice(".!?")
        for _ in range(count)
    ]


def make_labelled_corpus(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        doc_sentences = sentences(rng, rng.randrange(1, 30))
        if doc_id % 5 == 0:
            doc_sentences[-1] = f"{rng.choice(INSULTS)} {doc_sentences[-1]}"
        texts.append(" ".join(rng.sample(doc_sentences, len(doc_sentences))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1), (400, 1), (401, 0)]
    return documents(spark, texts + EDGE_CASE_TEXTS), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df, labels_df = make_labelled_corpus(spark)
    return ToxicityModel.train(
        with_conflicting_columns(docs_df, "toxic", "is_toxic"),
        with_conflicting_columns(labels_df, "text"),
    )


def test_locates_toxic_sentence_anywhere_in_long_text(spark, model):
    clean_text = " ".join(sentences(random.Random(1), 3000))
    texts = [
        clean_text,
        f"{clean_text} Ünï 3.5 GRUMPKIN, again! {clean_text}",
        f"{clean_text}\nsnarfel",
    ]
    rows = model.score(documents(spark, texts)).collect()
    assert [row.is_toxic for row in rows] == [False, True, True]
    toxic_sentences = [
        [row.text[span.start : span.end] for span in row.offending] for row in rows
    ]
    assert toxic_sentences == [[], ["Ünï 3.5 GRUMPKIN, again"], ["snarfel"]]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    text = " ".join([*sentences(random.Random(2), 5), "zorblat.", "a snarfel!"])
    (row,) = model.score(documents(spark, [text]), threshold=0).collect()
    assert len(row.offending) == 7
    assert 1 - row.toxicity == pytest.approx(
        math.prod(1 - span.score for span in row.offending), rel=1e-4
    )


def test_edge_case_rows_are_non_toxic_and_pass_through(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "hello"), (3, "one")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (99, "zorblat")]),
        "toxicity",
        "row",
        "is_toxic",
    )
    assert model.keep_clean(docs_df).collect() == [
        (*row, "extra", "extra", "extra") for row in rows
    ]
    assert [row.toxicity for row in model.score(docs_df).take(3)] == [0.0, 0.0, 0.0]
    assert model.score(documents(spark, [])).collect() == []


def test_model_fits_with_small_sample_size(spark):
    model = ToxicityModel.train(*make_labelled_corpus(spark), sample_size=250)
    assert [
        row.is_toxic
        for row in model.score(documents(spark, [*INSULTS, "hello"])).collect()
    ] == [1, 1, 1, 0]


def test_model_trained_without_labels_keeps_all_documents(spark):
    docs_df = documents(spark, ["zorblat", None])
    assert (
        ToxicityModel.train(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
        .keep_clean(docs_df)
        .count()
        == 2
    )
