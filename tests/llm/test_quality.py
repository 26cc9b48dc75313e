"""Tests for the quality classifier: gradients, attention weights and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmark.llm import queries
from reelmark.llm.arrays import Ragged, lengths_to_offsets
from reelmark.llm.attention import AttentionNetwork
from reelmark.llm.passages import PASSAGE_WORDS, extract_passage_features
from reelmark.llm.quality import train_quality_model
from reelmark.runtime.session import local_frame
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import rows_of

LABELS_SCHEMA = "doc_id long, quality int"
PASSAGES = 8


def document(key: int) -> tuple[str, int | None]:
    """Return synthetic text and the index of its corrupted passage (None for even keys)."""
    words = generate_text(key, PASSAGES * PASSAGE_WORDS).split()
    corrupted_index = random.Random(key).randrange(PASSAGES) if key % 2 else None
    marked_words = (
        word + "$$" * (i // PASSAGE_WORDS == corrupted_index)
        for i, word in enumerate(words)
    )
    return " ".join(marked_words), corrupted_index


@pytest.fixture(scope="module")
def training(spark):
    docs_df = local_frame(
        spark, [(doc_id, document(doc_id)[0]) for doc_id in range(120)], DOCS_SCHEMA
    )
    return docs_df, local_frame(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(120)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training)


def assess(frame, model, texts: list) -> list[dict]:
    docs_df = frame([(text, "taken") for text in texts], "text string, score string")
    return (
        docs_df.withColumn("score", model.assess("text")).toArrow()["score"].to_pylist()
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(4, 3), 3, (3, 2), (3, 2), 2, 3, 1]
    network = AttentionNetwork(*(rng.normal(size=shape) for shape in shapes))
    bags = Ragged(rng.normal(size=(9, 4)), lengths_to_offsets([1, 5, 3]))
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.predict(bags)[0])).mean()

    for weights, gradients in zip(network, network.gradient(bags, labels)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_attention_locates_corrupted_passage_from_document_labels(frame, model):
    texts, corrupted_indices = zip(*map(document, range(200, 260)))
    for prediction, corrupted_index in zip(
        assess(frame, model, texts), corrupted_indices
    ):
        assert sum(prediction["attention"]) == pytest.approx(1)
        assert (prediction["score"] > 0.5) == (corrupted_index is None)
        assert (
            corrupted_index is None
            or np.argmax(prediction["attention"]) == corrupted_index
        )


def test_passages_cover_full_text_regardless_of_batching():
    texts = [
        generate_text(1, 1000),
        "",
        "one",
        generate_text(2, PASSAGE_WORDS + 1),
        " ",
    ]
    batched = extract_passage_features(pa.array(texts))
    assert batched.lengths.tolist() == [16, 1, 1, 2, 1]
    unbatched = [extract_passage_features(pa.array([text])).values for text in texts]
    assert np.array_equal(batched.values, np.vstack(unbatched))


def test_scores_edge_case_long_and_duplicate_texts(frame, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "z" * 10**6]
    scores = [prediction["score"] for prediction in assess(frame, model, texts * 2)]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert scores[: len(texts)] == scores[len(texts) :]
    assert assess(frame, model, []) == []


def test_training_is_unaffected_by_invalid_labels_and_partitioning(
    frame, training, model
):
    docs_df, labels_df = training
    docs_df = docs_df.union(frame([(None, "a"), (500, None)], DOCS_SCHEMA)).withColumn(
        "label", F.lit("x")
    )
    labels_df = labels_df.union(labels_df).union(
        frame([(None, 1), (500, None), (3, 7), (999, 0)], LABELS_SCHEMA)
    )
    retrained_model = train_quality_model(
        docs_df.repartition(5), labels_df.withColumn("text", F.lit(1))
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_scores_default_to_one_half_without_training_data(frame, training):
    docs_df, labels_df = training
    for untrained_model in (
        train_quality_model(docs_df, frame([], LABELS_SCHEMA)),
        train_quality_model(frame([], DOCS_SCHEMA), labels_df),
        train_quality_model(docs_df, labels_df, max_bytes=100),
    ):
        assert [
            prediction["score"]
            for prediction in assess(frame, untrained_model, ["a", None])
        ] == [0.5, 0.5]


def test_query_accuracy_on_held_out_labels(spark, table_folder):
    data_dir = table_folder("sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(rows_of(held_out_df.groupBy("quality").avg("predicted")))
    assert positive_rates[0] < 0.05
    assert positive_rates[1] > 0.99
