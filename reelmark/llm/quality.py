"""Document quality scoring with multiple-instance learning: each document is a bag of passages.

Labels are document-level. Attention pooling learns which passages determine the label, so a
low-quality passage is not averaged out by the surrounding text. Scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.arrays import Ragged
from reelmark.llm.attention import AttentionNetwork, fit_network
from reelmark.llm.documents import ROW_BYTES, select_id_and_text, sanitize_text
from reelmark.llm.passages import (
    FORM_FEATURES,
    PASSAGE_FEATURES,
    extract_passage_features,
)
from reelmark.llm.workers import sliced_udf
from reelmark.runtime.session import local_frame

MIN_ACCEPTED_SCORE = 0.3
_MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """An attention network with the mean and scale used to standardise its passage features."""

    network: AttentionNetwork
    centre: np.ndarray
    spread: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the document ``score`` (0 to 1) and per-passage ``attention`` weights.

        Null text is treated as empty, and empty text is scored as one passage with no words. Long
        texts are not truncated. The result depends only on the text.
        """
        udf = sliced_udf(self._assess, "struct<score: double, attention: array<float>>")
        return udf(sanitize_text(text))

    def _assess(self, texts: pa.Array) -> pa.Array:
        features, offsets = extract_passage_features(texts)
        bags = Ragged((features - self.centre) / self.spread, offsets)
        scores, weights = self.network.predict(bags)
        attention = Ragged(weights.astype(np.float32), offsets).to_lists()
        return pa.StructArray.from_arrays(
            [scores.round(9), attention], ["score", "attention"]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train on whole labelled documents, capped at ``max_documents`` and ``max_bytes`` of text.

    Documents are sampled by id hash, so training is deterministic. Null ids and labels other than
    0 and 1 are ignored, and multiple labels for one id are averaged. With no labelled documents,
    every score is 0.5. Other columns in both tables are ignored.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    labels = labels.select(F.col(id_col).cast("long"), F.col(label_col).cast("double"))
    labels = labels.toDF("doc_id", "label").where(F.col("label").isin(0, 1))
    sample = _sample_documents(texts, labels, max_documents, max_bytes)
    passages = sliced_udf(_flatten_passage_features, "array<float>")("text").alias(
        "passages"
    )
    features_df = texts.join(F.broadcast(sample), "doc_id").select(
        F.xxhash64("doc_id", "text").alias("place"), "label", passages
    )
    table = features_df.toArrow().sort_by("place")
    values, offsets = Ragged.of_lists(table["passages"].combine_chunks())
    features = values.reshape(-1, PASSAGE_FEATURES)

    # Leave vocabulary features at their small scale so that they need many labels to gain weight.
    mean = np.zeros(PASSAGE_FEATURES, np.float32)
    scale = np.ones(PASSAGE_FEATURES, np.float32)
    if len(features):
        mean = features.mean(axis=0)
        scale[:FORM_FEATURES] = (
            features[:, :FORM_FEATURES].std(axis=0) + _MIN_FEATURE_SCALE
        )
    bags = Ragged((features - mean) / scale, offsets // PASSAGE_FEATURES)
    return QualityModel(fit_network(bags, table["label"].to_numpy()), mean, scale)


def _sample_documents(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    sizes = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text") + ROW_BYTES))
    labelled = labels.groupBy("doc_id").avg("label").join(sizes, "doc_id")
    sampled_rows, remaining_bytes = [], max_bytes
    for doc_id, label, size in labelled.orderBy(F.xxhash64("doc_id")).head(
        max_documents
    ):
        if size <= remaining_bytes:
            sampled_rows.append((doc_id, label))
            remaining_bytes -= size
    return local_frame(texts.sparkSession, sampled_rows, "doc_id long, label double")


def _flatten_passage_features(texts: pa.Array) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    return Ragged(features.ravel(), offsets * PASSAGE_FEATURES).to_lists()
