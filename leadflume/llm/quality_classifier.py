"""Document quality classifier: a calibrated MLP over random-indexing word vectors pooled per document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.llm.network import MLPClassifier, fit_mlp
from leadflume.llm.sampling import bounded_sample
from leadflume.llm.tasks import Columns, build_text_udf_columns
from leadflume.llm.word_vectors import WordVectors, learn_word_vectors
from leadflume.operators.joins import lookup_dimension
from leadflume.sources.scratch import materialize


@dataclass(frozen=True)
class QualityClassifier:
    """Word vectors and network used for scoring. The model is a few megabytes regardless of corpus size."""

    vectors: WordVectors
    network: MLPClassifier

    def predict(self, texts: pa.Array) -> Columns:
        """Return the probability of quality 1 and the predicted label for each text."""
        scores = self.network.probabilities(self.vectors.pool(texts))
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    vectors: WordVectors | None = None,
) -> QualityClassifier:
    """Train on at most `sample_size` labelled documents, learning word vectors from all `docs` unless provided.

    `labels` has a `doc_id` and a `quality` of 0 or 1; rows with a null or any other value are ignored. Conflicting
    labels for a document are averaged, and duplicate documents count once. The result is independent of row order
    and partitioning.
    """
    vectors = vectors or learn_word_vectors(docs)
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).where(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("target"))
    sampled_targets = materialize(bounded_sample(targets, sample_size))
    examples = lookup_dimension(
        docs.select("doc_id", "text"), sampled_targets, "doc_id", "inner"
    )

    def extract_features(texts: pa.Array) -> Columns:
        return {"features": [row.tobytes() for row in vectors.pool(texts)]}

    featurized = (
        examples.withColumns(
            build_text_udf_columns(
                docs.sparkSession, extract_features, "features binary"
            )
        )
        .drop("text")
        .distinct()
    )
    rows = featurized.orderBy(F.hash("doc_id"), "doc_id", "features").take(sample_size)
    features = np.frombuffer(
        b"".join(row.features for row in rows), np.float32
    ).reshape(-1, vectors.pooled_width)
    return QualityClassifier(
        vectors, fit_mlp(features, np.array([row.target for row in rows]))
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add `score` (the probability of quality 1) and `predicted`, computed from `text` alone without a shuffle.

    `predicted` is 1 when the score is at least 0.5. Null, empty and blank texts pool to the zero vector and get the
    same score. Long texts are not truncated and need about 35 bytes of task memory per character. Identical texts get
    identical scores, existing columns with the same names are overwritten, and empty input produces empty output.
    """
    return docs.withColumns(
        build_text_udf_columns(
            docs.sparkSession, classifier.predict, "score double, predicted int"
        )
    )
