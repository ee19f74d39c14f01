"""Document quality by supervised subword embeddings.

Each hashed word and character n-gram has a learned vector. A document is the
average of its vectors, and a softmax over two outputs gives the probability of
either label. Vectors and outputs are learned together by gradient descent in
numpy on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.grams import ROWS, Adagrad, Grams, labelled_sample, sigmoid
from fleetlens.llm.words import slices

#: Text scored at a time, in bytes. Grams take about 200 times that.
SLICE_BYTES = 1 << 19
#: Labelled rows that are learned from, at most.
TRAINING_ROWS = 4000


@dataclass
class QualityModel:
    """What scoring needs: per gram, how its vector moves the log odds of label 1."""

    odds: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(Grams(texts).means(self.odds)[:, 0] + self.bias)


def train(texts: pa.Array, labels: np.ndarray, size: int = 6, passes: int = 3, batch: int = 100,
          rate: float = 0.1) -> QualityModel:
    """Learn vectors of ``size`` numbers and the softmax over them.

    Without rows of both labels there is nothing to learn: every score is then
    the share of label 1, or one half without rows.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = np.array([0.0, np.log(share / (1 - share))])
    rng = np.random.default_rng(11)
    vectors = rng.normal(0, 0.1, (ROWS, size))
    outputs = rng.normal(0, 0.5, (size, 2))
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros((ROWS, 1)), float(bias[1]))
    steps = [Adagrad(x.shape, rate) for x in (vectors, outputs, bias)]
    for _ in range(passes):
        for start in range(0, len(labels), batch):
            grams, truth = Grams(texts.slice(start, batch)), labels[start:start + batch]
            means = grams.means(vectors)
            logits = means @ outputs + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(truth)), truth] -= 1
            error /= len(truth)
            by_vectors = grams.gradient(error @ outputs.T)
            steps[1].step(outputs, means.T @ error)
            steps[2].step(bias, error.sum(0))
            steps[0].step(vectors, by_vectors)
    return QualityModel((vectors @ (outputs[:, 1] - outputs[:, 0]))[:, None], float(bias[1] - bias[0]))


def score(docs: DataFrame, model: QualityModel, least: float = 0.0) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 by the whole text.

    A text without words (null, empty, blank) gets the share of label 1. Rows that
    score below ``least`` are left out where they are scored, so that their texts go no
    further. All columns are kept; one already named ``score`` is replaced.
    """
    kept = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                scores = shared.value.scores(part.column("text"))
                yield pa.record_batch([*part.columns, pa.array(scores)], [*part.schema.names, "score"]).filter(
                    pa.array(scores >= least))

    return kept.mapInArrow(run, kept.select("*", F.lit(0.0).alias("score")).schema)


def fold(id_column: str = "doc_id") -> F.Column:
    """0 to 4 by the CRC of an id, to hold rows out of training."""
    return F.crc32(F.col(id_column).cast("string")) % 5


def train_on_tables(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """The model learned from labelled rows outside fold 0."""
    return train(*labelled_sample(docs, labels.filter(fold() != 0), "quality", rows))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; those in fold 0 were not learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train_on_tables(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
