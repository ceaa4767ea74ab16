"""A quality classifier: a factorisation machine over words, structure and metadata.

Each document has hashed words, structure statistics sorted into bins, and
categories from its metadata. The model holds a weight and a short vector for
each feature; the product of two features' vectors weighs their pair. The sum
over all pairs is half the square of the summed vectors less the sum of their
squares, so a score takes time in proportion to the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.batches import group_starts, slices
from stationflow.llm.words import find_words, word_hashes

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Scores from here on count as good.
THRESHOLD = 0.3

_WORD_FEATURES = 1 << 16
_CATEGORY_FEATURES = 1 << 12
_BINS = 16
_RANK = 8
#: Kinds of bytes: capitals, other letters, digits, line ends, everyday punctuation, other signs, non-ASCII text.
_KINDS = np.full(256, 5, np.uint8)
_KINDS[[9, 11, 12, 13, 32]] = 7
_KINDS[10] = 3
_KINDS[[*b".,;:'\"!?()-"]] = 4
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123], _KINDS[128:] = 2, 0, 1, 6
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STATISTICS = 13
_FEATURES = _WORD_FEATURES + _CATEGORY_FEATURES + _STATISTICS * _BINS


class Features(NamedTuple):
    """Sparse rows: features, their values and where each row begins. No row is empty."""

    index: np.ndarray
    value: np.ndarray
    starts: np.ndarray


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, rows: Features) -> np.ndarray:
        vectors = self.vectors[rows.index] * rows.value[:, None]
        summed = np.add.reduceat(vectors, rows.starts)
        linear = np.add.reduceat(self.weights[rows.index] * rows.value, rows.starts)
        return self.bias + linear + 0.5 * ((summed**2).sum(1) - np.add.reduceat((vectors**2).sum(1), rows.starts))


def _per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def extract(batch: pa.RecordBatch) -> Features:
    """Features of the rows' text and categories."""
    words = find_words(batch.column("text"))
    hashes, row = word_hashes(words._replace(data=_LOWER[words.data])), words.row_of_word()
    n_rows, n_words = len(batch), np.diff(words.first)

    keys, counts = np.unique(row << 32 | (hashes % np.uint64(_WORD_FEATURES)).astype(np.int64), return_counts=True)
    word_row = keys >> 32
    distinct = np.bincount(word_row, minlength=n_rows)
    most = np.zeros(n_rows, np.int64)
    if len(keys):
        starts = group_starts(word_row)
        most[word_row[starts]] = np.maximum.reduceat(counts, starts)
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])

    size = np.diff(words.offsets)
    kinds = _KINDS[words.data]
    kind = [_per_row(kinds == k, words.offsets) for k in range(7)]
    letters = kind[0] + kind[1]
    shares = [(kind[0], letters), *((kind[k], size) for k in range(2, 7)), (distinct, n_words), (most, n_words), (_per_row(repeats, words.first), n_words), (n_words, size)]
    bins = [np.minimum(_BINS - 1, np.sqrt(a / np.maximum(b, 1)) * _BINS) for a, b in shares]
    bins += [np.minimum(_BINS - 1, np.log2(1 + x)) for x in (size, n_words, size / np.maximum(kind[3] + 1, 1))]
    base = _WORD_FEATURES + _CATEGORY_FEATURES
    statistics = np.stack([base + k * _BINS + b.astype(np.int64) for k, b in enumerate(bins)], 1)

    categories = [[_WORD_FEATURES + xxhash.xxh64_intdigest(f"{k}={v}") % _CATEGORY_FEATURES for k, v in enumerate(own)] for own in batch.column("categories").to_pylist()]
    width = len(categories[0]) if categories else 0
    fixed = np.concatenate([statistics, np.array(categories, np.int64).reshape(n_rows, width)], 1)
    all_rows = np.concatenate([word_row, np.repeat(np.arange(n_rows), fixed.shape[1])])
    order = np.argsort(all_rows, kind="stable")
    index = np.concatenate([keys & 0xFFFFFFFF, fixed.ravel()])[order]
    value = np.concatenate([1 / np.sqrt(distinct[word_row]), np.ones(fixed.size)])[order].astype(np.float32)
    return Features(index, value, group_starts(all_rows[order]))


def fit(rows: Features, labels: np.ndarray, epochs: int = 8, step: float = 0.1, batch: int = 256, seed: int = 11) -> Model:
    """Logistic loss by stochastic gradients with a step size of its own for each number."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    bias, weights = float(np.log(share / (1 - share))), np.zeros(_FEATURES, np.float32)
    vectors = rng.normal(0, 0.05, (_FEATURES, _RANK)).astype(np.float32)
    past_weights, past_vectors = np.full(_FEATURES, 1e-3, np.float32), np.full((_FEATURES, _RANK), 1e-3, np.float32)
    ends = np.append(rows.starts[1:], len(rows.index))
    for _ in range(epochs if len(labels) else 0):
        order = rng.permutation(len(labels))
        for own in np.array_split(order, max(1, len(order) // batch)):
            sizes = ends[own] - rows.starts[own]
            starts = np.cumsum(sizes) - sizes
            take = np.repeat(rows.starts[own] - starts, sizes) + np.arange(sizes.sum())
            part = Features(rows.index[take], rows.value[take], starts)
            error = np.repeat(1 / (1 + np.exp(-Model(bias, weights, vectors).margins(part))) - labels[own], sizes) * part.value / len(own)
            scaled = vectors[part.index] * part.value[:, None]
            pairs = error[:, None] * (np.repeat(np.add.reduceat(scaled, starts), sizes, axis=0) - scaled)
            by_feature = np.argsort(part.index, kind="stable")
            first = group_starts(part.index[by_feature])
            seen = part.index[by_feature][first]
            for values, past, slope in ((weights, past_weights, np.add.reduceat(error[by_feature], first)), (vectors, past_vectors, np.add.reduceat(pairs[by_feature], first))):
                slope = slope + 1e-5 * values[seen]
                past[seen] += slope**2
                values[seen] -= step * slope / np.sqrt(past[seen])
    return Model(bias, weights, vectors)


def _inputs(docs: DataFrame, metadata: dict[str, Column]) -> DataFrame:
    categories = F.array(*(c.cast("string") for c in metadata.values())).cast("array<string>")
    return docs.select(F.struct("*").alias("document"), F.col("text").cast("string").alias("text"), categories.alias("categories"))


def train(docs: DataFrame, labels: DataFrame, metadata: dict[str, Column], max_rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on ``labels`` (doc_id, label 0 or 1), or on ``max_rows`` of them picked by hash.

    Of repeated labels the highest counts; null ones are left out. Without
    any, every document scores one half.
    """
    picked = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).withColumnRenamed("doc_id", "labelled"))
    # Bounded by max_rows.
    rows = _inputs(docs, metadata).join(F.broadcast(picked), F.col("document.doc_id") == F.col("labelled")).select("labelled", "label", "text", "categories")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            found = extract(batch)
            ends = np.append(found.starts, len(found.index)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (found.index.astype(np.int32), found.value)]
            yield pa.record_batch([batch.column("labelled"), batch.column("label").cast(pa.int32()), *lists], ["labelled", "label", "index", "value"])

    found = rows.mapInArrow(compute, "labelled long, label int, index array<int>, value array<float>").toArrow().sort_by("labelled").combine_chunks()
    sizes = found.column("index").combine_chunks().value_lengths().to_numpy().astype(np.int64)
    index, value = (found.column(c).combine_chunks().flatten().to_numpy() for c in ("index", "value"))
    return fit(Features(index.astype(np.int64), value, np.cumsum(sizes) - sizes), found.column("label").to_numpy())


def score(docs: DataFrame, model: Model, metadata: dict[str, Column]) -> DataFrame:
    """Every row of ``docs`` as struct ``document``, with ``score`` from 0 to 1. Null text counts as empty."""
    inputs = _inputs(docs, metadata)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            scores = 1 / (1 + np.exp(-model.margins(extract(batch)).astype(np.float64)))
            yield pa.record_batch([batch.column("document"), pa.array(scores)], ["document", "score"])

    schema = f"document {inputs.schema['document'].dataType.simpleString()}, score double"
    return inputs.mapInArrow(compute, schema)


def length_class(column: str = "n_chars") -> dict[str, Column]:
    """Metadata: the order of magnitude of a stored length."""
    return {"length": F.floor(F.log2(F.greatest(F.col(column), F.lit(1))))}


def is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of ``labels.quality`` that leaves a fifth of the documents for judging it."""
    return train(docs, labels.where(~is_held_out()).select("doc_id", F.col("quality").alias("label")), length_class())


def document_quality(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    model = quality_model(docs, spark.read.parquet(f"{dataset_dir}/labels.parquet"))
    scored = score(docs.select("doc_id", "text", "n_chars"), model, length_class())
    return (scored.select("document.doc_id", "score").withColumn("held_out", F.coalesce(is_held_out(), F.lit(False)))
            .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
