"""Packing documents into few training sequences by best-two-fit.

A bin is filled greedily with the longest pieces that still fit. Then its
shortest piece makes room for two others that fill the gap more tightly, if
there are such. Pieces of one length are alike, so bins are planned on the
number of pieces of each length: at most one count per token of a sequence,
however large the corpus. One planned bin stands for as many as the counts
allow. Each piece then finds its bin by its rank among those of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.batches import slices
from stationflow.llm.tokens import word_tokenizer
from stationflow.session import fresh_work_dir

SEQUENCE_TOKENS = 4096
#: Id that ends each document.
END_ID = 1
#: Pieces of one length are ranked in this many parts.
_RANK_PARTS = 256


def default_tokenizer() -> str:
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def pieces(docs: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """Each document's tokens in pieces of ``size``: doc_id, piece, start, length, ids_crc32."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokenizer(tokenizer), np.array([END_ID], "<u4").tobytes()
        for batch in (part for b in batches for part in slices(b, "text")):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").cast(pa.binary()).to_pylist()), strict=True):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at:at + 4 * size]
                    rows.append((doc, k, at // 4, len(own) // 4, zlib.crc32(own)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(compute, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_bins(counts: np.ndarray) -> list[tuple[int, Counter]]:
    """Bins for ``counts[n]`` pieces of each length n; the last index is a bin's size.

    Returns (times, pieces of each length) for bins that are filled alike.
    """
    counts, size, bins = counts.copy(), len(counts) - 1, []
    lengths = np.arange(size + 1)

    def fitting() -> np.ndarray:
        """For each gap, the longest piece left that fits."""
        return np.maximum.accumulate(np.where(counts > 0, lengths, 0))

    longest = fitting()
    while longest[size]:
        own, gap = Counter(), size
        while length := int(longest[gap]):
            n = min(int(counts[length]), gap // length)
            own[length] += n
            counts[length] -= n
            gap -= n * length
            longest = fitting() if not counts[length] else longest
        while gap and (pair := _tighter_pair(counts, longest, min(own), gap)):
            shortest = min(own)
            own[shortest] -= 1
            own += Counter(pair)
            counts[shortest] += 1
            for length in pair:
                counts[length] -= 1
            gap += shortest - sum(pair)
            longest = fitting()
        times = 1 + min(int(counts[length]) // n for length, n in own.items())
        for length, n in own.items():
            counts[length] -= n * (times - 1)
        bins.append((times, own))
        longest = fitting()
    return bins


def _tighter_pair(counts: np.ndarray, longest: np.ndarray, shortest: int, gap: int) -> tuple[int, int] | None:
    """Two pieces that fill the gap and the place of the shortest piece better than it does."""
    room = gap + shortest
    first = np.flatnonzero(counts[:room] > 0)
    second = longest[room - first]
    second = np.where((second == first) & (counts[first] < 2), longest[np.maximum(first - 1, 0)], second)
    filled = np.where(second > 0, first + second, 0)
    best = int(np.argmax(filled)) if len(filled) else 0
    return (int(first[best]), int(second[best])) if len(filled) and filled[best] > shortest else None


def _placer(bins: list[tuple[int, Counter]]):
    """Sequence and offset for (length, rank) of pieces."""
    entries, used, sequence = [], Counter(), 0
    for times, own in bins:
        offset = 0
        for length, n in own.items():
            entries.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    table = np.array(sorted(entries), np.int64).reshape(-1, 5)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, n, sequence, offset = table[np.searchsorted(order, length << 48 | rank, "right") - 1].T
            places = [pa.array(sequence + (rank - first) // n), pa.array(offset + (rank - first) % n * length)]
            yield pa.record_batch([*batch.columns[:-1], *places], [*batch.schema.names[:-1], "sequence_id", "offset"])

    return compute


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Places of all tokens of ``docs`` (doc_id, text) in sequences of ``size`` tokens.

    A document is its token ids and an end id; only longer ones than a
    sequence are cut. Returns one row per piece: doc_id, piece, start (tokens
    of the document before it), length, ids_crc32 (of its ids as
    little-endian unsigned 32-bit numbers), sequence_id and offset. Null text
    counts as empty; repeated rows are packed each for itself.
    """
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "pieces")
    pieces(docs, tokenizer or default_tokenizer(), size).write.parquet(path)
    cut = spark.read.parquet(path)
    counts = np.zeros(size + 1, np.int64)
    for length, n in cut.groupBy("length").count().collect():
        counts[length] = n
    parts = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_RANK_PARTS)))
    ahead = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    sizes = parts.groupBy("length", "part").count().withColumn("ahead", ahead).drop("count")
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = parts.withColumn("place", place).join(sizes, ["length", "part"]).withColumn("rank", F.col("ahead") + F.col("place"))
    return (ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
            .mapInArrow(_placer(plan_bins(counts)), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def document_packing(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{dataset_dir}/documents.parquet"))
