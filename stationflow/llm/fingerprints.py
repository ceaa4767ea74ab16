"""Near-duplicate documents by SimHash, compared around anchor points of a covering code.

A document's fingerprint has 64 bits; each is the majority over the hashes of
its word shingles. Two fingerprints at most three bits apart differ by at
most one bit in one of their 32-bit halves. Each half is covered by anchors:
a perfect Hamming code on 31 bits beside one free bit, so that every half
lies within one bit of its home anchor (the covering radius). A half that
also goes to every anchor within the radius plus one meets all halves one bit
away at their homes. Halves one bit apart have opposite parity, so it is
enough that the odd ones travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.batches import group_starts, whole_groups
from stationflow.operators.components import connected_components
from stationflow.session import fresh_work_dir

SHINGLE_WORDS = 3
#: The largest bit distance for which one half differs by one bit at most.
MAX_BITS = 3
_SEED = 42


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text, A-Z lower-cased; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False)) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, _SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(np.uint64)[0])


def _with_fingerprints(rows: DataFrame, keep: str, shingle_words: int) -> DataFrame:
    """Column ``keep`` and the fingerprint (the 64 bits as a signed long) of each text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([batch.column(keep), pa.array(prints.view(np.int64))], [keep, "fingerprint"])

    return rows.select(keep, "text").mapInArrow(compute, f"{keep} {rows.schema[keep].dataType.simpleString()}, fingerprint long")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of each row of ``docs`` (doc_id, text)."""
    return _with_fingerprints(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), "doc_id", shingle_words)


def _pair_flips() -> np.ndarray:
    """For each syndrome 1 to 31, the 15 two-bit changes that lead to another code word."""
    flips = np.zeros((32, 15), np.uint32)
    for syndrome in range(1, 32):
        pairs = [(i, i ^ syndrome) for i in range(1, 32) if i < i ^ syndrome]
        flips[syndrome] = [(1 << (i - 1)) | (1 << (j - 1)) for i, j in pairs]
    return flips


_FLIPS = _pair_flips()
_CHECKS = np.array([sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)], np.uint32)
_FREE_BIT = np.uint32(1 << 31)


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor that each 32-bit half goes to; anchors of a row are distinct."""
    syndrome = np.zeros(len(halves), np.int64)
    for k, check in enumerate(_CHECKS):
        syndrome |= (np.bitwise_count(halves & check) & 1).astype(np.int64) << k
    home = halves ^ np.where(syndrome > 0, np.uint32(1) << np.maximum(syndrome - 1, 0).astype(np.uint32), np.uint32(0))
    odd = np.flatnonzero(np.bitwise_count(halves) & 1)
    far = odd[syndrome[odd] > 0]
    rows = np.concatenate([np.arange(len(halves)), odd, np.repeat(far, 15)])
    return rows, np.concatenate([home, home[odd] ^ _FREE_BIT, (halves[far][:, None] ^ _FLIPS[syndrome[far]]).ravel()])


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        for half in range(2):
            rows, points = anchors((prints >> np.uint64(32 * half)).astype(np.uint32))
            yield pa.record_batch([pa.array(points.astype(np.int64) | half << 32), pa.array(prints[rows].view(np.int64))], ["anchor", "fingerprint"])


def stars(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[np.ndarray, np.uint64]]:
    """Distinct fingerprints linked through steps of ``max_bits`` or fewer, as (members, centre) of each set of several.

    A set grows from its centre; what joined last is compared with what is
    left, so that a dense set costs few comparisons.
    """
    found, rest = [], prints
    while len(rest) > 1:
        centre, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for at in range(0, len(front), 64):
                left = np.flatnonzero(~near)
                near[left] = (np.bitwise_count(front[at:at + 64, None] ^ rest[left]) <= max_bits).any(0)
            front, rest = rest[near], rest[~near]
            if len(front):
                found.append((front, centre))
    return found


def _links(max_bits: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "anchor"):
            points = group.column("anchor").to_numpy()
            prints = group.column("fingerprint").to_numpy().view(np.uint64)
            bounds = np.append(group_starts(points), len(points))
            found = [x for k in np.flatnonzero(np.diff(bounds) > 1) for x in stars(prints[bounds[k]:bounds[k + 1]], max_bits)]
            if found:
                members = np.concatenate([front for front, _ in found])
                centres = np.repeat(np.array([centre for _, centre in found]), [len(front) for front, _ in found])
                yield pa.record_batch([pa.array(members.view(np.int64)), pa.array(centres.view(np.int64))], ["src", "dst"])

    return compute


def links_by_anchor(met: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) between fingerprints that meet in ``met`` (anchor, fingerprint).

    Rows are fully sorted, so that a task that runs again finds the same centres.
    """
    return met.repartition("anchor").sortWithinPartitions("anchor", "fingerprint").mapInArrow(_links(max_bits), "src long, dst long")


def _components(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Rows of ``distinct``, one for each fingerprint, with the component that it belongs to."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    met = distinct.select("fingerprint").mapInArrow(_to_anchors, "anchor long, fingerprint long")
    components = connected_components(links_by_anchor(met, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, fingerprint (long), component_id.

    Documents whose fingerprints differ in ``max_bits`` bits (3 at most) or
    fewer are linked; component_id is the least doc_id reachable, itself
    included. Documents without words have fingerprint 0 and are linked like
    any other. A null doc_id never names a component that has another one.
    """
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    rows = spark.read.parquet(path)
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    members = _components(distinct, max_bits)
    named = members.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = members.join(named, "component").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` (doc_id, text, others) for each component of ``near_duplicates``.

    The least doc_id stays, null last; among texts that share it, the one
    with the least hash. Rows are numbered as they are stored, so that one
    of several identical rows stays.
    """
    spark = docs.sparkSession
    stored, prints = fresh_work_dir(spark, "numbered-documents"), fresh_work_dir(spark, "fingerprints")
    docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("number")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    text = F.col("document.text").cast("string")
    rank = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), F.col("document.doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), "number")
    _with_fingerprints(rows.select(rank.alias("rank"), text.alias("text")), "rank", shingle_words).write.parquet(prints)
    distinct = spark.read.parquet(prints).groupBy("fingerprint").agg(F.min("rank").alias("least"))
    kept = _components(distinct, max_bits).groupBy("component").agg(F.min("least").alias("least")).select("least.number")
    return rows.join(kept, "number", "left_semi").select("document.*")


def document_near_duplicates(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
