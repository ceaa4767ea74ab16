"""Removing lines that many documents repeat, by sorted hashes and per-document bitmaps.

Each line becomes a hash of its key with its document and position. These
rows are dealt out by ranges of (hash, document), so that even a line that
every document holds spreads over tasks. Tasks read them in order and decide
every line whose rows they hold whole; a line cut by the edge of a range is
decided from its parts' counts, of which each task adds two at most.
Documents get back a compressed bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.batches import group_starts, slices, whole_groups
from stationflow.session import fresh_work_dir

#: Keys shorter than this many code points are left alone.
MIN_LENGTH = 40
#: A key found in at least this many documents is repeated.
MIN_DOCUMENTS = 5
_NO_ID = -(2**63)


def line_key(line: bytes) -> bytes:
    """A UTF-8 line without outer ASCII white space, A-Z lower-cased."""
    return line.strip().lower()


def _keyed(docs: DataFrame) -> DataFrame:
    """A document is told apart by its id and its text; one without an id comes before all others."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("owner"), F.xxhash64(text).alias("text_key"), text.alias("text"), others.alias("document"))


def _long_lines(min_length: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            row, hashes, n_lines, position = [], [], [], []
            for k, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                lines = text.split(b"\n")
                for place, line in enumerate(lines):
                    if len(line) >= min_length and len(key := line_key(line)) >= min_length and (key.isascii() or len(key.decode()) >= min_length):
                        row.append(k)
                        hashes.append(xxhash.xxh64_intdigest(key))
                        n_lines.append(len(lines))
                        position.append(place)
            owners = [batch.column(c).take(pa.array(row, pa.int64())) for c in ("owner", "text_key")]
            yield pa.record_batch([pa.array(np.array(hashes, np.uint64).view(np.int64)), *owners, pa.array(n_lines, pa.int32()), pa.array(position, pa.int32())],
                                  ["line_hash", "owner", "text_key", "n_lines", "position"])

    return compute


def _repeats(min_documents: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines to drop; and all lines of the first and last hash, left open, as other tasks can hold more of them."""
        first, before = None, None
        for group in whole_groups(batches, "line_hash"):
            if before is not None:
                yield decide(before, {first})
            first = group.column("line_hash")[0].as_py() if first is None else first
            before = group
        if before is not None:
            yield decide(before, {first, before.column("line_hash")[-1].as_py()})

    def decide(rows: pa.Table, open_hashes: set[int]) -> pa.RecordBatch:
        hashes, owner, text_key = (rows.column(c).to_numpy() for c in ("line_hash", "owner", "text_key"))
        starts = group_starts(hashes)
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]) | (text_key[1:] != text_key[:-1])
        sizes = np.diff(np.append(starts, len(hashes)))
        repeated = np.repeat(np.add.reduceat(new, starts, dtype=np.int64) >= min_documents, sizes)
        is_open = np.isin(hashes, list(open_hashes))
        out = np.flatnonzero(is_open | repeated & (owner != np.repeat(owner[starts], sizes)))
        kept = rows.select(["owner", "text_key", "n_lines", "position"]).take(out).combine_chunks()
        marks = [pa.array(hashes[out], mask=~is_open[out]), pa.array(new[out].astype(np.int32))]
        return pa.record_batch([*(c.combine_chunks() for c in kept.columns), *marks], [*kept.column_names, "open_hash", "is_new"])

    return compute


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for n_lines, dropped in zip(batch.column("n_lines").to_pylist(), batch.column("dropped"), strict=True):
            keep = np.ones(n_lines, bool)
            keep[dropped.values.to_numpy()] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.record_batch([batch.column("owner"), batch.column("text_key"), pa.array(bitmaps, pa.binary())], ["owner", "text_key", "keep"])


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines stay, for each document of ``docs`` (doc_id, text) that loses some.

    Lines whose key has ``min_length`` code points and occurs in
    ``min_documents`` documents stay in the largest doc_id that holds them
    only. Returns owner (doc_id), text_key, and keep: one bit for each
    line, the first line highest, compressed with zlib. Repeated rows count
    as one document.
    """
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "repeated-lines")
    order = [F.col("line_hash"), F.col("owner").desc()]
    lines = _keyed(docs).select("owner", "text_key", "text").mapInArrow(_long_lines(min_length), "line_hash long, owner long, text_key long, n_lines int, position int")
    (lines.repartitionByRange(*order).sortWithinPartitions(*order, "text_key", "position")
     .mapInArrow(_repeats(min_documents), "owner long, text_key long, n_lines int, position int, open_hash long, is_new int")
     .write.parquet(path))
    found = spark.read.parquet(path)
    left_open = found.where("open_hash is not null")
    totals = (left_open.groupBy("open_hash").agg(F.sum("is_new").alias("n_documents"), F.max("owner").alias("largest"))
              .where(F.col("n_documents") >= min_documents))
    columns = ["owner", "text_key", "n_lines", "position"]
    # Two rows from each task of the sorted pass at most, so the totals can be broadcast.
    settled = left_open.join(F.broadcast(totals), "open_hash").where("owner != largest").select(columns)
    return (found.where("open_hash is null").select(columns).union(settled)
            .groupBy("owner", "text_key").agg(F.max("n_lines").alias("n_lines"), F.collect_list("position").alias("dropped"))
            .mapInArrow(_bitmaps, "owner long, text_key long, keep binary"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_lines = pc.add(pc.count_substring(batch.column("text"), "\n"), 1).cast(pa.int64())
        texts, n_dropped = batch.column("text").to_pylist(), np.zeros(len(batch), np.int64)
        for k, keep in enumerate(batch.column("keep").to_pylist()):
            if keep is not None:
                lines = texts[k].split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
                texts[k] = "\n".join(compress(lines, bits))
                n_dropped[k] = len(lines) - bits.sum()
        yield pa.record_batch([batch.column("document"), pa.array(texts, pa.string()), n_lines, pa.array(n_dropped)], ["document", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """All rows of ``docs`` (doc_id, text, others) without the lines that ``keep_bitmaps`` leaves out.

    Returns document (the row without its text), the text that is left,
    n_lines it had and n_dropped of them. A null or empty text is one empty
    line.
    """
    joined = _keyed(docs).join(keep_bitmaps(docs, min_length, min_documents), ["owner", "text_key"], "left").select("document", "text", "keep")
    kind = joined.schema["document"].dataType.simpleString()
    return joined.mapInArrow(_apply, f"document {kind}, text string, n_lines long, n_dropped long")


def document_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """What each document keeps once lines repeated across documents are dropped."""
    left = drop_repeated_lines(spark.read.parquet(f"{dataset_dir}/documents.parquet").select("doc_id", "text"))
    return left.select("document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
