"""Ranked search for a set of items: their terms' scores add up in a pipeline of term owners.

Documents are indexed in blocks: one posting list for each block and term.
Every term has an owner, rare terms the first and frequent ones the last.
Items travel in bundles, one copy for each block, that carry the scores of
the block's documents so far, as sparse lists. Each owner in turn meets the
bundles with its posting lists and adds what its terms contribute. The last
one picks each item's best documents of the block, from which the best of all
are ranked. Scores are integers, so neither order nor partitioning changes
them.

Only terms that some item has are indexed. Documents are sifted by a bitmap
of the terms' hashes, whose size is fixed; what it lets through by chance
finds no term later on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.batches import group_starts, slices
from stationflow.llm.words import find_words, lowered, word_hashes
from stationflow.session import fresh_work_dir

TOP = 20
#: Documents of a block and items of a bundle, about; they bound what a task holds, not the result.
BLOCK_DOCUMENTS = 8192
BUNDLE_ITEMS = 256
#: Largest share of the documents that a term of each owner but the last is in.
OWNER_SHARES = (1 / 64, 1 / 8)
#: Parts of a score: the length-normalised frequency is a fraction of this.
_SCALE = 1_000_000_000

#: ASCII characters other than digits and letters part terms.
_APART = np.ones(256, bool)
_APART[128:] = _APART[48:58] = _APART[65:91] = _APART[97:123] = False
_BITMAP_BITS = 23


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a column, and where each row's begin."""
    words = lowered(find_words(column, _APART))
    return word_hashes(words), words.first


def _counted(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of each distinct pair."""
    codes, distinct = pd.factorize(terms)
    pairs, counts = np.unique(rows * max(1, len(distinct)) + codes, return_counts=True)
    return pairs // max(1, len(distinct)), distinct[pairs % max(1, len(distinct))], counts


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, first = _terms(batch.column("text"))
        row, term, times = _counted(np.repeat(np.arange(len(batch)), np.diff(first)), terms)
        yield pa.record_batch([batch.column("item").take(pa.array(row)), pa.array(term.view(np.int64)), pa.array(times)], ["item", "term", "times"])


def _bitmap(terms: DataFrame) -> np.ndarray:
    """For each value of the hashes' first bits, whether a term has it."""
    place = F.shiftrightunsigned("term", 64 - _BITMAP_BITS)
    words = (terms.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(term, 41) & 63 as int))")).alias("bits"))).toPandas()
    bits = np.zeros(1 << (_BITMAP_BITS - 6), np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)


_POSTINGS = pa.schema([("block", pa.int64()), ("term", pa.int64()), ("docs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values.astype(np.int64)))


def _index(bitmap: np.ndarray, block_documents: int):
    """One row for each block without a term (ids and lengths of its documents), and one for each of its terms (places and counts)."""
    packed = np.packbits(bitmap)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, block = np.unpackbits(packed).astype(bool), TaskContext.get().partitionId() << 32
        ids, lengths, found, size = [], [], [], 0

        def indexed() -> pa.RecordBatch:
            place, term, count = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(term, kind="stable")
            starts = group_starts(term[order])
            documents = pa.record_batch([pa.array([block]), pa.array([None], pa.int64()), pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())), pa.array([np.concatenate(lengths)], pa.list_(pa.int64()))], schema=_POSTINGS)
            lists = pa.record_batch([pa.array(np.full(len(starts), block)), pa.array(term[order][starts].view(np.int64)), _lists(place[order], starts), _lists(count[order], starts)], schema=_POSTINGS)
            return pa.Table.from_batches([documents, lists]).combine_chunks().to_batches()[0]

        for batch in (part for b in batches for part in slices(b, "text")):
            terms, first = _terms(batch.column("text"))
            row = np.repeat(np.arange(len(batch)), np.diff(first))
            kept = asked[(terms >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)]
            place, term, count = _counted(row[kept], terms[kept])
            ids.append(batch.column("doc_id"))
            lengths.append(np.diff(first))
            found.append((place + size, term, count))
            size += len(batch)
            if size >= block_documents:
                yield indexed()
                block, ids, lengths, found, size = block + 1, [], [], [], 0
        if size:
            yield indexed()

    return compute


_BUNDLE = "bundle long, block long, item long, docs array<long>, scores array<long>"


def _owner(is_last: bool, top: int):
    """Adds the contributions of one owner's terms to the bundle of one block; the last owner keeps the best."""
    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        head, items = bundle.filter(pc.is_null(bundle["item"])), bundle.filter(pc.is_valid(bundle["item"]))
        ids, lengths = (head[c].combine_chunks().flatten() for c in ("docs", "scores"))
        lengths = lengths.to_numpy()
        wanted = postings["items"].combine_chunks().flatten().to_numpy()
        known = np.unique(np.concatenate([items["item"].to_numpy(), wanted]))
        scores = np.zeros((len(known), len(lengths)), np.int64)
        for item, docs, own in zip(np.searchsorted(known, items["item"].to_numpy()), items["docs"].combine_chunks(), items["scores"].combine_chunks(), strict=True):
            scores[item, docs.values.to_numpy()] = own.values.to_numpy()
        for docs, counts, who, weights in zip(*(postings[c].combine_chunks() for c in ("docs", "counts", "items", "weights")), strict=True):
            docs, counts = docs.values.to_numpy(), counts.values.to_numpy()
            share = _SCALE * counts // (1000 * counts + 12 * lengths[docs])
            for item, weight in zip(np.searchsorted(known, who.values.to_numpy()), weights.values.to_numpy(), strict=True):
                scores[item, docs] += weight * share
        found, sizes, taken = [], [], []
        for own in scores:
            docs = np.flatnonzero(own)
            if is_last and len(docs) > top:
                docs = docs[own[docs] >= np.partition(own[docs], -top)[-top]]
            found.append(docs)
            sizes.append(len(docs))
            taken.append(own[docs])
        starts = np.cumsum([0, *sizes[:-1]]) if sizes else np.zeros(0, np.int64)
        docs, taken = np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*taken, np.zeros(0, np.int64)])
        docs = ids.take(pa.array(docs)) if is_last else pa.array(docs)
        ends = pa.array(np.append(starts, len(taken)).astype(np.int32)) if sizes else pa.array([0], pa.int32())
        key = [pa.array(np.full(len(known), head[c][0].as_py())) for c in ("bundle", "block")]
        out = pa.table([*key, pa.array(known, pa.int64()), pa.ListArray.from_arrays(ends, docs), pa.ListArray.from_arrays(ends, pa.array(taken))], bundle.schema.names)
        return out if is_last else pa.concat_tables([head.cast(out.schema), out])

    return add


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_documents: int = BLOCK_DOCUMENTS, bundle_items: int = BUNDLE_ITEMS) -> DataFrame:
    """The ``top`` best documents in ``docs`` (doc_id, text) for each item in ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Terms are runs of
    letters, digits and characters beyond ASCII, with A-Z in lower case. A
    term weighs the more the fewer documents have it; within a document, more
    occurrences count less and less, and less in longer ones. Only scores
    above 0 are ranked, equal ones by doc_id, null first.

    Each row of ``docs`` is a document of its own. Rows of ``items`` that
    repeat both columns are one item; texts that share an item_id are ranked
    apart. Null and empty texts have no terms, so such items find nothing.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col("item_id"), F.col("text").cast("string").alias("text")).distinct().withColumn("item", F.xxhash64("item_id", "text"))
    asked, indexed = fresh_work_dir(spark, "item-terms"), fresh_work_dir(spark, "postings")
    wanted.select("item", "text").mapInArrow(_item_terms, "item long, term long, times long").write.parquet(asked)
    terms = spark.read.parquet(asked)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts.mapInArrow(_index(_bitmap(terms), block_documents), "block long, term long, docs array<long>, counts array<long>").write.parquet(indexed)
    blocks, postings = (spark.read.parquet(indexed).where(f"term is {which}") for which in ("null", "not null"))

    with_terms, total = blocks.agg(F.sum(F.expr("size(filter(counts, n -> n > 0))")), F.sum(F.expr("aggregate(counts, 0L, (a, n) -> a + n)"))).first()
    with_terms, total = with_terms or 0, max(1, total or 0)
    weight = F.floor(1000 * F.log((2.0 * F.lit(with_terms) + 2) / (2.0 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") > share * with_terms).cast("int") for share in OWNER_SHARES)
    weights = postings.groupBy("term").agg(F.sum(F.size("docs")).alias("df")).select("term", weight.alias("weight"), owner.alias("owner"))
    bundles = max(1, math.ceil(terms.select("item").distinct().count() / bundle_items))
    orders = (terms.join(weights, "term").where("weight > 0").groupBy(F.pmod("item", F.lit(bundles)).cast("long").alias("bundle"), "owner", "term")
              .agg(F.collect_list(F.struct("item", (F.col("times") * F.col("weight")).alias("weight"))).alias("own"))
              .select("bundle", "owner", "term", F.col("own.item").alias("items"), F.col("own.weight").alias("weights")))

    length = F.expr(f"transform(counts, n -> 75L + 25L * n * {with_terms} div {total})")
    start = blocks.select(F.explode(F.expr(f"sequence(0L, {bundles - 1}L)")).alias("bundle"), "block", F.lit(None).cast("long").alias("item"), "docs", length.alias("scores"))

    def through(bundle: DataFrame, owner: int) -> DataFrame:
        own = postings.join(orders.where(F.col("owner") == owner), "term").select("bundle", "block", "docs", "counts", "items", "weights")
        return bundle.groupBy("bundle", "block").cogroup(own.groupBy("bundle", "block")).applyInArrow(_owner(owner == len(OWNER_SHARES), top), _BUNDLE)

    best = reduce(through, range(len(OWNER_SHARES) + 1), start)
    found = best.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("found")).select("item", F.col("found.docs").alias("doc_id"), F.col("found.scores").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).join(wanted.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item by their terms."""
    return search(*(spark.read.parquet(f"{dataset_dir}/{t}.parquet") for t in ("documents", "benchmark")))
