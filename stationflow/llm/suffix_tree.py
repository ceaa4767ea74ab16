"""Probabilities of texts from a probabilistic suffix tree over words.

A state of the tree is a run of words after which other words follow than its
shorter ends would say: it stays if it makes the training texts likelier by
more than a set amount. A state counts all its followers, however rare. One
count of each goes to the next shorter state, which shares it among the words
that have none left, and so on down to the words' own smoothed shares. Each
token is scored by the longest state that the text before it ends in.

Only runs that make up a set share of all tokens can be states, as a tree
must have seen what follows a run often enough to judge it. So there are at
most ``1 / LEAST_SHARE`` states of each length, however large the corpus, and
tasks can hold them with their frequent followers. Words and rare followers
are as many as the corpus has: their counts stay in tables, which those of the
documents are looked up in, share by share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.batches import slices
from stationflow.llm.words import find_words, lowered, word_hashes
from stationflow.session import fresh_work_dir

#: Words in a state's run, at most.
MAX_CONTEXT = 2
#: Least share of all tokens of a run of words that can be a state; no less than 2**-20, as runs are numbered in so many bits.
LEAST_SHARE = 1 / 500_000
#: Natural logarithm of how much likelier a state must make the training texts.
LEAST_GAIN = 10.0
#: Added to each word's count.
_ADDED = 0.1
_ID_BITS = 20
_END = np.uint64(1)
#: Tokens that a task gathers before it hands them on.
_BLOCK_TOKENS = 1 << 21
#: Bytes of text whose words' counts one task holds at a time.
_SHARE_BYTES = 1 << 24


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place in the row of each token; every row ends with an end token."""
    words = lowered(find_words(column))
    sizes = np.diff(words.first) + 1
    ends = np.cumsum(sizes)
    tokens = np.full(int(sizes.sum()), _END)
    is_word = np.ones(len(tokens), bool)
    is_word[ends - 1] = False
    tokens[is_word] = word_hashes(words)
    row = np.repeat(np.arange(len(column)), sizes)
    return tokens, row, np.arange(len(tokens)) - (ends - sizes)[row]


class Runs:
    """Frequent runs of words by length. Those of one word are known by its hash, others by their beginning's number and last word."""

    def __init__(self, words: np.ndarray, longer: list[np.ndarray]):
        self.levels = [pd.Index(words), *map(pd.Index, longer)]

    def ending_at(self, tokens: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
        """For each length, the number of the run that ends at each token, or -1."""
        last = self.levels[0].get_indexer(tokens)
        found = [last]
        for size, level in enumerate(self.levels[1:], 1):
            run, start = np.full(len(tokens), -1), found[-1]
            at = 1 + np.flatnonzero((start[:-1] >= 0) & (last[1:] >= 0) & (place[1:] >= size))
            run[at] = level.get_indexer(start[at - 1] << _ID_BITS | last[at])
            found.append(run)
        return found


class Model(NamedTuple):
    """The tree, and how many tokens it has learned from.

    ``likely`` holds the log10 probability of each run's last word after the
    others, ``passed_on`` the log10 factor for words that are no followers of a
    run; both by length. ``counts`` (word, n) has all words, ``followers`` (run,
    word, more) what rare followers add to the log10 probability otherwise given.
    """

    counts: DataFrame
    followers: DataFrame | None
    tokens: int
    distinct: int
    words: np.ndarray
    longer: list[np.ndarray]
    likely: list[np.ndarray]
    passed_on: list[np.ndarray]

    def share(self, counts: np.ndarray | Column | float):
        return (counts + _ADDED) / (self.tokens + _ADDED * (self.distinct + 1))


def _sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, distinct = pd.factorize(values)
    return distinct, np.bincount(codes, minlength=len(distinct))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        words, n = _sums(np.concatenate(held))
        return pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    for batch in (part for b in batches for part in slices(b, "text")):
        held.append(_tokens(batch.column("text"))[0])
        if sum(map(len, held)) > _BLOCK_TOKENS * 4:
            yield counted()
            held = []
    if held:
        yield counted()


def _shares(texts: DataFrame) -> int:
    """Into how many shares to part what is known of all words of ``texts``, so that a task can hold one."""
    return 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _SHARE_BYTES


def _parted(shares: int, run: np.ndarray, word: np.ndarray, **others: np.ndarray) -> dict[str, pa.Array]:
    """A row for each share with lists of its entries; equal words stand together, which compresses well."""
    share = (word.view(np.int64) % shares + run) % shares
    order = np.argsort(word)
    order = order[np.argsort(share[order], kind="stable")]
    ends = pa.array(np.append(0, np.cumsum(np.bincount(share, minlength=shares))).astype(np.int32))
    lists = {"run": run.astype(np.int32), "word": word.view(np.int64), **others}
    return {"share": pa.array(np.arange(shares))} | {name: pa.ListArray.from_arrays(ends, pa.array(x[order])) for name, x in lists.items()}


def _flat(table: pa.Table, name: str) -> pa.ChunkedArray:
    return pa.chunked_array([x.flatten() for x in table.column(name).chunks], table.schema.field(name).type.value_type)


def _entries(table: pa.Table, name: str) -> np.ndarray:
    return _flat(table, name).to_numpy()


def _count_followers(words: np.ndarray, longer: list[np.ndarray], shares: int):
    """How often each word, frequent or not, follows each of the longest known runs."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, held = Runs(words, longer), []

        def counted() -> pa.RecordBatch:
            run, word, n = _pair_sums(*(np.concatenate(x) for x in zip(*held, strict=True)))
            return pa.RecordBatch.from_pydict(_parted(shares, run, word, n=n.astype(np.int32)))

        for batch in (part for b in batches for part in slices(b, "text")):
            tokens, _, place = _tokens(batch.column("text"))
            before = runs.ending_at(tokens, place)[-1][:-1]
            at = np.flatnonzero((before >= 0) & (place[1:] > 0))
            held.append((before[at], tokens[at + 1]))
            if sum(len(word) for _, word in held) > _BLOCK_TOKENS:
                yield counted()
                held = []
        if held:
            yield counted()

    return compute


def _pair_sums(run: np.ndarray, word: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, distinct = pd.factorize(word)
    codes, pairs = pd.factorize(run.astype(np.int64) << 32 | codes)
    return pairs >> 32, distinct[pairs & 0xFFFFFFFF], np.bincount(codes, n, len(pairs)).astype(np.int64)


def _recurring(share: pa.Table) -> pa.Table:
    run, word, n = _pair_sums(*(_entries(share, name) for name in ("run", "word", "n")))
    return pa.table({"run": run[n > 1], "word": word[n > 1], "n": n[n > 1]})


def _table(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    """A table of runs that tasks can hold."""
    return F.broadcast(spark.createDataFrame(pa.table(columns)))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def train(docs: DataFrame, max_context: int = MAX_CONTEXT, least_share: float = LEAST_SHARE, least_gain: float = LEAST_GAIN) -> Model:
    """A tree from every row of ``docs`` (text)."""
    if least_share < 2.0**-_ID_BITS:
        raise ValueError(f"least_share must be 2**-{_ID_BITS} at least")
    spark, texts = docs.sparkSession, docs.select(F.col("text").cast("string").alias("text"))
    counts = _stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    distinct, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    least = max(2.0, least_share * tokens)
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values("word")
    words, n = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    model = Model(counts, None, tokens, distinct, words, [], [], [])
    likely, passed_on, longer = [np.log(model.share(n))], [], []
    shorter, rare, shares = np.zeros(len(words), np.int64), [], _shares(texts)
    known = counts.select(F.lit(0).cast("long").alias("shorter"), "word", F.log(model.share(F.col("n"))).alias("other"))
    for size in range(1, max_context + 1):
        counted = texts.mapInArrow(_count_followers(words, longer, shares), "share long, run array<int>, word array<long>, n array<int>").groupBy("share").applyInArrow(_recurring, "run long, word long, n long")
        runs = _table(spark, run=np.arange(len(n)), shorter=shorter, times=n)
        own = F.log((F.col("n") - 1) / F.col("times")).alias("own")
        followers = _stored(counted.join(runs, "run").join(known, ["shorter", "word"]).select("run", "word", "n", own, "other"), "followers")
        sums = followers.groupBy("run").agg(F.sum("n").alias("n"), F.sum(F.exp("own")).alias("own"), F.sum(F.exp("other")).alias("other"),
                                            F.sum(F.col("n") * (F.col("own") - F.col("other"))).alias("gain")).toPandas().set_index("run").reindex(np.arange(len(n)), fill_value=0)
        rest = np.log((1 - sums["own"].to_numpy(float)) / np.maximum(1 - sums["other"].to_numpy(float), 1e-12))
        stays = sums["gain"].to_numpy(float) + (n - sums["n"].to_numpy(np.int64)) * rest >= least_gain
        passed_on.append(np.where(stays, rest, 0.0))
        states = _table(spark, run=np.arange(len(n)), stays=stays, rest=rest)
        settled = followers.join(states, "run").withColumn("likely", F.when(F.col("stays"), F.col("own")).otherwise(F.col("other")))
        rare.append(settled.where(F.col("stays") & (F.col("n") < least)).select((F.lit(size << _ID_BITS) + F.col("run")).alias("run"), "word", (F.col("own") - F.col("other") - F.col("rest")).alias("more")))
        known = settled.select(F.col("run").alias("shorter"), "word", F.col("likely").alias("other"))
        often = settled.where(F.col("n") >= least).select("run", "word", "n", "likely").toPandas()
        often["key"] = often["run"].to_numpy(np.int64) << _ID_BITS | pd.Index(words).get_indexer(often["word"].to_numpy(np.int64).view(np.uint64))
        often = often.sort_values("key")
        keys = often["key"].to_numpy(np.int64)
        before, last = keys >> _ID_BITS, keys & ((1 << _ID_BITS) - 1)
        shorter = last if size == 1 else np.searchsorted(longer[-1], shorter[before] << _ID_BITS | last)
        likely.append(often["likely"].to_numpy(float))
        longer, n = [*longer, keys], often["n"].to_numpy(np.int64)
    to_log10 = lambda levels: [x / np.log(10) for x in levels]
    followers = reduce(DataFrame.union, rare).withColumn("more", F.col("more") / math.log(10))
    return model._replace(followers=followers, longer=longer, likely=to_log10(likely), passed_on=to_log10(passed_on))


_SUMS = {"number": "int", "doc_id": "long", "n_tokens": "long", "n_known": "long", "base": "double", "score": "double"}
_OWN = "first long, " + ", ".join(f"{name} array<{kind}>" for name, kind in _SUMS.items())
_ASKED = f"share long, run array<int>, word array<long>, doc array<int>, {_OWN}"
_ADDED_UP = f"{_OWN}, doc array<int>, more_known array<int>, more_base array<double>, more_score array<double>"


def _score(words: np.ndarray, longer: list[np.ndarray], likely: list[np.ndarray], passed_on: list[np.ndarray], shares: int):
    """Each document's sums without its rare words and followers, and those, to be looked up."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, first, size = Runs(words, longer), TaskContext.get().partitionId() << 33, 0
        asked: list[tuple[np.ndarray, ...]] = []
        docs: list[pa.RecordBatch] = []

        def parted() -> pa.RecordBatch:
            nonlocal first, size
            run, word, doc = (np.concatenate(x) for x in zip(*asked, strict=True))
            own = pa.Table.from_batches(docs).combine_chunks()
            ends = pa.array((np.arange(shares + 1) * size // shares).astype(np.int32))
            lists = {name: pa.ListArray.from_arrays(ends, own.column(name).combine_chunks()) for name in own.column_names}
            columns = _parted(shares, run, word, doc=doc.astype(np.int32)) | {"first": pa.array(np.full(shares, first))} | lists
            first, size = first + size, 0
            return pa.RecordBatch.from_pydict(columns)

        for batch in (part for b in batches for part in slices(b, "text")):
            tokens, row, place = _tokens(batch.column("text"))
            ends = runs.ending_at(tokens, place)
            known = ends[0] >= 0
            base = np.where(known, likely[0][ends[0]] if len(words) else 0.0, 0.0)
            score, unsettled = np.zeros(len(tokens)), np.ones(len(tokens), bool)
            at = np.flatnonzero(~known)
            asked.append((np.zeros(len(at), np.int64), tokens[at], row[at] + size))
            for length in range(len(longer), 0, -1):
                at = np.flatnonzero(unsettled & (ends[length] >= 0))
                score[at] += likely[length][ends[length][at]]
                unsettled[at] = False
                at = 1 + np.flatnonzero(unsettled[1:] & (place[1:] >= length) & (ends[length - 1][:-1] >= 0))
                state = ends[length - 1][at - 1]
                rest = passed_on[length - 1][state]
                score[at] += rest
                at, state = at[rest != 0], state[rest != 0]
                asked.append((length << _ID_BITS | state, tokens[at], row[at] + size))
            score[unsettled] += base[unsettled]
            total = lambda values, row=row, n=len(batch): np.bincount(row, values, n)
            docs.append(pa.record_batch([pa.array((size + np.arange(len(batch))).astype(np.int32)), batch.column("doc_id"), pa.array(np.bincount(row, minlength=len(batch))),
                                         pa.array(total(known).astype(np.int64)), pa.array(total(base)), pa.array(total(score))], [*_SUMS]))
            size += len(batch)
            if sum(len(word) for _, word, _ in asked) > _BLOCK_TOKENS:
                yield parted()
                asked, docs = [], []
        if docs:
            yield parted()

    return compute


def _look_up(unheard: float):
    """Adds up what the rare words and followers of one share give each document, in a row for each block of documents."""
    def compute(asked: pa.Table, learned: pa.Table) -> pa.Table:
        run, more = _entries(asked, "run").astype(np.int64), learned.column("more").to_numpy()
        words = pd.Index(np.unique(learned.column("word").to_numpy()))
        pairs = lambda run, word: run << 32 | words.get_indexer(word) + 1
        found = pd.Index(pairs(learned.column("run").to_numpy(), learned.column("word").to_numpy())).get_indexer(pairs(run, _entries(asked, "word")))
        value = np.where(run == 0, unheard, 0.0)
        value[found >= 0] = more[found[found >= 0]]
        used = (run == 0) | (found >= 0)
        block = np.repeat(np.arange(len(asked)), pc.list_value_length(asked.column("run")).to_numpy())
        codes, docs = pd.factorize((block << 32 | _entries(asked, "doc"))[used])
        ends = pa.array(np.append(0, np.cumsum(np.bincount(docs >> 32, minlength=len(asked)))).astype(np.int32))
        total = lambda values: np.bincount(codes, values[used], len(docs))
        sums = {"doc": (docs & 0xFFFFFFFF).astype(np.int32), "more_known": total((run == 0) & (found >= 0)).astype(np.int32),
                "more_base": total(np.where(run == 0, value, 0.0)).astype(float), "more_score": total(value).astype(float)}
        own = {name: asked.column(name) for name in ("first", *_SUMS)}
        return pa.table(own | {name: pa.ListArray.from_arrays(ends, pa.array(x)) for name, x in sums.items()})

    return compute


def _total(block: pa.Table) -> pa.Table:
    """The documents of one block with all their sums."""
    number, doc = _entries(block, "number"), _entries(block, "doc")
    sums = {name: _flat(block, name) for name in ("doc_id", "n_tokens")}
    for name in ("n_known", "base", "score"):
        own = _entries(block, name)
        sums[name] = pa.array((own + np.bincount(doc, _entries(block, "more_" + name.removeprefix("n_")), len(number))[number]).astype(own.dtype))
    return pa.table(sums)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with the log10 probability of its text.

    Returns doc_id, n_tokens, n_known (tokens that the model has learned
    from), base_score (by the words' own shares) and score (by the tree). A
    text is its words, A-Z in lower case, and an end; null counts as empty,
    so its end alone is scored. A model of no texts gives every token
    probability one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shares = _shares(texts)
    asked = texts.mapInArrow(_score(model.words, model.longer, model.likely, model.passed_on, shares), _ASKED)
    learned = model.counts.select(F.lit(0).cast("long").alias("run"), "word", F.log10(model.share(F.col("n"))).alias("more")).union(model.followers)
    learned = learned.withColumn("share", (F.pmod("word", F.lit(shares)) + F.col("run")) % shares)
    added_up = asked.groupBy("share").cogroup(learned.groupBy("share")).applyInArrow(_look_up(math.log10(model.share(0))), _ADDED_UP)
    sums = added_up.groupBy("first").applyInArrow(_total, "doc_id long, n_tokens long, n_known long, base double, score double")
    return sums.withColumnRenamed("base", "base_score")


def is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How likely every document's text is, learned from nine tenths of them."""
    docs = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    model = train(docs.where(~is_held_out()))
    return score(docs, model).select("doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
