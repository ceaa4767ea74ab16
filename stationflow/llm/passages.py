"""Removing word passages that also occur earlier in the corpus, exactly.

A window is a run of ``length`` consecutive words. Most windows of a corpus
occur once, so the search first looks at anchors: in each window, the run of
eight words with the least hash. Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so that there are far fewer
anchors than windows. Only windows whose anchor occurs again are compared.

Both comparisons shuffle rows by hash. Tasks settle repeats among their own
rows first and pass on one row for each hash, so that a passage found in
every document doesn't gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.batches import group_starts, slices, whole_groups
from stationflow.llm.words import find_words, mixed, run_hashes, word_hashes

#: Words in a window.
LENGTH = 20
_ANCHOR_WORDS = 8
_NO_ID = 2**63 - 1
#: Text hashed at a time; bounds the working arrays of a task.
_SLICE_BYTES = 8 << 20


def _keyed(docs: DataFrame) -> DataFrame:
    """A document is told apart by a 64-bit key of its id and text; one without an id comes after all others."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    document = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    return docs.select(document.alias("document"), F.xxhash64(document, text).alias("key"), text.alias("text"))


class _Windows:
    """The windows of some texts, and the place of each one's anchor; anchors come in order."""

    def __init__(self, texts: pa.Array, length: int):
        words = find_words(texts)
        self.hashes, self.first, row = word_hashes(words), words.first, words.row_of_word()
        self.starts = np.flatnonzero(row[:max(0, len(row) - length + 1)] == row[length - 1:])
        self.row = row
        size = min(_ANCHOR_WORDS, length)
        self.runs = run_hashes(self.hashes, size)
        places = length - size + 1
        least, wide = self.runs, 1
        while wide < places:
            step = min(wide, places - wide)
            least = np.minimum(least[:len(least) - step], least[step:])
            wide += step
        least = least[self.starts] if len(self.starts) else least[:0]
        self.anchor = self.starts.copy()
        for k in range(places - 1, -1, -1):
            here = self.runs[self.starts + k] == least
            self.anchor[here] = self.starts[here] + k

    def position(self, word: np.ndarray) -> np.ndarray:
        """Place of a word in its text."""
        return word - self.first[self.row[word]]


def _rows(batch: pa.RecordBatch, columns: list[str], row: np.ndarray, hashes: np.ndarray, place: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
    """Hashes with ``columns`` of the texts they are from; a spot is a place in the text and whether it is settled."""
    spot = place.astype(np.int64) << 1 | settled
    return pa.record_batch([pa.array(hashes.view(np.int64)), *(pa.array(batch.column(c).to_numpy()[row]) for c in columns), pa.array(spot)], ["hash", *columns, "spot"])


def _anchors(length: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor once; of those with equal hashes, the first stands for all and the others are settled."""
        for batch in (part for b in batches for part in slices(b, "text", _SLICE_BYTES)):
            windows = _Windows(batch.column("text"), length)
            if not len(windows.anchor):
                continue
            places = windows.anchor[group_starts(windows.anchor)]
            key = windows.runs[places]
            order = np.argsort(key, kind="stable")
            starts = group_starts(key[order])
            again = np.repeat(np.diff(np.append(starts, len(order))) > 1, np.diff(np.append(starts, len(order))))
            spare = again.copy()
            spare[starts] = False
            settled = np.zeros(len(order), bool)
            settled[order] = again
            key[order[spare]] = mixed(order[spare].astype(np.uint64))
            yield _rows(batch, ["key"], windows.row[places], key, windows.position(places), settled)

    return compute


def _met_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors that occur again anywhere."""
    for group in whole_groups(batches, "hash"):
        hashes, spot = group.column("hash").to_numpy(), group.column("spot").to_numpy()
        sizes = np.diff(np.append(group_starts(hashes), len(hashes)))
        out = np.flatnonzero(np.repeat(sizes > 1, sizes) | (spot & 1 == 1))
        yield _found(group.column("key").to_numpy()[out], spot[out])


def _found(key: np.ndarray, spot: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(key), pa.array((spot >> 1).astype(np.int32))], ["key", "place"])


def _marked(batch: pa.RecordBatch, first: np.ndarray, size: int) -> np.ndarray:
    """The words at the places that each row lists."""
    places = batch.column("places")
    row = np.repeat(np.arange(len(batch)), places.value_lengths().fill_null(0).to_numpy())
    mask = np.zeros(size, bool)
    mask[first[row] + places.flatten().to_numpy()] = True
    return mask


def _candidates(length: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows with a marked anchor; of equal ones, the earliest stands for all and later ones are settled."""
        for batch in (part for b in batches for part in slices(b, "text", _SLICE_BYTES)):
            windows = _Windows(batch.column("text"), length)
            if not len(windows.starts):
                continue
            starts = windows.starts[_marked(batch, windows.first, len(windows.hashes))[windows.anchor]]
            hashes, row, place = run_hashes(windows.hashes, length)[starts], windows.row[starts], windows.position(starts)
            document, key = (batch.column(c).to_numpy()[row] for c in ("document", "key"))
            order = np.lexsort((place, key, document, hashes))
            groups = group_starts(hashes[order])
            first = np.empty(len(order), np.int64)
            first[order] = np.repeat(order[groups], np.diff(np.append(groups, len(order))))
            later = (key != key[first]) | (place != place[first])
            # Rows stay in the order of the text, in which neighbours compress well.
            yield _rows(batch, ["document", "key"], row, np.where(later, mixed(np.arange(len(hashes), dtype=np.uint64)), hashes), place, later)

    return compute


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that another one comes before. Rows come by hash, document, key and spot; settled ones are alone."""
    known = (None, None, None)
    for batch in batches:
        if not len(batch):
            continue
        hashes, key, spot = (batch.column(c).to_numpy() for c in ("hash", "key", "spot"))
        starts = group_starts(hashes)
        sizes = np.diff(np.append(starts, len(hashes)))
        place = spot >> 1
        first_key, first_place = key[starts], place[starts]
        if known[0] == hashes[0]:
            first_key[0], first_place[0] = known[1:]
        known = (hashes[-1], first_key[-1], first_place[-1])
        out = np.flatnonzero((key != np.repeat(first_key, sizes)) | (place != np.repeat(first_place, sizes)) | (spot & 1 == 1))
        yield _found(key[out], spot[out])


def _cut(length: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text", _SLICE_BYTES)):
            words = find_words(batch.column("text"))
            marks = np.cumsum(np.append(_marked(batch, words.first, len(words.starts)), np.zeros(length, bool)), dtype=np.int64)
            keep = marks[:len(words.starts)] == np.concatenate([np.zeros(length, np.int64), marks])[:len(words.starts)]
            texts = [b" ".join(compress(text.encode().split(), keep[a:b]))
                     for text, a, b in zip(batch.column("text").to_pylist(), words.first[:-1], words.first[1:], strict=True)]
            kept = np.add.reduceat(np.append(keep, False), words.first[:-1], dtype=np.int64) * (np.diff(words.first) > 0)
            n_words = np.diff(words.first)
            yield pa.record_batch([batch.column("document"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words), pa.array(n_words - kept)],
                                  ["document", "text", "n_words", "n_removed"])

    return compute


_ANCHOR = "hash long, key long, spot long"
_WINDOW = "hash long, document long, key long, spot long"
_FOUND = "key long, place int"


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All rows of ``docs`` with doc_id, the words left joined by one space as text, n_words it had and n_removed of them.

    A word goes if it lies in a window of ``length`` words that also starts
    earlier: in a smaller doc_id, or further ahead in the same document.
    Different texts with one doc_id, or without any, are documents of their
    own, in the order of a hash. Windows are judged on the texts as they come.
    Repeated rows count as one document, a null doc_id as the largest, and a
    null text as empty. Other columns are not returned.
    """
    # In a fixed order, so that a task that runs again settles the same windows.
    texts = _keyed(docs).repartition("key").sortWithinPartitions("key")

    def with_places(found: DataFrame) -> DataFrame:
        by_document = found.groupBy("key").agg(F.collect_list("place").alias("places"))
        return texts.join(by_document, "key", "left").select("document", "key", "text", "places")

    anchors = texts.mapInArrow(_anchors(length), _ANCHOR)
    repeated = anchors.repartition("hash").sortWithinPartitions("hash").mapInArrow(_met_again, _FOUND)
    windows = with_places(repeated).mapInArrow(_candidates(length), _WINDOW)
    later = windows.repartition("hash").sortWithinPartitions("hash", "document", "key", "spot").mapInArrow(_later, _FOUND)
    return (with_places(later).mapInArrow(_cut(length), "document long, text string, n_words long, n_removed long")
            .select(F.when(F.col("document") != _NO_ID, F.col("document")).alias("doc_id"), "text", "n_words", "n_removed"))


def document_passages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """What each document keeps once passages that occur earlier are cut."""
    left = drop_repeated_passages(spark.read.parquet(f"{dataset_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
