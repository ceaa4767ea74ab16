"""Language identification by interpolated Kneser-Ney models over characters.

Each language has counts of letter runs, taken from all its training texts.
A model holds, for each order, the hashes of its runs in a sorted array with
their probabilities, and the contexts with the weight they pass on to the
order below. Where the runs are too many for tasks to hold, as they can be in
scripts with thousands of characters, the same figures stay in tables to
which the runs of the texts are joined. A text gets the language with the
least cross-entropy per character. It is marked rejected where even that is
higher than nearly all texts known to be of the language have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.batches import slices
from stationflow.llm.words import mixed
from stationflow.session import fresh_work_dir

#: Characters in the longest runs.
ORDER = 4
#: Letter runs of all languages that tasks hold, at most; with more, texts are joined to the model.
HELD_RUNS = 2_000_000
#: Share of a language's own texts that may be rejected.
REJECTED_SHARE = 0.002
UNDETERMINED = "und"

_CODE_BITS = 16
#: Parts of a bit in which the texts of a language are counted by their entropy.
_BIT_PARTS = 256
#: How fast certainty may grow with a lead in bits.
_SHARPNESS = [2.0**k for k in range(-2, 9)]
#: Scored runs that a task remembers.
_REMEMBERED = 1_000_000


@cache
def _letter_codes() -> np.ndarray:
    """A 16-bit code for each code point; 0 unless it is a letter."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(c).isalpha() for c in points), bool, len(points))
    return np.where(letters, np.maximum(points & 0xFFFF ^ points >> 16, 1), 0).astype(np.uint64)


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The run of codes that ends at each character, last one lowest, and the text that it is from.

    Texts are lower-cased, and a stretch without letters counts as one gap.
    """
    lowered = [(t or "").lower() for t in texts]
    codes = _letter_codes()[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
    kept = codes > 0
    kept[1:] |= kept[:-1] & (text[1:] == text[:-1])
    codes, text = codes[kept], text[kept]
    runs = codes.copy()
    for k in range(1, ORDER):
        runs[k:] |= np.where(text[k:] == text[:-k], codes[:-k], np.uint64(0)) << np.uint64(_CODE_BITS * k)
    return runs, text


class Level(NamedTuple):
    """Sorted hashes of runs with their shares, and of contexts with the weight they leave to shorter runs."""

    runs: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _ending(runs: np.ndarray, size: int) -> np.ndarray:
    return runs & np.uint64((1 << _CODE_BITS * size) - 1)


def kneser_ney(runs: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels from single characters to full runs. Below the top, a run counts once for each character seen before it."""
    levels = []
    for size in range(ORDER, 0, -1):
        if size < ORDER:
            runs, counts = np.unique(_ending(runs, size), return_counts=True)
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = float(np.clip(once / (once + 2 * twice), 0.1, 0.9)) if once else 0.5
        contexts, of_run, kinds = np.unique(runs >> np.uint64(_CODE_BITS), return_inverse=True, return_counts=True)
        totals = np.bincount(of_run, counts)
        by_run, by_context = np.argsort(mixed(runs)), np.argsort(mixed(contexts))
        levels.append(Level(mixed(runs)[by_run], ((counts - discount) / totals[of_run])[by_run], mixed(contexts)[by_context], (discount * kinds / totals)[by_context]))
    return levels[::-1]


def surprise(levels: list[Level], runs: np.ndarray) -> np.ndarray:
    """Bits that the last character of each run costs after the others."""
    likely = np.full(len(runs), 2.0**-_CODE_BITS)
    for size, level in enumerate(levels, 1):
        own = _ending(runs, size)
        passed_on = _looked_up(level.contexts, level.weights, mixed(own >> np.uint64(_CODE_BITS)), 1.0)
        likely = _looked_up(level.runs, level.shares, mixed(own), 0.0) + passed_on * likely
    return -np.log2(likely)


class Model(NamedTuple):
    """Languages with their levels, how fast certainty grows with a lead in bits, and the highest accepted bits.

    A model too large to hold has no levels but a folder of tables: ``shares``
    (lang, size, run, share) and ``weights`` (lang, size, context, weight).
    """

    languages: list[str]
    levels: list[list[Level]]
    sharpness: float
    accepted: np.ndarray
    tables: str | None = None


def _entropies(model: Model):
    """A function from texts to bits per character, by text and language; NaN without letters."""
    known, bits = np.zeros(0, np.uint64), np.zeros((0, len(model.languages)))

    def compute(texts: list[str | None]) -> np.ndarray:
        nonlocal known, bits
        runs, text = letter_runs(texts)
        place, distinct = pd.factorize(runs)
        new = np.setdiff1d(distinct, known, assume_unique=True)
        if len(new):
            if len(known) + len(new) > _REMEMBERED:
                known, bits, new = known[:0], bits[:0], np.sort(distinct)
            known, bits = np.concatenate([known, new]), np.concatenate([bits, np.stack([surprise(own, new) for own in model.levels], 1)])
            order = np.argsort(known)
            known, bits = known[order], bits[order]
        own = bits[np.searchsorted(known, distinct)]
        sizes = np.bincount(text, minlength=len(texts))
        with np.errstate(invalid="ignore"):
            return np.stack([np.bincount(text, own[:, k][place], len(texts)) / sizes for k in range(len(model.languages))], 1)

    return compute


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for b in batches for part in slices(b, "text")):
        language, names = pd.factorize(np.array(batch.column("lang").to_pylist(), object))
        runs, text = letter_runs(batch.column("text").to_pylist())
        for k, name in enumerate(names):
            place, distinct = pd.factorize(runs[language[text] == k])
            columns = [pa.array([name] * len(distinct), pa.string()), pa.array(distinct.view(np.int64)), pa.array(np.bincount(place, minlength=len(distinct)).astype(np.int64))]
            yield pa.record_batch(columns, ["lang", "run", "n"])


def _counted_runs(texts: DataFrame) -> DataFrame:
    """lang, run and n over all texts."""
    path = fresh_work_dir(texts.sparkSession, "letter-runs")
    texts.mapInArrow(_count_runs, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _own_run(size: int) -> Column:
    """The last ``size`` characters of a run."""
    return F.col("run").bitwiseAND(F.lit((1 << _CODE_BITS * size) - 1 if size < ORDER else -1))


def _store_levels(counts: DataFrame, path: str) -> None:
    """The figures of ``kneser_ney`` for all languages, as tables."""
    for size in range(ORDER, 0, -1):
        if size < ORDER:
            counts = counts.groupBy("lang", _own_run(size).alias("run")).agg(F.count(F.lit(1)).alias("n"))
        rare = counts.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
        share = F.least(F.greatest(F.col("once") / (F.col("once") + 2 * F.col("twice")), F.lit(0.1)), F.lit(0.9))
        discounts = rare.select("lang", F.when(F.col("once") > 0, share).otherwise(0.5).alias("discount"))
        runs = counts.withColumn("context", F.shiftrightunsigned("run", _CODE_BITS))
        contexts = runs.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds")).join(discounts, "lang")
        weight, share = F.col("discount") * F.col("kinds") / F.col("total"), (F.col("n") - F.col("discount")) / F.col("total")
        contexts.select("lang", F.lit(size).alias("size"), "context", weight.alias("weight")).write.mode("append").parquet(f"{path}/weights")
        runs.join(contexts, ["lang", "context"]).select("lang", F.lit(size).alias("size"), "run", share.alias("share")).write.mode("append").parquet(f"{path}/shares")


def _surprise_table(runs: DataFrame, model: Model) -> DataFrame:
    """``surprise`` of each distinct run, with a column of bits for each language."""
    shares, weights = (runs.sparkSession.read.parquet(f"{model.tables}/{name}") for name in ("shares", "weights"))
    found = runs.select("run").distinct().select("run", F.explode(F.array(*map(F.lit, model.languages))).alias("lang"), F.lit(2.0**-_CODE_BITS).alias("likely"))
    for size in range(1, ORDER + 1):
        own = shares.where(F.col("size") == size).select("lang", F.col("run").alias("own"), "share")
        passed_on = weights.where(F.col("size") == size).select("lang", "context", "weight")
        found = (found.withColumn("own", _own_run(size)).withColumn("context", F.shiftrightunsigned("own", _CODE_BITS))
                 .join(own, ["lang", "own"], "left").join(passed_on, ["lang", "context"], "left")
                 .select("run", "lang", (F.coalesce("share", F.lit(0.0)) + F.coalesce("weight", F.lit(1.0)) * F.col("likely")).alias("likely")))
    return found.groupBy("run").agg(*(F.max(F.when(F.col("lang") == name, -F.log2("likely"))).alias(f"bits{k}") for k, name in enumerate(model.languages)))


def _numbered_runs(keep: str):
    """A row for each text, with its number and letters, and one for each of its distinct runs."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in (part for b in batches for part in slices(b, "text")):
            runs, text = letter_runs(batch.column("text").to_pylist())
            codes, distinct = pd.factorize(runs)
            pairs, times = np.unique(text.astype(np.int64) << 32 | codes, return_counts=True)
            names, n = [keep, "number", "run", "n"], len(batch)
            yield pa.record_batch([batch.column(keep), pa.array(number + np.arange(n)), pa.nulls(n, pa.int64()), pa.array(np.bincount(text, minlength=n))], names)
            yield pa.record_batch([pa.nulls(len(pairs), batch.column(keep).type), pa.array(number + (pairs >> 32)), pa.array(distinct[pairs & 0xFFFFFFFF].view(np.int64)), pa.array(times)], names)
            number += n

    return compute


def _scored_by_join(texts: DataFrame, model: Model, keep: str, kind: str) -> DataFrame:
    path = fresh_work_dir(texts.sparkSession, "numbered-runs")
    texts.mapInArrow(_numbered_runs(keep), f"{keep} {kind}, number long, run long, n long").write.parquet(path)
    rows = texts.sparkSession.read.parquet(path)
    runs, names = rows.where("run is not null").select("number", "run", "n"), [f"bits{k}" for k in range(len(model.languages))]
    sums = runs.join(_surprise_table(runs, model), "run").groupBy("number").agg(*(F.sum(F.col("n") * F.col(c)).alias(c) for c in names))
    each = F.array(*(F.coalesce(F.try_divide(c, "n"), F.lit(float("nan"))) for c in names))
    return rows.where("run is null").select(keep, "number", "n").join(sums, "number", "left").select(keep, each.alias("bits"))


def _scored(texts: DataFrame, model: Model, keep: str, kind: str) -> DataFrame:
    """Column ``keep`` with the entropies of each text."""
    texts = texts.select(keep, F.col("text").cast("string").alias("text"))
    if model.tables:
        return _scored_by_join(texts, model, keep, kind)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entropies = _entropies(model)
        for batch in (part for b in batches for part in slices(b, "text")):
            found = entropies(batch.column("text").to_pylist())
            ends = np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1]
            yield pa.record_batch([batch.column(keep), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], [keep, "bits"])

    return texts.mapInArrow(compute, f"{keep} {kind}, bits array<double>")


def _certainty(bits: np.ndarray, sharpness: float) -> np.ndarray:
    odds = np.exp2(-sharpness * (bits - bits.min(1, keepdims=True)))
    return odds / odds.sum(1, keepdims=True)


def _counted_model(counts: DataFrame, held_runs: int) -> Model:
    if counts.count() > held_runs:
        languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
        path = fresh_work_dir(counts.sparkSession, "language-levels")
        _store_levels(counts, path)
        return Model(languages, [], 1.0, np.full(len(languages), np.inf), path)
    held = counts.toPandas()
    languages = sorted(held["lang"].unique())
    own = [held[held["lang"] == name] for name in languages]
    levels = [kneser_ney(c["run"].to_numpy(np.int64).view(np.uint64), c["n"].to_numpy(np.int64)) for c in own]
    return Model(languages, levels, 1.0, np.full(len(languages), np.inf))


def _known_fits(languages: list[str]):
    """Texts of known language by their own model's entropy, with what each sharpness costs them."""
    costs = [f"cost{k}" for k in range(len(_SHARPNESS))]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").flatten().to_numpy().reshape(-1, len(languages))
            known = ~np.isnan(bits[:, 0])
            bits, truth = bits[known], pd.Index(languages).get_indexer(np.array(batch.column("lang").to_pylist(), object)[known])
            rows = np.arange(len(truth))
            own = bits[rows, truth]
            fits = pd.DataFrame({"language": truth, "part": np.floor(own * _BIT_PARTS).astype(np.int64), "n": 1, "least": own, "most": own})
            for name, sharpness in zip(costs, _SHARPNESS, strict=True):
                fits[name] = -np.log(np.maximum(_certainty(bits, sharpness)[rows, truth], 1e-12))
            merged = fits.groupby(["language", "part"], as_index=False).agg({"n": "sum", "least": "min", "most": "max"} | dict.fromkeys(costs, "sum"))
            yield pa.RecordBatch.from_pandas(merged, preserve_index=False)

    return compute, costs


def train(docs: DataFrame, held_runs: int = HELD_RUNS) -> Model:
    """Models from every row of ``docs`` (text, lang) that has a text and a lang.

    The same rows set the certainty and the rejection. ``held_runs`` decides
    only where the model is kept, not what it holds.
    """
    texts = docs.where("text is not null and lang is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    model = _counted_model(_counted_runs(texts), held_runs)
    languages = model.languages
    if not languages:
        return model
    compute, costs = _known_fits(languages)
    fits = _scored(texts, model, "lang", "string").mapInArrow(compute, ", ".join(["language long, part long, n long, least double, most double", *(f"{c} double" for c in costs)]))
    # A row for each language and part of a bit, however many texts there are.
    fits = fits.groupBy("language", "part").agg(F.min("least").alias("least"), F.max("most").alias("most"), *(F.sum(c).alias(c) for c in ["n", *costs])).toPandas().sort_values(["language", "part"])
    accepted = np.full(len(languages), np.inf)
    for k, own in fits.groupby("language"):
        upto = own["n"].cumsum()
        ranks = np.stack([upto - own["n"], upto - 1], 1).ravel()
        accepted[k] = np.interp((1 - REJECTED_SHARE) * ranks[-1], ranks, own[["least", "most"]].to_numpy().ravel())
    return model._replace(sharpness=_SHARPNESS[int(fits[costs].sum().to_numpy().argmin())], accepted=accepted)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score (certainty, 0 to 1) and rejected for each row of ``docs`` (doc_id, text).

    A text that is null or has no letters, or a model without languages,
    gives ``und`` with score 0, and is rejected. Of languages that fit equally
    well, the first by name is taken.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    if not model.languages:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    names = np.array([*model.languages, UNDETERMINED], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").flatten().to_numpy().reshape(len(batch), -1)
            none = np.isnan(bits[:, 0]) if len(bits) else np.zeros(0, bool)
            bits = np.where(none[:, None], 0.0, bits)
            best = bits.argmin(1) if len(bits) else np.zeros(0, np.int64)
            lead = np.where(none, 0.0, _certainty(bits, model.sharpness)[np.arange(len(best)), best]) if len(bits) else np.zeros(0)
            rejected = none | (bits[np.arange(len(best)), best] > model.accepted[best])
            columns = [batch.column("doc_id"), pa.array(names[np.where(none, len(names) - 1, best)], pa.string()), pa.array(lead), pa.array(rejected)]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "rejected"])

    return _scored(texts, model, "doc_id", "long").mapInArrow(judge, "doc_id long, lang_pred string, score double, rejected boolean")


def is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    found = identify(docs, train(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")
