"""Mixing sources to target weights by capped water-filling, in DataFrame operations only.

Sizes are counted in words. Every source gets its weight's part of the mix,
but no source is read more than ``max_epochs`` times; what that leaves over
goes to the other sources by weight. A source then contributes whole
repetitions of all its documents and, for the remaining fraction, its
documents in a seeded random order up to the word that meets the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.session import fresh_work_dir

SEED = 17
#: A source's documents are ordered by hash; sums over this many hash ranges find where its fraction ends.
_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _placed(docs: DataFrame, seed: int) -> DataFrame:
    """Each document as a struct, with its size, its place in the random order and its source."""
    return docs.select(F.struct("*").alias("document"), word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text")).alias("place"), F.col("source").cast("string").alias("source"))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Targets for ``sources`` (source, source_size, weight; one row each) that add up to ``share`` of all sizes, where caps allow.

    In order of cap for weight, a source is clamped while its cap is no more
    than its part of what the clamped ones before it leave. Sources without a
    positive weight get nothing.
    """
    order = Window.orderBy("rate", "source")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ahead = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(ahead), F.lit(0.0))) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    return (sources.withColumn("weight", weight)
            .withColumn("cap", F.when(F.col("weight") > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0))
            .withColumn("rate", F.try_divide("cap", "weight"))
            .withColumn("level", F.when(F.col("weight") > 0, level))
            .withColumn("level", F.first(F.when(F.col("level") < F.col("rate"), F.col("level")), ignorenulls=True).over(every))
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = fresh_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _plan(placed: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """One row per source: its target, whole repetitions, and the place and word at which its fraction ends."""
    sizes = _stored(placed.groupBy("source", F.shiftright("place", 64 - _RANGE_BITS).alias("range"), "place").agg(F.sum("size").alias("size")), "mix-sizes")
    ranges = sizes.groupBy("source", "range").agg(F.sum("size").alias("size"))
    weighed = (ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
               .join(weights.select(F.col("source").alias("named"), "weight"), F.expr("source <=> named"), "left").drop("named"))
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = _stored(water_fill(weighed, share, max_epochs).withColumn("repeats", repeats)
                      .withColumn("rest", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long")), "mix-targets")

    def end(rows: DataFrame, place: str, ahead: str) -> DataFrame:
        """The row of each source in which its fraction ends."""
        goal = targets.select(F.col("source").alias("named"), "rest")
        summed = F.sum("size").over(Window.partitionBy("source").orderBy(place)) - F.col("size") + F.expr(ahead)
        return rows.withColumn("before", summed).join(goal, F.expr("source <=> named")).where("before <= rest and rest < before + size")

    last = end(ranges, "range", "0").select(F.col("source").alias("last_source"), F.col("range").alias("last_range"), F.col("before").alias("ahead"))
    inside = sizes.join(last, F.expr("source <=> last_source and range = last_range"))
    ends = end(inside, "place", "ahead").select(F.col("source").alias("end_source"), F.col("place").alias("end_place"),
                                                F.expr("rest - before").alias("end_words"), F.col("size").alias("end_size"))
    return _stored(targets.join(ends, F.expr("source <=> end_source"), "left").drop("end_source").withColumnRenamed("source", "named"), "mix-plan")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, source, others) with what the mix takes of it.

    ``weights`` (source, weight) has one row per source; a null source is one
    of its own. The mix holds ``share`` times the words of all documents, or
    as many as ``max_epochs`` allows. Returns document (the input row), size,
    source_size, target (its source's), taken (words, repeats counted), and
    copies: taken as whole documents, where a part of half or more counts.
    Rows that share both doc_id and text stand in one place of the order and
    share what is taken there.
    """
    placed = _placed(docs, seed)
    plan = _plan(placed, weights, share, max_epochs)
    part = F.expr("""case when place < end_place or end_place is null and rest > 0 then size
                          when place = end_place then floor(end_words * size / end_size) else 0 end""").cast("long")
    return (placed.join(plan, F.expr("source <=> named")).withColumn("part", part)
            .select("document", "size", "source_size", "target", F.expr("repeats * size + part").alias("taken"),
                    F.expr("cast(repeats + if(part > 0 and 2 * part >= size, 1, 0) as int)").alias("copies")))


def mixed_documents(mix: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken."""
    return mix.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def rotating_weights(docs: DataFrame, rotation: tuple[float, ...]) -> DataFrame:
    """Weights that repeat ``rotation`` over the sources by name; null comes last."""
    sources = docs.select(F.col("source").cast("string").alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, rotation)), (place % len(rotation) + 1).cast("int")).alias("weight"))


def document_mix(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """A mix of half again as many words as there are, by rotating weights, of no source more than twice."""
    docs = spark.read.parquet(f"{dataset_dir}/documents.parquet").select("doc_id", "text", "source")
    mix = mix_sources(docs, rotating_weights(docs, (3.0, 1.0, 2.0)), share=1.5, max_epochs=2)
    return mix.select("document.doc_id", "size", "source_size", "target", "taken")
