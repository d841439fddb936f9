"""Mixing of sources to target weights by weighted fair queueing.

The documents of a source stand in a shuffled queue, up to `PASSES` times over. Each copy has a
virtual finish time: the words of its source up to and including it, divided by the source's
target. Served in that order, all sources advance in proportion to their targets and reach them
together at time 1, when the words served add up to the budget; the mix is cut there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

WEIGHTS = (5, 2, 1)
PASSES = 3
BUCKET_ROWS = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = PASSES, share: float = 1.0) -> DataFrame:
    """Per source: source_size and target, from rows of source and size.

    Sources in code point order, null last, get the weights in turn and share `share` of all words.
    A target stops at `passes` times its source's size; what is over is shared by weight among the
    others. That is min(cap, level * weight), where the level makes the targets add up.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    total = total.withColumns({"weight": F.element_at(F.array(*map(F.lit, map(float, weights))), (place - 1) % len(weights) + 1),
                               "cap": (F.col("source_size") * passes).cast("double")})
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    # the level if exactly the sources before this one are capped; the largest that fits is right
    level = ((F.sum("source_size").over(everything) * share - F.sum("cap").over(by_need) + F.col("cap"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(by_need) + F.col("weight")))
    total = total.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (total.withColumn("level", F.max(fits).over(everything))
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = PASSES, share: float = 1.0, seed: int = 0) -> DataFrame:
    """All rows with size, source_size, target and copies.

    `copies` lists the times that the mix takes the document, as (finish, taken): the virtual
    finish time and the words taken, fewer than size only where the source's target ends. Needs
    doc_id, text and source, any of which may be null; a null source is a source. Documents
    without words are in no copy. Reruns agree, whatever the partitioning. Existing columns named
    size, source_size, target or copies are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumns({"size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
                             "__tmp_text": F.xxhash64("text")})
    spread = 1 << 40
    buckets = 1 + docs.count() // BUCKET_ROWS
    docs = docs.withColumn("__tmp_place", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "__tmp_text"), F.lit(spread)))
    docs = docs.withColumns({"__tmp_bucket": F.floor(F.col("__tmp_place") * (buckets / spread)), "__tmp_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))})
    # running sums inside a bucket of a source's queue, and the words of the buckets before it
    sizes = docs.groupBy("source", "__tmp_source", "__tmp_bucket").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("__tmp_source").orderBy("__tmp_bucket")) - F.col("size")
    queue = sizes.select("__tmp_source", "__tmp_bucket", before.alias("__tmp_before"))
    targets = source_targets(sizes, weights, passes, share).withColumn("__tmp_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    inside = F.sum("size").over(Window.partitionBy("__tmp_source", "__tmp_bucket").orderBy("__tmp_place", "doc_id", "__tmp_text").rowsBetween(Window.unboundedPreceding, 0))
    docs = (docs.withColumn("__tmp_inside", inside).join(queue, ["__tmp_source", "__tmp_bucket"]).join(targets, "__tmp_source")
            .withColumn("__tmp_end", F.col("__tmp_before") + F.col("__tmp_inside")))

    def copy(turn):
        end = F.col("__tmp_end") + turn * F.col("source_size")
        taken = F.least(F.col("size"), F.round("target").cast("long") - end + F.col("size"))
        return F.struct(F.try_divide(end, "target").alias("finish"), taken.alias("taken"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), copy), lambda c: c["taken"] > 0)
    return docs.withColumn("copies", copies).drop("__tmp_text", "__tmp_place", "__tmp_bucket", "__tmp_source", "__tmp_inside", "__tmp_before", "__tmp_end")


def in_mix_order(docs: DataFrame) -> DataFrame:
    """One row for each copy of the result of `mixed`, sorted by virtual finish time."""
    return (docs.withColumn("__tmp_copy", F.explode("copies")).withColumn("finish", F.col("__tmp_copy.finish"))
            .drop("copies", "__tmp_copy").orderBy("finish", "doc_id"))
