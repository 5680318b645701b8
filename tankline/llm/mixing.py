"""Mixing sources to target weights without sorting documents.

Every document gets a slot from a hash of its id and text. Its source's budget is
met by taking all documents a whole number of times, and those whose slot lies
below a threshold once more. The threshold comes from nested histograms: sizes
summed by source and coarse slot show in which slot the budget runs out, and only
that slot is summed again by finer slots. The result depends on the rows alone,
so reruns agree and a larger budget takes a superset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tankline.llm.frames import others, stage
from tankline.llm.text_stats import WORD
from tankline.plans import read_table

SLOT_BITS = 12


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    The sources, in code-point order with NULL last, take the weights in turn
    and share ``share`` times all sizes in proportion. No target exceeds ``most``
    times its source's size; what a source can't take goes to the others by
    weight until none is above. In order of size / weight the sources that reach
    their limit come first, and the level at which the rest stand is the highest
    one found by giving the remaining budget to the remaining weights.
    """
    every = W.partitionBy(F.lit(0))
    ranked = sizes.withColumn("__n", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = (ranked.withColumn("__weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                         (F.col("__n") % len(weights) + 1).cast("int")))
              .withColumn("__limit", F.col("source_size") * float(most)))
    order = every.orderBy(F.col("__limit") / F.col("__weight"), "__n")
    before = order.rowsBetween(W.unboundedPreceding, -1)
    rest = order.rowsBetween(0, W.unboundedFollowing)
    budget = F.sum("source_size").over(every) * float(share)
    level = (budget - F.coalesce(F.sum("__limit").over(before), F.lit(0.0))) / F.sum("__weight").over(rest)
    ranked = ranked.withColumn("__level", level)
    target = F.least("__limit", F.max("__level").over(every) * F.col("__weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                carry: list[str] | None = None) -> DataFrame:
    """Adds ``size`` (words), ``source_size``, ``target`` and ``copies`` (times the mix takes the document).

    A document is taken at most ceil(``most``) times. Each source's taken words
    differ from its target by about one document, or one finest slot (a 2**24th
    of the source) if that is more. NULL and empty texts have size 0 and are
    never taken; a NULL source is a source of its own; identical rows share a
    slot and are taken alike. ``carry`` names the input columns to return
    (default: all); those named like an added column give way to it.
    """
    added = ["size", "source_size", "target", "copies"]
    own = others(docs.select(*carry) if carry else docs, *added, "source")
    slot = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - 2 * SLOT_BITS)
    sized = stage(docs.select(*own, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                              .alias("size"), slot.alias("__slot")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, list(weights), share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("__whole", whole.cast("int"))
               .withColumn("__left", F.col("target") - F.col("__whole") * F.col("source_size")))

    hist = sized.select("source", "size", F.shiftrightunsigned("__slot", SLOT_BITS).alias("slot"))
    coarse = _boundary(hist, targets.select("source", "__left"))
    fine = (sized.join(coarse.withColumnRenamed("source", "__s"),
                       F.col("source").eqNullSafe(F.col("__s"))
                       & (F.shiftrightunsigned("__slot", SLOT_BITS) == F.col("slot")))
            .select("source", "size", F.col("__slot").alias("slot")))
    last = _boundary(fine, coarse.select("source", "__left"))
    # The slot in which the budget runs out is taken if more than half of it fits.
    stop = last.select(F.col("source").alias("__s"),
                       (F.col("slot") + F.when(2 * F.col("__left") >= F.col("__sum"), 1).otherwise(0)).alias("__stop"))
    plan = targets.join(stop, F.col("source").eqNullSafe(F.col("__s")), "left").select(
        F.col("source").alias("__s"), "source_size", "target", "__whole", F.coalesce("__stop", F.lit(0)).alias("__stop"))
    out = sized.join(plan, F.col("source").eqNullSafe(F.col("__s")))
    copies = F.when(F.col("size") > 0, F.col("__whole") + (F.col("__slot") < F.col("__stop")).cast("int")).otherwise(0)
    return out.select(*own, "source", "size", "source_size", "target", copies.alias("copies"))


def _boundary(rows: DataFrame, left: DataFrame) -> DataFrame:
    """Per source, the slot in which its remaining budget runs out, what is left on reaching it, and its sum."""
    hist = rows.groupBy("source", "slot").agg(F.sum("size").alias("__sum"))
    upto = F.coalesce(F.sum("__sum").over(W.partitionBy("source").orderBy("slot")
                                          .rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    hist = hist.withColumn("__before", upto)
    left = left.select(F.col("source").alias("__s"), "__left")
    return (hist.join(left, F.col("source").eqNullSafe(F.col("__s")))
            .where((F.col("__before") <= F.col("__left")) & (F.col("__left") < F.col("__before") + F.col("__sum")))
            .select("source", "slot", (F.col("__left") - F.col("__before")).alias("__left"), "__sum"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, 3 : 1 : 2 in turn and half as much again in all."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"), carry=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source")
