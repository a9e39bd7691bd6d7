"""Mix sources to target weights by systematic sampling.

Within a source every document expects the same number of copies. These expectations are summed
up along the source, one random offset is added, and a document is taken once for each whole number
that its stretch of the sum crosses. The order runs from small to large documents, so the words taken
stay close to the target, and a document's copies differ from its expectation by less than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import renamed, saved

#: Expected copies are whole multiples of 1 / _UNIT, which keeps long sums exact.
_UNIT = 1 << 20


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources take ``weights`` in turn, by code point, NULL last, and share ``share`` of all sizes. No target
    exceeds ``cap`` times its source's size; the excess goes to the others by weight. ``share`` may not exceed ``cap``.
    """
    if share > cap:
        raise ValueError("the sources can't hold more than cap times their size")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(cap)))
    # Sources reach their cap in the order of most / weight; the level is what the rest get per weight.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * share - capped) / open_weight)
    # The first source in that order whose share at its level fits under its cap sets the level of all.
    fits = F.struct((F.col("most") / F.col("weight")).alias("order"), (-F.col("level")).alias("negative"))
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), fits)).over(everything)
    return (rows.withColumn("level", -first["negative"])
            .withColumn("target", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most"))
            .select("source", "source_size", "target"))


def plan_copies(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0,
                seed: int = 17, spread: int = 64, size: str | None = None) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (of the source) and ``copies`` (0 to ``cap`` rounded up).

    ``docs`` has ``doc_id``, ``source`` and ``text``, or the column ``size`` names if sizes are at hand. Other columns
    stay, and those that are added replace their namesakes. NULL sources form one source; NULL and empty texts have size 0. Repeated rows are
    separate documents. The same rows and ``seed`` give the same mix: equal ids and sizes are ranked by the text's hash. A source is
    ranked in blocks by size and a hash of id and text (``spread`` per size class), so no task holds a whole source.
    """
    docs = docs.withColumn("size", F.col(size) if size else word_count(F.col("text"))).drop("source_size", "target", "copies")
    docs, columns = renamed(docs, ["doc_id", "source", "size", "text"])
    identity = [c for c in ("doc_id", "text") if c in docs.columns]
    keys = ["source", "mix_class", "mix_salt"]
    docs = (docs.withColumn("mix_hash", F.xxhash64(*identity))
            .withColumn("mix_class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
            .withColumn("mix_salt", F.pmod("mix_hash", F.lit(spread)).cast("int")))
    blocks = saved(docs.groupBy(*keys).agg(F.count("*").alias("docs"), F.sum("size").alias("words")), "mix-blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, cap)
    before = Window.partitionBy("source").orderBy("mix_class", "mix_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.withColumn("mix_start", F.coalesce(F.sum("docs").over(before), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(*(F.col(k).alias(f"mix_of_{k}") for k in keys), "mix_start", "source_size", "target"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("size", "doc_id", "mix_hash")) - 1
    ranked = docs.withColumn("mix_rank", rank)
    on = [F.col(k).eqNullSafe(F.col(f"mix_of_{k}")) for k in keys]
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * _UNIT)).otherwise(0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_UNIT))
    reached = offset + (F.col("mix_start") + F.col("mix_rank")) * rate
    copies = F.shiftright(reached + rate, 20) - F.shiftright(reached, 20)
    return ranked.join(starts, on).select(*columns, "source_size", "target", copies.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as ``plan_copies`` says, with the columns of ``docs``."""
    docs, columns = renamed(docs, ["doc_id", "source", "text"])
    planned = plan_copies(docs, **settings).where("copies > 0")
    return planned.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*columns)
