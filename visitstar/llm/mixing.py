"""Mixing sources to target weights.

Every source gets a word budget.  Its documents get hash-random keys and are
taken in the order of these keys until the budget is used up: prefix sums of
word counts say where.  The order is cut into ranges of keys, so that no
source, however large, is sorted or summed in one task.  A budget above a
source's size repeats the whole source (an epoch) before the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitstar.llm.tables import packed, saved

WORD = r"[^\x20\x09-\x0D]+"
#: Between the end of a word and the white space after it.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def budgets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """Each source's ``source_size`` and ``target``, in words.

    Sources in code-point order (null last) get the ``weights`` in turn and share the words of all of them.
    No source gets more than ``epochs`` times its own size; what is over goes to the others by their weights.
    ``sizes`` has ``source`` and ``size``. The windows below see one row for each source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    most = F.col("source_size") * epochs
    # Filling up by weight, the sources that reach their limit first come first. With those before a row at
    # their limits, the rest share at the level computed there; the highest such level is the final one.
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    level = left / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("level", level)
        .select("source", "source_size", F.least(most.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), epochs: int = 3, seed: int = 7) -> DataFrame:
    """How much of each document the mix takes: ``doc_id, source, size, source_size, target, taken`` in words.

    ``taken`` counts repeats. The document at which a budget ends is taken in part, so that each source's words
    add up to its target, rounded. Null texts have no words; null sources form a source of their own. Reruns
    give the same mix. Fully repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    rows = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64(F.lit(seed), "doc_id", "source", "size")
    rows = rows.withColumn("key", key).withColumn("range", F.shiftrightunsigned("key", 33) * ranges / F.lit(2**31))
    rows = rows.withColumn("range", F.floor("range").cast("int"))
    # The unsigned order of keys, as ranges are cut from it.
    within = Window.partitionBy("source", "range").orderBy(F.shiftrightunsigned("key", 1), "key", "doc_id")
    inner = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    parts = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    offsets = parts.withColumn("offset", F.sum("words").over(earlier) - F.col("words"))
    plan = budgets(rows, weights, epochs)
    offsets = offsets.alias("o").join(plan.alias("p"), F.expr("o.source <=> p.source")).select("o.*", "source_size", "target")
    placed = rows.withColumn("inner", inner).alias("r").join(
        offsets.alias("o"), F.expr("r.source <=> o.source and r.range = o.range")
    ).select("r.doc_id", "r.source", "r.size", "source_size", "target", (F.col("inner") + F.col("offset")).alias("before"))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - whole * F.col("source_size") - F.col("before")
    taken = whole * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """The documents of the mix with the columns of ``docs``: repeated once for each epoch, the last one at a budget's end cut after the words taken.

    Documents without words add nothing to a mix and are left out. A repeated ``doc_id`` is taken as its first row says.
    """
    rows, whole = packed(docs, "doc_id", "text")
    shares = mix(docs, weights, epochs).groupBy(F.col("doc_id").alias("id")).agg(F.max(F.struct("taken", "size")).alias("share"))
    taken = rows.join(shares.select("id", "share.*"), F.expr("doc_id <=> id")).where("taken > 0")
    copies = taken.withColumn("copy", F.explode(F.expr("sequence(1L, cast(ceil(taken / size) as long))")))
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    start = F.array_join(F.slice(F.split("text", WORD_END, (words + 1).cast("int")), F.lit(1), words.cast("int")), "")
    text = F.when(words < F.col("size"), start).otherwise(F.col("text"))
    return whole(copies.withColumn("text", text))
