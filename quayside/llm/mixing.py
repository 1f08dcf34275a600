"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, served up to three times over. A document's
virtual finish time is the words its queue has served by then, divided by the source's target; serving all
queues in order of finish time keeps every source at its share all along, and the mix ends when the
total budget is spent. Along a queue finish times rise with the shuffle hash, so the cut comes
down to one hash bound per source and pass, and applying it moves no text.

Running totals are taken in two steps, over slots of the hash or time range and then inside a slot, so
that neither a source with most of the rows nor the global order lands in one task.

Defined results: texts are read whole, however long; a null text has size 0; a null source is a source of its own, last in order; repeated
rows are equally served; extra columns pass through; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import free_name, stored, table

WEIGHTS = (5, 2, 1)  # by rank of the source's name, repeating
PASSES = 3           # most times that a document is taken
SLOT_ROWS = 5_000    # rows that one slot of a running total should hold
WORD = r"[^\x20\x09-\x0D]+"


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffle_place(doc_id: Column, seed: int) -> Column:
    """A document's place in its queue: a hash spread evenly over 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / F.lit(float(1 << 53))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """(``source``, ``source_size``, ``target``): all words shared by weight, no target above ``passes``
    times its source, the excess going to the others by weight.

    That is min(cap, level * weight) for one level. With sources in order of cap per weight, the level is the
    largest that results from capping the first ones and lies within the next one's cap."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = Window.orderBy("full_at", "rank").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("rank", F.row_number().over(by_name) - 1).withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * passes).withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target")))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES, seed: int = 11) -> DataFrame:
    """One row per source: its size, its target and, per pass, the last shuffle place that the mix takes."""
    sized = stored(docs.select("source", size_in_words(F.col("text")).alias("size"),
                               shuffle_place(F.col("doc_id"), seed).alias("place")), "mix-sizes")
    slots = sized.count() // SLOT_ROWS + 1
    targets = stored(source_targets(sized, weights, passes), "mix-targets")
    budget = targets.agg(F.sum("source_size")).first()[0] or 0

    served = sized.where("size > 0").withColumn("slot", F.floor(F.col("place") * slots))
    before = (served.groupBy("source", "slot").agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("slot")) - F.col("words"))
              .join(targets.withColumnRenamed("source", "source_"), F.col("source").eqNullSafe(F.col("source_")))
              .select(F.col("source").alias("source_"), F.col("slot").alias("slot_"), "before", "source_size", "target"))
    in_slot = Window.partitionBy("source", "slot").orderBy("place")
    queued = (served.withColumn("within", F.sum("size").over(in_slot))
              .join(before, F.col("source").eqNullSafe(F.col("source_")) & (F.col("slot") == F.col("slot_")))
              .select("source", "size", "place", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("turn"),
                      ((F.col("turn") * F.col("source_size") + F.col("before") + F.col("within")) / F.col("target"))
                      .alias("finish")))
    queued = stored(queued, "mix-queue")

    timed = queued.withColumn("slot", F.floor(F.col("finish") * slots))
    running = F.sum("words").over(Window.orderBy("slot"))
    crossed = (timed.groupBy("slot").agg(F.sum("size").alias("words")).withColumn("total", running)
               .where(F.col("total") >= budget).orderBy("slot").select("slot", F.col("total") - F.col("words")).first())
    if crossed is None:
        taken = queued
    else:
        slot, spent = crossed
        order = Window.orderBy("finish", F.col("source").asc_nulls_last(), "turn", "place")
        last = (timed.where(F.col("slot") == slot).withColumn("total", F.sum("size").over(order) + spent)
                .where(F.col("total") <= budget).agg(F.max("finish")).first()[0])
        taken = queued.where(F.col("finish") <= (slot / slots if last is None else last))
    bounds = taken.groupBy(F.col("source").alias("source_")).agg(
        *[F.max(F.when(F.col("turn") == t, F.col("place"))).alias(f"until_{t}") for t in range(passes)])
    return stored(targets.join(bounds, F.col("source").eqNullSafe(F.col("source_")), "left")
                  .select("source", "source_size", "target",
                          F.array(*[F.coalesce(f"until_{t}", F.lit(-1.0)) for t in range(passes)]).alias("until")), "mix-plan")


def times_taken(place: Column, until: Column) -> Column:
    return F.size(F.filter(until, lambda bound: place <= bound))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES, seed: int = 11) -> DataFrame:
    """The mixed documents with the columns of ``docs``, a document taken twice being there twice,
    sorted by virtual finish time."""
    plan = mixing_plan(docs, weights, passes, seed)
    place, turn, finish = (free_name(docs, n) for n in ("place", "turn", "finish"))
    planned = plan.select(F.struct("source", "source_size", "target", "until").alias("plan"))
    own = free_name(docs, "plan")
    rows = docs.join(planned.withColumnRenamed("plan", own), docs["source"].eqNullSafe(F.col(f"{own}.source")))
    rows = rows.withColumn(place, shuffle_place(docs["doc_id"], seed))
    count = times_taken(F.col(place), F.col(f"{own}.until"))
    rows = rows.where(count > 0).withColumn(turn, F.explode(F.sequence(F.lit(0), count - 1)))
    rows = rows.withColumn(finish, (F.col(turn) + F.col(place)) * F.col(f"{own}.source_size") / F.col(f"{own}.target"))
    return rows.orderBy(finish).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    plan = mixing_plan(docs).withColumnRenamed("source", "source_")
    size = size_in_words(F.col("text"))
    return (docs.select("doc_id", "source", size.alias("size"))
            .join(plan, F.col("source").eqNullSafe(F.col("source_")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * times_taken(shuffle_place(F.col("doc_id"), 11), F.col("until"))).alias("taken"), "source"))
