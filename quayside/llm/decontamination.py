"""Benchmark decontamination by winnowing: which words of a document repeat a passage of a benchmark item.

Both sides are read as words. Of every ten consecutive words, the 5-word sequence with the smallest hash is the fingerprint.
Equal passages have equal fingerprints, so any ten shared words are found. The first bits of the benchmark's
fingerprints, a list of bounded size, go to every task; only what they let through leaves the
document's row. A hit is then extended to the ten words around it, which must occur in an item as they are.
Items with fewer words are matched whole, each length with a fingerprint as long as the item.

Defined results: null, empty and wordless texts have no words and match nothing; a null id is kept; repeated rows each
get their own result, and repeated items count once in the list of items; texts are read whole, however long;
extra columns are ignored; an empty benchmark contaminates nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import stored, table

SPAN = 10           # shared words that are always found
GRAM = 5            # words of a fingerprint
SLOT_BITS = 17      # first bits of a fingerprint: bounds the list that every task gets to 131,072 numbers
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of letters and digits, A to Z in lower case; every character outside ASCII belongs to a word."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_A_WORD), "")


def _places(items: Column, length: int) -> Column:
    """Starts, from 1, of the runs of ``length`` elements."""
    return F.when(F.size(items) >= length, F.sequence(F.lit(1), F.size(items) - length + 1)).otherwise(F.array().cast("array<int>"))


def gram_hashes(words: Column, span: int) -> Column:
    """Hashes of all word sequences that can be the fingerprint of ``span`` words."""
    gram = GRAM if span == SPAN else span
    return F.transform(_places(words, gram), lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(-1, gram - 1)]))


def _fingerprint(hashes: Column, at: Column, width: int) -> Column:
    return F.array_min(F.slice(hashes, at, width))


def _slot(fingerprint: Column) -> Column:
    return F.shiftrightunsigned(fingerprint, 64 - SLOT_BITS)


def _digest(words: Column, at: Column, span: int) -> Column:
    """128 bits that stand for the ``span`` words from ``at``."""
    return F.unhex(F.md5(F.array_join(F.slice(words, at, span), " ").cast("binary")))


def benchmark_passages(items: DataFrame) -> DataFrame:
    """(``span``, ``passage``, ``slot``, ``items``): every distinct run of ``SPAN`` words of an item, or all words of a
    shorter item, with the slot of its fingerprint and the ids of the items that have it."""
    words = items.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    found = None
    for span in range(1, SPAN + 1):
        width = SPAN - GRAM + 1 if span == SPAN else 1
        mine = words.where(F.size("words") >= SPAN if span == SPAN else F.size("words") == span)
        runs = (mine.withColumn("hashes", gram_hashes(F.col("words"), span))
                .select("*", F.explode(_places(F.col("words"), span)).alias("at"))
                .select(F.lit(span).alias("span"), _digest(F.col("words"), F.col("at"), span).alias("passage"),
                        _slot(_fingerprint(F.col("hashes"), F.col("at"), width)).alias("slot"), "item"))
        found = runs if found is None else found.union(runs)
    return found.groupBy("span", "passage", "slot").agg(F.collect_set("item").alias("items"))


def _runs_to_check(hashes: Column, span: int, slots: list[int]) -> Column:
    """Starts of the runs of ``span`` words whose fingerprint is in one of ``slots``. Looks at single hashes first, and
    only around those that are in a slot at which hash is the smallest."""
    width = SPAN - GRAM + 1 if span == SPAN else 1
    near = F.filter(_places(hashes, 1), lambda at: _slot(F.get(hashes, at - 1)).isin(slots))
    around = F.transform(near, lambda at: F.filter(
        F.sequence(F.greatest(F.lit(1), at - width + 1), at),
        lambda start: (start <= F.size(hashes) - width + 1) & (_fingerprint(hashes, start, width) == F.get(hashes, at - 1))))
    return F.array_distinct(F.flatten(around))


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``spans`` and ``items`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` are the stretches of words, as (``start``, ``end``) from 0 with the end exclusive, in order and apart
    from each other, in which passages of ``items`` (``item_id``, ``text``) occur; ``items`` are the sorted ids, as text, of
    the items that have them."""
    passages = stored(benchmark_passages(items), "benchmark-passages")
    slots = {r["span"]: r["slots"] for r in passages.groupBy("span").agg(F.collect_set("slot").alias("slots")).collect()}
    words, hits = F.col("words"), [F.array().cast("array<struct<span:int,at:int,passage:binary>>")]
    read = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    for span, mine in sorted(slots.items()):
        # A column that an expression uses several times is computed once for a row, and not again inside its lambdas.
        read = read.withColumn(f"hashes{span}", gram_hashes(words, span))
        hits.append(_with_digests(words, _runs_to_check(F.col(f"hashes{span}"), span, mine), span))
    read = stored(read.select("doc_id", F.size(words).alias("n_words"), F.concat(*hits).alias("hits"),
                              F.monotonically_increasing_id().alias("row")), "document-fingerprints")

    found = (read.where(F.size("hits") > 0).select("row", F.explode("hits").alias("hit"))
             .select("row", "hit.*", (F.col("hit.at") - 1).alias("start")).join(passages, ["span", "passage"])
             .select("row", "start", (F.col("start") + F.col("span")).alias("end"), "items"))
    named = (found.select("row", "items").distinct().select("row", F.explode("items").alias("item"))
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (read.drop("hits").join(_merged(found), "row", "left").join(named, "row", "left")
            .select("doc_id", "n_words", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _with_digests(words: Column, starts: Column, span: int) -> Column:
    return F.transform(starts, lambda at: F.struct(F.lit(span).alias("span"), at.alias("at"), _digest(words, at, span).alias("passage")))


def _merged(found: DataFrame) -> DataFrame:
    """(``row``, ``spans``): a row's stretches in order, those that touch or overlap made one."""
    order = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("apart", F.when(F.col("start") <= before, 0).otherwise(1)).withColumn("nth", F.sum("apart").over(order))
    whole = apart.groupBy("row", "nth").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return whole.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its words, those that lie in passages of ``benchmark``, and the items concerned."""
    found = find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
