"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equally many words. Multiples of the golden ratio,
taken modulo one, fall on the sources' cumulative weights and give each slot its
source; any stretch of the mix, long or short, then comes close to the weights.
The documents of a source are shuffled, laid end to end and cut into blocks of
one slot's size; the n-th slot of a source takes its n-th block. A source whose
share is larger than itself starts over, up to three times in all. The last block of
a source ends at its target, and the few blocks that the schedule has no slot for
follow at the end, so sources of a few words get their share too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_triage.llm.staging import Workspace
from telemetry_triage.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
SEED = 20
GOLDEN = 0.6180339887498949
#: Running sums are taken within this many parts of a source, then over the parts.
PARTS_BITS = 12
_CELLS = 4096


def running_before(df: DataFrame, part: Column, order: list[str], value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` over a source's earlier rows, ordered by ``part``, then ``order``.

    A large source spreads over many tasks: rows are summed within a part, and
    the parts' totals, few rows, give each part its start.
    """
    df = df.withColumn("part", part)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy("source_no", "part").agg(F.sum(value).alias("total"))
    starts = totals.select("source_no", "part", F.coalesce(F.sum("total").over(
        earlier.partitionBy("source_no").orderBy("part")), F.lit(0)).alias("start"))
    within = F.coalesce(F.sum(value).over(earlier.partitionBy("source_no", "part").orderBy(*order)), F.lit(0))
    return df.withColumn("within", within).join(starts, ["source_no", "part"]).withColumn(
        out, F.col("start") + F.col("within")).drop("part", "within", "start")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words that each source should give: source, source_no, source_size, target.

    ``sizes`` has one row per source. Sources in order, null last, weigh
    ``weights`` in turn. The targets share the size of all sources by weight,
    but none exceeds ``most_repeats`` times its source; what is cut off goes to
    the others by weight. Raising all targets together until the sum is right
    gives the same: sources full at the lowest level come first, and the level
    is the highest that any tail of the others needs.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("source_no", number).withColumn(
        "weight", F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)]).withColumn(
        "most", F.col("source_size") * most_repeats)
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(
        by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = rest / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return weighed.withColumn("level", level).select(
        "source", "source_no", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.max(
            "level").over(Window.partitionBy())).alias("target"))


def schedule_slots(targets: DataFrame, slots: int) -> DataFrame:
    """Give each of ``slots`` slots a source and its rank among that source's slots.

    A slot looks up only the sources in its cell of the unit interval.
    """
    upper = F.sum("target").over(Window.orderBy("source_no")) / F.sum("target").over(Window.partitionBy())
    spans = targets.select("source_no", "target", upper.alias("upper")).withColumn("lower", F.coalesce(
        F.lag("upper").over(Window.orderBy("source_no")), F.lit(0.0))).where("target > 0")
    last = F.row_number().over(Window.orderBy(F.col("source_no").desc())) == 1
    spans = spans.withColumn("upper", F.when(last, 1.0).otherwise(F.col("upper"))).withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("lower") * _CELLS), F.floor(F.col("upper") * _CELLS))))
    # Split the multiplier, so that its fraction stays exact for very many slots.
    step = 1 << 20
    point = F.pmod(F.floor(F.col("slot") / step) * F.lit(GOLDEN * step % 1) + F.col("slot") % step * F.lit(GOLDEN), F.lit(1.0))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot")).withColumn(
        "point", point).withColumn("cell", F.floor(F.col("point") * _CELLS)).withColumn("one", F.lit(1))
    chosen = points.join(spans, "cell").where("point >= lower and point < upper").select("slot", "source_no", "one")
    return running_before(chosen, F.floor(F.col("slot") / 65536), ["slot"], "one", "block").drop("one")


def mix_sources(docs: DataFrame, work: Workspace, block_words: int = BLOCK_WORDS, seed: int = SEED,
                keys: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``docs`` to their target weights.

    Returns the sized documents (row, ``keys`` of ``docs``, doc_id, size, source_size, target) and the
    mix: slot, row, round, from_word, words, one row per stretch of a document
    in a slot. A null text has no words; a null source is a source of its own.
    The result depends on the rows alone, not on their order or partitions;
    rows that repeat a doc_id may trade places.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = work.store(docs.select(
        F.monotonically_increasing_id().alias("row"), *keys, F.col("doc_id").cast("long"), F.col("source").cast("string"),
        size.alias("size"), F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")).alias("shuffled")), "sized")
    targets = work.store(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    words, sources = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.count(F.lit(1))).first()
    sized = sized.join(targets, F.equal_null(sized["source"], targets["source"])).drop("source")
    ordered = running_before(sized.where("size > 0"), F.shiftrightunsigned("shuffled", 64 - PARTS_BITS),
                             ["shuffled", "doc_id", "size"], "size", "before")
    rounds = F.least(F.lit(MOST_REPEATS - 1), F.floor(F.col("target") / F.col("source_size")) + 1)
    laid = ordered.withColumn("round", F.explode(F.sequence(F.lit(0), rounds.cast("int")))).withColumn(
        "begin", F.col("round") * F.col("source_size") + F.col("before")).withColumn(
        "end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("long"))).where("begin < end")
    cut = laid.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)))).withColumn(
        "from", F.greatest("begin", F.col("block") * block_words)).withColumn(
        "to", F.least("end", (F.col("block") + 1) * block_words))
    slots = -(-words // block_words)
    after_all = F.lit(slots) + F.col("block") * sources + F.col("source_no")
    mix = cut.join(schedule_slots(targets, slots), ["source_no", "block"], "left").select(
        F.coalesce("slot", after_all).alias("slot"), "row", "round", (F.col("from") - F.col("begin")).alias("from_word"), (F.col("to") - F.col("from")).alias("words"))
    return sized, mix


def words_taken(docs: DataFrame, work: Workspace, *keys: str) -> DataFrame:
    """Per row of ``docs``: its ``keys``, doc_id, size, source_size, target, and the words that the mix takes."""
    sized, mix = mix_sources(docs, work, keys=keys)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "row", "left").select(
        *keys, "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document goes into the mix of all sources."""
    return words_taken(read_table(spark, tables_dir, "documents"), Workspace(spark, "mixing"))
