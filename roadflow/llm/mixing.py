"""Mixing sources to target weights by Pareto order sampling, in Spark expressions only.

Each source gets a share of all words. If that is m times what the source
holds, every document of it is certain of floor(m) whole copies. The words
still missing come from one more copy of some documents: each document draws
odds u / (1 - u), divides them by its inclusion odds, and the smallest ranks
are taken until the words are reached. The factor m - floor(m) lends to all
inclusion odds of a source alike does not change their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.tables import table, written

#: Weights of the sources in code-point order, repeating; most copies of a document's words.
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Ranks are first counted in this many ranges, so that only one range per source is ever sorted.
RANGES = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def ranked(documents: DataFrame, seed: int = 7) -> DataFrame:
    """The documents with ``__size`` in words and their ``__place`` in the Pareto order: (range, rank, doc_id, text hash).

    The draw depends on seed, id and text alone, so reruns agree. Inclusion
    odds rise slowly with length, as longer texts carry more connected prose.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    text_hash = F.xxhash64("text")
    draw = (F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), text_hash).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    sized = documents.withColumn("__size", size).withColumn("__draw", draw)
    rank = F.col("__draw") / (1 - F.col("__draw")) / F.log(F.col("__size") + 3.0)
    place = F.struct(
        F.floor(rank / (1 + rank) * RANGES).alias("range"), rank.alias("rank"), F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )
    return sized.withColumn("__place", place).drop("__draw")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add each source's ``target``: its weight's share of all words, at most ``most`` times what it holds.

    What the full sources cannot take is shared again by weight. In the order
    in which sources fill up, that is one pass: the words left, over the
    weight left, at the first source that this level does not fill.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1))
    full = most * F.col("source_size")
    by_level = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    leveled = weighted.withColumn("level", (F.sum("source_size").over(everything) - before) / after)
    fitting = F.min(F.when(F.col("level") * F.col("weight") <= full, F.struct(full / F.col("weight"), F.col("level").alias("level"))))
    chosen = fitting.over(everything)["level"]
    return leveled.withColumn("target", F.least(chosen * F.col("weight"), full.cast("double"))).drop("level", "weight")


def _same(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def _cut(places: DataFrame, rooms: DataFrame) -> DataFrame:
    """(source, range, cut, got): where the places of each source fill its ``room`` of words without passing it.

    Words are first summed by range of ranks; only the range in which a source
    fills up is sorted. ``cut`` is the last place taken inside that range.
    """
    ranges = written(places.groupBy("source", F.col("__place.range").alias("range")).agg(F.sum("__size").alias("words")), "mixing-ranges")
    so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumn("until", F.sum("words").over(so_far))
    passing = F.when(F.col("until") > F.col("room"), F.struct("range", (F.col("until") - F.col("words")).alias("got")))
    last = summed.join(rooms, _same(summed, rooms)).groupBy(summed["source"])
    last = last.agg(F.min(passing).alias("last"), F.max("until").alias("all"), F.first("room").alias("room"))
    last = last.select("source", F.coalesce("last.range", F.lit(RANGES + 1)).alias("range"), F.coalesce("last.got", "all").alias("got"), "room")
    inside = places.join(last, _same(places, last) & (places["__place"]["range"] == last["range"])).drop(last["source"])
    in_order = Window.partitionBy("source").orderBy("__place").rowsBetween(Window.unboundedPreceding, 0)
    taken = inside.withColumn("until", F.col("got") + F.sum("__size").over(in_order)).filter("until <= room")
    cuts = taken.groupBy("source").agg(F.max("__place").alias("cut"), F.max("until").alias("most"))
    return last.join(cuts, _same(last, cuts), "left").select(last["source"], "range", "cut", F.coalesce("most", "got").alias("got"))


def _before(cut: str) -> Column:
    """Whether a document's place lies before a cut of its source."""
    return F.coalesce((F.col("__place.range") < F.col(f"{cut}.range")) | (F.col("__place") <= F.col(f"{cut}.cut")), F.lit(False))


def mixing_plan(places: DataFrame) -> DataFrame:
    """One row per source: size, target, whole copies, and which documents get one copy more.

    ``places`` holds source, __size and __place. Documents up to the ``first``
    cut get the extra copy. A long document may then be next and leave much
    room, so documents small enough for that room fill it, in the same order,
    up to the ``second`` cut.
    """
    plan = source_targets(places.groupBy("source").agg(F.sum("__size").alias("source_size")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).otherwise(0)
    plan = plan.withColumn("whole", whole).withColumn("room", F.col("target") - F.col("whole") * F.col("source_size"))
    for cut in ("first", "second"):
        plan = written(plan, "mixing-plan")
        left = places
        if cut == "second":
            known = plan.select(F.col("source").alias("__source"), "first", "room")
            left = places.join(known, F.col("source").eqNullSafe(F.col("__source")))
            left = left.filter(~_before("first") & (F.col("__size") <= F.col("room"))).select("source", "__size", "__place")
        found = _cut(left, plan.select("source", "room"))
        packed = F.when(found["range"].isNotNull(), F.struct("range", "cut", "room"))
        joined = plan.join(found, _same(plan, found), "left").withColumn(cut, packed).withColumn("room", F.col("room") - F.coalesce("got", F.lit(0)))
        plan = joined.select(*[plan[c] for c in plan.columns if c != "room"], "room", cut)
    return written(plan, "mixing-plan")


def copies(plan: str = "__plan") -> Column:
    """How many times the mix takes a document, from its place and its source's plan."""
    filling = _before(f"{plan}.second") & (F.col("__size") <= F.coalesce(f"{plan}.second.room", F.lit(0.0)))
    return (F.col(f"{plan}.whole") + (_before(f"{plan}.first") | filling).cast("int")).cast("int")


def _with_plan(placed: DataFrame, plan: DataFrame) -> DataFrame:
    packed = plan.select(F.col("source").alias("__source"), F.struct("source_size", "target", "whole", "first", "second").alias("__plan"))
    return placed.join(packed, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def document_shares(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document: (doc_id, size, source_size, target, taken), in words.

    Null and empty texts have size 0 and add nothing; a null source is a
    source of its own, the last in order. Rows that repeat id and text are
    taken or left together.
    """
    places = written(ranked(table(spark, folder, "documents")).select("doc_id", "source", "__size", "__place"), "mixing-places")
    planned = _with_plan(places, mixing_plan(places))
    return planned.select(
        "doc_id",
        F.col("__size").alias("size"),
        F.col("__plan.source_size").alias("source_size"),
        F.col("__plan.target").alias("target"),
        (F.col("__size") * copies()).alias("taken"),
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its columns as they were."""
    placed = ranked(documents)
    places = written(placed.select("source", "__size", "__place"), "mixing-places")
    planned = _with_plan(placed, mixing_plan(places))
    repeated = planned.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies())))
    return repeated.select(*documents.columns)
