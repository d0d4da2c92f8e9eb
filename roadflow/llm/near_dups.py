"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Every text becomes the set of its distinct five-word shingles. Texts with equal
sets form one class, so thousands of exact copies cost one row. Each class has
a MinHash signature; it is posted under each pair of coordinate and value, and
two classes are candidates if they agree on at least ``matches`` coordinates.
That count allows two short cuts that lose no candidate:

* prefix: of ``coordinates`` postings, a class may leave out its
  ``matches - 1`` most frequent ones, because two classes that agree on
  ``matches`` coordinates still meet in one of the others. Shared boilerplate
  makes exactly those frequent postings.
* skip: classes already known to be connected need no further comparison. A
  crowded posting is first compared with its most typical member, which joins
  the bulk of a large group. The few texts left over are then compared by how
  they differ from this member, which is far less than whole texts, and a pair
  is only listed if these differences prove it to be a link.

Every link is confirmed on the two full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.components import connected_components
from roadflow.llm.tables import slices, table, written
from roadflow.llm.words import mix, shingle_sets

WORDS = 5
SIMILARITY = 75
#: With 32 coordinates, a pair at similarity 0.75 agrees on fewer than 12 about once in 100,000 pairs.
COORDINATES = 32
MATCHES = 12
#: Postings of up to so many classes have all their pairs listed at once; crowded ones are first
#: compared with single members, in so many rounds.
FEW = 8
STAR_ROUNDS = 3
#: Members left over after that are dealt over so many lanes, each of which sees all they are compared with.
LANES = 16


def _set_id(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return b"".join(np.add.reduce(mix(shingles ^ np.uint64(seed)), dtype=np.uint64).tobytes() for seed in (0x5BD1E995, 0xC2B2AE35))


def signatures(documents: DataFrame, words: int = WORDS, coordinates: int = COORDINATES) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_id, signature) per document; texts without words have a null set_id."""
    steps = mix(np.arange(1, coordinates + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, ids, signed = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                counts.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
                least = [((shingles * step) >> np.uint64(32)).min() for step in steps] if len(shingles) else None
                signed.append(least and np.array(least, np.uint32).tobytes())
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(signed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "set_id", "signature"])

    return keyed(documents).mapInArrow(sign, "doc_id long, text_hash long, n_shingles long, set_id binary, signature binary")


def keyed(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, text): repeated ids with different texts stay apart."""
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))


def postings(classes: DataFrame, coordinates: int = COORDINATES, matches: int = MATCHES) -> DataFrame:
    """(slot, set_id, common): each class under its rarer coordinate-value pairs that another class shares.

    ``common`` counts all pairs it shares; the least edited of many copies has most.
    """
    values = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 4 * i + 1, 4)) for i in range(coordinates)])
    posted = classes.select("set_id", F.explode(values).alias("slot"))
    shared = posted.groupBy("slot").count().filter("count > 1")
    frequent_first = F.sort_array(F.collect_list(F.struct("count", "slot")), asc=False)
    ranked = posted.join(shared, "slot").groupBy("set_id").agg(frequent_first.alias("slots"))
    entries = F.explode(F.slice("slots", matches, coordinates)).alias("entry")
    return ranked.select("set_id", F.size("slots").alias("common"), entries).select("entry.slot", "set_id", "common")


def full_sets(documents: DataFrame, wanted: DataFrame, words: int = WORDS) -> DataFrame:
    """(set_id, shingles) for the wanted (doc_id, text_hash, set_id), one document each, from their whole texts."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 18):
            sets = [x.view(np.int64) for x in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(sets, pa.list_(pa.int64()))], ["set_id", "shingles"])

    texts = keyed(documents).alias("d").join(
        wanted.alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_hash") == F.col("w.text_hash"))
    )
    found = texts.select("w.set_id", "d.text").mapInArrow(collect, "set_id binary, shingles array<long>")
    return found.dropDuplicates(["set_id"])


def confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, matches: int, similarity: int) -> DataFrame:
    """The pairs (a, b) that agree on enough coordinates and whose full shingle sets are similar enough."""
    signs = lambda side: classes.select(F.col("set_id").alias(side), F.col("signature").alias(f"sign_{side}"), F.col("n_shingles").alias(f"size_{side}"))
    agreeing = sum(
        (F.substring("sign_a", 4 * i + 1, 4) == F.substring("sign_b", 4 * i + 1, 4)).cast("int") for i in range(COORDINATES)
    )
    likely = (
        pairs.join(signs("a"), "a")
        .join(signs("b"), "b")
        .filter(100 * F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b"))
        .filter(agreeing >= matches)
    )
    shingles = lambda side: sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"set_{side}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        likely.select("a", "b", "size_a", "size_b")
        .join(shingles("a"), "a")
        .join(shingles("b"), "b")
        .filter(common * (100 + similarity) >= similarity * (F.col("size_a") + F.col("size_b")))
        .select("a", "b")
    )


def _shared_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(set_id, shared): how many shingles of each member stand in another member as well."""
    shingles = sets.join(members.select("set_id").distinct(), "set_id").select("set_id", F.explode("shingles").alias("shingle"))
    several = shingles.groupBy("shingle").count().filter("count > 1").select("shingle")
    return shingles.join(several, "shingle").groupBy("set_id").agg(F.count("*").alias("shared"))


def _possible(members: DataFrame, others: DataFrame, similarity: int, once: bool = False) -> DataFrame:
    """Pairs (a, b) of different components in one slot whose shared shingles could make them similar enough.

    With ``once``, both sides are the same members with all their ``slots``, and
    a pair is made only in the least slot that both stand in.
    """
    columns = ["slot", "set_id", "root", "n_shingles", "shared", *(["slots"] if once else [])]
    left = others.select(*[F.col(c).alias(f"{c}_x") for c in columns])
    most = F.least("shared", "shared_x") * (100 + similarity)
    enough = most >= similarity * (F.col("n_shingles") + F.col("n_shingles_x"))
    apart = F.col("root") != F.col("root_x")
    if once:
        apart = (F.col("root") < F.col("root_x")) & (F.col("slot") == F.array_min(F.array_intersect("slots", "slots_x")))
    pairs = members.join(left, (F.col("slot") == F.col("slot_x")) & enough & apart)
    return pairs.select(F.least("set_id", "set_id_x").alias("a"), F.greatest("set_id", "set_id_x").alias("b")).distinct()


def _left_over(members: DataFrame, hubs: DataFrame, roots: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of different components that are linked, among the members that met the same hub.

    What two texts have apart follows from what each has apart from the hub: the
    shingles that only one of them adds to it or only one of them lacks. One of
    the two is never in the hub's component, so only such members ask, dealt over
    several lanes.
    """
    hub_roots = hubs.select("slot", F.col("set_id").alias("hub")).join(roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root")), "hub", "left")
    met = members.join(hub_roots, "slot").filter("set_id != hub")
    met = met.select("hub", (F.col("root") != F.coalesce("hub_root", "hub")).alias("asks"), "set_id", "root", "n_shingles").distinct()
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    met = met.join(side("hub"), "hub").join(side("set_id"), "set_id")
    added, lacking = F.array_except("set_id_shingles", "hub_shingles"), F.array_except("hub_shingles", "set_id_shingles")
    met = written(met.select("hub", "asks", "set_id", "root", "n_shingles", added.alias("added"), lacking.alias("lacking")), "left-over")
    asking = met.filter("asks").drop("asks").withColumn("lane", F.pmod(F.xxhash64("set_id"), F.lit(LANES)).cast("int"))
    others = met.select(*[F.col(c).alias(f"{c}_x") for c in met.columns], F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane_x"))
    most = (100 - similarity) * (F.col("n_shingles") + F.col("n_shingles_x"))
    least_apart = F.abs(F.size("added") - F.size("added_x")) + F.abs(F.size("lacking") - F.size("lacking_x"))
    together = F.size(F.array_intersect("added", "added_x")) + F.size(F.array_intersect("lacking", "lacking_x"))
    apart = F.size("added") + F.size("added_x") + F.size("lacking") + F.size("lacking_x") - 2 * together
    once = ~F.col("asks_x") | (F.col("set_id") < F.col("set_id_x"))
    linked = (F.col("root") != F.col("root_x")) & once & ((100 + similarity) * least_apart <= most) & ((100 + similarity) * apart <= most)
    pairs = asking.join(others, (F.col("hub") == F.col("hub_x")) & (F.col("lane") == F.col("lane_x")) & linked)
    return pairs.select(F.least("set_id", "set_id_x").alias("a"), F.greatest("set_id", "set_id_x").alias("b")).distinct()


def _with_slots(members: DataFrame) -> DataFrame:
    return members.join(members.groupBy("set_id").agg(F.collect_list("slot").alias("slots")), "set_id")


def _links(documents: DataFrame, signed: DataFrame, similarity: int) -> DataFrame | None:
    """(node, root) of the classes that have a link to another class; None without any."""
    known = signed.filter("set_id IS NOT NULL")
    one = F.min(F.struct("doc_id", "text_hash")).alias("one")
    classes = written(known.groupBy("set_id").agg(F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"), one), "classes")
    posts = postings(classes)
    posts = posts.join(posts.groupBy("slot").agg(F.count("*").alias("members")).filter("members > 1"), "slot")
    posts = written(posts.join(classes.select("set_id", "n_shingles"), "set_id").withColumn("shared", F.col("n_shingles")), "postings")
    if not posts.limit(1).count():
        return None
    wanted = classes.join(posts.select("set_id").distinct(), "set_id").select("one.doc_id", "one.text_hash", "set_id")
    sets = written(full_sets(documents, wanted), "sets")
    few = posts.filter(F.col("members") <= FEW).withColumn("root", F.col("set_id"))
    open_posts, links = posts.filter(F.col("members") > FEW).withColumn("root", F.col("set_id")), None
    for turn in range(STAR_ROUNDS + 1):
        if turn < STAR_ROUNDS:
            typical = F.max_by(F.struct("set_id", "root", "n_shingles", "shared"), F.struct("common", "set_id")).alias("hub")
            hubs = written(open_posts.groupBy("slot").agg(typical).select("slot", "hub.*"), "hubs")
            pairs = _possible(open_posts, hubs, similarity)
        else:
            pairs = _left_over(open_posts, first_hubs, roots, sets, similarity)
        if not turn:
            first_hubs = hubs  # the most typical ones, so that other members have least that these lack
            listed = _with_slots(few)
            pairs = pairs.union(_possible(listed, listed, similarity, once=True)).distinct()
        found = written(confirmed(pairs, classes, sets, MATCHES, similarity), "links")
        links = found if links is None else links.union(found)
        roots = connected_components(links)
        if turn == STAR_ROUNDS:
            break
        met = hubs.select("slot", "set_id", F.lit(0).alias("met"))  # a hub has met its whole posting and is not chosen again
        rooted = open_posts.drop("root").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").join(met, ["slot", "set_id"], "left")
        rooted = rooted.withColumn("root", F.coalesce("root", "set_id")).withColumn("common", F.coalesce("met", "common")).drop("met")
        apart = rooted.groupBy("slot").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high").select("slot")
        rooted = written(rooted.join(apart, "slot"), "open-postings")
        # Only members of open postings can still gain a link, so only shingles shared among them count.
        shared = _shared_shingles(rooted, sets)
        open_posts = rooted.drop("shared").join(shared, "set_id").filter(100 * F.col("shared") >= similarity * F.col("n_shingles"))
        open_posts = written(open_posts, "open-postings")
        if not open_posts.limit(1).count():
            break
    return roots


def near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose five-word shingle sets are at least ``similarity`` percent alike.

    Returns (doc_id, text_hash, n_shingles, component_id, kept) for every row:
    component_id is the smallest doc_id reachable over links, and kept marks
    the rows that carry it. Repeated rows are copies of each other. A text that
    is null, empty or without words has no shingles and stands alone, as does
    a row without doc_id unless a row with one is like it. An empty table gives
    no rows; other columns are ignored.
    """
    signed = written(signatures(documents), "signatures")
    roots = _links(documents, signed, similarity)
    known = signed.filter("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    if roots is None:
        owners = known.select("set_id", F.col("first_id").alias("component_id"))
    else:
        rooted = known.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        owners = rooted.join(least, "root").select("set_id", "component_id")
    grouped = signed.drop("signature").join(owners, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return grouped.select("doc_id", "text_hash", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table: (doc_id, n_shingles, component_id, kept)."""
    return near_duplicates(table(spark, folder, "documents")).drop("text_hash")


def distinct_documents(documents: DataFrame) -> DataFrame:
    """The documents with one row left of each near-duplicate group, all columns as they were.

    The row with the smallest doc_id stays. Null, empty and blank texts are like no
    other and all stay, of repeated rows one, and an empty table gives no rows.
    """
    kept = near_duplicates(documents).filter("kept").select("doc_id", "text_hash").distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
