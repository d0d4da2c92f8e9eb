"""A Merkle manifest of a dataset, and proofs that each document still belongs to it.

Every document is a leaf: a digest of its fields. The leaves of a group, in the
order of their ids, are joined eight at a time up to one digest, and the groups'
digests likewise up to the root.

A leaf's place is its rank among the group's ids, which is read off bitmaps
instead of sorting documents. Every task turns the ids it holds into compressed
bitmaps of 2^16 ids, and those of the same range are merged. Sums over the merged
counts say how many ids lie before a range, and a directory of bit counts says
how many lie before an id inside it. With its rank a digest goes straight to its
slot in a block of 8^4, so each pass over the cluster reduces four levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.tables import written

RUN = 8
LEVELS = 4
BLOCK = RUN**LEVELS
#: A bitmap covers so many bits of an id; with fewer ids than ``SPARSE`` it is a list of them.
ID_BITS = 16
SPARSE = 4096

RESULT = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256, in hexadecimal, of fields that each state their length, so that no two rows read alike; null is ``-``."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in text]).cast("binary"), 256)


def _hash(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _height(leaves: int) -> int:
    """How many levels lie above so many leaves."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // RUN), height + 1
    return height


def _runs(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[int, int]]:
    """Start and end of each run of rows with equal keys."""
    columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
    changed = np.zeros(max(0, batch.num_rows - 1), bool)
    for column in columns:
        changed |= column[1:] != column[:-1]
    cuts = np.flatnonzero(changed) + 1
    return zip([0, *cuts], [*cuts, batch.num_rows], strict=True) if batch.num_rows else iter(())


def _packed(ids: np.ndarray) -> bytes:
    """Distinct ids as a bitmap, or as a list while that is shorter."""
    if len(ids) < SPARSE:
        return ids.astype("<u2").tobytes()
    bits = np.zeros(1 << ID_BITS, bool)
    bits[ids] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    if len(data) < 2 * SPARSE:
        return np.frombuffer(data, "<u2").astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little"))


_RANGE = ["tree", "known", "range"]
_BITMAP = "tree string, known boolean, range long, ids binary, repeats binary, size long"


def _bitmaps(ids: DataFrame) -> DataFrame:
    """One bitmap for each range of ids of every tree: those of single batches first, then merged.

    ``repeats`` lists how often ids occur beyond the first time, as pairs (id, count).
    """

    def row(key: tuple, ids: np.ndarray, counts: np.ndarray) -> list:
        more = counts > 1
        return [*key, _packed(ids), np.stack([ids[more], counts[more] - 1], 1).astype(np.int64).tobytes(), int(counts.sum())]

    def emit(rows: list[list]) -> pa.RecordBatch:
        types = [pa.string(), pa.bool_(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], [*_RANGE, "ids", "repeats", "size"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = pa.Table.from_batches([batch]).sort_by([(k, "ascending") for k in _RANGE]).combine_chunks().to_batches()
            for part in batch:
                low = part.column("low").to_numpy(zero_copy_only=False)
                yield emit([row(tuple(part.column(k)[a].as_py() for k in _RANGE), *np.unique(low[a:b], return_counts=True)) for a, b in _runs(part, _RANGE)])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, counts, rows = None, None, []
        for batch in batches:
            for at in range(batch.num_rows):
                here = tuple(batch.column(k)[at].as_py() for k in _RANGE)
                if here != key:
                    if key is not None:
                        rows.append(row(key, np.flatnonzero(counts), counts[counts > 0]))
                    key, counts = here, np.zeros(1 << ID_BITS, np.int64)
                counts[_unpacked(batch.column("ids")[at].as_py())] += 1
                more = np.frombuffer(batch.column("repeats")[at].as_py(), np.int64).reshape(-1, 2)
                counts[more[:, 0]] += more[:, 1]
                if len(rows) >= 1000:
                    yield emit(rows)
                    rows = []
        if key is not None:
            yield emit([*rows, row(key, np.flatnonzero(counts), counts[counts > 0])])

    single = ids.select(*_RANGE, "low").mapInArrow(build, _BITMAP)
    return single.repartition(*_RANGE).sortWithinPartitions(*_RANGE).mapInArrow(merge, _BITMAP)


def _offsets(bitmaps: DataFrame) -> DataFrame:
    """Each bitmap with the number of leaves ``before`` it in its tree and in the whole tree (``total``).

    The sums go down an id's upper bits in three steps, so none runs over more than 2^17 rows.
    """
    digits = [F.shiftright("range", 32), F.shiftright("range", 16).bitwiseAND(F.lit(0xFFFF)), F.col("range").bitwiseAND(F.lit(0xFFFF))]
    found = bitmaps.select("*", *[digit.alias(f"digit_{i}") for i, digit in enumerate(digits)])
    earlier = []
    for i in range(3):
        above = ["tree", *(["known", *[f"digit_{j}" for j in range(i)]] if i else [])]
        within = ["digit_0"] if i == 0 else [f"digit_{i}"]
        keys = [*above, *(["known"] if i == 0 else []), *within]
        order = Window.partitionBy(*above).orderBy(*[k for k in keys if k not in above])
        sums = found.groupBy(*keys).agg(F.sum("size").alias("sum")).withColumn(f"before_{i}", F.sum("sum").over(order) - F.col("sum")).drop("sum")
        found = found.join(sums, keys)
        earlier.append(F.col(f"before_{i}"))
    totals = bitmaps.groupBy("tree").agg(F.sum("size").alias("total"))
    return found.join(totals, "tree").select(*_RANGE, "ids", "repeats", sum(earlier).alias("before"), "total")


def placed(leaves: DataFrame) -> DataFrame:
    """(tree, total, place, doc_id, leaf, claimed): the rank of every leaf in its tree.

    A range's bitmap comes first and the leaves follow as rank queries. Rows that
    repeat an id follow one another by their digests.
    """
    ranges = _offsets(written(_bitmaps(leaves), "bitmaps"))
    queries = leaves.select(*_RANGE, F.lit(True).alias("asks"), "low", "doc_id", "leaf", "claimed")
    rows = ranges.withColumn("asks", F.lit(False)).unionByName(queries, allowMissingColumns=True)
    rows = rows.repartition(*_RANGE).sortWithinPartitions(*_RANGE, "asks", "leaf")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            place, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for start, end in _runs(batch, [*_RANGE, "asks"]):
                if not asks[start]:
                    ids = _unpacked(batch.column("ids")[start].as_py())
                    before, whole = batch.column("before")[start].as_py(), batch.column("total")[start].as_py()
                    words = np.zeros(1 << (ID_BITS - 6), np.uint64)
                    np.bitwise_or.at(words, ids >> 6, np.uint64(1) << (ids & 63).astype(np.uint64))
                    directory = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
                    repeats = np.frombuffer(batch.column("repeats")[start].as_py(), np.int64).reshape(-1, 2)
                    more, seen = np.concatenate([[0], np.cumsum(repeats[:, 1])]), {int(x): 0 for x in repeats[:, 0]}
                    continue
                low = batch.column("low").slice(start, end - start).to_numpy(zero_copy_only=False).astype(np.int64)
                below = words[low >> 6] & ((np.uint64(1) << (low & 63).astype(np.uint64)) - np.uint64(1))
                at = before + directory[low >> 6] + np.bitwise_count(below) + more[np.searchsorted(repeats[:, 0], low)]
                if seen:
                    for i in np.flatnonzero(np.isin(low, repeats[:, 0])):
                        at[i] += seen[int(low[i])]
                        seen[int(low[i])] += 1
                place[start:end], total[start:end] = at, whole
            kept = pa.array(asks)
            columns = [batch.column("tree"), pa.array(total), pa.array(place), *(batch.column(c) for c in ("doc_id", "leaf", "claimed"))]
            yield pa.RecordBatch.from_arrays([c.filter(kept) for c in columns], ["tree", "total", "place", "doc_id", "leaf", "claimed"])

    return rows.mapInArrow(rank, "tree string, total long, place long, doc_id long, leaf string, claimed string")


def _blocks(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """Nodes of (tree, total, place) in blocks of at most 8^4, each to be put in its slot."""
    member = F.struct((F.col("place") % BLOCK).alias("slot"), *columns).alias("member")
    return nodes.select("tree", "total", F.floor(F.col("place") / BLOCK).alias("block"), member).groupBy("tree", "total", "block").agg(F.collect_list("member").alias("members"))


def _levels(members: pa.StructArray, total: int, depth: int) -> tuple[list[list[str]], np.ndarray]:
    """The digests of a block, level by level up to its top, and the order that puts members in their slots."""
    order = np.argsort(members.field("slot").to_numpy(zero_copy_only=False))
    nodes = [members.field("leaf").take(pa.array(order)).to_pylist()]
    for _ in range(min(LEVELS, max(0, _height(total) - LEVELS * depth))):
        nodes.append([_hash(nodes[-1][i : i + RUN]) for i in range(0, len(nodes[-1]), RUN)])
    return nodes, order


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, pa.StructArray]]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch, at, batch.column("members")[at].values


def _tops(blocks: DataFrame, depth: int) -> DataFrame:
    """Each block's top digest, as a node (tree, total, place, leaf) of the level above."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, at, members in _rows(batches):
            total = batch.column("total")[at].as_py()
            top = _levels(members, total, depth)[0][-1]
            yield pa.RecordBatch.from_arrays([batch.column("tree").slice(at, 1), pa.array([total]), batch.column("block").slice(at, 1), pa.array(top)], ["tree", "total", "place", "leaf"])

    return blocks.mapInArrow(reduce, "tree string, total long, place long, leaf string")


def _up(nodes: DataFrame, columns: list[str], largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every pass from the leaves up, and one node (tree, leaf) for each tree: its root."""
    passes = []
    for depth in range(max(1, -(-_height(largest) // LEVELS))):
        blocks = written(_blocks(nodes, columns if not depth else ["leaf"]), "blocks")
        passes.append(blocks)
        nodes = _tops(blocks, depth)
    return passes, written(nodes.select("tree", "leaf"), "roots")


class _Proofs:
    """Siblings and folds of a block's nodes, given those of the path from its top to the root.

    A path is one line per level, nearest first: the siblings before and after the node.
    """

    def __init__(self, nodes: list[list[str]], path: str) -> None:
        self.nodes, self.path = nodes, path
        self.above = [tuple(line.split(" ")) for line in path.splitlines()]
        self.texts = [[""] * len(level) for level in nodes]
        self.texts[-1] = ["".join(map("".join, self.above))] * len(nodes[-1])
        for level in range(len(nodes) - 2, -1, -1):
            self.texts[level] = ["".join(self.siblings(level, i)) + self.texts[level + 1][i // RUN] for i in range(len(nodes[level]))]
        self._folded: dict[tuple[int, int], str] = {}

    def siblings(self, level: int, at: int) -> tuple[str, str]:
        first = at - at % RUN
        return "".join(self.nodes[level][first:at]), "".join(self.nodes[level][at + 1 : first + RUN])

    def path_of(self, at: int) -> str:
        lines = [" ".join(self.siblings(level, at // RUN**level)) + "\n" for level in range(len(self.nodes) - 1)]
        return "".join(lines) + self.path

    def folded(self, digest: str, at: int, level: int = 0) -> str:
        """The root that follows if the node ``at`` had this digest."""
        own = digest == self.nodes[level][at]
        if own and (level, at) in self._folded:
            return self._folded[level, at]
        if level == len(self.nodes) - 1:
            root = digest
            for before, after in self.above:
                root = _hash([before, root, after])
        else:
            before, after = self.siblings(level, at)
            root = self.folded(_hash([before, digest, after]), at // RUN, level + 1)
        if own:
            self._folded[level, at] = root
        return root


def _down(passes: list[DataFrame], paths: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """Hand the paths of (tree, block, path, subroot) down to the lowest blocks and ``finish`` those."""
    for depth in range(len(passes) - 1, 0, -1):

        def hand_down(batches: Iterator[pa.RecordBatch], depth: int = depth) -> Iterator[pa.RecordBatch]:
            for batch, at, members in _rows(batches):
                nodes, _ = _levels(members, batch.column("total")[at].as_py(), depth)
                proofs, first = _Proofs(nodes, batch.column("path")[at].as_py()), batch.column("block")[at].as_py() * BLOCK
                count = len(nodes[0])
                tree, subroot = (pa.array([batch.column(c)[at].as_py()] * count, pa.string()) for c in ("tree", "subroot"))
                yield pa.RecordBatch.from_arrays([tree, pa.array(range(first, first + count), pa.int64()), pa.array([proofs.path_of(i) for i in range(count)]), subroot], ["tree", "block", "path", "subroot"])

        paths = passes[depth].join(paths, ["tree", "block"]).mapInArrow(hand_down, "tree string, block long, path string, subroot string")
    return passes[0].join(paths, ["tree", "block"]).mapInArrow(finish, schema)


def _group_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path from each group's own digest to the root."""
    for batch, at, members in _rows(batches):
        nodes, order = _levels(members, batch.column("total")[at].as_py(), 0)
        proofs = _Proofs(nodes, batch.column("path")[at].as_py())
        names = members.field("name").take(pa.array(order))
        yield pa.RecordBatch.from_arrays([names, pa.array([0] * len(order), pa.int64()), pa.array([proofs.path_of(i) for i in range(len(order))]), pa.array(nodes[0])], ["tree", "block", "path", "subroot"])


def verified_leaves(leaves: DataFrame) -> DataFrame:
    """Build the manifest of all leaves and hold every document, as it is found now, against it.

    ``leaves`` has (tree, doc_id, leaf, claimed): the group, the id, the digest
    that enters the manifest and the digest found now. Returns for each row
    doc_id, leaf, its group's subroot, the root, proof_sha256 (a digest of all
    siblings on the way up), folded_root (what the root would be with the claimed
    digest) and verified (whether that is the root).

    A null group comes first and is a group of its own. Rows that repeat an id are
    leaves side by side, by digest. Rows without an id come before all others, by
    digest. A group with one leaf has that leaf as its subroot, and an empty table
    gives no rows.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long"))
    tree = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("")).alias("tree")
    rows = leaves.select(tree, F.col("doc_id").isNotNull().alias("known"), F.shiftright(key, ID_BITS).alias("range"), key.bitwiseAND(F.lit((1 << ID_BITS) - 1)).cast("int").alias("low"), F.col("doc_id").cast("long"), "leaf", "claimed")
    ranked = written(placed(written(rows, "leaves")), "places")
    largest = ranked.agg(F.max("total")).first()[0]
    if largest is None:
        return leaves.sparkSession.createDataFrame([], RESULT)
    passes, subroots = _up(ranked, ["doc_id", "leaf", "claimed"], largest)
    trees = subroots.count()
    groups = subroots.select(F.lit("").alias("tree"), F.lit(trees).cast("long").alias("total"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"), F.col("tree").alias("name"), "leaf")
    group_passes, top = _up(groups, ["name", "leaf"], trees)
    root = top.first()["leaf"]
    start = leaves.sparkSession.range(1).select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("block"), F.lit("").alias("path"), F.lit("").alias("subroot"))
    paths = _down(group_passes, start, _group_paths, "tree string, block long, path string, subroot string")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, at, members in _rows(batches):
            nodes, order = _levels(members, batch.column("total")[at].as_py(), 0)
            proofs, subroot = _Proofs(nodes, batch.column("path")[at].as_py()), batch.column("subroot")[at].as_py()
            claimed = members.field("claimed").take(pa.array(order)).to_pylist()
            folded = [proofs.folded(digest, i) for i, digest in enumerate(claimed)]
            columns = [
                members.field("doc_id").take(pa.array(order)),
                pa.array(nodes[0]),
                pa.array([subroot] * len(order)),
                pa.array([root] * len(order)),
                pa.array([_hash([text]) for text in proofs.texts[0]]),
                pa.array(folded),
                pa.array([x == root for x in folded]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return _down(passes, paths, finish, RESULT)
