"""Text probabilities by context-tree weighting over bytes.

The next byte is predicted bit by bit. Every run of up to DEPTH bytes before it
is a context with its own Krichevsky-Trofimov estimate of each bit, and the
tree of contexts mixes the estimates of all depths by how well each has coded
the training texts.

Nothing of the size of the corpus or its vocabulary meets in one place. Texts
are packed into rows of some megabytes. Each pack lists its distinct contexts
with counts and the texts they stand in, dealt into slices that hold whole
subtrees; a slice merges all packs' counts, weighs its subtrees and adds up what
they say about each text. Only the levels above the slices, which know contexts
of up to three bytes, are put together on the driver.

The lists of all contexts take many times the room of the texts. They are
therefore made and worked off one part of the contexts after the other, and the
files of a part's shuffle are removed when it is done.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.labelled import fold
from roadflow.llm.tables import slices, table, written
from roadflow.llm.words import lowered_bytes, word_hashes

#: Bytes of the longest context: about two words.
DEPTH = 12
#: Bytes of the longest context whose subtree is spread over slices.
TOP = 3
PACK_BYTES = 8 << 20
#: Parts that the contexts are worked off in; only one part's lists are stored at a time.
PARTS = 8
FOLDS = 10
#: Stands before and after each text; no UTF-8 text holds this byte.
_EDGE = 0xFF
_END_WORD = np.uint64(1)
_BYTE = np.uint64(8)
_HALF = np.uint64(32)
#: Odd, so that multiplying by it deals four-byte numbers anew without merging any.
_SPREAD = np.uint32(0x9E3779B1)
_FREED_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma_from(0.5, zeros) + _log_gamma_from(0.5, ones) - _log_gamma_from(1.0, zeros + ones) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after shifting small arguments up by eight."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _log_gamma_from(start: float, counts: np.ndarray) -> np.ndarray:
    """Log gamma of start + counts; most counts are small and looked up."""
    known = _LOG_GAMMA[start]
    found = known[np.minimum(counts, len(known) - 1).astype(np.int64)]
    large = np.flatnonzero(counts >= len(known))
    found[large] = _log_gamma(counts[large] + start)
    return found


_LOG_GAMMA = {start: _log_gamma(np.arange(4096) + start) for start in (0.5, 1.0)}
_PAIRS = 64
_LOG_KT = log_kt(np.repeat(np.arange(_PAIRS), _PAIRS), np.tile(np.arange(_PAIRS), _PAIRS))
#: By how two bytes differ: the place of the first differing bit, counted from one; 0 for more than a byte.
_APART = np.array([9, *(9 - x.bit_length() for x in range(1, 256)), 0], np.uint8)


class Level(NamedTuple):
    """The bit nodes of one depth: context << 8 | bits so far behind a leading one, counts, and the weight of stopping here."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    stop: np.ndarray
    log_weighted: np.ndarray


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    found, place = np.unique(keys, return_inverse=True)
    return found, *(np.bincount(place, v, len(found)) for v in values)


def weigh(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> Level:
    """Mix each node's own estimate with the product of its children's; ``below`` is the sum of their log weights."""
    own = log_kt(zeros, ones)
    weighted = np.logaddexp(own, below) - np.log(2)
    return Level(nodes, zeros, ones, np.exp(own - np.log(2) - weighted), weighted)


def top_of(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> list[Level]:
    """The levels from depth 0 to TOP, from the sums over the children of the nodes at TOP."""
    levels = [weigh(nodes, zeros, ones, below)]
    for _ in range(TOP):
        last = levels[0]
        levels.insert(0, weigh(*_summed(last.nodes >> np.uint64(16) << _BYTE | (last.nodes & np.uint64(255)), last.zeros, last.ones, last.log_weighted)))
    return levels


def _through_top(keys: np.ndarray, bit: int, levels: list[Level]) -> tuple[np.ndarray, np.ndarray]:
    """What the levels down to TOP add to the chance of a bit, and the share they leave to deeper ones; keys are context << 8 | byte."""
    gain, rest = np.zeros(len(keys)), np.ones(len(keys))
    context, byte = keys >> _BYTE, keys & np.uint64(255)
    for depth, level in enumerate(levels):
        if not len(level.nodes):
            continue
        nodes = context >> np.uint64(8 * (TOP - depth)) << _BYTE | np.uint64(1 << bit) | (byte >> np.uint64(8 - bit))
        place = np.minimum(np.searchsorted(level.nodes, nodes), len(level.nodes) - 1)
        seen = level.nodes[place] == nodes
        zeros, ones = (np.where(seen, x[place], 0) for x in (level.zeros, level.ones))
        own = (np.where(byte >> np.uint64(7 - bit) & np.uint64(1) == 1, ones, zeros) + 0.5) / (zeros + ones + 1)
        stop = np.where(seen, level.stop[place], 0.5)
        gain, rest = gain + rest * stop * own, rest * (1 - stop)
    return gain, rest


def _starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(sorted_keys)), bool), sorted_keys[1:] != sorted_keys[:-1]]))


def _small_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log_kt of whole numbers, most of them small: looked up in pairs."""
    found = _LOG_KT[np.minimum(zeros, _PAIRS - 1) * _PAIRS + np.minimum(ones, _PAIRS - 1)]
    large = np.flatnonzero(np.maximum(zeros, ones) >= _PAIRS)
    found[large] = log_kt(zeros[large], ones[large])
    return found


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and each key's place among them; for keys below 2^32 one sort of plain numbers does."""
    if len(keys) >> 32 or len(keys) and int(keys.max()) >> 32:
        return np.unique(keys, return_inverse=True)
    both = np.sort(keys << _HALF | np.arange(len(keys), dtype=np.uint64))
    found = both >> _HALF
    new = np.ones(len(keys), bool)
    np.not_equal(found[1:], found[:-1], out=new[1:])
    place = np.empty(len(keys), np.int64)
    place[(both & np.uint64(0xFFFFFFFF)).astype(np.int64)] = np.cumsum(new) - 1
    return found[new], place


class Bit(NamedTuple):
    """One bit's nodes at a depth: the first entry and the log weight of each; and for each entry what this depth adds to the bit's chance and the share left to deeper ones."""

    first: np.ndarray
    log_weighted: np.ndarray
    gain: np.ndarray
    rest: np.ndarray


def _weighed_bits(entries: np.ndarray, counts: np.ndarray, up: np.ndarray, alone: np.ndarray, below: list[Bit] | None, chances: bool) -> Iterator[Bit]:
    """Weigh the nodes of each bit; ``below`` are those of the next depth, whose entries ``up`` leads here, and ``alone`` is what other keys add.

    A node's entries follow each other, those with a zero first, so its counts are differences of running sums.
    """
    apart = np.zeros(len(entries), np.uint8)  # how many bits an entry shares with the one before it, and one more; 0 in a new context
    differ = entries[1:] ^ entries[:-1]
    apart[1:] = _APART[np.minimum(differ, np.uint64(256)).astype(np.int64)]
    running, others = (np.concatenate([np.zeros(1, x.dtype), np.cumsum(x)]) for x in (counts, alone))
    none = np.zeros(0)

    def nodes(bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where each node starts and ends, its count, and the node of each entry."""
        new = apart <= bit
        first = np.flatnonzero(new)
        last = np.append(first, len(entries))[1:]
        return first, last, running[last] - running[first], np.cumsum(new) - 1

    here = nodes(0)
    for i in range(8):
        (first, last, total, node), here = here, nodes(i + 1)
        zeros = here[2][here[3][first]]
        own = _small_kt(zeros, total - zeros)
        if below is None:
            weighted, stop, rest = own, 1.0, np.zeros(len(own))
        else:
            deeper = others[last] - others[first] + np.bincount(node[up[below[i].first]], below[i].log_weighted, len(first))
            lead = deeper - own
            less = np.exp(-np.abs(lead))
            weighted = np.maximum(own, deeper) + np.log((1 + less) / 2)
            if chances:
                rest = np.where(lead > 0, 1, less) / (1 + less)
                stop = 1 - rest
        if chances:
            side = node[here[0]]
            yield Bit(first, weighted, ((stop / (total + 1))[side] * (here[2] + 0.5))[here[3]], rest[node])
        else:
            yield Bit(first, weighted, none, none)


class Joined(NamedTuple):
    """How a depth's entries come from the next one: first all entries there, then the keys whose longer contexts hold no other key."""

    up: np.ndarray
    single: np.ndarray
    gain: list[np.ndarray]
    rest: list[np.ndarray]


class Subtrees:
    """All subtrees below TOP that the counted keys make, weighed from the longest contexts up.

    ``keys`` are rows of context_keys. An entry of a depth is a context of that
    length with a byte behind it; sorted, the entries of each bit node follow
    each other. A context that holds a single key gives the same estimate at every depth below, so it is
    weighed only where it joins others.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, chances: bool = True) -> None:
        near, place = np.unique(keys[:, 0], return_inverse=True)
        far, after = keys[:, 1], None
        if len(near) >> 24:  # too many to stand before the 40 bits of the second number
            after, far = np.unique(far, return_inverse=True)
        shift = np.uint64(32 if after is not None else 40)
        found, self.at = np.unique(place.astype(np.uint64) << shift | far.astype(np.uint64), return_inverse=True)
        near, far = near[found >> shift], found & np.uint64((1 << int(shift)) - 1)
        far = far if after is None else after[far]
        self.key_counts = np.bincount(self.at, counts, len(found))
        # The bytes of context that each key shares with the one before it, where they are more than TOP.
        common = np.zeros(len(found) + 1, np.uint8)
        differ = near[1:] ^ near[:-1], (far[1:] ^ far[:-1]) >> _BYTE
        for depth in range(TOP + 1, DEPTH + 1):
            same = differ[0] < np.uint64(1 << (64 - 8 * depth)) if depth < 8 else differ[0] == 0
            if depth > 8:
                same &= differ[1] >> np.uint64(8 * (DEPTH - depth)) == 0
            common[1:-1] += same
        common[common > 0] += TOP
        joined_at = np.maximum(np.maximum(common[:-1], common[1:]), TOP)
        byte, own = far & np.uint64(255), log_kt(self.key_counts, np.zeros(len(found)))
        some, number, below, levels = np.zeros(0, np.int64), np.zeros(0, np.int64), None, []
        for depth in range(DEPTH, TOP - 1, -1):
            single = np.flatnonzero(joined_at == depth)
            members = np.concatenate([some, single])
            context = near >> np.uint64(64 - 8 * TOP) if depth == TOP else np.cumsum(common[:-1] < depth).astype(np.uint64)
            entries, up = _ranked(context[members] << _BYTE | byte[members])
            alone = np.bincount(up[len(some) :], own[single], len(entries))
            number = np.bincount(up, np.concatenate([number, self.key_counts[single]]), len(entries)).astype(np.int64)
            levels.append(Joined(up, single, [x.gain for x in below or ()], [x.rest for x in below or ()]))
            some = np.zeros(len(entries), np.int64)
            some[up] = members
            if depth > TOP:
                below = list(_weighed_bits(entries, number, up, alone, below, chances))
        self.entries, self.counts, self.levels = entries, number, levels[::-1]
        self.below = [alone + np.bincount(up[x.first], x.log_weighted, len(entries)) for x in below]

    def sums(self) -> tuple[np.ndarray, ...]:
        """The bit nodes at TOP, with these subtrees' counts of zeros and ones and sums of log weights."""
        context, byte = self.entries >> _BYTE << _BYTE, self.entries & np.uint64(255)
        nodes = np.concatenate([context | np.uint64(1 << i) | (byte >> np.uint64(8 - i)) for i in range(8)])
        one = np.concatenate([byte >> np.uint64(7 - i) & np.uint64(1) for i in range(8)]).astype(bool)
        counts = np.tile(self.counts, 8)
        return _summed(nodes, counts * ~one, counts * one, np.concatenate(self.below))

    def log_probabilities(self, top: list[Level]) -> np.ndarray:
        """log10 probability of each key's last byte behind its context."""
        chance, alone = np.ones(len(self.key_counts)), (self.key_counts + 0.5) / (self.key_counts + 1)
        for i in range(8):
            gain, rest = _through_top(self.entries, i, top)
            for up, single, gains, rests in self.levels:
                gain, rest, several = gain[up], rest[up], len(up) - len(single)
                chance[single] *= gain[several:] + rest[several:] * alone[single]
                if several:
                    gain, rest = gain[:several] + rest[:several] * gains[i], rest[:several] * rests[i]
        return np.log10(chance)[self.at]


def context_keys(texts: pa.Array, part: int = 0, parts: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text and its end a row of two numbers, and the texts' offsets.

    The first number holds the eight bytes before it, latest first; the second
    holds the four before those and then the byte itself. With ``parts``, only
    the contexts of one part are returned.
    """
    data, offsets = lowered_bytes(texts)
    ends = offsets + np.arange(len(offsets)) * (DEPTH + 1)
    gaps = np.concatenate([ends[:-1] + i for i in range(DEPTH)])
    inside = np.ones(ends[-1], bool)
    inside[gaps] = inside[ends[1:] - 1] = False
    padded = np.full(ends[-1], _EDGE, np.uint8)
    padded[inside] = data

    def before(back: int, kind: str) -> np.ndarray:
        """The bytes from ``back`` places before each position on, read as one number."""
        return np.ndarray(len(padded) - DEPTH, kind, padded, DEPTH - back, (1,))

    inside[ends[1:] - 1] = True
    inside = inside[DEPTH:]
    if parts > 1:
        first, after = (-(-(i << 32) // parts) for i in (part, part + 1))
        inside &= before(4, "<u4") * _SPREAD - np.uint32(first) < np.uint32(after - first)
    at = np.flatnonzero(inside)
    keys = np.empty((len(at), 2), np.uint64)
    keys[:, 0] = before(8, "<u8")[at]
    keys[:, 1] = before(12, "<u4")[at].astype(np.uint64) << _BYTE | padded[at + DEPTH]
    return keys, np.searchsorted(at, ends)


def _share(spread: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` equal ranges each four-byte number is in."""
    return (spread.astype(np.uint64) * np.uint64(count) >> _HALF).astype(np.int64)


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every word of every text and its end: a hash; and the texts' offsets."""
    words, at = word_hashes(texts)
    return np.insert(words | np.uint64(2), at[1:], _END_WORD), at + np.arange(len(at))


def _squeezed(keys: np.ndarray) -> bytes:
    """Numbers or rows of them, compressed byte place by byte place."""
    return pa.compress(np.ascontiguousarray(keys.view(np.uint8).reshape(len(keys), -1).T), "zstd", asbytes=True)


def _unsqueezed(data: pa.Scalar, count: int, kind: type, width: int = 1) -> np.ndarray:
    """``count`` rows of ``width`` numbers."""
    size = width * np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data.as_buffer(), size * count, "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, count).T).view(kind)


def pack_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """(pack, doc_ids, held, texts): whole texts in rows of about PACK_BYTES, as they lie."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", PACK_BYTES):
            lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(name)) for name in ("doc_id", "held", "text")]
            yield pa.RecordBatch.from_arrays(lists, ["doc_ids", "held", "texts"])

    rows = documents.select(F.col("doc_id").cast("long"), held_out.alias("held"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    packed = rows.mapInArrow(pack, "doc_ids array<long>, held array<boolean>, texts array<string>")
    return written(packed.withColumn("pack", F.monotonically_increasing_id()), "packs")


class Part(NamedTuple):
    """What is listed at a time: the words (``number`` None) or one of the parts of the contexts; and the slices it is dealt into."""

    number: int | None
    parts: int
    slices: int

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' keys, numbers that sort them slice by slice, and the texts' offsets."""
        if self.number is None:
            keys, offsets = token_keys(texts)
            return keys[:, None], keys, offsets
        keys, offsets = context_keys(texts, self.number, self.parts)
        latest = (keys[:, 0] >> _HALF).astype(np.uint32) * _SPREAD
        return keys, latest.astype(np.uint64) << _HALF | keys[:, 0] & np.uint64(0xFFFFFFFF), offsets

    def slice_of(self, order: np.ndarray) -> np.ndarray:
        """Contexts that share their last TOP + 1 bytes stay together."""
        return _share(order >> _HALF, self.slices * (1 if self.number is None else self.parts))


def list_keys(packs: DataFrame, part: Part, scored: bool) -> DataFrame:
    """(slice, pack, size, keys, counts, places, repeats, texts): each pack's distinct keys and their counts in its training texts.

    With ``scored`` also the keys of the other texts, and the texts that each key stands in.
    """
    numbers = {"slice": pa.int32(), "pack": pa.int64(), "size": pa.int64(), "places": pa.int64()}
    types = numbers | dict.fromkeys(("keys", "counts", "repeats", "texts"), pa.binary())

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, order, offsets = part.keys(batch.column("texts")[row].values)
                learned = np.repeat(~batch.column("held")[row].values.to_numpy(zero_copy_only=False), np.diff(offsets))
                texts = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint32), np.diff(offsets)) if scored else None
                sort = np.argsort(order)
                if not scored:
                    sort = sort[learned[sort]]
                if not len(sort):
                    continue
                keys, learned = np.take(keys, sort, axis=0), learned[sort]
                new = np.ones(len(sort), bool)
                new[1:] = reduce(np.logical_or, (column[1:] != column[:-1] for column in keys.T))
                first = np.flatnonzero(new)
                ends = np.append(first, len(sort))
                counts = np.diff(np.append(0, np.cumsum(learned))[ends]).astype(np.uint32)
                keys, where = np.take(keys, first, axis=0), part.slice_of(order[sort[first]])
                if scored:
                    texts, repeats = texts[sort], np.diff(ends).astype(np.uint32)
                starts, rows = _starts(where), []
                for start, end in zip(starts, [*starts[1:], len(first)], strict=True):
                    own = slice(start, end)
                    found = {"slice": where[start], "pack": batch.column("pack")[row].as_py(), "size": end - start, "keys": _squeezed(keys[own]), "counts": _squeezed(counts[own])}
                    if scored:
                        standing = texts[ends[start] : ends[end]]
                        found |= {"places": len(standing), "repeats": _squeezed(repeats[own]), "texts": _squeezed(standing)}
                    rows.append(found)
                yield pa.RecordBatch.from_pylist(rows, pa.schema(types))

    schema = "slice int, pack long, size long, places long, keys binary, counts binary, repeats binary, texts binary"
    return packs.select("pack", "held", "texts").mapInArrow(listed, schema)


def _merged(group: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All packs' keys in a slice one after the other, and their counts."""
    sizes = group.column("size").to_pylist()
    keys = np.concatenate([_unsqueezed(x, n, np.uint64, width) for x, n in zip(group.column("keys"), sizes, strict=True)])
    counts = np.concatenate([_unsqueezed(x, n, np.uint32)[:, 0] for x, n in zip(group.column("counts"), sizes, strict=True)])
    return keys if width == 2 else keys[:, 0], counts.astype(float)


class Top(NamedTuple):
    """What no slice knows alone: the levels down to depth TOP, and all training tokens and distinct ones."""

    levels: list[Level]
    tokens: int
    vocabulary: int


def top_levels(packs: DataFrame, words: Part, contexts: list[Part]) -> Top:
    """Put the topmost levels together from the slices' sums."""

    def vocabulary(group: pa.Table) -> pa.Table:
        keys, counts = _merged(group, 1)
        return pa.table({"tokens": [int(counts.sum())], "distinct": [len(np.unique(keys))]})

    def sums(group: pa.Table) -> pa.Table:
        nodes, *rest = Subtrees(*_merged(group, 2), chances=False).sums()
        return pa.table([pa.array(x) for x in (nodes.astype(np.int64), *rest)], ["node", "zeros", "ones", "below"])

    known = list_keys(packs, words, scored=False).groupBy("slice").applyInArrow(vocabulary, "tokens long, distinct long")
    tokens, distinct = known.agg(F.sum("tokens"), F.sum("distinct")).first()
    nodes = np.zeros((0, 4))
    for part in contexts:
        found = list_keys(packs, part, scored=False).groupBy("slice").applyInArrow(sums, "node long, zeros double, ones double, below double")
        found = found.groupBy("node").agg(*[F.sum(name).alias(name) for name in ("zeros", "ones", "below")]).toPandas().to_numpy(float)
        nodes = np.stack(_summed(*np.concatenate([nodes, found]).T), 1)
    return Top(top_of(nodes[:, 0].astype(np.uint64), *nodes[:, 1:].T), tokens or 0, distinct or 0)


def text_sums(packs: DataFrame, part: Part, top: Broadcast[Top]) -> DataFrame:
    """(pack, text, n, known, score): for each text of a pack its keys in this part, those seen in training, and the sum of their log10 probabilities."""

    def answer(group: pa.Table) -> pa.Table:
        if part.number is None:
            keys, counts = _merged(group, 1)
            found, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place, counts, len(found))[place]
            values = np.log10((counts + 0.1) / (top.value.tokens + 0.1 * (top.value.vocabulary + 1)))
        else:
            keys, counts = _merged(group, 2)
            values = Subtrees(keys, counts).log_probabilities(top.value.levels).astype(np.float32)
        start, told = 0, []
        for row in group.select(["pack", "size", "places", "repeats", "texts"]).to_batches(max_chunksize=1):
            pack, size, places, repeats, texts = (column[0] for column in row.columns)
            own = slice(start, start := start + size.as_py())
            repeats, texts = _unsqueezed(repeats, size.as_py(), np.uint32)[:, 0], _unsqueezed(texts, places.as_py(), np.uint32)[:, 0].astype(np.int64)
            sums = [np.bincount(texts), *(np.bincount(texts, np.repeat(x[own], repeats)) for x in (counts > 0, values))]
            some = np.flatnonzero(sums[0])
            told.append([np.full(len(some), pack.as_py()), some, *(x[some] for x in sums)])
        pack, text, n, known, score = (np.concatenate(x) for x in zip(*told, strict=True))
        return pa.table({"pack": pack, "text": text, "n": n, "known": known.astype(np.int64), "score": score})

    found = list_keys(packs, part, scored=True).groupBy("slice").applyInArrow(answer, "pack long, text long, n long, known long, score double")
    return found.groupBy("pack", "text").agg(*[F.sum(name).alias(name) for name in ("n", "known", "score")])


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each result as soon as it is stored."""
    before = spark.conf.get(_FREED_SHUFFLES)
    spark.conf.set(_FREED_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREED_SHUFFLES, before)


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score all texts with what those outside ``held_out`` teach.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, bits_per_byte). score is the log10 probability of the text and its
    end; base_score is that of a word model with add-0.1 smoothing. Letters A-Z
    are lower-cased. Null and empty texts are scored for their end alone, and an
    empty table gives no rows.
    """
    with _freed_shuffles(documents.sparkSession):
        packs = pack_texts(documents, held_out)
        size = packs.count()
        parts, count = max(1, min(size, PARTS)), max(8, min(2 * size, 8192))
        words, contexts = Part(None, 1, count), [Part(i, parts, count) for i in range(parts)]
        top = top_levels(packs, words, contexts)
        sent = documents.sparkSession.sparkContext.broadcast(top)  # once for all parts
        told = written(text_sums(packs, words, sent), "word-sums")
        scored = reduce(DataFrame.unionAll, [written(text_sums(packs, part, sent), "context-sums") for part in contexts])
        sent.destroy()
    scored = scored.groupBy("pack", "text").agg(F.sum("n").alias("bytes"), F.sum("score").alias("score"))
    told = told.select("pack", "text", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"), F.col("score").alias("base_score"))
    ids = packs.select("pack", F.posexplode(F.arrays_zip("doc_ids", "held")).alias("text", "row"))
    ids = ids.select("pack", F.col("text").cast("long").alias("text"), "row.doc_ids", "row.held")
    return ids.join(told, ["pack", "text"]).join(scored, ["pack", "text"]).select(
        F.col("doc_ids").alias("doc_id"),
        F.col("held").alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(top.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") / F.lit(float(np.log10(2))) / F.col("bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from nine tenths of them."""
    return score_documents(table(spark, folder, "documents"), fold(FOLDS) == 0)
