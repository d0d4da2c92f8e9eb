"""Document operators on small built rows, each against a plain version of what it computes."""

import functools
import json
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadflow.llm import ctw, fingerprints, mixing, near_dups, quality, tokens, toxicity

SCHEMA = "doc_id long, text string, source string, stats string, slot string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("ra", "do", "vi", "pe", "gu", "", "n")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) + pick.choice(VOCABULARY) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null, empty, blank, repeated, very long and nearly equal texts, with columns named like inner ones."""
    long = prose(1, 30_000)
    near = prose(2, 200).split()
    texts = {1: None, 2: "", 3: " \n\t", 4: "One Two", 5: "one two", 6: long, 7: long + " end", 8: " ".join(near), 9: " ".join([*near[:-2], "x", "y"]), 10: prose(3, 200)}
    rows = [(i, text, f"s{i % 3}" if i != 4 else None, "a", "b") for i, text in texts.items()]
    return [*rows, rows[7], (None, prose(4, 50), None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_groups(rows: list[tuple]) -> list[tuple]:
    """Compare every pair of rows and merge the linked ones."""
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    found = []
    for i, row in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        least = min(ids, default=None)
        found.append((row[0], len(sets[i]), least, row[0] == least))
    return sorted(found, key=str)


def test_near_duplicates_match_all_pairs(spark, odd, nothing):
    found = near_dups.near_duplicates(odd).drop("text_hash").collect()
    assert sorted(map(tuple, found), key=str) == plain_groups(odd_rows())
    assert near_dups.near_duplicates(nothing).count() == 0


def test_large_group_of_edited_copies_matches_all_pairs(spark):
    base, rows = prose(5, 120).split(), []
    for i in range(120):
        pick, words = random.Random(i), list(base)
        for _ in range(pick.randrange(9)):
            words[pick.randrange(len(words))] = f"edit{pick.random()}"
        if i % 4 == 1:
            words = words[: 120 - pick.randrange(40)]
        if i % 4 == 2:
            words += prose(i // 8, pick.randrange(40)).split()
        rows.append((i, " ".join(words), "s", None, None))
    found = near_dups.near_duplicates(spark.createDataFrame(rows, SCHEMA)).drop("text_hash").collect()
    assert sorted(map(tuple, found), key=str) == plain_groups(rows)


def test_pairs_just_above_the_threshold_are_found(spark):
    rows, similar = [], set()
    for i in range(400):
        words, pick = prose(5000 + i, 150).split(), random.Random(i)
        edited = list(words)
        for place in pick.sample(range(0, 150, 6), 3 + i % 3):
            edited[place] = "edited"
        sets = [{tuple(x[j : j + 5]) for j in range(146)} for x in (words, edited)]
        if 0.75 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) <= 0.8:
            similar.add(2 * i)
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(edited))]
    found = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).filter("component_id < doc_id").collect()
    assert len(similar) > 100 and similar <= {r.component_id for r in found}


def test_one_document_of_each_group_stays(odd):
    odd = odd.withColumns({"kept_id": F.lit(1), "kept_hash": F.lit(2), "id": F.lit(3), "row": F.lit(4)})
    kept = near_dups.distinct_documents(odd)
    assert kept.columns == odd.columns
    assert Counter(row.doc_id for row in kept.collect()) == Counter([1, 2, 3, 4, 6, 8, 10, None])


def test_tokens_equal_the_library(spark, odd):
    settings = tokens.tokenizer_settings()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    texts = ["It's THE end<|endoftext|>of 42 cafés", "a" * 3000, "!?" * 500, "中文 한국어 \U0001f642\U0001f3fd é"]
    pick = random.Random(7)
    texts += ["".join(pick.choice("thein ing'sdlABCéßΣ12.,!<|>_\n　") for _ in range(40)) for _ in range(300)]
    rows = odd.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    for row in tokens.decode_documents(tokens.encode_documents(rows, settings), settings).join(rows.dropDuplicates(), "doc_id").collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert bytes(row.token_ids) == b"".join(i.to_bytes(4, "little") for i in want)
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_neighbours_that_merge_do_not_fit():
    encoder = tokens.WordEncoder(json.loads(tokens.tokenizer_settings()))
    vocabulary = json.loads(tokens.tokenizer_settings())["model"]["vocab"]
    assert not encoder.fits(vocabulary["t"], vocabulary["h"])
    assert encoder.fits(vocabulary["the"], vocabulary["q</w>"])


def test_scores_learn_only_from_training_texts(spark, odd, nothing):
    held = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    found = ctw.score_documents(odd, held).collect()
    words = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]
    known = Counter(w for i, text, *_ in odd_rows() if i is None or i % 2 for w in words(text))
    total, distinct = known.total(), len(known)
    want = []
    for i, text, *_ in odd_rows():
        logs = [math.log10((known[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words(text)]
        want.append((i, len(logs), sum(known[w] > 0 for w in words(text)), total, round(sum(logs), 3)))
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found), key=str) == sorted(want, key=str)
    assert all(r.score < 0 for r in found)
    assert ctw.score_documents(nothing, held).count() == 0


def test_next_byte_probabilities_sum_to_one():
    import numpy as np
    import pyarrow as pa

    keys = ctw.context_keys(pa.array(["abracadabra", "abba", None, ""]))[0]
    top = ctw.top_of(*ctw.Subtrees(keys, np.ones(len(keys))).sums())
    for near, far in (keys[0], keys[-1], (np.uint64(7 << 20), np.uint64(0))):
        after = np.stack([np.full(256, near), far >> np.uint64(8) << np.uint64(8) | np.arange(256, dtype=np.uint64)], 1)
        found = ctw.Subtrees(np.concatenate([keys, after]), np.repeat([1.0, 0.0], [len(keys), 256])).log_probabilities(top)
        assert math.isclose((10 ** found[len(keys) :]).sum(), 1, rel_tol=1e-9)


def test_contexts_of_a_single_key_are_weighed_once(monkeypatch):
    import numpy as np
    import pyarrow as pa

    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    keys, weighed, weigh = ctw.context_keys(pa.array([text]))[0], [], ctw._weighed_bits
    monkeypatch.setattr(ctw, "_weighed_bits", lambda entries, *rest: weighed.append(len(entries)) or weigh(entries, *rest))
    ctw.Subtrees(keys, np.ones(len(keys)))
    assert 0 < sum(weighed) < len(keys)


def test_each_depth_passes_on_one_weight_per_bit_node(monkeypatch):
    import numpy as np
    import pyarrow as pa

    keys, weighed, weigh = ctw.context_keys(pa.array([prose(1, 3000)]))[0], [], ctw._weighed_bits
    monkeypatch.setattr(ctw, "_weighed_bits", lambda entries, *rest: weighed.append((entries, list(weigh(entries, *rest)))) or weighed[-1][1])
    ctw.Subtrees(keys, np.ones(len(keys)))
    assert sum(len(entries) for entries, _ in weighed) > 1000
    for entries, bits in weighed:
        assert [len(bit.log_weighted) for bit in bits] == [len(np.unique(entries >> np.uint64(8 - i))) for i in range(8)]


def test_counts_looked_up_in_pairs_equal_computed_ones():
    import numpy as np

    zeros, ones = (x.ravel() for x in np.meshgrid([0, 1, 2, 63, 64, 65, 5000], [0, 1, 63, 64, 100_000]))
    want = [math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for a, b in zip(zeros.tolist(), ones.tolist(), strict=True)]
    assert np.allclose(ctw._small_kt(zeros, ones), want, rtol=1e-9, atol=1e-9)
    for keys in ([], [7], [5, 2, 5, 1 << 31, 2, 0], [1 << 40, 3, 1 << 40]):
        for found, expected in zip(ctw._ranked(np.array(keys, np.uint64)), np.unique(np.array(keys, np.uint64), return_inverse=True), strict=True):
            assert found.tolist() == expected.tolist()


def plain_scores(learned: list[str], scored: list[str], depth: int) -> list[float]:
    """Context-tree weighting node by node, with contexts of up to ``depth`` bytes."""
    def bits(text):
        data = b"\xff" * depth + text.encode() + b"\xff"
        for at in range(depth, len(data)):
            for i in range(8):
                yield data[at - depth : at], (1 << i) | (data[at] >> (8 - i)), data[at] >> (7 - i) & 1

    counts, children = Counter(), {}
    for context, before, bit in (x for text in learned for x in bits(text)):
        for d in range(depth + 1):
            counts[context[depth - d :], before, bit] += 1
            if d < depth:
                children.setdefault((context[depth - d :], before), set()).add(context[depth - d - 1 :])

    def weights(context, before):
        zeros, ones = counts[context, before, 0], counts[context, before, 1]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == depth:
            return own, 1.0
        below = sum(known(longer, before)[0] for longer in children.get((context, before), ()))
        both = max(own, below) + math.log1p(math.exp(-abs(own - below))) - math.log(2)
        return both, math.exp(own - math.log(2) - both)

    known = functools.cache(weights)

    def chance(context, before, bit, d=0):
        here = context[depth - d :]
        own = (counts[here, before, bit] + 0.5) / (counts[here, before, 0] + counts[here, before, 1] + 1)
        stop = known(here, before)[1]
        return own if d == depth else stop * own + (1 - stop) * chance(context, before, bit, d + 1)

    return [sum(math.log10(chance(*x)) for x in bits(text)) for text in scored]


def test_scores_mix_contexts_of_up_to_twelve_bytes(spark):
    texts = [" ".join(random.Random(i).choice(("left turning goes north", "right turning goes south")) for _ in range(4)) for i in range(12)]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in ctw.score_documents(rows, F.col("doc_id") >= 8).collect()}
    for i, want in enumerate(plain_scores(texts[:8], texts, 12)):
        assert math.isclose(found[i], want, rel_tol=1e-5)


def test_contexts_are_stored_one_part_at_a_time(spark, monkeypatch):
    texts = [prose(i, 60) for i in range(12)]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    whole = {r.doc_id: r.score for r in ctw.score_documents(rows, F.col("doc_id") >= 8).collect()}
    monkeypatch.setattr(ctw, "PACK_BYTES", 500)
    listed, list_keys = [], ctw.list_keys
    monkeypatch.setattr(ctw, "list_keys", lambda packs, part, scored: listed.append(list_keys(packs, part, scored)) or listed[-1])
    found = {r.doc_id: r.score for r in ctw.score_documents(rows, F.col("doc_id") >= 8).collect()}
    assert found.keys() == whole.keys() and all(math.isclose(found[i], whole[i], rel_tol=1e-9) for i in whole)
    sizes = [frame.agg(F.sum("size")).first()[0] for frame in listed]
    assert len(sizes) > 2 * 4 and max(sizes) < sum(sizes) / 4


def test_fingerprints_estimate_weighted_similarity(spark, odd):
    samples = 200
    left, right = prose(8, 300), prose(8, 200) + " " + prose(9, 150)
    rows = spark.createDataFrame([(0, left), (1, right), (2, left), (3, None), (4, "")], "doc_id long, text string")
    prints = {r.doc_id: r.text for r in fingerprints.fingerprints(rows, ["text"], samples).collect()}
    a, b = Counter(left.split()), Counter(right.split())
    same = sum(prints[0][i : i + 8] == prints[1][i : i + 8] for i in range(0, 8 * samples, 8)) / samples
    assert abs(same - (a & b).total() / (a | b).total()) < 0.12
    assert prints[0] == prints[2] and prints[3] == prints[4] != prints[0]


def test_likeness_is_close_at_the_usual_number_of_samples(spark):
    pairs = [(i, prose(2 * i, 200), prose(2 * i, 100 + 2 * i) + " " + prose(2 * i + 1, 60)) for i in range(40)]
    rows = fingerprints.fingerprints(spark.createDataFrame(pairs, "doc_id long, one string, other string"), ["one", "other"])
    found = {r.doc_id: r.near for r in rows.select("doc_id", fingerprints.likeness(F.col("one"), F.col("other")).alias("near")).collect()}
    for i, left, right in pairs:
        a, b = Counter(left.split()), Counter(right.split())
        assert abs(found[i] - (a & b).total() / (a | b).total()) < 0.15


def test_fingerprints_leave_other_columns_and_any_rows(odd, nothing):
    found = fingerprints.fingerprints(odd, ["text"])
    assert found.columns == odd.columns and fingerprints.fingerprints(nothing, ["text"]).count() == 0
    prints = [(r.doc_id, r.text) for r in found.collect()]
    assert Counter(i for i, _ in prints) == Counter(r[0] for r in odd_rows())
    assert len({text for i, text in prints if i in (1, 2, 3)}) == 1 and len(set(prints)) == len(prints) - 1


def test_fingerprints_do_not_depend_on_the_texts_beside_them(spark):
    texts = [text for _, text, *_ in odd_rows()]
    rows = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    prints = lambda some: [r.text for r in fingerprints.fingerprints(some, ["text"]).sort("place").collect()]
    together = prints(rows.coalesce(1))
    assert [prints(rows.filter(F.col("place") == i))[0] for i in range(len(texts))] == together


def test_fingerprints_need_no_python_workers(odd, capsys):
    fingerprints.fingerprints(odd, ["text"]).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Arrow" not in plan and "Python" not in plan


def test_likeness_of_short_texts_is_close(spark):
    pairs = [(i, " ".join(prose(i, 12).split() + ["same"] * 4), " ".join(prose(i, 12).split()[: i % 12] + ["same", "other"] * 2)) for i in range(40)]
    rows = fingerprints.fingerprints(spark.createDataFrame(pairs, "doc_id long, one string, other string"), ["one", "other"])
    found = {r.doc_id: r.near for r in rows.select("doc_id", fingerprints.likeness(F.col("one"), F.col("other")).alias("near")).collect()}
    for i, left, right in pairs:
        a, b = Counter(left.split()), Counter(right.split())
        assert abs(found[i] - (a & b).total() / (a | b).total()) < 0.15


def test_mix_reaches_its_targets(spark, odd, nothing):
    rows = [(i, prose(i, 20 + i % 50), ("a", "b", "c", None)[min(3, i % 7)], None, None) for i in range(700)]
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mixed_documents(documents)
    again = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))
    size = lambda rows: Counter({s: 0 for s in ("a", "b", "c", None)}) + Counter(r[2] for r in rows for _ in r[1].split())
    had, took = size(rows), size(mixed.collect())
    level, left = {"a": 1, "b": 2, "c": 3, None: 1}, dict(had)
    target, open_sources, rest = {}, set(left), had.total()
    while True:
        share = {s: rest * level[s] / sum(level[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * had[s]}
        if not full:
            target |= share
            break
        target |= {s: 3 * had[s] for s in full}
        open_sources, rest = open_sources - full, rest - sum(3 * had[s] for s in full)
    assert all(abs(took[s] - target[s]) <= 70 for s in had)
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) <= 3
    assert mixing.mixed_documents(odd).count() and mixing.mixed_documents(nothing).count() == 0


def test_quality_and_toxicity_on_held_out_rows(spark, odd, nothing):
    """The insults are made up for the test."""
    rows, labels = [], []
    for i in range(400):
        words = prose(1000 + i, 60).split()
        bad, toxic = i % 4 == 0, i % 5 == 0
        if bad:
            words = [w for w in words[:8] for _ in range(8)]
        if toxic:
            words[3:4], words[20:21] = ["you", "grumwit" + words[0]], ["grumwit"]
        rows.append((i, " ".join(words), "s", None, None))
        labels.append((i, int(not bad), int(toxic)))
    documents = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame([*labels, (None, 1, None), (7, None, 0)], "doc_id long, quality int, toxic int")
    good = {r.doc_id for r in quality.good_documents(documents, marks).collect()}
    civil = {r.doc_id for r in toxicity.civil_documents(documents, marks).collect()}
    assert sum((i in good) == bool(q) for i, q, _ in labels) >= 390
    assert sum((i in civil) == (not t) for i, _, t in labels) >= 380
    for keep in (quality.good_documents, toxicity.civil_documents):
        assert keep(odd, marks.limit(0)).columns == odd.columns
        assert keep(odd, marks.limit(0)).count() == odd.count()
        assert keep(nothing, marks).count() == 0
