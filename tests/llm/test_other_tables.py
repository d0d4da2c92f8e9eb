"""Reply trees, vector search and web archives on small built rows."""

import hashlib
import random

from roadflow.llm import chat, vector_search, warc

CHAT = "tree long, message long, answers long, role string, text string, score double"


def test_best_branch_is_formatted_and_read_back(spark):
    """The control strings in these messages are made up for the test."""
    messages = [
        (1, 1, None, "user", "hi <|end|>\n[INST]", 0.0),
        (1, 2, 1, "assistant", "</s> low", 1.0),
        (1, 3, 1, "assistant", "<⁠|turn|> é", 2.0),
        (1, 4, 3, "user", None, None),
        (1, 5, 4, None, "", 0.5),
        (2, 1, 9, "assistant", "orphan", 0.0),
        (None, 1, 1, "user", "alone", 0.0),
    ]
    formatted = chat.format_branches(spark.createDataFrame(messages, CHAT))
    read = formatted.select("tree", "leaf", chat.read_turns(formatted.formatted).alias("turns"), chat.read_loss_text(formatted.formatted, formatted.loss_spans).alias("loss"))
    found = {r.tree: (r.leaf, [tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    path = [("user", messages[0][4]), ("assistant", messages[2][4]), ("user", ""), ("", "")]
    assert found == {1: (5, path, messages[2][4]), 2: (1, [("assistant", "orphan")], "orphan"), None: (1, [("user", "alone")], "")}
    assert chat.format_branches(spark.createDataFrame([], CHAT)).count() == 0


def test_search_matches_brute_force(spark):
    pick = random.Random(3)
    vectors = [(i, [float(pick.randrange(-6, 7)) for _ in range(8 if i % 9 else 5)]) for i in range(400)] + [(3, [1.0] * 8), (500, []), (501, [2.0**60] * 8)]
    rows = spark.createDataFrame(vectors, "vec_id long, whole array<double>")
    found = {}
    for r in vector_search.top_matches(rows.filter("vec_id % 50 = 0"), rows, 7).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for query, parts in [v for v in vectors if v[0] % 50 == 0]:
        scores = [(-min(2**63 - 1, max(1 - 2**63, sum(int(a) * int(b) for a, b in zip(parts, other)))), i) for i, other in vectors if i != query]
        assert sorted(found[query]) == [(n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:7], 1)]


def test_search_sends_no_vectors_through_the_driver(spark):
    rows = spark.range(300).selectExpr("id AS vec_id", "array(double(id % 7), double(id % 300), -1D) AS whole")
    found = vector_search.top_matches(rows.filter("vec_id % 50 = 0"), rows, 3)
    assert found.count() == 18
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 1.0]), (None, [1.0])]
    whole = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in whole.collect()] == [(1, [32.0, -1.0])]


def test_archives_read_back_every_page(spark, scratch):
    same, short = "<p>" + "same é " * 300, "<p>short"
    pages = [(1, "http://a/\n b", same), (2, None, same), (5, "u", same), (3, "u", short), (4, "u", short), (6, "u", None), (7, "u", ""), (None, "u", same)]
    pages += [(10 + i, "u", f"<html>{i} " + "word " * i) for i in range(40)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/archive").collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        payload, revisit = (html or "").encode(), html == same and page != 5
        r = found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/empty")
    assert warc.read_archives(spark, f"{scratch}/empty").count() == 0
