"""The whole pipeline on odd documents and on an empty table."""

import pytest

import corpus_pipeline
from test_documents import odd_rows, prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("some", [True, False])
def test_odd_and_empty_tables_run_through(spark, scratch, some):
    rows = [(i, text, None if i == 4 else "en", source, len(text or "")) for i, text, source, *_ in odd_rows()]
    rows += [(100 + i, prose(i, 80), "en", "s0", 0) for i in range(60)]
    labels = [(100 + i, int(i % 3 > 0), int(i % 7 == 0)) for i in range(40)] + [(None, 1, 0), (1, None, None)]
    for name, data, schema in (("documents", rows, DOCUMENTS), ("labels", labels, LABELS)):
        spark.createDataFrame(data if some else [], schema).write.parquet(f"{scratch}/{name}.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert bool(found) == some
    assert {r.doc_id for r in found} <= {r[0] for r in rows}
