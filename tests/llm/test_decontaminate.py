"""Contaminated rows are judged one by one, with a benchmark of any size."""

from __future__ import annotations

import pytest

from candlewright.llm.decontaminate import drop_contaminated


@pytest.mark.parametrize("index_bytes", [1 << 20, 0])
def test_rows_without_or_with_repeated_ids_are_judged_by_their_text(spark, index_bytes):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"a {item} b"), (1, "clean text"), (None, item), (None, "also clean"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    clean = {(r["doc_id"], r["text"]) for r in drop_contaminated(docs, benchmark, index_bytes).collect()}
    assert clean == {(1, "clean text"), (None, "also clean"), (2, None)}
