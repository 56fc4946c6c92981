"""Stages of the corpus pipeline on rows that share an id or have none."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tidemark.llm.mixing import mix_sources


def test_mixing_takes_each_row_by_itself(spark):
    made = [(i if i % 3 else None if i % 2 else 7, f"{'word ' * (i + 1)}{i}", "aa", f"s{i % 4}", 0) for i in range(60)]
    made += [made[1]] * 3
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == corpus_pipeline.COLUMNS
    found, taken = Counter(), Counter()
    for r in mixed.collect():
        found[r.doc_id, r.source] += len(r.text.split())
    for r in mix_sources(docs, corpus_pipeline.SOURCE_WEIGHTS).collect():
        taken[r.doc_id, r.source] += r.taken
    assert found == +taken
    assert any(doc is None for doc, _ in found)
