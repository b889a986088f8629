"""The corpus pipeline's stages keep whole rows, odd ones included."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.texts import ODD, sentence, table


def test_stages_keep_other_rows_and_columns(spark, data_root):
    draw = random.Random(16)
    own = [sentence(draw, 60) for _ in range(30)]
    passage = sentence(draw, 70)
    texts = [(i, text) for i, text in enumerate(own)] + [(100, own[0]), (101, f"{own[1]} more"), (102, passage), (103, f"{sentence(draw, 30)} {passage}")]
    texts += [(5, sentence(draw, 50)), (None, sentence(draw, 50)), *ODD]
    docs = table(spark, texts).selectExpr("*", "'own' as other", "'own' as taken", "'own' as duplicate", "'own' as row").drop("n_chars")
    for (_, stage), dropped in zip(corpus_pipeline.STAGES[1:4], ({100, 101}, set(), {1001, 1002, 1003})):
        before, docs = docs, stage(spark, docs, data_root)
        assert docs.columns == before.columns
        # As many rows of each id as before, but for those that the stage is to drop.
        ids = lambda df: sorted(row.doc_id or -1 for row in df.select("doc_id").collect())
        assert ids(docs) == [i for i in ids(before) if i not in dropped]
        assert stage(spark, before.limit(0), data_root).count() == 0
    assert passage not in docs.where("doc_id = 103").first().text
