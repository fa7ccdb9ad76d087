"""The run from raw documents to token files, stage by stage, on the stored tables."""

from __future__ import annotations

import os

import pytest
from frames import data_root

import corpus_pipeline
from voltide.llm.text import read_table
from voltide.session import stored


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder")
def test_stages_pass_documents_on(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left and left <= ids, name
        ids = left
    written = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(written) == docs.count() and {r.doc_id for r in written} == ids
    starts = sorted((r.start, r.n_tokens) for r in written)
    assert starts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))
