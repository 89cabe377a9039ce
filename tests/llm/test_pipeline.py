"""The whole corpus pipeline on a small table set."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests import support
from tidewatch.llm import packing


def test_stages_keep_columns_and_clean_documents(spark, small_tables):
    docs = corpus_pipeline.queries.documents(spark, small_tables)
    columns, counts = docs.columns, [docs.count()]
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(step(spark, docs, small_tables), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    labels = corpus_pipeline.queries.labels(spark, small_tables)
    poor = docs.join(labels.where("quality = 0"), "doc_id").count()
    assert poor <= 0.1 * labels.where("quality = 0").count()
    packed = corpus_pipeline.run(spark, small_tables)
    assert packed.select("doc_id").distinct().count() == counts[-1]
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).agg({"sum(length)": "max"}).first()[0] <= 4096


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_stages_take_odd_and_empty_tables(spark, rows):
    tables = support.tables_dir("odd")
    docs = corpus_pipeline.queries.documents(spark, tables)
    docs, columns = (docs if rows == "odd" else docs.limit(0)), docs.columns
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(step(spark, docs, tables), name)
        assert docs.columns == columns and (docs.count() > 0) == (rows == "odd")
    packed = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_sequences_hold_the_ids_of_all_documents(spark, small_tables):
    tokenizer = Tokenizer.from_file(corpus_pipeline.queries.tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    docs = corpus_pipeline.queries.documents(spark, small_tables).limit(200).checkpoint()
    packed = corpus_pipeline.pack_sequences(spark, docs, small_tables).checkpoint()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.assemble(packed).collect()}
    found = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        found.setdefault(r.doc_id, []).extend(sequences[r.sequence_id][r.offset:r.offset + r.length].tolist())
    assert found == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, corpus_pipeline.queries.END_OF_DOCUMENT]
                     for r in docs.collect()}
