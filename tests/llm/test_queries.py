"""The queries over whole tables: their columns, and results against plain statements of them."""

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests import support
from tidewatch.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return support.tables_dir(request.param)


def test_exact_duplicates_equal_their_statement(spark, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(tables, 'documents.parquet')}')")
    support.assert_same_rows(queries.exact_duplicates(spark, tables).toPandas(), con.execute(queries.result_sql("exact_duplicates")).fetchdf())


def test_ids_and_pieces_equal_the_librarys(spark, tables):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = {r.doc_id: np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids, "<u4")
           for r in queries.documents(spark, tables).select("doc_id", "text").collect()}
    encoded = {r.doc_id: tuple(r)[1:] for r in queries.encode_and_decode(spark, tables).collect()}
    assert encoded == {i: (len(v), hashlib.sha256(v).hexdigest(),
                           hashlib.sha256(tokenizer.decode(v.tolist(), skip_special_tokens=False).encode()).hexdigest()) for i, v in ids.items()}
    found = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in queries.pack_documents(spark, tables).collect()}
    pieces = {}
    for i, v in ids.items():
        closed = np.append(v, np.uint32(queries.END_OF_DOCUMENT))
        pieces |= {(i, at // 4096): (at, len(closed[at:at + 4096]), zlib.crc32(closed[at:at + 4096])) for at in range(0, len(closed), 4096)}
    assert found == pieces
    assert queries.END_IN_FILES not in tokenizer.get_vocab().values()
    assert {r.doc_id: r.n_tokens for r in queries.export_token_files(spark, tables).collect()} == {i: len(v) for i, v in ids.items()}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("word_codes")]


COLUMNS = {
    queries.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.near_vectors: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.score_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.score_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.find_secrets: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    queries.shard_documents: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
}


@pytest.mark.parametrize("query", COLUMNS)
def test_queries_return_a_row_per_input_row(spark, tables, query):
    found = query(spark, tables)
    assert ", ".join(f"{name} {kind}" for name, kind in found.dtypes) == COLUMNS[query]
    source = "embeddings" if query is queries.near_vectors else "documents"
    assert found.count() == spark.read.parquet(f"{tables}/{source}.parquet").count()
