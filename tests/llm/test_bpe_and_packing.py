"""Encoding against the tokenizers library, decoding, and the laws of packing."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewatch.llm import bpe, packing


def ids_of(value):
    return np.frombuffer(value, "<u4").tolist()


def test_ids_and_texts_equal_the_librarys(odd_documents, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    wanted = Counter()
    for row in odd_documents.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        wanted[row.doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    decoded = bpe.decode(bpe.encode(odd_documents, tokenizer_path), tokenizer_path).collect()
    assert Counter((r.doc_id, tuple(ids_of(r.ids)), r.decoded) for r in decoded) == wanted


def test_words_shared_by_many_blocks_are_encoded_alike(spark, tokenizer_path, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 1)
    docs = spark.range(0, 40, numPartitions=5).selectExpr("id AS doc_id", "concat('shared words. number', id % 7) AS text")
    ids = {r.doc_id: r.ids for r in bpe.encode(docs, tokenizer_path).collect()}
    assert len(ids) == 40 and all(ids[i] == ids[i % 7] for i in ids)


def test_words_without_ids(spark, tokenizer_path):
    docs = spark.createDataFrame([(1, "\u3000"), (2, "\u2003 \u3000")], "doc_id long, text string")
    assert {r.doc_id: r.ids for r in bpe.encode(docs, tokenizer_path).collect()} == {1: b"", 2: b""}


def test_nothing_to_encode(no_documents, tokenizer_path):
    assert bpe.decode(bpe.encode(no_documents, tokenizer_path), tokenizer_path).count() == 0
    assert packing.pack(packing.cut_documents(bpe.encode(no_documents, tokenizer_path), 1)).count() == 0


def test_documents_are_cut_and_packed_whole(odd_documents, tokenizer_path):
    encoded = bpe.encode(odd_documents, tokenizer_path).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).checkpoint()
    packed = packing.pack(packing.cut_documents(encoded, end_id=1, capacity=4096)).checkpoint()
    pieces = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.length == len(ids_of(r.ids)) <= 4096 and r.start == len(pieces.get(r.doc_id, []))
        pieces.setdefault(r.doc_id, []).extend(ids_of(r.ids))
    assert pieces == {r.doc_id: [*ids_of(r.ids), 1] for r in encoded.collect()}
    rows = packed.collect()
    for sequence in packing.assemble(packed).collect():
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence.sequence_id), key=lambda r: r.offset):
            assert r.offset == at and ids_of(sequence.ids)[at:at + r.length] == ids_of(r.ids)
            at += r.length
        assert at == len(ids_of(sequence.ids)) <= 4096


@pytest.mark.parametrize("lengths", [
    np.minimum(4096, np.random.default_rng(1).lognormal(6.5, 1, 20_000).astype(int) + 1),
    np.random.default_rng(2).integers(1, 4097, 20_000), np.full(300, 2048), np.array([4096, 4096, 1]), np.zeros(0, int)])
def test_bins_are_gapless_and_nearly_full(lengths):
    bins, offsets = packing.best_two_fit(lengths, 4096)
    filled = np.bincount(bins, lengths) if len(lengths) else np.zeros(0)
    assert (filled <= 4096).all()
    order = np.lexsort((offsets, bins))
    starts = np.concatenate([[0], np.cumsum(lengths[order])])[:-1]
    first = np.searchsorted(bins[order], bins[order])
    assert (offsets[order] == starts - starts[first]).all() if len(lengths) else True
    assert len(filled) <= 1.01 * -(-lengths.sum() // 4096) + 1


def test_two_pieces_replace_the_smallest_where_they_fit_tighter():
    bins, _ = packing.best_two_fit(np.array([60, 30, 25, 14]), 100)  # 60 and 30 leave 10; 60, 25 and 14 leave 1
    assert bins[0] == bins[2] == bins[3] != bins[1]
