"""Texts rearranged around a gap, against a plain version of the same, and back again."""

import hashlib

import pyarrow as pa
import pytest

from tidewatch.llm import fill_in_middle as fim
from tidewatch.llm import queries


def by_hand(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws, n = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)], len(text)
    a, b = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs):
    rows = docs.select("doc_id", "text").collect()
    wanted = sorted(((r.doc_id, *by_hand(r.doc_id, r.text or ""), r.text or "") for r in rows), key=str)
    found = fim.restore(fim.fill_in_middle(docs))
    assert found.columns == ["doc_id", "n_chars", "form", "prefix_chars", "middle_chars", "output", "restored"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == wanted
    return {r[2] for r in wanted}


def test_every_form_and_script(spark):
    """Made-up texts of one to four bytes a character, some with sentinels or parts of them."""
    texts = ["a", "ab", "é", "<", "<P", "P><S", "x<M>y", "<P>", "日本語テキスト", "🙂🙃 mixed é text", "<<P<S<M", "line\nline\n"]
    docs = spark.createDataFrame([(i, texts[i % len(texts)] * (1 + i % 5)) for i in range(600)], "doc_id long, text string")
    assert check(docs) == {"plain", "psm", "spm"}


def test_odd_documents(odd_documents, no_documents):
    check(odd_documents)
    assert fim.restore(fim.fill_in_middle(no_documents)).count() == 0


def test_texts_longer_than_a_window(monkeypatch):
    monkeypatch.setattr(fim, "WINDOW", 7)
    texts = pa.array(["αβγ" * 30, None, "abc" * 50, "", "z"])
    draws = [fim.np.array(d) for d in ([11, 3, 90, 5, 0], [70, 1, 20, 0, 1], [5, 5, 5, 5, 5], [50, 0, 0, 50, 0])]
    made = fim.rearrange(texts, draws, 10, 20)
    assert made["form"].to_pylist() == ["psm", "plain", "spm", "plain", "spm"]
    assert made["output"][0].as_py() == "<P>" + ("αβγ" * 30)[:11] + "<S>" + ("αβγ" * 30)[70:] + "<M>" + ("αβγ" * 30)[11:70]
    assert fim.put_back(made["output"], made["form"]).to_pylist() == [t or "" for t in texts.to_pylist()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_documents_return(spark, scale):
    from tests import support

    tables = support.tables_dir(scale)
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, tables).collect()}
    found = {r.doc_id: r for r in queries.rearrange_documents(spark, tables).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        n, form, prefix, middle, output = by_hand(doc_id, text)
        r = found[doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
