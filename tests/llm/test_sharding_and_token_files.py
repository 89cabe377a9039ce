"""Balance and completeness of shards; documents found in flat token files."""

import numpy as np
import pytest
from pyarrow import fs

from tidewatch.llm import queries, sharding, storage, token_files


def test_shards_are_even_whole_and_numbered(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_ROWS", 50)
    rng = np.random.default_rng(3)
    rows = [(i, "é" * int(rng.integers(5)) + "x" * int(rng.lognormal(5, 1))) for i in range(3000)]
    rows += [(5000 + i, "the same text " * 9) for i in range(1500)]  # fills several shards
    dealt = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 7).toPandas()
    assert sorted(dealt.doc_id) == sorted(i for i, _ in rows)
    sizes = dealt.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(7)) and sizes.max() / sizes.min() < 1.05
    for _, shard in dealt.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert (dealt[dealt.doc_id < 5000].groupby("text_crc32").shard.nunique() == 1).all()


@pytest.mark.parametrize("seed", range(3))
def test_copies_below_a_hundredth_of_a_shard_stay_together(spark, seed):
    """Every text has up to 20 copies, and texts of one length lie where the splits are made."""
    rng = np.random.default_rng(seed)
    texts = [f"{i:05}" + "x" * int(rng.choice([20, 21, 80])) for i in range(900) for _ in range(int(rng.integers(1, 20)))]
    dealt = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5).toPandas()
    sizes = dealt.groupby("shard")["size"].sum()
    groups = dealt.groupby("text_crc32").agg({"size": "sum", "shard": "nunique"})
    assert sizes.max() / sizes.min() < 1.03
    assert (groups[groups["size"] <= 0.01 * sizes.mean()].shard == 1).all()


def test_odd_documents_are_dealt_once(odd_documents, no_documents):
    dealt = sharding.shard_documents(odd_documents, 4).collect()
    assert len(dealt) == odd_documents.count()
    assert sorted(r.size for r in dealt) == sorted(len((r.text or "").encode()) + 16 for r in odd_documents.collect())
    assert sharding.shard_documents(no_documents, 4).count() == 0


@pytest.mark.parametrize("block_bytes", [8, 500, 1 << 20])
def test_documents_across_blocks_are_stitched(spark, tmp_path, block_bytes):
    rng, wanted = np.random.default_rng(0), set()
    for number, length in enumerate((0, 1, 3000, 777)):
        tokens = rng.choice([1, 2, 3], length, p=[0.02, 0.49, 0.49]).astype("<u4")
        tokens[500:2000] = 2  # one document over many blocks
        tokens.tofile(tmp_path / f"part-{number}.bin")
        start = 0
        for document, end in enumerate([*np.flatnonzero(tokens == 1), length]):
            if end < length or start < length:
                wanted.add((f"part-{number}.bin", document, start, end - start))
            start = end + 1
    assert {tuple(r) for r in token_files.count_tokens(spark, str(tmp_path), 1, 4, block_bytes).collect()} == wanted


def test_written_files_are_found_again(spark, tmp_path):
    ids = {i: np.full(i, 5, "<u4") for i in range(30)}
    rows = spark.createDataFrame([(i, bytearray(v.tobytes()) if i else None) for i, v in ids.items()], "doc_id long, ids binary").repartition(3)
    for token_bytes in (2, 4):
        folder = str(tmp_path / f"files{token_bytes}")
        places = token_files.write_token_files(rows, folder, 60_000, token_bytes=token_bytes)
        found = places.join(token_files.count_tokens(spark, folder, 60_000, token_bytes), ["file", "document"])
        assert {r.doc_id: r.n_tokens for r in found.collect()} == {i: i for i in range(30)}


def test_an_export_keeps_only_the_files_and_their_rows(spark, monkeypatch):
    """What the corpus was encoded with is removed share by share; the session's settings stay."""
    texts = {i: "word " * (i % 50) for i in range(400)} | {None: "no id"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    made, new_path = [], storage.new_path

    def noted(session, name):
        made.append((name, new_path(session, name)))
        return made[-1][1]

    monkeypatch.setattr(storage, "new_path", noted)
    setting, folder = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", new_path(spark, "token_files")
    before = spark.conf.get(setting, None)
    places = token_files.export_documents(docs, queries.tokenizer_file(), folder, queries.END_IN_FILES)
    assert spark.conf.get(setting, None) == before
    kept = [name for name, path in made if fs.FileSystem.from_uri(path)[0].get_file_info(fs.FileSystem.from_uri(path)[1]).type == fs.FileType.Directory]
    assert [name for name, _ in made].count("word_codes") == 4 and set(kept) == {"token_file_rows"}
    found = places.join(token_files.count_tokens(spark, folder, queries.END_IN_FILES), ["file", "document"]).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(text.split()) for i, text in texts.items()} and len(found) == 401


def test_an_export_runs_one_python_process_per_task_and_sends_the_tokenizer_once(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word {i}") for i in range(40)], "doc_id long, text string").repartition(3)
    plans, sent, stage, broadcast = [], [], token_files.stage, type(spark.sparkContext).broadcast

    def staged(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stage(df, name)

    def noted(context, value):
        sent.append(value)
        return broadcast(context, value)

    monkeypatch.setattr(token_files, "stage", staged)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", noted)
    token_files.export_documents(docs, queries.tokenizer_file(), storage.new_path(spark, "token_files"), queries.END_IN_FILES)
    # What encodes a block is the last Python step: nothing above it in the plan needs a process of its own.
    assert len(plans) == 3 and all("MapInArrow" not in plan.split("FlatMapCoGroupsInArrow")[0] for plan in plans)
    assert sum(len(value) > 1 << 20 for value in sent if isinstance(value, str | bytes)) == 1


def test_ids_too_large_for_their_files_are_refused(spark, tmp_path):
    rows = spark.createDataFrame([(1, bytearray(np.array([70_000], "<u4").tobytes()))], "doc_id long, ids binary")
    with pytest.raises(Exception, match="more than 2 bytes"):
        token_files.write_token_files(rows, str(tmp_path / "files"), 1)


@pytest.mark.parametrize("block_bytes", [4, 1 << 20])
def test_a_file_cut_off_within_a_token(spark, tmp_path, block_bytes):
    (tmp_path / "cut.bin").write_bytes(np.array([7, 7, 1, 7], "<u2").tobytes() + b"\x01")
    (tmp_path / "closed.bin").write_bytes(np.array([7, 1], "<u2").tobytes() + b"\x01")
    (tmp_path / "short.bin").write_bytes(b"\x01")
    found = {tuple(r) for r in token_files.count_tokens(spark, str(tmp_path), 1, 2, block_bytes).collect()}
    assert found == {("cut.bin", 0, 0, 2), ("cut.bin", 1, 3, 1), ("closed.bin", 0, 0, 1)}
