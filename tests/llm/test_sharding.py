import random
import zlib

from velozone.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, source string, n_chars long, shard string"


def check(out, rows, shards, slack):
    got = out.toPandas()
    assert len(got) == len(rows)
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    for r in got.itertuples():
        if r.doc_id == r.doc_id:
            assert (r.size_, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    sizes = got.groupby("shard")["size_"].sum()
    assert set(sizes.index) == set(range(shards))
    assert sizes.max() - sizes.min() <= slack


def test_shards_are_equal_with_a_hot_source_and_copies(frame):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        text = "copy" * 50 if i % 3 == 0 else "é" * rng.choice([0, 5, 100, 400])
        rows.append((i, text, "hot" if i % 2 else f"s{rng.randrange(30)}", len(text), "x"))
    for shards, slot_rows in ((24, 100_000), (7, 50)):
        out = shard_documents(frame(rows, SCHEMA), ["n_chars", "source"], shards, slot_rows=slot_rows)
        assert out.columns == ["doc_id", "size", "text_crc32", "shard", "slot"]
        check(out.withColumnRenamed("size", "size_"), rows, shards, slack=3 * 808)


def test_as_many_shards_as_the_target_asks_for(frame):
    rows = [(i, "x" * 92, "s", 92, None) for i in range(100)]
    check(shard_documents(frame(rows, SCHEMA), ["source"], target_bytes=2000).withColumnRenamed("size", "size_"), rows, 5, slack=300)


def test_nulls_repeated_rows_and_no_rows(frame, spark):
    rows = [(None, None, None, None, None), (1, "a", None, 1, "x"), (1, "a", None, 1, "x"), (2, None, "s", None, "x"), (3, "z" * 100000, "s", 5, "x")]
    out = shard_documents(frame(rows, SCHEMA), ["n_chars", "source"], 2).collect()
    assert len(out) == 5 and {r["shard"] for r in out} == {0, 1}
    assert shard_documents(spark.createDataFrame([], SCHEMA), ["source"], 24).count() == 0


def test_tree_needs_no_python(frame):
    out = shard_documents(frame([(i, "abc", "s", 3, "x") for i in range(50)], SCHEMA), ["source"], 4)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
