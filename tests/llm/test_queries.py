"""Digest columns of the corpus queries, compared with plain Python over the smallest tables."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import test_decontamination, test_repeats, test_simhash
from velozone.llm import queries


@pytest.fixture(scope="module")
def docs(spark, sf_small):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passages(spark, sf_small, docs):
    want = {i: (n, gone, sha(kept)) for i, (n, gone, kept) in zip(docs, test_repeats.brute_force(list(docs.items()), 13))}
    assert {r[0]: tuple(r[1:]) for r in queries.repeated_passages(spark, sf_small).collect()} == want


def test_benchmark_decontamination(spark, sf_small, docs):
    items = [tuple(r) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").select("item_id", "text").collect()]
    found = test_decontamination.brute_force([(i, t, None) for i, t in docs.items()], items, 13)
    want = {i: (n, hit, len(own), sha(",".join(sorted(map(str, own)))), hit > 0 and 20 * hit >= n) for i, (n, hit, own) in found.items()}
    assert {r[0]: tuple(r[1:]) for r in queries.benchmark_decontamination(spark, sf_small).collect()} == want


def test_near_duplicate_groups(spark, sf_small, docs):
    ids = sorted(docs)
    marks = [test_simhash.fingerprint(docs[i]) for i in ids]
    want = {i: (f"{m:016x}", ids[c]) for i, m, c in zip(ids, marks, test_simhash.components(marks))}
    assert {r[0]: tuple(r[1:]) for r in queries.near_duplicate_groups(spark, sf_small).collect()} == want


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_sequences(spark, sf_small, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in docs.items()}
    got = queries.packed_sequences(spark, sf_small).collect()
    assert sum(r["length"] for r in got) == sum(map(len, ids.values()))
    for r in got:
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes())
        assert r["doc_tokens"] == len(ids[r["doc_id"]])


def test_url_filter_and_shards_cover_all_rows(spark, sf_small, docs):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet").count()
    assert queries.url_filter(spark, sf_small).where("verdict IN ('allow', 'block')").count() == pages
    shards = queries.even_shards(spark, sf_small).toPandas()
    assert sorted(shards["doc_id"]) == sorted(docs) and set(shards["shard"]) <= set(range(24))
