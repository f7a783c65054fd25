"""Fingerprints: the parse is local, and neighbours are found across partitions."""

from hashlib import sha256

import numpy as np
import pyarrow as pa

from velozone.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, part int, edge string, next_text string"


def names(text, level):
    symbols, first = fp._SYMBOLS[np.frombuffer(text.encode(), np.uint8)], np.array([0, len(text.encode())])
    for _ in range(level):
        symbols, first = fp.next_level(symbols, first)
    return symbols.tolist()


def random_text(rng, n):
    return "".join(rng.choice(list("abcdefgh é "), n))


def test_equal_passages_share_all_names_inside():
    rng = np.random.default_rng(5)
    passage = random_text(rng, 3000)
    for level in (1, 2, 3, 4):
        a, b = (names(random_text(rng, n) + passage + random_text(rng, n), level) for n in (7, 200))
        whole = names(passage, level)
        inside = whole[5:-5]  # the edges depend on what surrounds the passage
        assert len(inside) > 10
        for found in (a, b):
            at = found.index(inside[0])
            assert found[at:at + len(inside)] == inside


def test_texts_of_a_batch_do_not_touch():
    rng = np.random.default_rng(6)
    texts = ["", "a", "aa", "a" * 500, "ab" * 300, "", random_text(rng, 400), random_text(rng, 400), "é", ""]
    together = fp.fingerprints(pa.array(texts))
    for text, found in zip(texts, together):
        assert (fp.fingerprints(pa.array([text]))[0] == found).all()
    assert len({f.tobytes() for f in together}) == len(set(texts))


def test_levels_shrink_and_phrases_stay_short():
    rng = np.random.default_rng(7)
    symbols, first = rng.integers(1 << 63, size=50_000).astype(np.uint64), np.array([0, 50_000])
    for _ in range(4):
        shorter, first = fp.next_level(symbols, first)
        assert len(symbols) / 5 < len(shorter) <= len(symbols) / 2 + 1
        symbols = shorter


def check(rows, got):
    rows = sorted(rows, key=lambda r: (r[0], r[1] or ""), reverse=True)
    expected = []
    for (doc_id, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        n = len(text) // 3
        edited = text[:len(text) - n] + following[:n]
        prints = [p.tobytes().hex() for p in fp.fingerprints(pa.array([text, edited]))]
        expected.append((doc_id, len(text), sha256(edited.encode()).hexdigest(), *prints, text == edited, text == following))
    found = [(*r[:5], r.near_edited == 1, r.near_next == 1) for r in got]
    assert sorted(found) == sorted(expected)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_every_text_meets_the_next_one(frame):
    rng = np.random.default_rng(8)
    rows = [(i * 3, random_text(rng, int(rng.integers(900))), 1, "x", "y") for i in range(60)]
    rows += [(1, None, 1, None, None), (2, "", 1, "x", "y"), (4, "日本語", 1, "x", "y"), (5, "日本語", 1, "x", "y"), (7, "x" * 2_000_000, 1, "x", "y")]
    check(rows, fp.compare_with_next(frame(rows, SCHEMA)).collect())


def test_few_documents(frame):
    assert fp.compare_with_next(frame([], SCHEMA)).collect() == []
    one = [(9, "a single text", 1, "x", "y")]
    check(one, fp.compare_with_next(frame(one, SCHEMA)).collect())


def test_edited_texts_are_nearer_than_others(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    got = fp.compare_with_next(docs).where("n_chars >= 100").toPandas()
    assert got.near_edited.median() > 0.4 > 0.1 > got.near_next.median()
    assert (got.near_edited > got.near_next).mean() > 0.98
