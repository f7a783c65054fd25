import random
import re
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from velozone.llm.decontamination import TestSuffixes, _judge, benchmark_matches, is_contaminated

DOCS, ITEMS = "doc_id long, text string, n_hit string", "item_id long, text string"


def words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(docs, items, window):
    """Per document: words, words under matches, matched items."""
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(item)
    out = {}
    for doc, text, _ in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        out[doc] = (len(w), len(hit), sorted(found - {None}))
    return out


def made_up(seed, n_docs=50, n_items=15):
    rng = random.Random(seed)
    word = lambda: rng.choice(["The", "the", "é", "Ж", "x1", "of"] + [f"w{k}" for k in range(30)])
    items = [(i, " ".join(word() for _ in range(rng.choice([0, 2, 4, 5, 9, 25])))) for i in range(n_items)]
    docs = []
    for d in range(n_docs):
        text = ""
        for _ in range(rng.randrange(5)):
            w = rng.choice(items)[1].split()
            a = rng.randrange(len(w) + 1)
            text += rng.choice([" ", ", ", "\n"]) + " ".join(w[a:a + rng.randrange(20)]).upper()
            text += "-" + " ".join(word() for _ in range(rng.randrange(12)))
        docs.append((d, text, "x"))
    return docs, items


def check(frame, docs, items, **options):
    out = benchmark_matches(frame(docs, DOCS), frame(items, ITEMS), window=5, **options)
    assert out.columns == ["doc_id", "text", "n_words", "n_hit", "items", "matches"]
    rows = out.collect()
    assert len(rows) == len(docs)
    want = brute_force(docs, items, 5)
    for r in rows:
        assert (r["n_words"], r["n_hit"], r["items"]) == want[r["doc_id"]]
        for m in r["matches"]:  # every match is verbatim and cannot be made longer
            doc = words(r["text"])
            item = next(words(t) for i, t in items if i == m["item"])
            a, w, n = m["item_word"], m["word"], m["length"]
            assert item[a:a + n] == doc[w:w + n]
            assert n < 5 or not (a and w and item[a - 1] == doc[w - 1]) and item[a + n:a + n + 1] != (doc[w + n:w + n + 1] or [None])


def test_equals_brute_force(frame):
    check(frame, *made_up(1))
    check(frame, *made_up(2), shard_bytes=150)


def test_benchmark_in_several_blocks(frame):
    check(frame, *made_up(3, n_docs=30), block_bytes=300)


def test_longest_match_is_one_row(frame):
    item = " ".join(f"q{k}" for k in range(30))
    rows = benchmark_matches(frame([(1, "start " + item[:-4] + " end", None)], DOCS), frame([(7, item)], ITEMS)).collect()
    assert [tuple(m) for m in rows[0]["matches"]] == [(7, 0, 1, 29)]


def test_nulls_empty_tables_and_long_texts(frame, spark):
    docs = [(1, None, None), (2, "", "x"), (None, "one two three four five six", "x"), (4, "a " * 50000, "x")]
    items = [(1, None), (2, "..."), (None, "two three four five six"), (3, "one"), (3, "six")]
    rows = {r["doc_id"]: r for r in benchmark_matches(frame(docs, DOCS), frame(items, ITEMS), window=5).collect()}
    assert [rows[k]["n_hit"] for k in (1, 2, None, 4)] == [0, 0, 6, 0]
    assert rows[None]["items"] == [3]
    none = spark.createDataFrame([], ITEMS)
    assert benchmark_matches(frame(docs, DOCS), none).agg(F.sum("n_hit")).first()[0] == 0
    assert benchmark_matches(spark.createDataFrame([], DOCS), none).count() == 0


def test_contaminated_from_one_word_in_twenty(spark):
    rows = spark.createDataFrame([(0, 0), (100, 4), (100, 5), (3, 3)], "n_words long, n_hit long")
    assert [r[0] for r in rows.select(is_contaminated()).collect()] == [False, False, True, True]


def test_repeated_words_take_memory_by_length_not_by_pairs():
    tests = TestSuffixes(pa.table({"id": [1, 2], "text": ["so " * 800, "so " * 800]}), 13)
    text = pa.array(["so " * 80_000])
    tracemalloc.start()
    n_words, n_hit, items, matches = _judge(text, None, tests)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (n_words[0].as_py(), n_hit[0].as_py(), items[0].as_py()) == (80_000, 80_000, [1, 2])
    assert max(m["length"] for m in matches[0].as_py()) == 800
    assert peak < 200_000_000


def test_column_names_that_differ_in_case(frame):
    docs = frame([(1, "one two three", 5, 6)], "doc_id long, text string, N_HIT int, Matches int")
    assert benchmark_matches(docs, frame([(1, "two")], ITEMS)).columns == ["doc_id", "text", "n_words", "n_hit", "items", "matches"]
