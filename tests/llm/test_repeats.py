import random
import re

from velozone.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, source string, n_words string"


def brute_force(rows, window):
    """Kept words of every row, by comparing all windows of all rows."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    order = [float("inf") if r[0] is None else r[0] for r in rows]
    least = {}
    for o, w in zip(order, words):
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            least[key] = min(least.get(key, o), o)
    out = []
    for o, w in zip(order, words):
        gone = {j for i in range(len(w) - window + 1) if least[tuple(w[i:i + window])] < o
                for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def made_up_rows(seed, n=60, vocabulary=40):
    rng = random.Random(seed)
    word = lambda: rng.choice(["é" * 9, "a", "Wort,", "x y"] + [f"w{k}" for k in range(vocabulary)])
    passages = [[word() for _ in range(rng.randrange(3, 40))] for _ in range(12)]
    rows = []
    for i in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randrange(0, 30))]
                 for _ in range(rng.randrange(0, 5))]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p), "s", "x"))
    return rows


def check(frame, rows, window=6, **options):
    got = remove_repeats(frame(rows, SCHEMA), window=window, anchor=3, **options)
    assert got.columns == ["doc_id", "text", "source", "n_words", "n_removed", "kept_text"]
    got = sorted((r["doc_id"] is None, r["doc_id"], r["text"] or "", r["n_words"], r["n_removed"], r["kept_text"])
                 for r in got.collect())
    want = sorted((r[0] is None, r[0], r[1] or "", *w) for r, w in zip(rows, brute_force(rows, window)))
    assert got == want


def test_equals_brute_force_over_many_chunks(frame):
    check(frame, made_up_rows(1), chunk_bytes=900)
    check(frame, made_up_rows(2, vocabulary=3), chunk_bytes=2500)


def test_nulls_empty_texts_repeated_rows_and_copies(frame):
    rows = made_up_rows(3, n=20)
    rows += [rows[5], rows[5], (None, rows[7][1], None, None), (None, None, "s", None), (90, "", "s", "x"),
             (91, " \n\t ", "s", "x"), (92, None, None, "x")]
    rows += [(100 + i, rows[9][1] + " und so weiter und so fort bis zum Ende", "s", "x") for i in range(30)]
    check(frame, rows, chunk_bytes=1500)


def test_very_long_text_with_one_repeated_word(frame):
    rows = [(1, "ja " * 30000, "s", "x"), (2, "nein ja ja ja ja ja ja ja nein", "s", "x"), (3, "z" * 300000, "s", "x")]
    check(frame, rows, chunk_bytes=50000)


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
