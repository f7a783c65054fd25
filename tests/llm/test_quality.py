import random
import re
from collections import Counter

from pyspark.sql import functions as F

from velozone.llm.quality import STATISTICS, fails_base, learn_rules, passes_rules, text_statistics

SCHEMA = "doc_id long, text string, n_words string"


def statistics(text):
    text = text or ""
    has_word = lambda line: re.search(r"[^\x20\x09-\x0D]", line)
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if has_word(x)]
    runs = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    repeated = {j for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
    return {"n_words": len(w), "word_chars": sum(map(len, w)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_lines": len(lines)}


def test_statistics_equal_plain_python(frame):
    rng = random.Random(2)
    texts = [None, "", " \n\t\n", "a", "a a", "a a a", "a a a a", "x y z x y z", "ab c ab c a bc", "1 2 3 " * 5000,
             "😀 é# <b>\n\n\x0b line\nline\n line\nline"]
    texts += [rng.choice([" ", "\n"]).join(rng.choice(["a", "b|", "Ç$", "d", "e"]) + rng.choice(["", "\n", "\x0c"])
                                          for _ in range(rng.randrange(80))) for _ in range(60)]
    got = text_statistics(frame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    for r in got:
        want = statistics(texts[r["doc_id"]])
        assert {k: r[k] for k in want} == want, texts[r["doc_id"]]
    assert len(got) == len(texts)


def made_up_labels(seed, n):
    """Documents made up for the test: bad ones are full of symbols or shout; one label in fifty is wrong."""
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 9) + str(rng.randrange(99)) for _ in range(rng.randrange(60, 200))]
        kind = rng.choice(["good"] * 4 + ["symbols", "shout"])
        if kind == "symbols":
            words = [w + rng.choice(["###", "$$$", ""]) for w in words]
        if kind == "shout":
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int((kind == "good") != (rng.random() < 0.02)), kind))
    return rows, labels


def test_rules_hold_on_unseen_documents(frame):
    rows, labels = made_up_labels(1, 1200)
    table = frame(labels, "doc_id long, quality int, kind string")
    rules = learn_rules(text_statistics(frame(rows, SCHEMA)), table.drop("kind"))
    assert 1 <= len(rules) <= 8 and all(1 <= len(r) <= 3 for r in rules)
    rows, labels = made_up_labels(2, 600)
    kinds = {i: k for i, _, k in labels}
    kept = text_statistics(frame(rows, SCHEMA)).select("doc_id", passes_rules(rules).alias("kept")).collect()
    wrong = [r for r in kept if r["kept"] != (kinds[r["doc_id"]] == "good")]
    assert len(wrong) <= 0.03 * len(kept)


def test_rules_find_a_rare_kind(spark):
    """Statistics made up for the test: one document in 200 is poor, and has a few more symbols than any other."""
    poor = F.col("doc_id") % 200 == 0
    stats = spark.range(8000).withColumnRenamed("id", "doc_id").select(
        "doc_id", *[F.lit(100).alias(c) for c in STATISTICS if c != "n_symbols"],
        F.when(poor, 24 + F.col("doc_id") % 3).otherwise(F.when(F.col("doc_id") % 10 == 1, F.col("doc_id") % 21).otherwise(0)).alias("n_symbols"))
    rules = learn_rules(stats, stats.select("doc_id", (~poor).cast("int").alias("quality")))
    rejected = stats.where(~passes_rules(rules))
    assert rejected.count() == rejected.where(poor).count() == 40


def test_no_rules_without_two_kinds_of_labels(frame, spark):
    stats = text_statistics(frame([(i, "a b c d " * i, "x") for i in range(60)] + [(None, None, None)], SCHEMA))
    assert learn_rules(stats, spark.createDataFrame([], "doc_id long, quality int")) == []
    assert learn_rules(stats, frame([(i, 1) for i in range(60)] + [(1, None), (None, 0)], "doc_id long, quality int")) == []
    assert stats.where(passes_rules([])).count() == 61
    assert text_statistics(spark.createDataFrame([], SCHEMA)).count() == 0


def test_base_rule(spark):
    rows = spark.createDataFrame([(49, 0), (50, 25), (50, 26), (0, 0)], "n_words long, n_repeat_words long")
    assert [r[0] for r in rows.select(fails_base()).collect()] == [True, False, True, True]


def test_plan_runs_no_python(frame):
    stats = text_statistics(frame([(1, "a b", "x")], SCHEMA)).where(F.col("n_words") > 0)
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
