"""Columns of the input that are named like those an operator adds or needs for itself."""

from pyspark.sql import functions as F

from velozone.llm import hosts, quality, repeats, simhash

NAMES = ["gone", "_gone", "Unnamed", "_unnamed", "of_words", "OF_LINES", "_words", "_id", "_label", "known_host", "Blocked", "_host"]


def clashing(df):
    return df.withColumns({name: F.lit(name) for name in NAMES})


def kept(df):
    rows = df.select(*[f"`{n}`" for n in NAMES]).distinct().collect()
    return [list(r) for r in rows] == [NAMES]


def test_added_columns_clash_with_none(frame):
    text = " ".join(f"word{i}" for i in range(80))
    docs = clashing(frame([(i, f"{text} {i}" if i else text) for i in range(6)], "doc_id long, text string"))
    assert kept(simhash.keep_one_of_each(docs))
    stats = quality.text_statistics(docs.withColumn("N_WORDS", F.lit("x")))
    assert kept(stats) and [c for c in stats.columns if c.lower() == "n_words"] == ["n_words"]
    assert quality.learn_rules(stats, frame([(i, i % 2) for i in range(6)], "doc_id long, quality int")) == []
    cut = repeats.remove_repeats(docs.withColumn("N_REMOVED", F.lit("x")))
    assert kept(cut) and [c for c in cut.columns if c.lower() == "n_removed"] == ["n_removed"]
    pages = clashing(frame([(1, "http://a.example/x", True), (2, None, None)], "page_id long, url string, good boolean"))
    assert kept(hosts.judge_urls(pages, [hosts.Rule("allow", "example/")]))
