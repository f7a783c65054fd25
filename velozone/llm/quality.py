"""Quality rules: text statistics, and a decision list learned from labelled documents.

The list is learned by sequential covering.  A rule grows one threshold at a
time, each chosen by information gain on part of the labelled rows, and is
pruned on the rest; the rows it covers are then set aside and the next rule is
learned.  The result is a chain of Spark conditions that rejects documents.
All work is done by DataFrame expressions.
"""

from __future__ import annotations

from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velozone.llm.columns import unused
from velozone.session import ensure_checkpoint_dir

_SPACE = r"[\x20\x09-\x0D]+"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
#: What rules compare: shares, so that long and short texts are judged alike.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, size: int = 3) -> Column:
    """Words under runs of ``size`` words that occur twice or more in the text.

    Each run is one number: the upper bits of its hash, then its position.
    Sorting brings equal runs together; their words are compared to be sure.
    """
    def count(low: Column) -> Column:
        run = lambda w, i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])
        keys = F.sort_array(F.transform(F.slice(words, 1, F.size(words) - (size - 1)),
                                        lambda _, i: run(words, i).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))))

        def places(keys: Column) -> Column:
            def same(a: Column, b: Column) -> Column:
                at = lambda key, k: F.get(words, (key.bitwiseAND(low)).cast("int") + k)
                equal = a.bitwiseAND(F.bitwise_not(low)) == b.bitwiseAND(F.bitwise_not(low))
                for k in range(size):
                    equal = equal & (at(a, k) == at(b, k))
                return F.coalesce(equal, F.lit(False))

            twice = F.filter(keys, lambda x, i: same(x, F.get(keys, i - 1)) | same(x, F.get(keys, i + 1)))
            return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(low)))

        covered = lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(size).cast("long"), F.coalesce(F.get(at, i + 1) - x, F.lit(size).cast("long")))),
            F.lit(0).cast("long"), lambda total, x: total + x)
        return _let(_let(keys, places), covered)

    bits = F.length(F.bin(F.size(words).cast("long")))
    low = (F.lit(2).cast("long") ** bits).cast("long") - 1
    return F.when(F.size(words) > size, _let(low, count)).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one column for each of ``STATISTICS``, counted over the whole text.

    Words are runs of characters other than ASCII white space.  ``word_chars``:
    characters in words; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in three-word runs that occur twice or more;
    ``n_lines``: lines with a word; ``n_capitals``: upper-case letters;
    ``n_marks``: ``!`` and ``?``.  A null text counts as empty.  Input columns
    with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.drop(*STATISTICS)
    of_words, of_lines = unused(docs, "of_words"), unused(docs, "of_lines")
    words = F.array_remove(F.split(text, _SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda column: column.cast("long")
    return docs.select(
        "*", _let(words, lambda w: F.struct(
            count(F.size(w)).alias("n_words"), count(F.length(F.array_join(w, ""))).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"))).alias(of_words),
        _let(lines, lambda x: F.struct(count(F.size(x)).alias("n_lines"),
                                       count(F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias(of_lines),
        count(F.regexp_count(text, F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        count(F.regexp_count(text, F.lit(r"\p{Lu}"))).alias("n_capitals"),
        count(F.regexp_count(text, F.lit(r"[!?]"))).alias("n_marks"),
    ).select("*", f"{of_words}.*", f"{of_lines}.*").drop(of_words, of_lines)


class Condition(NamedTuple):
    """``feature >= threshold``, or ``feature < threshold``."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


def feature(name: str) -> Column:
    """One of ``FEATURES``, from the statistics; 0 where there is nothing to divide by."""
    part, whole = FEATURES[name]
    return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))


def _all(conditions: list) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def _best_threshold(rows: DataFrame, features: int, min_rows: int, steps: int) -> tuple[tuple[int, bool, float], int, int] | None:
    """The threshold of highest information gain, as ``(feature, at_least, threshold)``, and the bad and good rows it covers.

    Rows are counted in bins between known values.  A threshold within a bin
    gains at most what it would if it parted the bin's bad rows from its good
    ones; bins where that exceeds the best gain so far are cut at ``steps``
    quantiles of their inner values, until none is left.
    """
    edges: list[list[float]] = [[] for _ in range(features)]
    while True:
        floor = lambda f: F.array_max(F.filter(F.array(*[F.lit(e) for e in edges[f]]).cast("array<double>"), lambda e: e <= F.col("values")[f]))
        counts = rows.select("bad", F.posexplode(F.array(*[F.struct(floor(f).alias("floor"), F.col("values")[f].alias("value")) for f in range(features)]))
                             .alias("f", "at")).select("bad", "f", "at.*").groupBy("f", "floor").agg(
            F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"), F.max("value").alias("highest"),
            F.percentile_approx(F.when(F.col("floor").isNull() | (F.col("value") > F.col("floor")), F.col("value")),
                                [k / steps for k in range(1, steps)], 1000).alias("inner")).collect()
        bad, good = (sum(r[c] for r in counts if r["f"] == 0) for c in ("bad", "good"))
        gain = lambda b, g: b * (log2(b / (b + g)) - log2(bad / (bad + good))) if b >= max(min_rows, 1) else 0.0
        best, top, bounds = None, 0.0, []
        for f in range(features):
            bins = sorted((r for r in counts if r["f"] == f), key=lambda r: (r["floor"] is not None, r["floor"]))
            b = g = 0  # rows below the bin
            for i, r in enumerate(bins):
                if i:
                    middle = (bins[i - 1]["highest"] + r["floor"]) / 2
                    threshold = middle if middle > bins[i - 1]["highest"] else r["floor"]
                    for at_least, covered in ((True, (bad - b, good - g)), (False, (b, g))):
                        if gain(*covered) > top:
                            best, top = ((f, at_least, threshold), *covered), gain(*covered)
                bounds.append((max(gain(bad - b, good - g - r["good"]), gain(b + r["bad"], g)), f, r["inner"]))
                b, g = b + r["bad"], g + r["good"]
        finer = [(f, inner) for bound, f, inner in bounds if inner and bound > top]
        if not finer:
            return best
        for f, inner in finer:
            edges[f] = sorted({*edges[f], *inner})


def learn_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                min_precision: float = 0.9, min_rows: int = 10, max_rules: int = 8, max_conditions: int = 3,
                steps: int = 64) -> list[list[Condition]]:
    """Ordered rules, each a conjunction of thresholds, that cover documents labelled 0.

    ``statistics``: rows of ``text_statistics`` with ids; all rows that have a
    label are used.  Two thirds of them grow rules and one third prunes them.
    Thresholds are searched among all values of the rows that are left, by
    cutting ranges of values into ``steps``.  A rule is kept only if at
    least ``min_precision`` of the pruning rows that it covers, and
    ``min_rows`` rows in all, are labelled 0; the first rule that is not ends
    the list.  No labels, or labels of one kind, give no rules.
    """
    ensure_checkpoint_dir(statistics.sparkSession)
    names = list(FEATURES)
    rows = statistics.select(F.col(id_col).alias("id"), F.array(*[feature(n) for n in names]).alias("values"))
    rows = rows.join(labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna(), "id")
    rows = rows.select((F.col("label") == 0).cast("int").alias("bad"), (F.pmod(F.xxhash64("id"), F.lit(3)) > 0).alias("grow"),
                       "values").checkpoint()
    test = lambda f, at_least, t: F.col("values")[f] >= t if at_least else F.col("values")[f] < t
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        taken: list[tuple[int, bool, float]] = []
        good = None
        while len(taken) < max_conditions and good != 0:
            best = _best_threshold(rows.where("grow").where(_all([test(*t) for t in taken])), len(names), min_rows, steps)
            if best is None:
                break
            taken, good = [*taken, best[0]], best[2]
        if not taken:
            break
        held = rows.where(~F.col("grow")).agg(*[F.sum(F.when(_all([test(*t) for t in taken[:k]]), v)).alias(f"{c}{k}")
                                                for k in range(1, len(taken) + 1)
                                                for c, v in (("bad", F.col("bad")), ("all", F.lit(1)))]).first()
        worth = lambda k: (2 * (held[f"bad{k}"] or 0) / (held[f"all{k}"] or 1), -k)
        keep = max(range(1, len(taken) + 1), key=worth)
        if not held[f"all{keep}"] or held[f"bad{keep}"] < min_precision * held[f"all{keep}"]:
            break
        rules.append([Condition(names[f], at_least, t) for f, at_least, t in taken[:keep]])
        rows = rows.where(~_all([test(*t) for t in taken[:keep]]))
    return rules


def passes_rules(rules: list[list[Condition]]) -> Column:
    """The list as one expression: the first rule that holds rejects; without one a document stays."""
    out = F.lit(True)
    for rule in reversed(rules):
        out = F.when(_all([c.column() for c in rule]), F.lit(False)).otherwise(out)
    return out


def fails_base() -> Column:
    """Fewer than 50 words, or more than half of them in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
