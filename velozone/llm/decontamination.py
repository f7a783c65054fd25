"""Finding benchmark passages in training documents with suffix arrays.

Every task cuts its documents into shards, sorts the suffixes of each shard
into a suffix array, and binary-searches every benchmark suffix in it.  The
suffixes that share a whole window are one range of the array and give the places
of verbatim matches, which are then joined to the longest ones.  Documents never leave their task; only
the benchmark is sent to the tasks, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velozone.llm.suffixes import suffix_array
from velozone.llm.words import ALPHANUMERIC, split_words
from velozone.session import ensure_checkpoint_dir

_RESULTS = ("n_words long, n_hit long, items array<long>, "
            "matches array<struct<item: long, item_word: int, word: int, length: int>>")
_ASKED = 100_000  # windows searched at once


class TestSuffixes:
    """The benchmark's words as codes, with its suffixes grouped by their first words, the window.

    An item of fewer words than a window is one suffix, the whole item.  Equal
    windows are one group, which is searched once.
    """

    __test__ = False

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"], ALPHANUMERIC, lower=True)
        self.window, self.vocabulary = window, np.unique(words.hash)
        sizes = np.diff(words.first)
        item = np.repeat(np.arange(len(sizes)), sizes)
        self.words = np.zeros(len(item) + len(sizes) + window, np.int32)  # a 0 after every item
        at = np.arange(len(item)) + item
        self.words[at] = np.searchsorted(self.vocabulary, words.hash) + 1
        self.item, self.place = np.zeros((2, len(self.words)), np.int32)
        self.item[at], self.place[at] = item, np.arange(len(item)) - words.first[item]
        whole = np.zeros(len(self.words), bool)
        whole[at] = (self.place[at] == 0) | (self.place[at] + window <= sizes[item])
        self.ids = items["id"].to_pylist()

        order = suffix_array(self.words.astype(np.int64), window)
        self.members = order[whole[order]]
        new, same = np.zeros(len(self.members), bool), np.ones(max(0, len(self.members) - 1), bool)
        new[:1] = True
        for k in range(window):
            here, before = self.words[self.members[1:] + k], self.words[self.members[:-1] + k]
            new[1:] |= same & (here != before)
            same &= (here == before) & (here != 0)
        self.first = np.append(np.flatnonzero(new), len(self.members))
        self.group = np.full(len(self.words), -1)
        self.group[self.members] = np.cumsum(new) - 1
        self.begin = self.members[self.first[:-1]]
        self.length = np.minimum(sizes[self.item[self.begin]], window)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Codes of document words; 0 for a word that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a group of suffixes and a place in ``codes`` that starts with its window.

        At most one window of each length starts at a place.
        """
        order = suffix_array(codes, self.window)
        text = np.append(codes, np.zeros(self.window, np.int64))
        present = np.zeros(len(self.vocabulary) + 1, bool)
        present[codes] = True
        missing = np.append(0, np.cumsum(~present[self.words]))
        asked = np.flatnonzero(missing[self.begin] == missing[self.begin + self.length])
        found = [self._places(asked[k:k + _ASKED], order, text) for k in range(0, len(asked), _ASKED)]
        return tuple(np.concatenate([x[k] for x in found]) if found else np.zeros(0, np.int64) for k in (0, 1))

    def _places(self, asked: np.ndarray, order: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        window = np.arange(self.window)
        inside = window < self.length[asked][:, None]
        wanted = self.words[self.begin[asked][:, None] + window]
        bounds = []
        for beyond in (False, True):  # the first suffix not below the window, then the first above it
            low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(order))
            while (open_ := low < high).any():
                mid = (low + high) // 2
                there = text[order[np.minimum(mid, len(order) - 1)][:, None] + window]
                differs = (there != wanted) & inside
                first = differs.argmax(axis=1)[:, None]
                less = np.take_along_axis(there < wanted, first, 1)[:, 0] & differs.any(axis=1)
                less |= beyond & ~differs.any(axis=1)
                low, high = np.where(open_ & less, mid + 1, low), np.where(open_ & ~less, mid, high)
            bounds.append(low)
        count = bounds[1] - bounds[0]
        ends = np.cumsum(count)
        return np.repeat(asked, count), order[np.arange(count.sum()) + np.repeat(bounds[0] - (ends - count), count)]

    def longest(self, words: list[int], groups: list[int]) -> Iterator[dict]:
        """Matches that cover the windows ``groups``, found in a document at ``words``, and can't be made longer."""
        found, k = dict(zip(words, groups)), 0
        while k < len(words):
            suffixes, start = self.members[self.first[groups[k]]:self.first[groups[k] + 1]], words[k]
            while k + 1 < len(words) and words[k + 1] == words[k] + 1:
                longer = suffixes[self.group[suffixes + 1] == groups[k + 1]] + 1
                if not len(longer):
                    break
                suffixes, k = longer, k + 1
            at = int(suffixes[0]) - (words[k] - start)
            while self.group[at - 1] == found.get(start - 1, -2):
                at, start = at - 1, start - 1
            yield {"item": self.ids[self.item[at]], "item_word": int(self.place[at]), "word": start, "length": words[k] + self.window - start}
            k += 1


def _judge(texts: pa.Array, earlier: tuple[list, list] | None, tests: TestSuffixes) -> list[pa.Array]:
    """Result columns of one shard; ``earlier``: items and matches found in other blocks of the benchmark."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    codes = np.zeros(len(words.hash) + len(texts), np.int64)  # a 0 after every text
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    codes[np.arange(len(text)) + text] = tests.codes(words.hash)
    group, place = tests.search(codes)
    begins = words.first + np.arange(len(texts) + 1)
    owner = np.searchsorted(begins, place, side="right") - 1
    by = np.lexsort([place, owner])
    group, owner, word = group[by], owner[by], (place - begins[owner])[by]
    items, found = earlier or ([[] for _ in range(len(texts))] for _ in range(2))
    cuts = np.append(np.flatnonzero(np.diff(owner, prepend=-1)), len(owner))
    for a, b in zip(cuts, cuts[1:]):
        own, at, doc = group[a:b], word[a:b], owner[a]
        full = tests.length[own] == tests.window
        found[doc] += tests.longest(at[full].tolist(), own[full].tolist())
        for g, w in zip(own[~full].tolist(), at[~full].tolist()):  # whole items
            found[doc].append({"item": tests.ids[tests.item[tests.begin[g]]], "item_word": 0, "word": w, "length": int(tests.length[g])})
        listed = {i for g in np.unique(own) for i in np.unique(tests.item[tests.members[tests.first[g]:tests.first[g + 1]]]).tolist()}
        items[doc] = sorted({*items[doc], *(tests.ids[i] for i in listed)} - {None})
    n_hit = []
    for own in found:
        end = total = 0
        for begin_, end_ in sorted((m["word"], m["word"] + m["length"]) for m in own):
            total += max(0, end_ - max(begin_, end))
            end = max(end, end_)
        n_hit.append(total)
    return [pa.array(np.diff(words.first), pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.int64())),
            pa.array(found, pa.list_(pa.struct([("item", pa.int64()), ("item_word", pa.int32()),
                                                ("word", pa.int32()), ("length", pa.int32())])))]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = 13, shard_bytes: int = 8 << 20,
                      block_bytes: int = 32 << 20) -> DataFrame:
    """Documents with the benchmark passages found in them.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased.  A match is ``window`` consecutive words of an item or more,
    or a whole item that is shorter.  Added columns: ``n_words``; ``n_hit``,
    the words under any match; ``items``, the ids of the items matched, sorted;
    ``matches``, the longest matches with their places, counted in words.  A
    stretch that occurs several times in the benchmark is listed once.

    A null or empty text has no words and no matches, and neither has an empty
    item.  An item without an id hits words but is not listed; items that share
    an id are listed once.  Input columns named like an added one are replaced.
    A benchmark of more than ``block_bytes`` is searched block by block.
    """
    added = ["n_words", "n_hit", "items", "matches"]
    rest = [c for c in docs.columns if c.lower() not in added]
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = docs.select(*rest)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        tests = docs.sparkSession.sparkContext.broadcast(TestSuffixes(own, window))

        def search(batches: Iterator[pa.RecordBatch], tests=tests, block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(text_col)
                ends = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
                cuts = np.flatnonzero(np.diff(ends // shard_bytes, prepend=0))
                for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                    if a < b:
                        part = batch.slice(a, b - a)
                        earlier = tuple(part.column(c).to_pylist() for c in added[2:]) if block else None
                        columns = _judge(part.column(text_col), earlier, tests.value)
                        yield pa.RecordBatch.from_arrays([part.column(c) for c in rest] + columns, rest + added)

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema)
        found = found.mapInArrow(search, f"{schema}, {_RESULTS}")
        if block + 1 < blocks:
            ensure_checkpoint_dir(docs.sparkSession)
            found = found.checkpoint()
    return found


def is_contaminated(min_share: int = 20) -> F.Column:
    """Whether at least one word in ``min_share`` of a document lies under a match."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * min_share >= F.col("n_words"))
