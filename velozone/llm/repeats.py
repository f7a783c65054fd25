"""Removal of passages that an earlier document already has.

A window of ``window`` consecutive words is a repeat if the same words also
start in a document with a smaller id; every word under a repeat is removed.
Equal windows are brought together in four steps, and only the texts and the
passages that may repeat are shuffled:

1. Every window picks the rarest-looking run of ``anchor`` words in it (the
   least hash), so equal windows pick equal anchors.
2. Anchors that occur in one document only are ruled out.
3. Passages around the other anchors go to the shard of their anchor.  A shard
   holds its distinct passages in a compressed FM-index; backward search finds
   each window's interval of equal suffixes, and with it the least document id.
4. Every document drops the words of windows that have a smaller id.

The texts stay in chunks of bounded size that all steps share, so Spark
shuffles them once.  A passage is sent once from each chunk, however many
copies the chunk holds, so groups of copies do not pile up in one shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velozone.llm.suffixes import FMIndex
from velozone.llm.words import NOT_SPACE, Words, join_words, mix, split_words, window_hashes

_NO_ID = np.iinfo(np.int64).max


def _passages(words: Words, window: int, anchor: int):
    """Passages of all texts: runs of windows that pick the same anchor.

    Returns each passage's first window, number of windows, anchor hash and text.
    """
    n = len(words.hash) - window + 1
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none
    anchors = mix(window_hashes(words.hash, anchor))
    least, at = anchors[:n].copy(), np.arange(n)
    for k in range(1, window - anchor + 1):
        smaller = anchors[k:n + k] < least
        least[smaller] = anchors[k:n + k][smaller]
        at[smaller] = np.flatnonzero(smaller) + k
    whole = np.flatnonzero(text[:n] == text[window - 1:])  # windows within one text
    new = np.ones(len(whole), bool)
    new[1:] = (at[whole[1:]] != at[whole[:-1]]) | (text[whole[1:]] != text[whole[:-1]])
    begin = np.flatnonzero(new)
    first = whole[begin]
    return first, np.diff(np.r_[begin, len(whole)]), least[first], text[first]


def _keys(words: Words, first: np.ndarray, count: np.ndarray, window: int) -> np.ndarray:
    """Hash of each passage's words; the first and the last window cover all of them."""
    whole = window_hashes(words.hash, window)
    return mix(whole[first] ^ mix(whole[first + count - 1] + count.astype(np.uint64)))


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` (``count[i]`` numbers) for every i, one after another."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)


def _blobs(group: np.ndarray, *columns: np.ndarray):
    """Cut columns that are sorted by ``group`` into one binary value for each group."""
    begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, np.int64)
    end = np.r_[begin[1:], len(group)]
    return group[begin], [[c[b:e].tobytes() for b, e in zip(begin, end)] for c in columns]


def _read(column, dtype) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype) for x in column.to_pylist()]


def _ids(table: pa.Table) -> np.ndarray:
    """Document ids; a document without one counts as the last."""
    return table["id"].combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                   anchor: int = 5, own_space: bool = False, chunk_bytes: int = 8 << 20) -> DataFrame:
    """Documents with ``n_words``, ``n_removed`` and ``kept_text``: the words that stay, joined by a space.

    With ``own_space`` they keep the white space that followed them instead.

    Words are runs of characters other than ASCII white space.  All columns of
    ``docs`` are kept; one named like a result column is replaced.  A null
    text has no words; texts of fewer than ``window`` words stay whole.  Rows
    that share an id do not make each other repeats, and a row without an id
    comes after all others.  No rows give no rows.

    Words are compared by 32 bits of their hash within equal anchors, so two
    windows that differ in one word are taken as equal once in 4 billion.
    """
    results = {"n_words": "long", "n_removed": "long", "kept_text": "string"}
    rest = [c for c in docs.columns if c.lower() not in results]
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(1, math.ceil(size / chunk_bytes))
    others = F.struct(*[docs[c] for c in rest if c != text_col])
    row = docs.select(others.alias("rest")).schema["rest"].dataType.simpleString()
    texts = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)).cast("int").alias("chunk"),
                        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        others.cast(row).alias("rest"))  # the cast lets every column hold nulls, as the results may

    def anchors(table: pa.Table) -> pa.Table:
        _, _, hashes, _ = _passages(split_words(table["text"], NOT_SPACE), window, anchor)
        hashes = np.unique(hashes)
        part, key = (hashes >> np.uint64(32)) % np.uint64(parts), hashes.astype(np.uint32)
        by = np.argsort(part, kind="stable")
        part, (keys,) = _blobs(part[by].astype(np.int32), key[by])
        return pa.table({"part": part, "chunk": pa.repeat(table["chunk"][0], len(part)),
                         "anchors": pa.array(keys, pa.binary())})

    def shared(table: pa.Table) -> pa.Table:
        sent = _read(table["anchors"], np.uint32)
        every = np.sort(np.concatenate([np.unique(x) for x in sent]))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        flags = [np.packbits(np.isin(x, twice)).tobytes() for x in sent]
        return pa.table({"part": table["part"], "chunk": table["chunk"], "flags": pa.array(flags, pa.binary())})

    def passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        empty = pa.table({k: pa.array([], t) for k, t in (
            ("part", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
            ("words", pa.binary()), ("ids", pa.binary()))})
        if not len(table):
            return empty
        words, ids = split_words(table["text"], NOT_SPACE), _ids(table)
        first, count, hashes, text = _passages(words, window, anchor)
        every, where = np.unique(hashes, return_inverse=True)
        part = ((every >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        by = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[by], np.arange(parts + 1))
        common = np.zeros(len(every), bool)
        for p, flags in zip(answers["part"].to_pylist(), _read(answers["flags"], np.uint8)):
            own = by[bounds[p]:bounds[p + 1]]
            common[own] = np.unpackbits(flags, count=len(own)).astype(bool)
        least, most = np.full(len(every), _NO_ID), np.full(len(every), np.iinfo(np.int64).min)
        np.minimum.at(least, where, ids[text])
        np.maximum.at(most, where, ids[text])
        keep = np.flatnonzero((common | (least < most))[where])
        if not len(keep):
            return empty
        keys = _keys(words, first[keep], count[keep], window)
        order = np.lexsort([ids[text[keep]], keys])  # of equal passages the one with the least id
        order = order[np.r_[True, keys[order][1:] != keys[order][:-1]]]
        order = order[np.argsort(part[where[keep[order]]], kind="stable")]
        keep, keys = keep[order], keys[order]
        part, (keys, counts, owners) = _blobs(part[where[keep]], keys, count[keep].astype(np.uint8), ids[text[keep]])
        sizes = count[keep] + window - 1
        taken = words.hash[_spread(first[keep], sizes)].astype(np.uint32)
        ends = np.cumsum(np.r_[0, sizes])[np.cumsum([0] + [len(c) for c in counts])]
        return pa.table({"part": pa.array(part, pa.int32()), "chunk": pa.repeat(table["chunk"][0], len(part)),
                         "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary()),
                         "words": pa.array([taken[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                         "ids": pa.array(owners, pa.binary())})

    def search(table: pa.Table) -> pa.Table:
        counts = np.concatenate(_read(table["counts"], np.uint8)).astype(np.int64)
        sizes = counts + window - 1
        distinct, codes = np.unique(np.concatenate(_read(table["words"], np.uint32)), return_inverse=True)
        begin = np.cumsum(sizes + 1) - sizes - 1                      # a 0 after every passage
        text = np.zeros(int(begin[-1] + sizes[-1]) + 1, np.int64)
        text[_spread(begin, sizes)] = codes + 1
        owner = np.repeat(np.concatenate(_read(table["ids"], np.int64)), sizes + 1)
        index = FMIndex(text, window, owner)
        least = np.zeros(int(counts.sum()), np.int64)
        place = np.cumsum(counts) - counts
        row = np.zeros(len(counts), np.int64)
        live, back = np.arange(len(counts)), 1
        while len(live):  # every passage one word to the left; all are in the index, so none runs dry
            code = text[begin[live] + sizes[live] - back]
            row[live] = index.extend(row[live], code) if back > 1 else index.begin[code]
            if back >= window:
                run = index.run[row[live]]
                least[place[live] + counts[live] - 1 - (back - window)] = index.run_least[run]
                row[live] = index.run_begin[run]  # forget the words after the window
            back += 1
            live = live[sizes[live] >= back]
        ends = np.cumsum([0] + [int(c.astype(np.int64).sum()) for c in _read(table["counts"], np.uint8)])
        return pa.table({"chunk": table["chunk"], "keys": table["keys"], "counts": table["counts"],
                         "least": pa.array([least[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    def strip(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, ids = split_words(table["text"], NOT_SPACE), _ids(table)
        covered = np.zeros(len(words.hash) + 1, np.int32)
        if len(answers):
            first, count, _, text = _passages(words, window, anchor)
            keys = _keys(words, first, count, window)
            known = np.concatenate(_read(answers["keys"], np.uint64))
            counts = np.concatenate(_read(answers["counts"], np.uint8)).astype(np.int64)
            least = np.concatenate(_read(answers["least"], np.int64))
            by = np.argsort(known)
            at = by[np.minimum(np.searchsorted(known, keys, sorter=by), len(known) - 1)]
            hit = np.flatnonzero(known[at] == keys)
            earliest = least[_spread((np.cumsum(counts) - counts)[at[hit]], count[hit])]
            windows = _spread(first[hit], count[hit])[earliest < np.repeat(ids[text[hit]], count[hit])]
            covered[windows] += 1
            covered[windows + window] -= 1
        kept = np.cumsum(covered[:-1]) == 0
        stay = np.concatenate([[0], np.cumsum(kept)])[words.first]
        n_words = np.diff(words.first)
        return pa.table({"rest": table["rest"], "text": table["text"], "n_words": n_words,
                         "n_removed": n_words - np.diff(stay), "kept_text": join_words(words, kept, own_space)})

    by_chunk = texts.groupBy("chunk")
    anchor_rows = by_chunk.applyInArrow(anchors, "part int, chunk int, anchors binary")
    flags = anchor_rows.groupBy("part").applyInArrow(shared, "part int, chunk int, flags binary")
    sent = by_chunk.cogroup(flags.groupBy("chunk")).applyInArrow(
        passages, "part int, chunk int, keys binary, counts binary, words binary, ids binary")
    found = sent.groupBy("part").applyInArrow(search, "chunk int, keys binary, counts binary, least binary")
    out = by_chunk.cogroup(found.groupBy("chunk")).applyInArrow(
        strip, f"rest {row}, text string, n_words long, n_removed long, kept_text string")
    return out.select(*[F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in rest], *results)
