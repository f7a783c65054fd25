"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are embedded as bit counts: each two-bit segment becomes its
number of ones.  The Manhattan distance of two embeddings never exceeds the
number of bits in which the fingerprints differ, so the range join may look at
embeddings first.  Its grid fixes the counts of some groups of segments: with
``max_bits`` differences spread over ``max_bits + 3`` groups, at least three
groups agree, and the pair shares the cell of those three.  Within a cell the
Manhattan distance, then the exact number of differing bits, is tested.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velozone.llm.columns import unused
from velozone.llm.words import NOT_SPACE, join_words, split_words
from velozone.operators.graphs import connected_components
from velozone.session import ensure_checkpoint_dir

_LOW_BITS = 0x5555555555555555
_LANES = np.uint64(0x0101010101010101)
_EQUAL_GROUPS = 3


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each run of hashes (``first``: where runs begin) the bits set in over half of them."""
    sizes = np.diff(np.append(first, len(hashes)))
    pieces = -(-sizes // 255)  # a byte counts up to 255
    piece = np.repeat(first, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    out = np.zeros(len(first), np.uint64)
    for bit in range(8):
        eight = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, piece)
        counts = np.add.reduceat(eight.view(np.uint8).reshape(-1, 8), np.cumsum(pieces) - pieces, axis=0, dtype=np.int64)
        for lane in range(8):
            out |= (2 * counts[:, lane] > sizes).astype(np.uint64) << np.uint64(8 * lane + bit)
    return out


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text: 64 bits, signed; 0 for a text without words."""
    words = split_words(texts, NOT_SPACE, lower=True)
    joined = join_words(words)
    data = bytes(joined.buffers()[2]) if len(words.start) else b""
    n = np.diff(words.first)
    text = np.repeat(np.arange(len(n)), n)
    begin = np.cumsum(words.length) - words.length + np.arange(len(text)) - np.cumsum(n > 0)[text] + 1
    end = begin + words.length
    size = np.minimum(n, shingle)[text]
    starts = np.flatnonzero(np.arange(len(text)) - words.first[text] + size <= n[text])
    hashes = np.fromiter((xxhash.xxh64_intdigest(data[a:b], 42) for a, b in zip(
        begin[starts].tolist(), end[starts + size[starts] - 1].tolist())), np.uint64, len(starts))
    out = np.zeros(len(n), np.uint64)
    if len(starts):
        own, first = np.unique(text[starts], return_index=True)
        out[own] = _majority(hashes, first)
    return out.view(np.int64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a long) of whole texts.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  Shingles are ``shingle`` words joined by a space; a text of
    fewer words is one shingle.  A bit is set if over half the shingles' XXH64
    hashes (seed 42) have it.
    """
    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(text_fingerprints(part.column(1), shingle))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(embed, "doc_id long, fingerprint long")


def _count_embedding(fingerprint: F.Column) -> F.Column:
    """Ones of each two-bit segment, written as 00, 01 or 11, so that differing bits add up to the Manhattan distance."""
    pairs = F.lit(_LOW_BITS)
    upper = F.shiftrightunsigned(fingerprint, 1)
    return fingerprint.bitwiseOR(upper).bitwiseAND(pairs).bitwiseOR(
        F.shiftleft(fingerprint.bitwiseAND(upper).bitwiseAND(pairs), 1))


def _cells(max_bits: int) -> list[int]:
    """Masks of the segments that a grid cell fixes, as signed longs."""
    groups = max_bits + _EQUAL_GROUPS
    cuts = [2 * round(32 * g / groups) for g in range(groups + 1)]
    masks = [sum(((1 << cuts[g + 1]) - (1 << cuts[g])) for g in own) for own in combinations(range(groups), _EQUAL_GROUPS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(distinct: DataFrame, max_bits: int, cell_rows: int = 10_000, part_rows: int = 200_000) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at ``max_bits`` differing bits or fewer.

    Each part of the grid returns a spanning forest of its links, not every
    pair.  A cell of over ``cell_rows`` fingerprints is cut into blocks, and
    each pair of blocks is a cell of its own.
    """
    masks = _cells(max_bits)
    rows = distinct.select("fingerprint", F.posexplode(F.array(*[
        _count_embedding(F.col("fingerprint")).bitwiseAND(F.lit(m)) for m in masks])))
    rows = rows.select("fingerprint", F.xxhash64("pos", "col").alias("cell"))
    blocks = rows.groupBy("cell").count().where(F.col("count") > cell_rows).select(
        "cell", F.ceil(F.col("count") / cell_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                       lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other)))
    rows = rows.join(blocks, "cell", "left").select("fingerprint", F.explode(
        F.when(F.col("blocks").isNull(), F.array("cell")).otherwise(pair)).alias("cell"))
    parts = max(1, math.ceil(distinct.count() * len(masks) / part_rows))

    def link(table: pa.Table) -> pa.Table:
        cell, own = table["cell"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        by = np.lexsort([own, cell])
        cell, own = cell[by], own[by]
        low = np.uint64(_LOW_BITS)
        counts = ((own | own >> np.uint64(1)) & low) | ((own & own >> np.uint64(1) & low) << np.uint64(1))
        root: dict[int, int] = {}

        def find(x: int) -> int:
            while (up := root.get(x, x)) != x:
                root[x] = root.get(up, up)
                x = up
            return x

        left, step = np.arange(len(own) - 1), 1
        label = own.copy()  # of rows already linked, to skip pairs within one group
        while len(left := left[left + step < len(own)]) and len(left := left[cell[left] == cell[left + step]]):
            right = left + step
            near = np.bitwise_count(counts[left] ^ counts[right]) <= max_bits
            near[near] = np.bitwise_count(own[left[near]] ^ own[right[near]]) <= max_bits
            near &= label[left] != label[right]
            for a, b in zip(own[left[near]].tolist(), own[right[near]].tolist()):
                a, b = find(a), find(b)
                root[max(a, b)] = min(a, b)
            if near.any():
                linked = np.array(list(root), np.uint64)
                linked.sort()
                tops = np.array([find(x) for x in linked.tolist()], np.uint64)
                at = np.minimum(np.searchsorted(linked, own), len(linked) - 1)
                label = np.where(linked[at] == own, tops[at], own)
            step += 1
        pairs = [(x, find(x)) for x in root if find(x) != x]
        a, b = (np.array([p[k] for p in pairs], np.uint64).view(np.int64) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return rows.withColumn("part", F.pmod("cell", F.lit(parts))).groupBy("part").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the least document id reachable over links, the
    document itself included.  Null, empty and blank texts have fingerprint 0
    and are linked like others.  Rows without an id take part but lend none;
    a group of such rows alone has a null component.  Repeated rows stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    links = near_links(distinct, max_bits).checkpoint()
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = connected_components(links, linked)
    members = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = members.groupBy("component").agg(F.min("least").alias("component_id"))
    members = members.join(named, "component").select("fingerprint", "component_id")
    return marks.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: of each linked group the document with the least id stays.

    Rows that repeat an id are one document and give one row.  A row without an
    id cannot be told from its group, so it stays, unless its text equals
    another such row's.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    gone, unnamed = unused(docs, "gone"), unused(docs, "unnamed")
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(gone))
    return docs.join(dropped, F.col(id_col) == F.col(gone), "left_anti") \
        .withColumn(unnamed, F.when(F.col(id_col).isNull(), F.xxhash64(text_col))).dropDuplicates([id_col, unnamed]).drop(unnamed)
