"""Which tokens of two vocabularies cover the same stretches of text.

Texts are shuffled whole, so that each distinct text is tokenised and aligned
once however many documents hold it.  Pairs of tokens that end at the same
byte are counted over all documents, copies included, and every document gets
the measures of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from velozone.llm.tokens import BYTE_LETTERS, TextCache
from velozone.session import new_run_dir

#: Stretches of text that tokens of neither kind cross: word, number or marks with a space before, or a longer gap with what follows it.
_STRETCHES = regex.compile(r"\s{2,}\S*|'\p{L}+| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s")
_PLAIN = regex.compile(r" ?(?:\p{L}+|\p{N}+)")
_ALIGNED = ("text_id long, text_key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, "
            "links array<struct<a: int, b: int, n: int>>")


class _Aligner(TextCache):
    """Groups, links and numbers of tokens of stretches of text; None where a vocabulary changes the text."""

    def __init__(self, byte_level: str, pieces: bytes):
        super().__init__()
        model = ModelProto.FromString(pieces)
        model.normalizer_spec.add_dummy_prefix = False  # the space is written out here
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=model.SerializeToString())
        self.a.encode_special_tokens = True
        self.size_a = [len(self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]  # a letter for each byte
        entries = [self.b.id_to_piece(i).replace("▁", " ") for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(e[3:5], 16)]) if self.b.is_byte(i) else e.encode() for i, e in enumerate(entries)]
        self.size_b = list(map(len, self.bytes_b))
        self.names = list(map(str, range(max(len(self.size_a), len(self.size_b)))))
        normal = [e for e, p in zip(entries, model.pieces) if p.type == ModelProto.SentencePiece.NORMAL]
        self.crossing = {x[-1] + y[0] for parts in map(_STRETCHES.findall, normal) for x, y in zip(parts, parts[1:])}

    def work_out(self, text: str) -> tuple[str, bytes, int, int] | None:
        if _PLAIN.fullmatch(text):  # nothing to cut before merging
            a = [t.id for t in self.a.model.tokenize(text.encode().decode("latin-1").translate(BYTE_LETTERS))]
        else:
            a = self.a.encode(text, add_special_tokens=False).ids
        b = self.b.encode(text)
        if b"".join([self.bytes_b[i] for i in b]) != text.encode():  # byte-level tokens always spell the text
            return None
        ends_a = {end: k for k, end in enumerate(accumulate([self.size_a[i] for i in a]), 1)}
        names, groups, links, at_a, at_b = self.names, [], [], 0, 0
        for k, end in enumerate(accumulate([self.size_b[i] for i in b]), 1):
            if end in ends_a:
                j = ends_a[end]
                groups.append(f"{','.join([names[i] for i in a[at_a:j]])}|{','.join([names[i] for i in b[at_b:k]])}")
                links.append(a[j - 1] << 32 | b[k - 1])
                at_a, at_b = j, k
        return ";".join(groups), pack(f"<{len(links)}q", *links), len(a), len(b)

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray]:
        """Tokens of both kinds, groups, their digest and all links of a text that is not empty."""
        text = f" {text}"
        stretches = [text] if any(pair in text for pair in self.crossing) else _STRETCHES.findall(text)
        parts = list(map(self.__getitem__, stretches))
        if None in parts:
            return 0, 0, 0, "", np.zeros(0, np.int64)
        groups, links, n_a, n_b = zip(*parts)
        links = np.frombuffer(b"".join(links), np.int64)
        return sum(n_a), sum(n_b), len(links), sha256(";".join(groups).encode()).hexdigest(), links


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> _Aligner:
    """Kept by the Python worker, which goes on using it from task to task."""
    return _Aligner(byte_level, pieces)


def _link_lists(links: list[np.ndarray]) -> pa.Array:
    """Each text's distinct links with how often it has them."""
    counted = [np.unique(x, return_counts=True) for x in links]
    codes, times = (np.concatenate([x[k] for x in counted]) for k in (0, 1))
    offsets = np.concatenate([[0], np.cumsum([len(x) for x, _ in counted])]).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array((codes >> 32).astype(np.int32)), pa.array(codes.astype(np.int32)),
                                       pa.array(times.astype(np.int32))], ["a", "b", "n"])
    return pa.ListArray.from_arrays(pa.array(offsets), rows)


def align_distinct_texts(texts: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Both tokenisations of each row of ``text_id, text_key, copies, text``, cut where tokens end together."""
    byte_level, pieces = Path(byte_level_path).read_text(), Path(piece_path).read_bytes()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                n_a, n_b, n_groups, digests, links = zip(*(aligner.align(t.as_py()) for t in rows.column(3)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)), pa.array(digests), _link_lists(links)],
                    ["text_id", "text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return texts.select("text_id", "text_key", "copies", "text").mapInArrow(align, _ALIGNED)


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every row of ``docs``.

    ``a`` are the byte-level tokens of a space and the text, ``b`` the pieces
    of the text, which add that space themselves.  Where an ``a`` and a ``b``
    token end at the same byte, a group ends and the two are linked.  A pair's
    count is how many links of all documents have it.  ``n_best``: links whose
    pair has the highest count of its ``b`` token; ``count_sum``: the counts of
    all links added up.  ``groups_sha256`` digests ``a1,a2|b1;a3|b2``, the
    groups' token ids.  A text that is null or empty, or that a vocabulary
    can't reproduce, has no tokens: numbers are 0 and the digest is ''.
    """
    folder = new_run_dir(docs.sparkSession, "alignment")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    key = F.unhex(F.sha2("text", 256))
    texts = docs.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    texts = texts.select(F.monotonically_increasing_id().alias("text_id"), key.alias("text_key"), "copies", "text")
    align_distinct_texts(texts, byte_level_path, piece_path).write.parquet(folder)
    aligned = docs.sparkSession.read.parquet(folder)

    links = aligned.select("text_id", "copies", F.inline("links"))
    counts = links.groupBy("b", "a").agg(F.sum(F.col("n") * F.col("copies")).alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("b", "a", "count", (F.col("count") == F.col("highest")).alias("best"))
    measures = links.join(counts, ["b", "a"]).groupBy("text_id").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    found = aligned.drop("links", "copies").join(measures, "text_id", "left").drop("text_id")
    numbers = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_a", "n_b", "n_groups", "n_best", "count_sum")}
    return docs.select("doc_id", key.alias("text_key")).join(found, "text_key", "left").withColumns(numbers).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
