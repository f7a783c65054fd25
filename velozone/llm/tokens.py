"""Token counts and token ids of whole texts by public tokenizer files."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from struct import pack
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level tokenizers cut a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Texts of visible characters up to U+024F, which no normal form changes.
_LATIN = r"^[!-~\x{A1}-\x{24F}]*$"
#: Stands for a line break among token ids; no token has it.
_BREAK = 0xFFFFFFFF
#: Bytes that one memory of encoded texts may take in a Python worker.
CACHE_BYTES = 120_000_000
#: Bytes of text that are encoded together.
SLICE_BYTES = 16_000_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


BYTE_LETTERS = dict(enumerate(_byte_letters()))


class TextCache(dict):
    """Results of ``work_out`` by text.  Texts not used for long go once ``CACHE_BYTES`` are held; long ones are not kept."""

    def __init__(self):
        super().__init__()
        self.old, self.held = {}, 0

    def work_out(self, text: str | bytes):
        raise NotImplementedError

    def __missing__(self, text: str | bytes):
        result = self.old[text] if text in self.old else self.work_out(text)
        size = 100 + getsizeof(text) + getsizeof(result) + (sum(map(getsizeof, result)) if isinstance(result, tuple) else 0)
        if size < CACHE_BYTES // 1000:
            if self.held + size > CACHE_BYTES // 2:  # what is used again moves on from the old half
                self.old, self.held = dict(self), 0
                self.clear()
            self[text] = result
            self.held += size
        return result


def whole_tokens(path: str) -> set[str]:
    """Texts of vocabulary entries that the tokenizer's merges turn into that one token."""
    model = Tokenizer.from_file(path)
    byte = {letter: b for b, letter in BYTE_LETTERS.items()}
    added = {t.content for t in model.get_added_tokens_decoder().values()}
    out = set()
    for entry in model.get_vocab():
        if entry not in added and len(model.model.tokenize(entry)) == 1:
            try:
                out.add(bytes(byte[c] for c in entry).decode())
            except UnicodeDecodeError:
                pass  # part of a character, so never a piece of text
    return out


class _Costs(TextCache):
    """Tokens of each piece of text: 1 for whole tokens, else as many as merging leaves."""

    def __init__(self, definition: str, whole: set[str]):
        super().__init__()
        self.tokenizer, self.whole = Tokenizer.from_str(definition), whole
        self.model = self.tokenizer.model

    def work_out(self, piece: str) -> int:
        return 1 if piece in self.whole else len(self.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_LETTERS)))


@lru_cache(maxsize=1)
def _costs(definition: str, whole: frozenset[str]) -> _Costs:
    """Kept by the Python worker, which goes on using it from task to task."""
    return _Costs(definition, whole)


def count_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of whole texts for a byte-level tokenizer file.

    Vocabulary entries that encode alone as one token are found beforehand.
    Each piece of text that is one of them counts as a token directly; only
    the other pieces are merged.  Special tokens written out in a text count
    as one.  A null text is empty.  Every row of ``docs`` gives a row.
    """
    specials = [t.content for t in Tokenizer.from_file(path).get_added_tokens_decoder().values()]
    special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(path))  # no more than the vocabulary
    definition = Path(path).read_text()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = _costs(definition, frozenset(whole.value))
        cost = costs.__getitem__
        for batch in batches:
            tokens, sizes = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                parts = special.split(text)
                tokens.append(len(parts) - 1 + sum(sum(map(cost, PIECES.findall(p))) for p in parts))
                sizes.append(len(text.encode()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


class _Pieces(TextCache):
    """Token ids of single pieces of text, merged by the tokenizer's model; ``_BREAK`` for a line break."""

    def __init__(self, model):
        super().__init__()
        self.model = model

    def work_out(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = [_BREAK] if piece == "\n" else [t.id for t in self.model.tokenize(letters)]
        return pack(f"<{len(ids)}I", *ids)


def _word_pattern(definition: str) -> regex.Pattern | None:
    """How a lower-casing tokenizer finds the pieces of a text, if it does it by one pattern alone; line breaks are found too."""
    parts = json.loads(definition)
    normal = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
    cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if normal == ["NFC", "Replace", "Lowercase"] and [c["type"] for c in cuts] == ["Split", "ByteLevel"] \
            and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"] and not cuts[1]["use_regex"]:
        return regex.compile(r"\n|" + cuts[0]["pattern"]["Regex"])
    return None


class _Ids(TextCache):
    """Token ids, as little-endian 32-bit numbers, of stretches of text without white space."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.splits = self.work_out("of the\n\t rest") == b"".join(map(self.work_out, ["of", "the", "rest"]))
        self.pattern, self.pieces = _word_pattern(definition), _Pieces(self.tokenizer.model)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def work_out(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Ids of whole texts.  If white space always parts tokens, each different stretch between is encoded once."""
        if not self.splits:
            return pa.array(map(self.work_out, texts.to_pylist()), pa.large_binary())
        lists = pc.ascii_split_whitespace(texts)
        stretches = lists.flatten().dictionary_encode()
        ids = self.of_stretches(stretches.dictionary).take(stretches.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.asarray(lists.offsets)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), ids.buffers()[2]])

    def of_stretches(self, stretches: pa.Array) -> pa.Array:
        """Plain Latin stretches are encoded by their pieces, any others by the whole tokenizer."""
        plain = np.zeros(len(stretches), bool)
        if self.pattern:
            plain = np.asarray(pc.match_substring_regex(stretches, _LATIN))
            for content in self.special:
                plain = plain & ~np.asarray(pc.match_substring(stretches, content))
        latin = self.of_latin(stretches.filter(pa.array(plain)))
        others = pa.array(map(self.__getitem__, stretches.filter(pa.array(~plain)).to_pylist()), pa.large_binary())
        place = np.where(plain, np.cumsum(plain) - 1, len(latin) + np.cumsum(~plain) - 1)
        return pa.concat_arrays([latin, others]).take(pa.array(place))

    def of_latin(self, stretches: pa.Array) -> pa.Array:
        """All stretches are cut into pieces as the lines of one text."""
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(stretches)], stretches), pa.scalar("\n", pa.large_string()))[0].as_py() + "\n"
        ids = np.frombuffer(b"".join(map(self.pieces.__getitem__, self.pattern.findall(lines.lower()))), "<u4")
        breaks = np.flatnonzero(ids == _BREAK)[:len(stretches)]
        ends = 4 * np.append(0, breaks - np.arange(len(breaks)))
        return pa.Array.from_buffers(pa.large_binary(), len(stretches), [None, pa.py_buffer(ends), pa.py_buffer(ids[ids != _BREAK])])


@lru_cache(maxsize=1)
def _known_ids(definition: str) -> _Ids:
    """Kept by the Python worker, which goes on using it from task to task."""
    return _Ids(definition)


def token_ids(docs: DataFrame, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, part, before, n_tokens, ids`` of whole texts, each closed by ``end_id``.

    ``ids``: 32-bit little-endian numbers.  ``part``: the partition that the
    row was read in; ``before``: tokens of earlier rows in it.  If white space
    always parts tokens and is dropped, each different stretch between is
    encoded once for about ``SLICE_BYTES`` of text.
    """
    definition = Path(path).read_text()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, before = _known_ids(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            step = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
            for at in range(0, len(batch), step):
                rows = batch.slice(at, step)
                ids = known.of_texts(rows.column(1).cast(pa.large_string()).fill_null(""))
                closed = pc.binary_join_element_wise(ids, pa.scalar(pack("<I", end_id), pa.large_binary()), pa.scalar(b"", pa.large_binary()))
                sizes = np.asarray(pc.binary_length(closed)) // 4
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.repeat(pa.scalar(part, pa.int32()), len(rows)),
                     pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes), closed.cast(pa.binary())],
                    ["doc_id", "part", "before", "n_tokens", "ids"])
                before += int(sizes.sum())

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        encode, "doc_id long, part int, before long, n_tokens long, ids binary")
