"""Token alignment against whole texts encoded by the tokenizer libraries and compared byte by byte."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from velozone.llm import alignment, tokens

SCHEMA = "doc_id long, text string, n_a int, text_id string, copies int"
# made up for this test
TEXTS = ["The quick brown fox isn't here.", "  two  spaces and\n\n a tab\tend ", "Straße, 日本語のテスト ok", "a ▁ b", "▁", " ", "x", None, "",
         "<|endoftext|> <s> </s> <0x41>", "é \x00 \x1c y\x1c z \x85 w  v", "a" * 3000, "名" * 2000, "one two " * 400,
         "The quick brown fox isn't here.", "the fox, the fox; the 1,234.50 fox!",
         "don'sand ,'sand ''ll \n's x²., it's; });\r\n  'tis  \n  5  a\t\t(b)", "  ", "\n", "'s"]


def expected(rows, a_path, b_path):
    a_tok, b_tok = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a_tok.encode_special_tokens = True
    entry = {i: t for t, i in a_tok.get_vocab().items()}
    byte = {}  # byte-level letters, from how single characters are pre-tokenised
    every_lead_byte = [*range(0x800), *range(0x800, 0xD800, 0x400), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x10000)]
    for c in map(chr, every_lead_byte):
        letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]
        byte.update(zip(letters, c.encode()))
    aligned, counts = {}, Counter()
    for doc_id, text in rows:
        a = a_tok.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tok.encode(text) if text else []
        a_bytes = [bytes(byte.get(c, 0xFF) for c in entry[i]) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_tok.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(b_tok.id_to_piece, b))]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            aligned[doc_id] = None
            continue

        def ends(parts):
            at, out = 0, {}
            for k, p in enumerate(parts):
                at += len(p)
                out[at] = k
            return out
        end_a, end_b = ends(a_bytes), ends(b_bytes)
        common = sorted(end_a.keys() & end_b.keys())
        links = [(a[end_a[e]], b[end_b[e]]) for e in common]
        groups, i, j = [], 0, 0
        for e in common:
            groups.append(",".join(map(str, a[i:end_a[e] + 1])) + "|" + ",".join(map(str, b[j:end_b[e] + 1])))
            i, j = end_a[e] + 1, end_b[e] + 1
        aligned[doc_id] = len(a), len(b), groups, links
        counts.update(links)
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(n, top.get(b, 0))
    out = {}
    for doc_id, found in aligned.items():
        if found is None:
            out[doc_id] = (0, 0, 0, 0, 0, 0, "")
        else:
            n_a, n_b, groups, links = found
            out[doc_id] = (n_a, n_b, len(groups), len(links), sum(counts[x] == top[x[1]] for x in links),
                           sum(counts[x] for x in links), sha256(";".join(groups).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_same_as_whole_encodings(frame, paths):
    rows = list(enumerate(TEXTS))
    got = alignment.align_tokens(frame([(*r, 1, "x", 1) for r in rows], SCHEMA), *paths).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(rows, *paths)
    assert len(got) == len(rows)


def test_same_as_whole_encodings_on_documents(spark, sf_small, odd_dir, paths):
    for folder in (sf_small, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").distinct()
        got = alignment.align_tokens(docs, *paths).collect()
        assert {r[0]: tuple(r[1:]) for r in got} == expected([tuple(r) for r in docs.collect()], *paths)


def test_no_documents(frame, paths):
    assert alignment.align_tokens(frame([], SCHEMA), *paths).collect() == []


def test_cache_is_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 1_000_000)

    class Lengths(tokens.TextCache):
        worked_out = 0

        def work_out(self, text):
            self.worked_out += 1
            return len(text)

    cache = Lengths()
    for i in range(20_000):
        assert cache[f"{i:0100}"] == 100 and cache["often"] == 5
        assert len(cache) + len(cache.old) < 5_000
    assert cache.worked_out == 20_001
    assert cache["long" * 1000] == 4000 and "long" * 1000 not in cache
