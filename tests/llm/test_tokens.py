import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from velozone.llm.packing import pack_documents
from velozone.llm.tokens import PIECES, _Ids, count_tokens, whole_tokens

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def made_up_texts(seed, n=150):
    rng = random.Random(seed)
    odd = ["<|endoftext|>", "<|startoftext|>", " ", "\x1c", "\x85", " ", "é", "́", "İ", "Σ", "ß", "'s", "'LL", "’t",
           "12", "٣", "½", "😀", "👩‍👧", "한국", "\x00", "...", "  ", "\n", "\t\t ", "\r\n", "_", "don't", "ÇA", "Ǆ", "naïve,", "soft\u00adhyphen", "I'Ve", "x'", "ǅ", "​", "﻿"]
    word = lambda: rng.choice(odd) if rng.random() < 0.4 else "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(1, 9)))
    texts = ["".join(word() + rng.choice(["", " ", " "]) for _ in range(rng.randrange(40))) for _ in range(n)]
    return [None, "", " ", "the " * 20000, "z" * 5000, *texts, texts[0]]


def test_counts_equal_the_library(frame, folder, spark):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), made_up_texts(3)
    rows = count_tokens(frame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["n_bytes"] == len(text.encode())
        assert r["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids), repr(text)
    assert count_tokens(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_pieces_are_cut_as_the_library_cuts_them(folder):
    cut = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).pre_tokenizer
    differ = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000
              and len(PIECES.findall(t := f"a{chr(c)}a 1{chr(c)}1 .{chr(c)}.")) != len(cut.pre_tokenize_str(t))]
    assert not [c for c in differ if c < 0x3000]
    assert len(differ) < 20000  # letters of scripts that one side's Unicode tables do not have yet


def test_whole_tokens_encode_alone(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library, whole = Tokenizer.from_file(path), whole_tokens(path)
    assert len(whole) > 40000 and " the" in whole
    sample = [w for w in sorted(whole)[::50] if PIECES.findall(w) == [w]]
    assert all(len(library.encode(w).ids) == 1 for w in sample)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_gives_back_every_token(frame, folder, spark, name):
    path = os.path.join(folder, name)
    library, texts = Tokenizer.from_file(path), made_up_texts(4)
    pieces = pack_documents(frame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), path, length=64).toPandas()
    assert (pieces.groupby("sequence_id")["length"].sum().sort_index().iloc[:-1] == 64).all()
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
    assert sorted(pieces["sequence_id"].unique()) == list(range(pieces["sequence_id"].max() + 1))
    for i, text in enumerate(texts):
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids, repr(text)
        assert (own["doc_tokens"] == len(ids)).all() and (own["start"] == own["length"].cumsum() - own["length"]).all()
    assert pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_repeated_words_are_looked_up_once(folder):
    known, seen = _Ids(open(os.path.join(folder, "word_bpe_49k.json")).read()), []

    class Counted(dict):
        def __getitem__(self, piece):
            seen.append(piece)
            return pieces[piece]

    pieces, known.pieces = known.pieces, Counted()
    texts = ["The cat's tail, the cat\n" * 500, "", "the tail," * 2]
    ids = known.of_texts(pa.array(texts, pa.large_string())).to_pylist()
    assert ids == [known.work_out(t) for t in texts]
    assert 0 < len(seen) < 30
