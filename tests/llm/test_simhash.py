import random
import re

import xxhash

from velozone.llm.simhash import near_duplicates, near_links

SCHEMA = "doc_id long, text string, fingerprint string"


def fingerprint(text, shingle=3):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    n = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marks, max_bits=3):
    """Least reachable index of each fingerprint, by testing all pairs."""
    label = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_groups_equal_brute_force(frame):
    rng = random.Random(5)
    word = lambda: rng.choice(["Éa", "THE", "of"]) if rng.random() < 0.3 else f"w{rng.randrange(500)}"
    texts = [None, "", " \n", "One", "one", "two words", "a b c"]
    for _ in range(14):
        words = [word() for _ in range(rng.choice([5, 300, 900]))]
        for _ in range(6):  # near copies, each with a word or two changed
            texts.append(rng.choice([" ", "\n\t"]).join(words))
            words = list(words)
            words[rng.randrange(len(words))] = word()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = near_duplicates(frame(rows, SCHEMA)).collect()
    marks = [fingerprint(t) for t in texts]
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == dict(enumerate(marks))
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(components(marks)))


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(8)
    marks = set()
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(12):  # chains of small steps, so groups are wider than the distance
            marks.add(x)
            for _ in range(rng.choice([1, 3, 4])):
                x ^= 1 << rng.randrange(64)
    marks = sorted(marks)
    signed = [(m - 2**64 if m >> 63 else m,) for m in marks]
    want = components(marks)
    for cell_rows in (10_000, 4):  # whole cells, and cells cut into blocks
        links = near_links(spark.createDataFrame(signed, "fingerprint long"), 3, cell_rows=cell_rows, part_rows=500)
        label = {m: m for m in marks}
        edges = [(r["a"] % 2**64, r["b"] % 2**64) for r in links.collect()]
        assert all((a ^ b).bit_count() <= 64 for a, b in edges)
        for _ in marks:
            before = dict(label)
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
            if before == label:
                break
        assert [marks.index(label[m]) for m in marks] == want


def test_rows_without_id_repeated_rows_and_no_rows(frame, spark):
    rows = [(None, "same text here", None), (5, "same text here", None), (5, "same text here", None), (None, "other", "x")]
    got = sorted((str(r["doc_id"]), str(r["component_id"])) for r in near_duplicates(frame(rows, SCHEMA)).collect())
    assert got == [("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
