import hashlib
import random

from ledgerspark.llm import repeats


def brute(rows, length):
    """Look every string of the given length up among those of documents with smaller ids."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    late = 1 << 62
    for i, t in texts:
        for s in range(len(t) - length + 1):
            first[t[s:s + length]] = min(first.get(t[s:s + length], late), late if i is None else i)
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - length + 1):
            if first[t[s:s + length]] < (late if i is None else i):
                gone[s:s + length] = b"\1" * length
        spans = sum(g and not p for g, p in zip(gone, b"\0" + gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abé ") for _ in range(rng.randrange(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(25) for _ in range(4)]
    rows = []
    for i in range(120):
        parts = [text(rng.randrange(20))] + [x for _ in range(rng.randrange(3))
                                             for x in (rng.choice(shared)[rng.randrange(9):], text(rng.randrange(12)))]
        rows.append((i * 3, "".join(parts)))
    rows += [(1000 + i, rows[i][1]) for i in range(9)]  # copies
    rows += [(2000, "ab" * 4000), (2001, "ab" * 300), (2002, "b" * 50), (2003, "b" * 49), (2004, "b" * 51)]
    return rows + [(None, shared[0]), (None, None), (5000, ""), (5000, shared[1]), (5000, shared[1]), (-4, shared[2])]


def test_equals_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as chunk", "'x' as spans")
    out = repeats.kept_digest(repeats.repeated_spans(docs, chunk_bytes=3000))
    assert sorted(map(tuple, out.collect()), key=str) == brute(rows, 50)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.kept_digest(repeats.repeated_spans(docs)).count() == 0


def test_long_documents_are_cut_without_losing_strings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_BYTES", 64)
    texts = [("".join(map(chr, range(97, 123))) * 9).encode(), b"x" * 49, b"y" * 50]
    runs = repeats._pick_runs(texts, 50)
    strings = repeats._strings(texts, runs, 50)
    assert list(zip(strings["doc"], strings["start"], strict=True)) == [(0, s) for s in range(185)] + [(2, 0)]
    assert len(set(strings["hash"])) == 27  # the alphabet repeats every 26 bytes
