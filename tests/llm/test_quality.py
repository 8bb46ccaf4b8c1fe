import random
from collections import Counter

from ledgerspark.llm import quality

SPACE = " \t\n\r\x0b\x0c"


def brute(text):
    words = "".join(" " if c in SPACE else c for c in text or "").split(" ")
    words = [w for w in words if w]
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines, seen, dup = (text or "").split("\n"), set(), 0
    for line in lines:
        if line.strip(SPACE):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(inside),
            len(words) < 50 or 100 * len(inside) > 50 * len(words))


def corpus():
    rng = random.Random(1)
    common = quality.COMMON_WORDS["en"].split()
    prose = lambda n: " ".join(rng.choice(common) if rng.random() < 0.4 else f"{rng.choice('bcdfg')}o{rng.choice('lmnrst')}e{rng.choice('aiou')}"
                               for _ in range(n)).capitalize() + "."
    rows = [(i, "en", "\n".join(prose(rng.randrange(5, 60)) for _ in range(rng.randrange(1, 12)))) for i in range(120)]
    rows += [(200 + i, "en", prose(300).upper()) for i in range(3)]
    rows += [(210 + i, "en", " ".join(w + "%%%" for w in prose(300).split())) for i in range(3)]
    return rows + [(300, None, None), (301, "en", ""), (302, "xx", "é é " * 80), (303, None, "a\x0bb\nx\n x\nx\n\n\n"), (303, "en", "same " * 30_000)]


def test_counts_and_verdicts(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 as kept")
    got = quality.measure(docs).collect()
    assert sorted(tuple(r)[:7] for r in got) == sorted((i, *brute(t)) for i, _, t in rows)
    for r in got:
        assert r["kept"] == (not r["base_failed"] and r["doc_id"] < 200)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in got if r["kept"]}


def test_other_scripts_are_left_to_the_counts(spark):
    rng = random.Random(5)
    made_up = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(300))
    rows = corpus()[:120] + [(400, "ru", made_up("абвгдежзиклмнопрст")), (401, None, made_up("αβγδεζηθικλμνξο")),
                             (402, "ru", made_up("░▒▓█▄▀■□")), (403, "ru", "слово " * 300)]
    got = quality.measure(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert {r["doc_id"] for r in got.where("kept and doc_id >= 400").collect()} == {400, 401}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert quality.measure(docs).count() == 0 and quality.keep_good(docs).count() == 0
