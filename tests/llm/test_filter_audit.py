import random
import re
from itertools import permutations

from hypothesis import given
from hypothesis import strategies as st

from ledgerspark.llm import filter_audit


def fails(rows):
    """Names of the failed filters of each row, by plain counting."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {"A"} if len(words) < 100 else set()
        found |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
        found |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        copied = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        out.append(found | {"E"} if copied else found)
    return out


def slow_audit(rows, good, toxic):
    failed = fails(rows)
    report = {}
    for part in {lang or "" for _, _, lang in rows}:
        own = [i for i, row in enumerate(rows) if (row[2] or "") == part]
        removals = {name: 0 for name in "ABCDE"}
        steps = []
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                removals[name] += len(gone)
                steps.append((order, step, name, (
                    len(left), len(gone), sum(name in failed[i] for i in own) - len(gone),
                    sum(failed[i] == {name} for i in own),
                    sum(rows[i][0] in good for i in gone), sum(rows[i][0] in toxic for i in gone))))
        report |= {(part, order, step): counts + (removals[name],) for order, step, name, counts in steps}
    return report


def corpus():
    rng = random.Random(3)
    rows = []
    for i in range(260):
        words = [f"{rng.choice('wéW')}{rng.randrange(rng.choice((60, 4000)))}" for _ in range(rng.choice((0, 3, 99, 100, 130)))]
        words += rng.choice(([], [], ["#"], ["CAPITALS" * 12]))
        rows.append((i * 7 - 50, " ".join(words), rng.choice(("en", "en", "de", None, ""))))
    rows += [(2000 + i, rows[rng.randrange(50)][1], rng.choice(("en", "fr"))) for i in range(60)]
    rows += [(3000, None, "en"), (3001, None, "en"), (None, rows[0][1], "en"), (None, "x", None), (3000, None, "en"), (5, "same id", "de")]
    rng.shuffle(rows)
    return rows


def test_equals_running_the_filters_in_every_order(spark):
    rows = corpus()
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i, _, _ in rows if i is not None and i % 2 == 0] + [(None, 1, 1), (12, None, None)]
    good, toxic = {i for i, q, _ in labels if i is not None and q}, {i for i, _, t in labels if i is not None and t}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' as part", "9 as good")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        got = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = slow_audit(rows, good, toxic)
    assert len(got) == len(want) == 600 * 4
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


@given(st.lists(st.sets(st.integers(0, 60)), max_size=5))
def test_union_size(sets):
    assert filter_audit.union_size([sorted(s) for s in sets]) == len(set().union(*sets))


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
