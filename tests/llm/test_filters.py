import re
from collections import Counter
from itertools import permutations

from rows import TEXTS, documents

from complaintlake.llm.filters import audit_filter_orders, filter_failures


def _failures(rows):
    """(part, letters of the failed filters) of rows (id, text, part), by the plain rules."""
    found = []
    for number, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = number is None and any(i is not None and (t or "") == text for i, t, _ in rows)
        copy = copy or any(i is not None and number is not None and i < number and (t or "") == text for i, t, _ in rows)
        tests = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            copy,
        ]
        found.append((number, part or "", "".join(letter for letter, fails in zip("ABCDE", tests) if fails)))
    return Counter(found)


def _made_up_texts():
    long = [" ".join(f"w{i}x{j}" for j in range(250)) for i in range(30)]
    shared = "the same beginning " * 400  # longer than the part of a text that bounds ranges
    return [*TEXTS, None, *long, *long[:9], *(shared + end for end in "abcabca"), "prefix", "pre", "prefix and more", "pre", "Ünï", "Ünö"]


def test_failures_equal_the_plain_rules(spark):
    docs = documents(spark, _made_up_texts())
    odd = docs.filter("doc_id % 5 = 1").selectExpr("if(doc_id % 2 = 0, null, doc_id) doc_id", "text", "lang", "source", "n_chars", "size")
    docs = docs.unionByName(odd)  # repeated rows, and copies without an id
    rows = [(r.doc_id, r.text, r.lang) for r in docs.collect()]
    got = Counter(map(tuple, filter_failures(docs.repartition(7)).collect()))
    assert got == _failures(rows)


def test_every_order_is_run_filter_by_filter(spark):
    rows = [(i, part, fails) for i, (part, fails) in enumerate([("en", ""), ("en", "A"), ("en", "AB"), ("en", "CE"), ("", "ABCDE"), ("en", "AB")])]
    labels = {1: (1, 0), 2: (1, 1), 3: (0, 1), 4: (None, 1)}
    failures = spark.createDataFrame(rows, "id long, part string, fails string")
    known = spark.createDataFrame([(i, *values) for i, values in labels.items()], "doc_id long, quality int, toxic int")
    expected, removals = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in ("en", ""):
            left = [r for r in rows if r[1] == part]
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[2]]
                earlier = [r for r in rows if r[1] == part and letter in r[2] and r not in left]
                left = [r for r in left if letter not in r[2]]
                only = sum(r[1] == part and r[2] == letter for r in rows)
                marked = [sum(labels.get(r[0], (0, 0))[i] == 1 for r in gone) for i in (0, 1)]
                expected[part, order, step] = [len(left), len(gone), len(earlier), only, *marked]
                removals[part, letter] += len(gone)
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_filter_orders(failures, known).collect()}
    assert got == {key: [*values, removals[key[0], key[1][key[2] - 1]]] for key, values in expected.items()}


def test_an_empty_table_gives_no_rows(spark):
    assert filter_failures(documents(spark, [])).count() == 0
