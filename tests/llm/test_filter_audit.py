"""The filter report against a run of every order, document by document."""

import itertools
import random
import re

from velocast.llm import filter_audit


def fails(rows: list[tuple], i, text) -> set:
    t = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", t)
    same = [j for j, u, _ in rows if (u or "") == t and j is not None]
    checks = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
              "D": bool(re.search("[#$%&*|]", t)), "E": any(i is None or j < i for j in same)}
    return {f for f, x in checks.items() if x}


def plain(rows: list[tuple], labels: dict) -> dict:
    found = [(part or "", fails(rows, i, t), labels.get(i, (0, 0))) for i, t, part in rows]
    report = {}
    for part in {p for p, _, _ in found}:
        mine = [(f, m) for p, f, m in found if p == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(f, m) for f, m in left if name in f]
                left = [(f, m) for f, m in left if name not in f]
                shapley[name] += len(gone)
                report[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for f, _ in mine) - len(gone), sum(f == {name} for f, _ in mine),
                    sum(m[0] == 1 for _, m in gone), sum(m[1] == 1 for _, m in gone)]
        for (p, order, step), row in report.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return report


def test_report_equals_a_run_of_every_order(spark):
    rng = random.Random(8)
    pick = lambda kinds, n: " ".join(rng.choice(kinds) + str(rng.randrange(60)) for _ in range(n))
    rows = [(i, pick(rng.choice([["a", "b"], ["LOUD", "b"], ["a", "$", "é"], ["x"]]), rng.choice([3, 60, 90])), rng.choice(["web", "news", None, ""])) for i in range(120)]
    rows += [(200 + i, rows[i % 3][1], "copies") for i in range(40)] + [(300, None, "web"), (301, "", None), (None, rows[0][1], "web"), (None, "no id here", "web")]
    rows += [rows[5], rows[5]]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 240, 2)}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, fails int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] * 2, "doc_id long, quality int, toxic int")
    got = {(r[0], r[1], r[2]): list(r)[3:] for r in filter_audit.audit_filters(docs, marks).collect()}
    assert got == plain(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0
    assert filter_audit.audit_filters(docs, marks.limit(0)).count() == len(got)
