"""Filter steps against filters applied one after another in plain Python."""

import random
import re
from collections import Counter
from itertools import permutations

from carebook.llm.filter_audit import audit_filters, document_cells


def failures(doc_id, text, rows):
    words = re.findall(r"[^ \t-\r]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(text == (t or "") and other < doc_id for other, t, *_ in rows),
    }


def test_every_order_equals_filters_in_turn(spark):
    pick = random.Random(2)
    texts = ["", None, "A", "é\x85\U0001F600 b", "#", "x " * 120, "Word " * 90, " ".join(f"w{i}" for i in range(100)),
             "\x1c".join(f"w{i}" for i in range(300)), " ".join(f"W{i} %" for i in range(130)), " ".join(f"v{i}" for i in range(40_000))]
    rows = [(i, pick.choice(texts), pick.choice(["de", "en", None, ""]), "x", 3, 4) for i in range(150)]
    rows += [rows[0], rows[70]]  # repeated rows
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 150, 2)] + [(500, 1, 1), (4, 1, 0), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, mask int, n int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(document_cells(docs, marks)).collect()}
    assert len(got) == 3 * 120 * 5

    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    for part in ("", "de", "en"):
        own = [(r[0], failures(r[0], r[1] or "", rows)) for r in rows if (r[2] or "") == part]
        expected, total = {}, Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d, fails in left if fails[name]]
                left = [x for x in left if not x[1][name]]
                total[name] += len(gone)
                expected["".join(order), step] = (
                    name, len(left), len(gone), sum(f[name] for _, f in own) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for _, f in own), len([d for d in gone if d in good]),
                    len([d for d in gone if d in toxic]))
        for (order, step), (name, *counts) in expected.items():
            assert got[part, order, step] == (*counts, total[name])


def test_no_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(document_cells(docs.limit(0), labels)).count() == 0
    rows = audit_filters(document_cells(docs, labels)).where("filter_order = 'ABCDE'").orderBy("step").collect()
    assert [(r.part, r.kept, r.removed, r.shapley) for r in rows] == [("", 0, 1, 120)] + [("", 0, 0, 0)] * 4
