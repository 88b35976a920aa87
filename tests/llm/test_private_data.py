"""Personal data against plain regular expressions, and what labels give away.  All identifiers are made up."""

from __future__ import annotations

import random
import re

from revlens.llm.private_data import find_private_data

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
SCHEMA = "doc_id long, text string"


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def full_forms(text):
    return sorted((m.start(), i, m.end(), kind) for i, (kind, form) in enumerate(FORMS.items())
                  for m in re.finditer(form, text or "") if valid(kind, m[0]))


def spans(found):
    return {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found.collect()}


def test_full_forms_are_found_where_plain_expressions_find_them(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("1234567890123 -+.@a(\u00e9\U0001f600") for _ in range(rng.randint(0, 150))) for _ in range(1500)]
    texts += ["a@b.c%d@e.f", "1.2.3.4.5.6.7.8.9", "9" * 30_000, "a." * 20_000 + "@x.y", "1.1.1.1 " * 3000, "4111 1111-11111111", "", None]
    found = spans(find_private_data(spark, spark.createDataFrame(list(enumerate(texts)), SCHEMA)))
    for i, text in enumerate(texts):
        assert [s[:4] for s in found[i] if not s[4]] == full_forms(text), text


def test_labels_learn_from_each_other(spark):
    texts = [f"Tel: +49 30 1234{i:02d}78, at home" for i in range(5)]
    texts += [f"Tel: 030 555 {i} or Fax: 030 555 {i}" for i in range(1234, 1237)]
    texts += ["write to Fax: 040 777 1234", "Order: 123456789", "Tel: none", "Fax 040 777 1234", "Copies: 5"] + [f"Order: +49 30 9876{i:02d}5, Order: book" for i in range(2)]
    found = spans(find_private_data(spark, spark.createDataFrame(list(enumerate(texts)), SCHEMA)))
    learned = {i: [texts[i][s[0]:s[2]] for s in spans if s[4]] for i, spans in found.items()}
    assert learned == {i: [] for i in range(len(texts))} | {5: ["030 555 1234"] * 2, 6: ["030 555 1235"] * 2, 7: ["030 555 1236"] * 2, 8: ["040 777 1234"]}


def test_odd_documents(spark):
    rows = [(1, "me@example.org", "x"), (1, "me@example.org", "x"), (None, "x" * 2_000_000 + " 10.0.0.1", "x"), (2, None, "x")]
    found = find_private_data(spark, spark.createDataFrame(rows, SCHEMA + ", row string")).collect()
    assert sorted((r["doc_id"] or 0, [s["kind"] for s in r["spans"]]) for r in found) == [(0, ["ip"]), (1, ["email"]), (1, ["email"]), (2, [])]
    assert find_private_data(spark, spark.createDataFrame([], SCHEMA)).count() == 0
