import random
import re

from spark_pnl.llm.personal_data import KINDS, find_personal_data

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([ -]?[0-9])+",
    r"\+[0-9][ ().0-9-]+[0-9]",
]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def known_spans(text):
    """Spans by plain patterns, each match checked afterwards."""
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == 0
                or (kind == 1 and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == 2 and 12 <= len(digits) <= 19 and luhn(digits))
                or (kind == 3 and 9 <= len(digits) <= 15)
            ):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def found_in(spark, texts, **search):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, known string, _value int"), **search)
    return {r["doc_id"]: r for r in found.collect()}


def test_known_forms_against_plain_patterns(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices("@@..+-_ ()1234567890aBé\U0001f600%1234  0", k=draw.randrange(80))) for _ in range(3000)]
    texts += [None, "", "", "a@b.c_d@e.f", "4111 1111 1111 1111", "001.2.3.4", "1.2.3.4.5.6.7.8", "x@y@z.com"]
    found = found_in(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [(s["start"], s["kind"], s["end"]) for s in found[i]["known"]] == known_spans(text), text


def test_long_texts_take_no_longer_per_letter(spark):
    texts = ["1" * 300_000, "a." * 300_000 + "@", "1 2-" * 200_000, "+1 " * 200_000, "1.2.3.4 " * 40_000]
    assert [len(r["known"]) for _, r in sorted(found_in(spark, texts).items())] == [0, 0, 0, 0, 40_000]


def test_cues_lead_to_identifiers_of_unknown_form(spark):
    # made-up texts: "call: " is always followed by a number, "at " mostly is not
    texts = [f"please call: +1 (555) 010-{1000 + i} at noon" for i in range(60)]
    texts += [f"meet me at user{i}@mail.example" for i in range(4)] + ["it is at the house at 123456"] * 9
    texts += ["call: 555 0199 now", "call: ext-7788", "ref ZX-1234567 or so"]
    texts += [f"badge: {n}" for n in ("ext-7788", *(f"ext-000{i}" for i in range(5)), "Q9-00001")] + [f"call: ext-000{i}" for i in range(5)]
    found = found_in(spark, texts)
    values = lambda i: [(texts[i][s["start"] : s["end"]], KINDS[s["kind"]]) for s in found[i]["spans"]]
    at = {t: i for i, t in enumerate(texts)}
    assert values(0) == [("+1 (555) 010-1000", "phone")]
    assert values(at["call: 555 0199 now"]) == [("555 0199", "phone")]
    assert values(at["call: ext-7788"]) == [("ext-7788", "phone")]
    assert values(at["ref ZX-1234567 or so"]) == values(at["it is at the house at 123456"]) == []
    # six values after "badge: " are known by then, so the fourth is found in the next round
    assert values(at["badge: Q9-00001"]) == [("Q9-00001", "phone")]
    assert found_in(spark, texts, rounds=1)[at["badge: Q9-00001"]]["spans"] == []
