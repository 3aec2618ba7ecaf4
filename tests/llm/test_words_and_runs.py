import random
import re
from collections import Counter

import numpy as np

from spark_pnl.llm import spelling_variants as spelling
from spark_pnl.llm.periodic_runs import find_runs, periodic_runs, summarize_runs


def variants(texts, min_letters=6, min_count=5, lead=5):
    """The same result by comparing all words with each other."""
    words = Counter()
    for t in texts:
        words.update(re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")))
    words = {w: n for w, n in words.items() if len(w) >= min_letters and n >= min_count}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    near = {w: [v for v in words if v != w and one_edit(v, w)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= lead * words[w]}
    roots = {}
    for w in words:
        roots[w] = w
        while roots[w] in form:
            roots[w] = form[roots[w]]
    return {(w, form.get(w), roots[w], n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def made_up_texts():
    draw = random.Random(1)
    words = [("abacab" + "".join(draw.choices("abé", k=draw.randrange(5))), 5 ** draw.randrange(1, 5)) for _ in range(150)]
    words += [("x" * 45, 50), ("x" * 44, 5), ("x" * 43 + "y", 5), ("Écoles", 9), ("écoles", 60), ("Zürich", 5)]
    tokens = [w for w, n in words for _ in range(n)]
    draw.shuffle(tokens)
    return [", ".join(tokens[i : i + 40]) for i in range(0, len(tokens), 40)] + [None, "", "123 -"]


def test_spelling_variants_against_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(5)
    expected = variants(texts)
    assert sum(f is not None and f != r for _, f, r, *_ in expected) > 1  # some forms have forms themselves
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    monkeypatch.setattr(spelling, "MAX_BLOCKS", 12)  # crowded filters only let more words through
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def runs_by_trying_each_period(words):
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q))
            if j > i and length >= max(6, 4 * q) and not smaller:
                runs.append((i, length, q))
            i = max(j, i + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_against_trying_each_period(spark):
    draw = random.Random(2)
    texts = []
    for _ in range(3000):
        letters = "abcd"[: draw.randrange(1, 5)]
        around = draw.choices(letters, k=draw.randrange(20))
        texts.append(around[:10] + (draw.choices(letters, k=draw.randrange(1, 12)) * 9)[: draw.randrange(60)] + around[10:])
    for words in texts:
        assert find_runs(np.array([ord(w) for w in words], "i4")) == runs_by_trying_each_period(words), words
    rows = [(i, " \t".join(w), "x", 1) for i, w in enumerate(texts[:300])]
    rows += [(None, None, "x", 1), (7, "", "x", 1), (7, " \n", "x", 1), (8, "la " * 200_000 + "end", "x", 1), (8, "La la la la la la", "x", 1)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")).collect()
    assert len(found) == len(rows)
    for (i, text, *_), r in zip(rows, found):
        words = (text or "").split()
        runs = [(0, 200_000, 1)] if len(words) > 1000 else runs_by_trying_each_period(words)
        assert (r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]]) == (i, len(words), runs)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_summary_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x b c b c b c b c b c y d d d d d d"), (2, "a b")], "doc_id long, text string")
    one, two = summarize_runs(periodic_runs(docs)).collect()
    assert tuple(one)[:6] == (1, 3, 7, 10, 2, 5000) and tuple(two)[:6] == (2, 0, None, None, None, None)
