import hashlib
import random

import numpy as np

from spark_pnl.llm import exact_dedup, near_dedup, vector_dedup
from spark_pnl.llm.components import connected_components
from spark_pnl.llm.exact_dedup import CuckooFilter, exact_duplicates, text_digests, update_index
from spark_pnl.llm.near_dedup import near_duplicates
from spark_pnl.llm.vector_dedup import near_duplicate_vectors

DOCS = "doc_id long, text string, kept boolean, digest string, node string"


def docs(spark, pairs):
    return spark.createDataFrame([(i, t, None, "x", None) for i, t in pairs], DOCS)


def test_filter_finds_all_keys_and_forgets_deleted_ones():
    draw = random.Random(1)
    keys = [draw.getrandbits(64) for _ in range(5000)]
    index = CuckooFilter.of(keys)
    assert all(map(index.contains, keys))
    assert all(map(index.delete, keys[:4000])) and all(map(index.contains, keys[4000:]))
    assert sum(map(index.contains, keys[:4000])) < 40


def test_exact_duplicates_against_plain_python(spark):
    draw = random.Random(2)
    pairs = [(i % 190 if i % 50 else None, draw.choice(["a b", "ab", " a\tb\n", "c\xa0d", "cd", "", None, " ", str(i)])) for i in range(200)]
    found = exact_duplicates(docs(spark, pairs)).collect()
    assert len(found) == 200
    groups = {}
    for i, t in pairs:
        groups.setdefault("".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r"), []).append((-len(t or ""), i is None, i))
    for text, group in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows = [r for r in found if r["text_sha256"] == digest]
        assert {(r["keep_id"], r["group_size"]) for r in rows} == {(min(group, key=lambda g: (*g[:2], g[2] or 0))[2], len(group))}
        assert len(rows) == len(group) and sum(r["kept"] for r in rows) == 1


def test_index_grows_and_withdraws(spark):
    first = text_digests(docs(spark, [(i, f"text {i}") for i in range(500)]))
    index = update_index(first, shards=2)
    withdrawn = first.where("doc_id < 100")
    more = text_digests(docs(spark, [(i, f"text {i % 600}") for i in range(1000, 1650)]))
    live = update_index(more, index, withdrawn).where("digest IS NOT NULL")
    assert live.count() == 600
    # 0 to 49 came twice after their withdrawal, 400 to 449 once before and once after
    assert sum(r["n_rows"] for r in live.collect()) == 400 + 650


def test_full_shards_are_split_and_still_find_copies(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 100)
    texts = text_digests(docs(spark, [(i, f"text {i}") for i in range(300)]))
    index = update_index(texts, update_index(texts, shards=2), texts.where("doc_id >= 290"))
    assert index.agg({"shard": "max"}).first()[0] == 7 and index.where("filter IS NOT NULL").count() == 8
    assert {(r["keep_id"], r["n_rows"]) for r in index.where("digest IS NOT NULL").collect()} == {(i, 1 + (i < 290)) for i in range(300)}


def test_index_merges_copies_from_many_files(spark, tmp_path):
    rows = [(i, f"text {i % 7}") for i in range(80)]
    docs(spark, rows).repartition(9).write.parquet(str(tmp_path / "docs"))
    found = exact_duplicates(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in found} == {(i, i % 7, 12 if i % 7 < 3 else 11) for i in range(80)}


def words(draw, n):
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def test_near_duplicates_link_edits_and_not_shared_passages(spark):
    draw = random.Random(3)
    base, passage = words(draw, 300), words(draw, 80)
    pairs = [(0, " ".join(base))]
    for i in range(1, 40):  # copies with 4 edits each
        copy = list(base)
        for at in draw.sample(range(300), 4):
            copy[at] = "edited"
        pairs.append((i, " ".join(copy)))
    pairs += [(i, " ".join(words(draw, 200) + passage)) for i in range(40, 80)]
    pairs += [(80, " ".join(base[150:] + base[:150])), (81, None), (82, ""), (83, "!!"), (84, "??"), (85, "one two"), (86, "One, two!"), (None, "only"), (87, "only")]
    found = {r["doc_id"]: (r["class_id"], r["class_size"], r["kept"]) for r in near_duplicates(docs(spark, pairs)).collect()}
    assert {found[i][:2] for i in range(40)} == {(0, 40)} and sum(found[i][2] for i in range(40)) == 1
    assert all(found[i] == (i, 1, True) for i in [*range(40, 81), 83, 84])
    assert found[81][:2] == found[82][:2] == (81, 2) and found[85][:2] == found[86][:2] == (85, 2)
    assert found[None] == (87, 2, False) and found[87] == (87, 2, True)


def test_near_duplicates_that_share_only_a_common_passage(spark):
    draw = random.Random(7)
    passage, pairs = words(draw, 300), []
    for i in range(60):
        own = words(draw, 100)
        edited = [w if at % 4 else words(draw, 1)[0] for at, w in enumerate(own)]  # no five words in a row stay
        pairs += [(i, " ".join(passage + own)), (100 + i, " ".join(passage + edited))]
    found = near_duplicates(docs(spark, pairs)).collect()
    assert {r["doc_id"]: (r["class_id"], r["class_size"]) for r in found} == {i: (i % 100, 2) for i, _ in pairs}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_alignment_against_full_tables():
    draw = random.Random(8)
    pairs = []
    for _ in range(500):
        a = draw.choices(range(2048, 2060), k=draw.randrange(40))
        b = [x for x in a for x in draw.choice([[x]] * 8 + [[], [x, 2050], [2051]])]
        pairs.append((a, b, draw.randrange(12)))
    found = near_dedup.within_edits(*([np.array(p[i], "<u2") for p in pairs] for i in (0, 1)), np.array([p[2] for p in pairs]))
    assert found.tolist() == [edits(a, b) <= most for a, b, most in pairs]


def test_near_duplicates_against_all_pairs(spark):
    """Texts with up to a twentieth of their words changed, some in a group with a common passage."""
    draw = random.Random(9)
    passage, texts = words(draw, 90), []
    for i in range(120):
        text = words(draw, 60) + (passage if i % 2 else words(draw, 60))
        rate = draw.choice([0.01, 0.02, 0.05])
        texts += [text, [w if draw.random() > rate else words(draw, 1)[0] for w in text]]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()}
    near = {(i, j) for i in range(240) for j in range(i + 1, 240)
            if len(set(texts[i]) & set(texts[j])) > 80 and edits(texts[i], texts[j]) <= 0.2 * max(len(texts[i]), len(texts[j]))}
    linked = {(i, j) for i in found for j in found if i < j and found[i] == found[j]}
    assert linked <= near and len(linked) >= 0.95 * len(near) >= 110


def test_near_duplicates_without_spaces(spark):
    draw = random.Random(10)
    one, other = ("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(2000)) for _ in range(2))
    found = near_duplicates(docs(spark, [(1, one), (2, one[:1000] + "\u4e00" + one[1001:]), (3, other)])).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {1: 1, 2: 1, 3: 3}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_vector_links_against_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(60, 16))
    data = [(int(i), (centres[i % 60] + draw.normal(size=16) * 0.04).tolist(), int(i % 2)) for i in range(120)]
    data += [(200 + i, (centres[0] + draw.normal(size=16) * 0.01).tolist(), 0) for i in range(30)]
    data += [(300, data[5][1], 1), (301, data[5][1], 1), (302, data[5][1], None), (303, None, 1), (304, [0.0] * 16, 1),
             (305, [float("nan")] * 16, 1), (306, [None] * 16, 1), (307, [], 1), (308, [float("inf")] * 16, 1)]
    found = near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int"))
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()}
    real = {i: np.array(v, "f4").astype("f8") for i, v, label in data if i < 302}
    label = {i: lab for i, _, lab in data}
    cosine = lambda a, b: real[a] @ real[b] / np.linalg.norm(real[a]) / np.linalg.norm(real[b])
    links = {a: {b for b in real if b != a and label[a] == label[b] and cosine(a, b) >= 0.98} for a in real}
    for i in found:
        group, ahead = {i}, [i]
        while ahead:
            new = links.get(ahead.pop(), set()) - group
            group |= new
            ahead += new
        assert found[i] == (len(links.get(i, ())), min(group), i == min(group)), i


def test_one_pair_joins_two_crowds_of_vectors(spark):
    draw = np.random.default_rng(5)
    data = []
    for pair in range(3):  # two crowds at an angle of 0.35, and one vector of each on the way to the other
        a, b = np.linalg.qr(draw.normal(size=(32, 2)))[0].T
        for angle in [0.0] * 700 + [0.1, 0.25] + [0.35] * 700:
            spread = draw.normal(size=32) * (0.09 / 32**0.5 if angle in (0.0, 0.35) else 0)
            data.append((len(data), (np.cos(angle) * a + np.sin(angle) * b + spread).tolist(), pair))
    found = near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")).collect()
    units = np.array([v for _, v, _ in data], "f4").astype("f8")
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for *_, label in data])
    links = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    assert links[:701, 701:1402].sum() == 1
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        i: (links[i].sum() - 1, i // 1402 * 1402) for i in range(len(data))
    }


def test_vector_links_are_whole_when_the_lists_do_not_settle(spark, monkeypatch):
    first_lists = vector_dedup.first_lists
    monkeypatch.setattr(vector_dedup, "first_lists", lambda nodes, cosine: first_lists(nodes, cosine, trees=1))
    monkeypatch.setattr(vector_dedup, "MAX_ROUNDS", 1)
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(1000, 32))
    data = [(i, (centres[i % 1000] + draw.normal(size=32) * 0.05).tolist(), 0) for i in range(2000)]
    found = near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (1, i % 1000) for i in range(2000)}
