import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_pnl.llm import jobs
from spark_pnl.llm.language_id import identify_languages, language_profiles
from spark_pnl.llm.toxicity import fit, score_toxicity, tag_odds


def test_held_out_languages(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    found = jobs.document_languages(spark, sf01).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.where("score < 0 OR score > 1").count() == 0


def test_languages_of_odd_texts(spark):
    schema = "doc_id long, text string, lang string, score string"
    train = [(1, "the cat and the hat that then", "en", ""), (2, "der hund und die katze sich", "de", ""), (3, "x", None, ""), (4, None, "de", "")]
    profiles = language_profiles(spark.createDataFrame(train, schema))
    assert set(profiles) == {"en", "de"}
    texts = [(1, None), (2, ""), (3, "123 !?"), (None, "the hat"), (None, "und die"), (4, "the hat and " * 250_000), (5, "\u4e2d")]
    found = identify_languages(spark.createDataFrame([(i, t, None, "") for i, t in texts], schema), profiles)
    assert [r["lang_pred"] for r in found.collect()][:6] == ["und", "und", "und", "en", "de", "en"]
    assert all(r["lang_pred"] in ("de", "und") or r["score"] > 0 for r in found.collect())


def test_tag_odds_against_all_taggings():
    draw = np.random.default_rng(1)
    emit, steps, bounds = draw.uniform(0.2, 3, 11), draw.normal(size=(2, 2)), np.array([0, 4, 4, 11])
    ahead, back = tag_odds(emit, bounds, steps)
    for a, b in zip(bounds, bounds[1:]):
        weight = np.zeros((b - a, 2))
        for tags in np.ndindex(*[2] * (b - a)):
            w = np.exp(sum(steps[p, t] for p, t in zip((0, *tags), tags))) * np.prod(emit[a:b] ** np.array(tags))
            for i, t in enumerate(tags):
                weight[i, t] += w
        assert ahead[a:b] * back[a:b] == pytest.approx(weight[:, 1] / weight[:, 0])


def test_toxic_words_are_found_in_place(spark):
    draw = random.Random(1)
    plain = ["".join(draw.choices("aeioustr", k=4)) for _ in range(300)]
    text = lambda bad: " ".join(draw.choices(plain, k=60) + [bad] * 2 + draw.choices(plain, k=9))
    # "zounds" and "gadzook" stand for insults in these made-up texts
    toxic = [text(draw.choice(["zounds!", "Gadzook"])) for _ in range(80)]
    model = fit(toxic + [text("fine") for _ in range(200)], [True] * 80 + [False] * 200)
    rows = [(1, "so ZOUNDS, he said"), (2, text("fine")), (3, None), (None, ""), (4, text("zounds")), (4, text("gadzook"))]
    found = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert [r["score"] >= 0.5 for r in found][1:] == [False, False, False, True, True]
    assert [tuple(s) for s in found[0]["spans"]] == [(3, 10)]
    assert [rows[4][1][s["start"] : s["end"]] for s in found[4]["spans"]] == ["zounds zounds"]


def test_held_out_toxicity(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet")).where("toxic IN (0, 1)")
    found = jobs.document_toxicity(spark, base).where("held_out").join(labels, "doc_id")
    rate = {r["toxic"]: r["rate"] for r in found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rate[1] > 0.9 and rate[0] < 0.02
