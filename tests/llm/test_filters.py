"""Quality rules, quality model, toxicity and mixing on small built tables with odd rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tankline.llm import mixing, quality_model, quality_rules, toxicity
from tankline.llm.text_stats import add_text_stats

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_text(i, n=80):
    return " ".join(f"w{(i * 7919 + k * k * 31) % 9973:04d}x" for k in range(n)) + "."


def documents(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, "en", source, 0) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "a a a a a a", "x y z\nx y z\n\nx y z", "é#ß $% A! b", "the cat sat on the cat sat on",
       " ".join(["long"] * 30000), " ".join(map(str, range(30000)))]


def test_stats_equal_a_plain_count(spark):
    def count(text):
        text = text or ""
        words, seen, repeated = WORDS.findall(text), set(), 0
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        for line in filter(WORDS.search, text.split("\n")):
            repeated += line in seen
            seen.add(line)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))

    rows = add_text_stats(documents(spark, ODD)).collect()
    assert {r["doc_id"]: tuple(r["stats"])[:5] for r in rows} == {i: count(t) for i, t in enumerate(ODD)}


def test_rules_reject_junk_and_keep_clean_text(spark):
    good = [plain_text(i) for i in range(60)]
    junk = [re.sub(r"x", "###", plain_text(i)) for i in range(5)] + [plain_text(i).upper().replace(" ", "!! ") for i in range(5)]
    docs = documents(spark, good + junk + ODD).withColumn("kept", F.lit("clash")).withColumn("stats", F.lit(1))
    kept = {r["doc_id"] for r in quality_rules.judge_quality(docs).where("kept").collect()}
    assert kept == {*range(60), 79}  # and the long text of distinct numbers
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_good_votes_outweigh_a_single_doubt(spark):
    """Clean texts with a symbol in every sixth word stay; the same texts in capitals with marks everywhere go."""
    clean = [plain_text(i) for i in range(200)]
    table = [" ".join(w + "|" * (k % 6 == 0) for k, w in enumerate(plain_text(900 + i).split())) for i in range(10)]
    junk = [t.upper().replace(" ", "!! ") for t in table]
    rows = quality_rules.judge_quality(documents(spark, clean + table + junk)).collect()
    assert {sum(v < 0 for v in r["votes"]) for r in rows if 200 <= r["doc_id"] < 210} == {1}
    assert {r["doc_id"] for r in rows if r["kept"]} == set(range(210))


def test_additive_model_learns_an_interaction():
    import numpy as np

    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 3)).astype(np.float32)
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = quality_model.AdditiveModel().fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.8
    assert (quality_model.AdditiveModel().fit(x[:0], y[:0]).score(x) == 0.5).all()


@pytest.mark.parametrize("job,label,limit", [(quality_model.document_quality, "quality", 0.95),
                                             (toxicity.document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, sf, job, label, limit):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    rows = job(spark, sf).join(labels, "doc_id").where("held_out")
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= limit


def test_models_score_odd_texts(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(0, 1, None), (1, 0, 1), (1, 0, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")
    for rows in (quality_model.score_quality(docs, labels), toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
                 quality_model.score_quality(docs, labels.limit(0))):
        scores = [r["score"] for r in rows.collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 40)), "en", s, 0) for i, s in enumerate(["a"] * 3000 + ["b"] * 300 + [None] * 500)]
    out = mixing.mix_sources(spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clash"))).withColumn(
        "taken", F.col("size") * F.col("copies"))
    per = out.groupBy("source").agg(F.first("target").alias("t"), F.sum("taken").alias("n"), F.sum("size").alias("size"))
    found = {r["source"]: r for r in per.collect()}
    total = sum(r["size"] for r in found.values())
    assert found["b"]["t"] == 2 * found["b"]["size"] and found[None]["t"] == 2 * found[None]["size"]
    assert sum(r["t"] for r in found.values()) == pytest.approx(1.5 * total)
    assert all(abs(r["t"] - r["n"]) <= 40 for r in found.values())
    assert out.where("copies > 2 or size = 0 and copies > 0").count() == 0
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0
