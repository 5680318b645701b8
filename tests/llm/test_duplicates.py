"""Near-duplicate texts and vectors against all pairs compared one by one."""

import random
import re

import numpy as np

from tankline.llm import near_duplicates, similar_vectors
from tankline.llm.components import connected_components


def reach(ids, linked):
    low = {i: i for i in ids}
    for _ in ids:
        before = dict(low)
        for a in ids:
            for b in ids:
                if a != b and linked(a, b):
                    low[a] = low[b] = min(low[a], low[b])
        if low == before:
            break
    return low


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_text_classes_equal_all_pairs(spark):
    rng, texts = random.Random(5), [None, "", "  ", "two words", "TWO\nwords", "one", "É a", "é a"]
    for size in (40, 150):
        base = [f"t{rng.randrange(10 ** 6)}" for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 3, 4, 5, 6) * (8 if size == 150 else 1):  # one group over several blocks
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = f"e{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    same = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    want = reach(range(len(texts)), same)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.duplicate_classes(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(sets[i]), want[i]) for i in range(len(texts))}
    in_small_blocks = near_duplicates.duplicate_classes(docs, block_rows=3).collect()
    assert {r["doc_id"]: r["component_id"] for r in in_small_blocks} == want
    assert near_duplicates.keep_one_of_each(docs).count() == len(set(want.values()))
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(50))
    rows = [(7, text("a")), (7, text("a")),  # delivered twice
            (None, text("b")), (None, text("b")), (None, text("c")), (9, text("c")),
            (3, text("d")), (5, text("d") + " more"), (5, text("e"))]  # one id with two texts
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [
        (text("a"), 7), (text("b"), None), (text("c"), 9), (text("d"), 3), (text("e"), 5)]


def test_vector_classes_equal_all_pairs(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(6, 16))
    rows = [(base[i % 6] + rng.normal(scale=0.05, size=16)).tolist() for i in range(200)]
    rows += [rows[0], rows[0], None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0], []]
    sound = [i for i in range(202)]
    unit = np.array([rows[i] for i in sound])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    want = {i: (0, i) for i in range(len(rows))}
    low = reach(sound, lambda a, b: near[a, b])
    want.update({i: (int(near[i].sum()) - 1, low[i]) for i in sound})
    out = similar_vectors.similar_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in out.collect()} == want


def test_vectors_of_several_sizes_and_repeated_ids(spark):
    a, b = [1.0, 2.0, 3.0], [3.0, -1.0, 0.5, 2.0]
    rows = [(9, a), (4, a), (7, b), (5, [2 * v for v in b]), (5, [-v for v in a]), (6, [-2.0, -4.0, -6.1]), (8, [1.0]), (3, [2.0]),
            (None, a), (2, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(((r["vec_id"] or -1), r["n_links"], r["component_id"]) for r in similar_vectors.similar_vectors(vectors).collect())
    assert [f[:2] for f in found] == [(-1, 0), (2, 0), (3, 1), (4, 1), (5, 1), (5, 1), (6, 1), (7, 1), (8, 1), (9, 1)]
    assert [f[2] for f in found] == [None, 2, 3, 4, 5, 5, 5, 5, 3, 4]
    assert similar_vectors.similar_vectors(vectors.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(1, 300).selectExpr("(id * 37) % 307 a", "((id + 1) * 37) % 307 b")
    found = {r["component"] for r in connected_components(links).collect()}
    assert len(found) == 1


def test_a_shared_passage_costs_no_comparison_of_texts(spark, monkeypatch):
    """Documents that are alike by a third hang together through tables, but their texts are not dealt out."""
    rng = random.Random(2)
    passage = " ".join(f"p{i}" for i in range(120))
    own = lambda: " ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(100))
    texts = [f"{passage} {own()}" for _ in range(600)]
    texts += [texts[0] + " more", texts[1] + " more"]
    sent = []
    compare = near_duplicates._group_links
    monkeypatch.setattr(near_duplicates, "_group_links", lambda docs, members, *a: sent.append(members.count()) or compare(docs, members, *a))
    rows = near_duplicates.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == {600, 601}
    assert sent[0] < 30
