import random

import numpy as np

from edgewise.llm.quality_model import NgramIndicators, fit_svm, quality_scores, word_shape


def test_shapes():
    assert [word_shape(w) for w in ("Of%%%", "1,024", "ABC!!", "été")] == ["Aa%", "0,0", "A!", "a"]


def test_indicators_do_not_depend_on_earlier_texts():
    used = NgramIndicators()
    for text in ("one two", "three " * 2000, " ".join(map(str, range(3000)))):
        used(text)
    assert np.array_equal(used("The cat sat. SAT!"), NgramIndicators()("The cat sat. SAT!"))
    assert len(used(None)) == len(used(" \n")) == 0


def test_machine_separates_what_it_saw():
    rng = np.random.default_rng(1)
    rows = [np.unique(np.append(rng.integers(10, 500, 40), 1 + label)) for label in (0, 1) for _ in range(60)]
    good = np.repeat([0.0, 1.0], 60)
    model = fit_svm(rows, good)
    assert all((model.margin(r) > 0) == bool(g) for r, g in zip(rows, good, strict=True))


def made_up(rng, good):
    words = [rng.choice(["sun", "moon", "river", "walks", "green", "slowly", "house", "tells"]) for _ in range(rng.randint(30, 90))]
    if good:
        return ". ".join(" ".join(words[i : i + 7]).capitalize() for i in range(0, len(words), 7))
    return rng.choice([" | ".join(words), " ".join(w + "%%%" for w in words), " ".join(words[:1] * len(words)), " ".join(words).upper()])


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 4 > 0), int(i % 4 > 0), "x") for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    out = quality_scores(table.drop("quality"), table.select("doc_id", "quality")).where("held_out").join(table.select("doc_id", "quality"), "doc_id").toPandas()
    assert 250 < len(out) < 350 and (out["predicted"] == out["quality"]).mean() > 0.97
    assert out["score"].between(0, 1).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (4, "a b"), (4, "a b"), (5, "word " * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (4, 1), (9, 0)], "doc_id long, quality int")
    out = quality_scores(docs, labels).toPandas()
    assert len(out) == 6 and out["score"].between(0, 1).all() and out["score"][0] == out["score"][1]
    assert quality_scores(docs.limit(0), labels.limit(0)).count() == 0
