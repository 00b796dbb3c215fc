import random

import pytest
from corpus import ODD, WORDS, documents, prose

from reelgraph.llm.quality import grade, train


def graded(seed):
    """Made-up documents of three grades: noise, prose with one of a few harsh words, and clean prose."""
    rng = random.Random(seed)
    words = prose(rng.randrange(30, 300), seed).split()
    kind = seed % 3
    if kind == 0:
        words = [w.upper() + "!!" for w in words] if seed % 2 else [words[0]] * len(words)
    elif kind == 1:
        words[rng.randrange(len(words))] = rng.choice(["harshone", "harshtwo", "harshthree"])
    return " ".join(words), kind


def test_held_out_documents_get_their_grade(spark):
    rows = [graded(i) for i in range(900)]
    table = documents(spark, [r[0] for r in rows])
    ratings = spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows[:600])] + [(5, None), (None, 1), (10**6, 2)], "doc_id long, grade int")
    got = {r.doc_id: r for r in grade(table, train(table, ratings), least=2).collect()}
    assert len(got) == len(rows) and got[0].digest == "x"
    held_out = range(600, 900)
    assert sum(got[i].accepted == (rows[i][1] == 2) for i in held_out) >= 0.97 * len(held_out)
    assert sum(abs(got[i].expected_grade - rows[i][1]) for i in held_out) <= 0.15 * len(held_out)


def test_odd_texts_empty_tables_and_missing_ratings(spark):
    ratings = spark.createDataFrame([(i, i % 3) for i in range(9)], "doc_id long, grade int")
    odd = documents(spark, ODD)
    model = train(odd, ratings)
    assert grade(odd, model, least=2).where("tail_probability between 0 and 1").count() == len(ODD)
    assert grade(documents(spark, []), model, least=2).count() == 0
    assert train(odd, ratings.limit(0)) is None and train(odd, ratings.where("grade = 1")) is None
    assert grade(odd, None, least=2).where("accepted").count() == len(ODD)
