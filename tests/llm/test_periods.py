import random

import numpy as np
import pytest
from corpus import ODD, documents

from reelgraph.llm.periods import find_runs, periodic_runs, run_report


def by_trying_every_period(words, least, times):
    """Maximal stretches that agree with themselves one period on, less those that a smaller period explains."""
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, period))
            if end > start and len(stretch) >= max(least, times * period) and not smaller:
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least, times", [(6, 4), (3, 3), (6, 3)])
def test_runs_are_those_found_by_trying_every_period(least, times):
    rng = random.Random(times)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.6:
            start = rng.randrange(len(words))
            period = 1 + rng.randrange((len(words) - start) // 3 + 1)
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        assert periodic_runs(np.array(words, np.int64), least, times) == by_trying_every_period(words, least, times), words


def test_two_occurrences_are_no_run():
    with pytest.raises(ValueError):
        periodic_runs(np.zeros(9, np.int64), times=2)


def test_repeats_leave_the_text(spark):
    texts = ODD + ["on  and on and on and on and\non and on!", "a a a a a a b a a a a a a", "x y " * 5000]
    found = {r.doc_id: r for r in find_runs(documents(spark, texts)).collect()}
    n = len(ODD)
    assert [[tuple(run) for run in found[n + i].runs] for i in range(3)] == [[(0, 10, 2)], [(0, 6, 1), (7, 6, 1)], [(0, 10_000, 2)]]
    assert [found[n + i].collapsed for i in range(3)] == ["on and on!", "a b a", "x y"]
    assert all(not found[i].runs and found[i].collapsed == " ".join((t or "").encode().decode().split()) for i, t in enumerate(ODD))


def test_report_names_the_longest_run(spark):
    report = run_report(find_runs(documents(spark, ["a a a a a a b c b c b c b c b", "a a a a a a b b b b b b", None]))).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in report] == [(2, 6, 9, 2, 4500), (2, 0, 6, 1, 6000), (0, None, None, None, None)]


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a " * 6), (1, "a " * 6), (1, "a " * 6)], "doc_id long, text string")
    assert find_runs(rows).where("size(runs) = 1").count() == 3
    assert find_runs(rows.limit(0)).count() == 0
