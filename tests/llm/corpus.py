"""Small document tables for the tests of the corpus operators."""

import random

WORDS = "amber basin cedar delta ember fjord grove haven islet jetty knoll lagoon mesa north oasis prairie quarry ridge summit tundra".split()


def prose(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def documents(spark, texts, sources=None):
    """Documents numbered from 0, with extra columns whose names an operator might use itself."""
    rows = [(i, t, (sources[i] if sources else "s"), None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, digest string, key long")


ODD = [None, "", " ", "a", "A", "Ä", "ä", "one two", "One  TWO", "one two", "\t\n", "line\nline", "🙂 ok", "x" * 5000, prose(30_000, 1)]
