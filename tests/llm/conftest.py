import random

import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up documents (id, text): copies, near copies, shared passages, and odd rows."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("Ka", "lo", "mi", "élu", "st", "R") for b in ("n", "ro", "ta", "ßi", "ve", "x")]
    prose = lambda n: [draw.choice(words) for _ in range(n)]
    base, passage = prose(120), prose(60)
    rows = [" ".join(base)] * 3 + [" ".join(base).upper()]
    for _ in range(25):
        near = list(base)
        for at in draw.sample(range(120), draw.choice((1, 2, 3, 5))):
            near[at] = draw.choice(words)
        rows.append(" ".join(near))
    rows += [" ".join(prose(draw.randrange(5, 60)) + passage[draw.randrange(10) :] + prose(9)) for _ in range(12)]
    rows += [" ".join(prose(n)) for n in (1, 2, 3, 4, 12, 13, 14, 50)] + ["Ka lo", "ka  LO", "Ka lo Ka lo", "one two three four five"] * 2
    rows += [None, "", " \n\t ", None, "", "\n", " ".join(prose(30) * 40), "a" * 5000, "a b " * 300]
    draw.shuffle(rows)
    return list(enumerate(rows)) + [(None, " ".join(base)), (None, None), (3, rows[3]), (70, "lo mi st")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Those documents with extra columns whose names the operators also use."""
    rows = [(i, t, f"s{len(t or '') % 3}" if i else None, 1, "x") for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, hashes string").repartition(3)
