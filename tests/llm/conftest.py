import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Texts made up for the tests: copies, edits, shared passages and lines, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeionrst") for _ in range(rng.randint(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, line = prose(45), "Read all of our terms and conditions before use: " + prose(3)
    rows = [prose(rng.randint(30, 200)) for _ in range(40)]
    rows += [rows[0], rows[1].upper(), rows[2] + " " + prose(3), prose(20) + " " + shared + "\n" + prose(20), shared]
    rows += [f"{prose(60)}\n  {line.title() if i % 2 else line}\t\n{prose(5)}" for i in range(6)]
    rows += [None, "", " \n\t\n ", "one", "zwei drei ÄÖ café x", "tick " * 300, shared + " " + shared]
    return list(enumerate(rows))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, i, None, "x") for i, t in texts],
                                 "doc_id long, text string, id long, block string, kept string").repartition(3)
