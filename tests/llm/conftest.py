import random

import pytest

SCHEMA = "doc_id long, text string, score double, row_key string"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: words from a small vocabulary, copies, near copies and odd cases."""
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcdeéñ", k=draw.randint(1, 6))) for _ in range(300)]
    rows = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(3, 120)))) for i in range(60)]
    long = " ".join(draw.choices(vocabulary, k=6000))
    near = rows[5][1].split()
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, " ".join(near + ["one"])), (103, long), (104, "start " + long)]
    rows += [(105, None), (106, ""), (107, " \n\t "), (108, "One"), (109, "one"), (110, "x" * 5000)]
    passage = " ".join(draw.choices(vocabulary, k=50))
    rows += [(111, f"first {passage} last"), (112, f"{passage}\nother end"), (113, f"{passage} {passage}")]
    return [*rows, (None, "a text without an id"), (7, rows[7][1])]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with two more columns whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
