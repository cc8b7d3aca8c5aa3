import datetime as dt
import os
from pathlib import Path

import pytest

# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh notch oasis plain".split()


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i + i // 3 * seed) % len(WORDS)] for i in range(n))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: plain, repeated, almost equal, NULL, empty, blank, very long and unusual ones."""
    base = prose(3, 300)
    return [
        (1, base), (2, base), (3, base.replace("amber", "amber\n", 1)), (4, base + " coda"), (5, None), (6, ""), (7, " \t\n"),
        (8, prose(5, 40_000)), (9, "x" * 30_000), (10, "word"), (11, "Ünïcode ñandú 漢字 🙂 é <|endoftext|> tail"), (12, "it's 3.5... OK?!"),
        (13, prose(8, 50)), (14, prose(9, 51)), (14, prose(9, 51)), (15, "two words"),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    day = dt.date(2020, 1, 1)
    rows = [(i, t, "en", None, -1, 0.5, day) for i, t in texts]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, sequence_id int, toxicity double, digest date"
    ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
