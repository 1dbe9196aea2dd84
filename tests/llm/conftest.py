"""Small made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

import pytest

from series_catalog.llm.queries import tokenizer_definition

SCHEMA = "doc_id long, text string, lang string, spans string"


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abdeginorstuéß") for _ in range(rng.randint(2, 9))) for _ in range(900)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    passage, base = prose(60), prose(300).split(" ")
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n ", 3: "one", 4: "one", 5: "Two words", 6: "two  words"}
    for i in range(10, 40):
        texts[i] = prose(rng.randint(1, 400))
    for i in range(40, 90):  # near copies with ever more changes
        copy = list(base)
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts[i] = " ".join(copy)
    for i in range(90, 130):  # one passage in many documents
        texts[i] = f"{prose(30)}\n{passage} {prose(rng.randint(0, 50))}"
    texts[130] = texts[12]
    texts[131] = "la " * 3000
    texts[132] = prose(5000)
    texts[133] = "漢字 and <|endoftext|> then \x00 end  "
    return texts


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, "xx", None) for i, text in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def definition():
    return tokenizer_definition()
