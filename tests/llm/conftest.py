"""Small tables of documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SHORT = ["", " ", "one", "One  two", None, None, "\n\t", "don't stop", "it's 'quoted' text's end"]


def sentence(rng: random.Random, length: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def odd_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, odd characters and one very long text."""
    rng = random.Random(3)
    base = [sentence(rng, rng.choice([5, 30, 60, 120])) for _ in range(25)]
    passage = sentence(rng, 45)
    texts: list[str | None] = [*SHORT, *base, *base[:6], base[0].upper()]
    for text in base[6:14]:
        words = text.split()
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(changed))
    texts += [f"{sentence(rng, n)} {passage}\n{sentence(rng, n)}" for n in (1, 7, 30, 31)]
    texts += [f"{passage} {passage}", "same " * 90, "same " * 45]
    texts += ["naïve  café x  　 y", "a<|endoftext|>'s  <|endoftext|>  b", "\u0085 \x1c\x1d tab\t\tend  ", "J̌ Σας ΣΑΣ ﬁ 漢字 😀😀"]
    texts.append(sentence(rng, 60_000, 5_000))
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return odd_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """``texts`` numbered in a mixed order, with columns named like the operators' own."""
    order = list(range(len(texts)))
    random.Random(4).shuffle(order)
    rows = [(i * 3, texts[i], "x", None, 1) for i in order]
    return spark.createDataFrame(rows, "doc_id bigint, text string, spans string, component string, band int").repartition(5)


@pytest.fixture
def folder(spark) -> str:
    from landfall.plans.workspace import new_run

    return new_run(spark, "corpus-test")
