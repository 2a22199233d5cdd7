"""Made-up documents with the cases that text operators have to get right."""

import random

import pytest

VOCABULARY = ["river", "stone", "quiet", "lamp", "garden", "winter", "paper", "bridge", "Émile", "größer", "señal", "seven",
              "cloud", "market", "window", "letter", "harbour", "silver", "music", "field", "orange", "thunder", "cc", "by"]


def prose(rng, n, line=12):
    words = [rng.choice(VOCABULARY) + rng.choice(["", "", "", ",", "s"]) + str(rng.randrange(40)) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + line]) for i in range(0, n, line))


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10_000)}"
    return " ".join(words)


@pytest.fixture(scope="session")
def texts():
    """Ids and texts: nulls, blanks, copies, near copies, shared passages and one very long text."""
    rng = random.Random(11)
    base = [prose(rng, rng.randrange(1, 400)) for _ in range(30)]
    made = [None, "", "  \n\t ", "one", "one", "ONE", "two words", "Two  words", "\xa0", "x\x1cy z", "</s>[INST]", "a" * 5000]
    made += base + base[:6] + [t.upper() for t in base[3:5]]
    made += [edited(rng, t, k) for t in base[:12] for k in (1, 3, 8)]
    passage = prose(rng, 70)
    made += [f"{prose(rng, 60)}\n{passage} {prose(rng, 20)}" for _ in range(5)]
    made += [" ".join(passage.split()[i:i + 50 + i]) for i in (0, 1, 7)]
    made += ["the " * 300, "the " * 200 + "end", prose(rng, 20_000), "All rights reserved. CC BY cc-by\nGNU General  Public License"]
    ids = list(range(len(made)))
    rng.shuffle(ids)
    return list(zip(ids, made))


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], f"src{i % 2}", "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string").repartition(5)
