"""Small made-up documents for the tests: near copies, shared passages, and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, owner string"
ODD = [None, "", " \t\n", "one", "two words", " ", "x" * 5000, "é è\x1cà b\x85c", "a b c d e " * 800]


def made_up_texts(n: int = 60, seed: int = 1, vocabulary: int = 400) -> list:
    rng = random.Random(seed)
    words = [f"w{i}" if i % 7 else f"W{i}é," for i in range(vocabulary)]
    passage = rng.choices(words, k=60)
    texts = []
    for i in range(n):
        kind = i % 6
        if kind < 2 or not texts:
            text = rng.choices(words, k=rng.choice([3, 8, 12, 40, 150, 600]))
        elif kind == 2:
            text = texts[-1]
        elif kind == 5:
            text = rng.choices(words, k=30) + passage[rng.randrange(20):] + rng.choices(words, k=30)
        else:
            text = list(texts[-rng.randrange(1, min(4, len(texts)) + 1)])
            for _ in range(rng.randrange(1, 5)):
                at = rng.randrange(len(text))
                text[at : at + rng.randrange(2)] = [rng.choice(words)]
        texts.append(text)
    joined = [rng.choice([" ", "  ", "\n"]).join(t) for t in texts]
    return joined + ODD


def documents(spark, texts):
    """Rows with ids in no order, extra columns whose names an operator might use, and one repeated row."""
    rows = [((i * 37) % 1009, t, "en", None, None, 0.5, "someone") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)
