"""Small made-up tables for the text operators."""

from __future__ import annotations

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(seed: int, words: int = 60) -> str:
    """Words invented from syllables, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("ka lo mi ru se ta vo ne pi du".split()) for _ in range(pick.randint(1, 4)))
                    for _ in range(words))


def documents(spark, texts, source="site"):
    rows = [(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def write_tables(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
