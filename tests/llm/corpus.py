"""A small made-up corpus with copies, shared passages and odd rows, and frames built from it."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["".join(p) for p in zip("bcdfghjklmnp" * 8, "aeiou" * 20, "rstlnm" * 16, "aeiou" * 20)]


def prose(r: random.Random, n: int) -> str:
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", "."]) for _ in range(n))


def rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """Documents of which a third are exact or near copies, or share a passage, and some odd ones."""
    r = random.Random(seed)
    passage, out = prose(r, 70), []
    for i in range(n):
        kind = r.random()
        text = prose(r, r.randint(1, 200))
        if out and kind < 0.15:
            text = r.choice(out)[1]
        elif out and kind < 0.35:
            words = r.choice(out)[1].split()
            for _ in range(r.randint(1, 1 + len(words) // 12)):
                words[r.randrange(len(words))] = r.choice(WORDS)
            text = " \n".join(words)
        elif kind < 0.45:
            text += "\t" + passage + " " + prose(r, 5)
        out.append((i * 7 % n, text, r.choice(["en", "fr"]), r.choice(["a", "b", None]), len(text)))
    odd = [(n, None, None, None, None), (n + 1, "", "en", "a", 0), (n + 2, " \n\t", "en", "a", 3), (None, passage, "en", "a", 1),
           (n + 3, "x" * 5000 + " " + passage + " é", "en", "a", 1), (n + 4, prose(r, 9000), "en", "a", 1), out[3], (out[4][0], passage, "en", "b", 1)]
    return out + odd


def frame(spark: SparkSession, data: list[tuple]) -> DataFrame:
    return spark.createDataFrame(data, SCHEMA)
