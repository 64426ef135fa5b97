"""Small made-up documents that the tests of this folder share."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, component string, size string"


def word(rng, letters="abcdefghij"):
    return "".join(rng.choice(letters) for _ in range(rng.randint(2, 6)))


def prose(rng, n, letters="abcdefghij"):
    return " ".join(word(rng, letters) for _ in range(n))


def row(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, len(text or ""), 0.5, "x", "y")  # the last three clash with result names


def odd_documents(spark, more=()):
    """Null, empty, blank, very long, tied and repeated rows, and the given ones."""
    rng = random.Random(3)
    text = prose(rng, 120)
    rows = [row(1, None), row(2, ""), row(3, " \n\t "), row(4, text), row(5, text), row(5, text), row(6, text + " end"),
            row(7, prose(rng, 30_000)), row(8, "ein", None, None), row(9, "é ñ ü. 日本"), *more]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
