"""Documents made up for tests: ordinary texts and odd ones, with columns that clash with what operators add."""

import random

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, kept string"


def sentence(seed, words=80, vocabulary=400):
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def rows(texts):
    """A row for each text; texts may be (id, text, source)."""
    return [(*(t[:2] if isinstance(t, tuple) else (i, t)), "en", t[2] if isinstance(t, tuple) else f"s{i % 3}", None,
             "x", "y", "z") for i, t in enumerate(texts)]


def documents(spark, texts):
    return spark.createDataFrame(rows(texts), COLUMNS)


#: Null, empty, blank, accents and characters beyond 16 bits, one endless word, and one long text.
ODD = [None, "", " \n\t ", "Éa ÉK ſecret \U0001F600 ok", "x" * 200_000, sentence(1, 60_000), "one", "one two three"]
