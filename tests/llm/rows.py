"""Small made-up tables for the corpus tools, odd rows included."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, anchor int, bucket int, units int, start int, host int"


def documents(spark, texts):
    """Documents with ids 0, 1, ... and further columns whose names the tools use themselves."""
    rows = [(i, t, "en", "made up", len(t or ""), 1, 2, 3, 4, 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(seed, n):
    r = random.Random(seed)
    return [f"{r.choice('bcdfgh')}{r.choice('aeiou')}{r.choice('klmnp')}{r.randrange(300)}" for _ in range(n)]


ODD_TEXTS = [None, "", " \n\t ", "one", "one", "a b", "é ü x", "x" * 3000, "same " * 300, "<|endoftext|> it's\r\n\x00 here", "Σ 中文 ́"]


def corpus():
    """Odd texts, copies, near copies and passages shared by different texts."""
    base, passage = words(1, 300), " ".join(words(2, 120))
    near = [base[:i] + ["changed"] + base[i + 1 :] for i in (20, 150, 280)]
    far = [base[:100] + words(3, 200)]
    shared = [" ".join(words(s, 50)) + "\n" + passage + "\n" + " ".join(words(s + 100, 80)) for s in (4, 5, 6)]
    return [*ODD_TEXTS, " ".join(base), " ".join(base), *(" ".join(t) for t in (*near, *far)), *shared, " ".join(words(9, 5000))]
