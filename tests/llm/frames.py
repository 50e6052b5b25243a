"""Small tables with odd rows. All texts are made up for the tests."""

LONG = " ".join(f"word{k % 977}" for k in range(30_000))
BASE = " ".join(f"alpha{k} beta{k % 7}" for k in range(60))
TEXTS = [
    (1, BASE, "en", "a"), (2, BASE.upper(), "en", "a"), (3, BASE + " more", "en", "a"), (4, "other words here", "en", "b"),
    (5, "Other WORDS  here", "en", None), (6, None, "en", "b"), (7, "", None, "b"), (8, " \t\n", "en", "b"),
    (9, LONG, "de", "a"), (10, "ÀÉ straße 日本語 \U0001F600", "de", "c"), (10, BASE, "en", "a"), (10, BASE, "en", "a"),
    (None, "no id at all", "en", "a"), (12, "<|endoftext|> it's 42 cc-by", "en", "a"),
]


def odd_documents(spark):
    """Nulls, empty, long and equal texts, repeated rows and ids, and extra columns named like results."""
    rows = [(*r, 5.0, "mine", r[0]) for r in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, "
                                       "lang_pred string, component_id long")


def no_documents(spark):
    return odd_documents(spark).limit(0)


def fold(text):
    """Lower-case A-Z only."""
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
