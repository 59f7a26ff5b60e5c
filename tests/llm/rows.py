"""Small documents that the tests build; all texts are made up for the tests."""

import re

LONG = " ".join(f"w{i % 97}x{i % 89}" for i in range(6000))
TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "The quick brown fox jumps over the lazy dog. " * 12,
    "The quick brown fox jumps over the lazy dog. " * 12,
    "Élan vital, ÉCOLE \U0001f600 naïve façade — Straße 12.5%!",
    "under the MIT License; Apache License, Version 2.0. CC-BY-NC",
    "a" * 5000,
    LONG,
    "prefix " + LONG,
    "\x00control\x01 bytes\r\nand <html> & 'quotes' \\ \"",
]


def documents(spark, texts=TEXTS, first=0):
    """A documents table with these texts, an extra column and one named like a helper column."""
    rows = [(first + i, t, None if i % 3 else "en", "src", None, "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, size string"
    return spark.createDataFrame(rows, schema)


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
