"""Small test corpora. All texts, including the insults, are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import table

DOC_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "en": "the and ing er sh tion ly wh ou ea".split(),
    "de": "sch ung keit ein ber ü ä ich zu ge".split(),
    "ru": "про ни сто ко ва же ли мы да чу".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "two words ",
    "ÉCOLE école İ ß",
    "no\xa0break here \x85 　 x",
    "12345 !?",
    "a\0b\x1c c ▁ ﻿📎📎 日本語のテキスト",
    "it's   they'll \n\n <|endoftext|> a  <|endoftext|>b",
    "ab" * 1500,
]
# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = """score lang_pred record row_key copy digest fingerprint root label lot row rank length
    share own offset sequence_id payload original copies parts keep features""".split()


def generate_text(rng: random.Random, language: str, num_words: int) -> str:
    """Generate sentences of synthetic words from the syllables of ``language``."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def make_edge_case_rows() -> list[tuple]:
    """Build documents with nulls in every column, duplicate rows and ids, and a very long text."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, "en", 120_000)]
    rows = [
        (doc_id, text, "en" if doc_id % 2 else None)
        for doc_id, text in enumerate(texts)
    ]
    duplicate_row = (100, generate_text(rng, "de", 40), "de")
    same_id_row = (100, generate_text(rng, "ru", 40), "ru")
    null_id_row = (None, generate_text(rng, "en", 40), "en")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        same_id_row,
        null_id_row,
        null_id_row,
        (None, None, None),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS`` to ``df``, plus a column whose name needs quoting."""
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "a.b c"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame that includes the conflicting columns."""
    return add_conflicting_columns(table(spark, rows, DOC_SCHEMA))
