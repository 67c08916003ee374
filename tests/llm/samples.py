"""Synthetic text and edge-case rows that the operators must handle."""

from random import Random

from pyspark.sql.functions import lit

from tabscore.operators.reshaping import create_small_table

SYLLABLES = {
    "aa": ["ka", "ti", "mo", "su", "re", "na", "lo", "pi"],
    "bb": ["sch", "ung", "über", "ein", "keit", "zw", "öl", "acht"],
    "cc": ["да", "ли", "ко", "ру", "же", "ми", "ст", "во"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key score spans leaks digest label rank host count size vector fingerprint redacted _salt".split()


def random_text(seed, num_words=60, language="aa"):
    rng = Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


EDGE_CASE_ROWS = [
    (1, random_text(1), "aa"),
    (1, random_text(1), "aa"),
    (2, random_text(1), None),
    (3, None, "aa"),
    (4, "", "bb"),
    (5, " \t\n ", None),
    (6, "12 + 34 = 46!", "aa"),
    (7, random_text(7, 60_000), "aa"),
    (8, "x" * 300_000, None),
    (9, "İ ǅ ß \U0001f600 é \x00   中文", None),
    (None, random_text(10, language="bb"), "bb"),
    (None, None, None),
    (-(2**63), random_text(11, language="bb"), "bb"),
]


def with_conflicting_columns(df):
    return df.withColumns(
        dict.fromkeys(
            [name for name in CONFLICTING_COLUMNS if name not in df.columns],
            lit("theirs"),
        )
    )


def make_documents(spark, rows):
    """Create a two-partition DataFrame from ``(doc_id, text, lang)`` tuples, with extra conflicting columns."""
    df = create_small_table(
        spark, rows, "doc_id long, text string, lang string"
    ).repartition(2)
    return with_conflicting_columns(
        df.selectExpr("*", "lang AS source", "CAST(length(text) AS long) AS n_chars")
    )


def count_ids(rows):
    """Return the sorted values of the first column, keeping duplicates, for order-independent comparison."""
    return sorted((row[0] for row in rows), key=str)
