"""Extract collocations, scoring each phrase by the minimum Dice coefficient over its two-way splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from tabscore.functions.numeric import EXACT_INTEGER_TYPE
from tabscore.llm.phrases import PhraseCounts
from tabscore.operators.joins import prepare_lookup, join_lookups
from tabscore.operators.ordering import with_position
from tabscore.storage import materialize

TOP_PHRASES = 2_000
SUBSUMPTION_PERCENT = 80

# DuckDB reference query that finds the collocations in the ``documents`` table by counting all its phrases.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
lists AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM lists GROUP BY lang),
grams AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i : i + size - 1])) AS words
    FROM lists, range(1, 5) AS sizes(size)
),
counts AS MATERIALIZED (SELECT lang, words, count(*) AS f FROM grams GROUP BY ALL HAVING f >= 30),
cuts AS (SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts),
scored AS (
    SELECT c.lang, c.words, a, x.f AS l, y.f AS r, (2000000::HUGEINT * a // (x.f + y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
),
inside AS (
    SELECT lang, words[i:j] AS words, max(f) AS longer FROM counts, range(1, 4) AS starts(i), range(2, 5) AS ends(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words) GROUP BY 1, 2
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
    array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM scored LEFT JOIN inside USING (lang, words) JOIN totals USING (lang)
WHERE 100 * coalesce(longer, 0) < 80 * a QUALIFY rank <= 2000
"""


def top_collocations(
    counts: PhraseCounts,
    top: int = TOP_PHRASES,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language, with columns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``.

    ``a`` is the phrase count and ``n`` the language's total word count. Each two-way split, with left and right
    counts ``l`` and ``r``, scores ``2a / (l + r)`` in millionths, using exact integer arithmetic. The lowest-scoring
    split is used, taking the first on ties. A phrase is dropped if a longer phrase containing it accounts for at
    least ``subsumption_percent`` percent of its occurrences. Ranking ties are broken by ``a`` descending, then by
    the phrase's UTF-8 bytes. The result is empty if there are no frequent phrases.
    """
    phrases = counts.phrases.selectExpr(
        "lang", "phrase", "n AS a", "size", "split(phrase, ' ') AS words"
    )
    candidates = phrases.where("size > 1")

    splits = candidates.selectExpr(
        "*", "explode(sequence(1, size - 1)) AS k"
    ).selectExpr(
        "lang",
        "phrase",
        "a",
        "k",
        f"{_subphrase_key_sql('1', 'k')} AS head",
        f"{_subphrase_key_sql('k + 1', 'size')} AS tail",
    )
    phrase_key = _subphrase_key_sql("1", "size")
    count_lookups = [
        phrases.selectExpr(f"{phrase_key} AS head", "a AS l"),
        phrases.selectExpr(f"{phrase_key} AS tail", "a AS r"),
    ]
    min_score_splits = (
        join_lookups(splits, count_lookups)
        .withColumn(
            "score",
            expr(
                f"(CAST(a AS {EXACT_INTEGER_TYPE}) * 2000000) div (CAST(l AS {EXACT_INTEGER_TYPE}) + r)"
            ),
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.min(struct("score", "k", "l", "r")).alias("cut"))
    )
    superphrase_counts = (
        candidates.where("size > 2")
        .selectExpr("*", "explode(sequence(2, size - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, size - length + 1)) AS start")
        .groupBy("lang", expr("array_join(slice(words, start, length), ' ') AS phrase"))
        .agg(F.max("a").cast(EXACT_INTEGER_TYPE).alias("longer"))
    )
    collocations = (
        min_score_splits.join(superphrase_counts, ["lang", "phrase"], "left")
        .where(
            f"longer IS NULL OR 100 * longer < {subsumption_percent} * CAST(a AS {EXACT_INTEGER_TYPE})"
        )
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    ranked = with_position(
        materialize(collocations),
        [desc("score"), desc("a"), "phrase"],
        ["lang"],
        "rank",
    )
    top_phrases = ranked.where(col("rank") <= top).join(
        prepare_lookup(counts.totals), "lang"
    )
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _subphrase_key_sql(start: str, length: str) -> str:
    """Return SQL for a tab-delimited join key of a subphrase and its language. Phrases never contain tabs."""
    return f"array_join(slice(words, {start}, {length}), ' ') || '\\t' || lang"
