"""Extract collocations: phrases that occur far more often than their parts' counts suggest.

A phrase with count a, split into parts with counts l and r, has the symmetric conditional
probability a² / (l r) (da Silva and Lopes 1999). Its score is the minimum over all splits.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.frames import stage
from foldwise.llm.phrase_counts import count_phrases
from foldwise.operators.joins import lookup

SCORE_SCALE = 1_000_000
# Each language's candidates are first ranked within hash buckets, so no task sorts all of them.
RANKING_BUCKETS = 256
_PHRASE_KEY_COLUMNS = ["lang", "phrase"]


def _drop_subsumed_phrases(candidates: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop phrases contained in a longer one with at least ``threshold_percent`` of their count."""
    subphrases_sql = """flatten(transform(sequence(2, n_words - 1), n -> transform(
        sequence(1, n_words - n + 1), first -> array_join(slice(words, first, n), ' '))))"""
    containing_counts = (
        candidates.filter("n_words > 2")
        .select("lang", F.explode(F.expr(subphrases_sql)).alias("phrase"), "a")
        .groupBy(*_PHRASE_KEY_COLUMNS)
        .agg(F.max("a").alias("within_longer"))
    )
    is_subsumed = f"100 * within_longer >= {threshold_percent:d} * a"
    return candidates.join(containing_counts, _PHRASE_KEY_COLUMNS, "left").filter(
        f"({is_subsumed}) IS NOT TRUE"
    )


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``score``, ``l`` and ``r`` for each candidate's lowest-scoring split.

    A phrase's parts are at least as frequent as the phrase, so the inner joins drop no rows.
    """
    splits = candidates.withColumn(
        "k", F.expr("explode(sequence(1, n_words - 1))")
    ).selectExpr(
        *_PHRASE_KEY_COLUMNS,
        "a",
        "k",
        "array_join(slice(words, 1, k), ' ') AS head",
        "array_join(slice(words, k + 1, n_words), ' ') AS tail",
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        splits = lookup(splits, part_counts, ["lang", part_col], "inner")
    a, left, right = (f"CAST({name} AS DECIMAL(15))" for name in "alr")
    return (
        splits.withColumn(
            "score", F.expr(f"({a} * {a} * {SCORE_SCALE}) div ({left} * {right})")
        )
        .groupBy(*_PHRASE_KEY_COLUMNS, "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select(*_PHRASE_KEY_COLUMNS, "a", "cut.l", "cut.r", "cut.score")
    )


def _best(scored: DataFrame, top_k: int) -> DataFrame:
    sort_order = F.desc("score"), F.desc("a"), "phrase"
    for partition_cols in (
        ["lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_BUCKETS))],
        ["lang"],
    ):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_order)
        )
        scored = scored.withColumn("rank", rank).filter(F.col("rank") <= top_k)
    return scored


def rank_collocations(
    counts: DataFrame, subsumption_percent: int = 50, top_k: int = 2000
) -> DataFrame:
    """Rank collocations as in ``find_collocations``, from precomputed ``count_phrases`` output."""
    candidates = counts.filter("n_words > 1").selectExpr(
        *_PHRASE_KEY_COLUMNS,
        "int(n_words) AS n_words",
        "split(phrase, ' ') AS words",
        "count AS a",
    )
    filtered_candidates = _drop_subsumed_phrases(candidates, subsumption_percent)
    top_phrases = _best(
        _score_weakest_splits(filtered_candidates, counts.filter("n_words > 0")), top_k
    )
    word_totals = (
        counts.filter("n_words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    )
    return top_phrases.join(word_totals, "lang").selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
    top_k: int = 2000,
) -> DataFrame:
    """Return the ``top_k`` collocations per ``lang``, with ``rank``, ``phrase`` and ``score``.

    Candidates have 2 to ``max_words`` words and a count ``a`` of at least ``min_count``. One is
    dropped if a longer candidate contains it and has at least ``subsumption_percent`` of its count.
    ``score`` is in whole millionths, rounded down and exact for counts of up to 15 digits. ``l``
    and ``r`` are the part counts of the lowest-scoring split (the earliest on a tie), and ``n`` is
    the language's word count. Score ties are broken by descending ``a``, then by phrase byte order.

    Nulls, empty and very long texts, duplicate rows and extra columns are handled as in
    ``count_phrases``. Empty input, or a language without candidates, returns no rows.
    """
    counts = stage(count_phrases(docs, max_words, min_count))
    return rank_collocations(counts, subsumption_percent, top_k)
