"""Full-text search over headlines, ranked by BM25 (Robertson and Zaragoza, 2009)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_intersect,
    array_remove,
    avg,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    log1p,
    map_from_entries,
    size,
    struct,
)

from newsdesk.functions.text import lowercase_words
from newsdesk.operators.staging import evaluate_once, materialize

# K1 controls term frequency saturation; B controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def search_headlines(headlines: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return ``search_text, id, account, date, headline, score`` per query and matching headline.

    Matching uses whole words and ignores case and word order, but is accent-sensitive. One pass
    computes document frequencies for the query terms and a second scores each headline within its
    partition, so no headline text is shuffled.
    """
    query_texts = lit(list(dict.fromkeys(queries))).cast("array<string>")
    query_df = headlines.sparkSession.range(1).select(
        explode(query_texts).alias("search_text")
    )
    query_df = query_df.withColumn(
        "wanted", array_distinct(lowercase_words(col("search_text")))
    )
    query_terms = query_df.agg(flatten(collect_list("wanted"))).scalar()
    tokenized = evaluate_once(
        headlines, "words", lowercase_words(col("headline"))
    ).withColumns(
        {"length": size("words"), "hits": array_intersect("words", query_terms)}
    )

    # Tokens are never empty, so the empty string is a safe sentinel for corpus-level statistics.
    term_stats = materialize(
        tokenized.select(explode(array_append("hits", "")).alias("word"), "length")
        .groupBy("word")
        .agg(count("*").alias("n"), avg("length").alias("mean_length"))
    )
    corpus_stats = term_stats.filter(col("word") == "")
    idf = log1p((corpus_stats.select("n").scalar() - col("n") + 0.5) / (col("n") + 0.5))
    idf_entries = term_stats.select(struct("word", idf).alias("entry"))
    relative_length = col("length") / corpus_stats.select("mean_length").scalar()
    scoring_cols = {
        "rarity": idf_entries.agg(map_from_entries(collect_list("entry"))).scalar(),
        "damping": BM25_K1 * (1 - BM25_B + BM25_B * relative_length),
        "searches": query_df.agg(
            collect_list(struct("search_text", "wanted"))
        ).scalar(),
    }

    def add_term_score(acc: Column, term: Column) -> Column:
        tf = col("length") - size(array_remove("words", term))
        return acc + col("rarity")[term] * (BM25_K1 + 1) * tf / (tf + col("damping"))

    matched_terms = array_intersect("wanted", "hits")
    return (
        tokenized.filter(size("hits") > 0)
        .withColumns(scoring_cols)
        .select("*", inline("searches"))
        .filter(size(matched_terms) > 0)
        .withColumn("score", aggregate(matched_terms, lit(0.0), add_term_score))
        .select("search_text", "id", "account", "date", "headline", "score")
    )
