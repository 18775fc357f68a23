"""Entity resolution across the stored spelling and label variants of a name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    struct,
    when,
)

from newsdesk.functions.text import lowercase_words
from newsdesk.operators.lookup import Lookup, hint_shuffle_join
from newsdesk.operators.mentions import explode_mentions

_ENTITY_KEY = ["kind", "lemma"]


def unify_entity_names(headlines: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Assign each entity the ``name_key`` and canonical form shared by all of its variants.

    The key is the lemma's lowercased words or, if the gazetteer maps those words to a single lemma,
    the normalized form of that lemma. The canonical form is the variant in the most headlines, and
    ``n_name_headlines`` counts headlines with any variant. Lemmas with no words are excluded.
    """
    aliases = (
        gazetteer.groupBy(_normalize_name("surface").alias("form"))
        .agg(
            F.min(_normalize_name("lemma")).alias("listed"),
            F.max(_normalize_name("lemma")).alias("other"),
        )
        .filter("listed = other AND listed != ''")
        .drop("other")
    )
    mentions = explode_mentions(headlines, "id")
    counts = mentions.groupBy(*_ENTITY_KEY).agg(count("*").alias("n_headlines"))
    entities = Lookup.of(
        Lookup.of(aliases)
        .join_to(counts.withColumn("form", _normalize_name("lemma")), ["form"], "left")
        .withColumn("name_key", when(col("form") != "", coalesce("listed", "form")))
        .select(*_ENTITY_KEY, "n_headlines", "name_key")
    )
    variants = entities.rows.dropna(subset="name_key")
    coverage = (
        entities.join_to(mentions, _ENTITY_KEY, sizes=entities.rows.drop("name_key"))
        .groupBy("name_key")
        .agg(count_distinct("id").alias("n_name_headlines"))
    )
    top_variant = F.min(struct(-col("n_headlines"), *_ENTITY_KEY))
    canonical_names = variants.groupBy("name_key").agg(
        *[top_variant[field].alias(f"main_{field}") for field in _ENTITY_KEY]
    )
    resolved = Lookup.of(
        canonical_names.join(hint_shuffle_join(coverage), "name_key")
    ).join_to(variants, ["name_key"])
    return resolved.select(
        *variants.columns, "main_kind", "main_lemma", "n_name_headlines"
    )


def _normalize_name(column: str) -> Column:
    return array_join(lowercase_words(col(column)), " ")
