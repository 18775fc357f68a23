"""Transform decoded posts into rows of the headline table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from newsdesk.functions.entities import entities_by_label
from newsdesk.functions.text import MARKER_WORDS, clean_headline
from newsdesk.operators.tagging import Tagger
from newsdesk.schemas import ENTITY_LABELS, HEADLINES

# Post columns that are renamed for storage, with their values unchanged.
STORED_COLUMN_NAMES = {
    "tcooutlinks": "links",
    "reply_count": "replies",
    "retweet_count": "retweets",
    "like_count": "likes",
    "quote_count": "quotes",
}


def enrich_posts(
    posts: DataFrame,
    tagger: Tagger,
    key: Sequence[str] = ("id",),
    marker_words: str = MARKER_WORDS,
) -> DataFrame:
    """Map each post to one row of the 18-column headline schema.

    Entities are extracted after the text is cleaned. Missing media is stored as the JSON text
    ``null``. ``key`` must uniquely identify a row of ``posts``.
    """
    cleaned = posts.withColumnsRenamed(STORED_COLUMN_NAMES).withColumns(
        {
            "headline": clean_headline(col("rendered_content"), marker_words),
            "media": coalesce("media", lit("null")),
        }
    )
    keep_cols = [
        name for name in cleaned.columns if name in HEADLINES.columns or name in key
    ]
    return with_entity_lists(cleaned.select(*keep_cols), tagger, key).select(
        *HEADLINES.columns
    )


def with_entity_lists(
    df: DataFrame, tagger: Tagger, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Add or replace the seven entity lists with the entities ``tagger`` finds in ``headline``."""
    tagged = tagger.tag(df.drop(*ENTITY_LABELS), key)
    return tagged.withColumns(entities_by_label("entities")).drop("entities")
