"""Schemas, keys and required columns for the tables that the library reads and writes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns with their SQL types, and key and not-null constraints.

    ``day_of`` names the timestamp column whose UTC day partitions the stored table, if any.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    day_of: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def named(self, name: str) -> TableSpec:
        return replace(self, name=name)


# Maps each of a headline's seven entity array columns to the tagger's entity label.
ENTITY_LABELS = {
    "locations": "GPE",
    "persons": "PERSON",
    "organisations": "ORG",
    "events": "EVENT",
    "groups": "NORP",
    "places": "LOC",
    "objects": "FAC",
}
LIST_COLUMNS = ("links", *ENTITY_LABELS)
COUNT_COLUMNS = ("replies", "retweets", "likes", "quotes")

# Maps each required key in a post's JSON object to its decoded column name and type.
POST_KEYS = {
    "id": ("id", "bigint"),
    "url": ("url", "string"),
    "date": ("date", "timestamp"),
    "renderedContent": ("rendered_content", "string"),
    "tcooutlinks": ("tcooutlinks", "array<string>"),
    "conversationId": ("conversation_id", "bigint"),
    "media": ("media", "string"),
    "replyCount": ("reply_count", "int"),
    "retweetCount": ("retweet_count", "int"),
    "likeCount": ("like_count", "int"),
    "quoteCount": ("quote_count", "int"),
}
POST_COLUMNS = dict(POST_KEYS.values())
REQUIRED_POST_COLUMNS = ("id", "url", "date", "rendered_content")

HEADLINES = TableSpec(
    "headlines",
    {
        "id": "bigint",
        "account": "string",
        "url": "string",
        "date": "timestamp",
        "headline": "string",
        "links": "array<string>",
        "media": "string",
        **dict.fromkeys(COUNT_COLUMNS, "int"),
        **dict.fromkeys(ENTITY_LABELS, "array<string>"),
    },
    key=("id",),
    required=("id", "account", "url", "date", "headline"),
    day_of="date",
)

# Relational database schema for headlines: array columns are serialized as strings.
LEGACY_HEADLINES = replace(
    HEADLINES,
    name="legacy_headlines",
    columns={**HEADLINES.columns, **dict.fromkeys(LIST_COLUMNS, "string")},
)

OUTLETS = TableSpec(
    "outlets",
    {
        "outlet": "string",
        "outlet_id": "bigint",
        "account": "string",
        "category": "string",
        "importance": "string",
        "country": "string",
    },
    key=("account",),
    required=("outlet", "account", "category", "importance", "country"),
)

OUTLET_FILES = TableSpec(
    "outlet_files", {"path": "string", "content": "string"}, key=("path",)
)

LANDED_POSTS = TableSpec(
    "landed_posts",
    {
        "line_id": "bigint",
        "account": "string",
        "cycle_no": "int",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    key=("line_id",),
)

# Extra sort column for lines whose ids do not increase in arrival order.
LANDING_ORDER = "landing_order"

QUARANTINE = TableSpec(
    "quarantine",
    {"line_id": "bigint", "account": "string", "reason": "string", "payload": "string"},
    key=("line_id",),
)

FETCHED_POSTS = TableSpec(
    "fetched_posts",
    {
        "fetch_id": "bigint",
        "feed_pos": "int",
        "cycle_no": "int",
        "fetched_at": "timestamp",
        "account": "string",
        **POST_COLUMNS,
    },
)

GAZETTEER = TableSpec(
    "gazetteer",
    {"surface": "string", "label": "string", "lemma": "string"},
    key=("surface",),
)

ANNOTATED_HEADLINES = TableSpec(
    "annotated_headlines",
    {
        "example_id": "bigint",
        "held_out": "boolean",
        "headline": "string",
        "spans": "array<struct<start_pos:int,end_pos:int,label:string,lemma:string>>",
    },
    key=("example_id",),
)
