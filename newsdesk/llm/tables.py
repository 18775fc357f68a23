"""Table schemas for a training corpus. All columns are nullable and rows may be duplicated."""

from newsdesk.schemas import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = TableSpec("benchmark", {"item_id": "bigint", "text": "string"})
EMBEDDINGS = TableSpec(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
