"""Synthetic test documents, including the edge cases that every operator must handle."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *[
        "row",
        "row_key",
        "shard",
        "salt",
        "key_hash",
        "n_pieces",
        "count",
        "verdict",
        "strength",
    ],
    *[
        "draw",
        "posteriors",
        "rate",
        "size",
        "rank",
        "range",
        "own",
        "text_id",
        "digest",
        "payload",
    ],
)


def generate_text(seed, n_words, vocabulary=5000):
    """Generate text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    words = [
        _make_word(rng.randrange(vocabulary)) + rng.choice(separators)
        for _ in range(n_words)
    ]
    return "".join(words).rstrip(" ,.\n") + "."


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with nulls, empty, very long and non-Latin texts, and duplicate ids and rows."""
    base_text = generate_text("plain", 80)
    long_text = generate_text("long", 30_000)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, "one"),
        (904, "ONE"),
        (905, base_text),
        (905, base_text),
        (905, generate_text("tie", 70)),
        (906, "  " + base_text.upper().replace(" ", " \t")),
        (907, base_text.replace(" ", "\r\n")),
        (908, long_text),
        (909, apply_random_edits(long_text, 1, 40)),
        (
            910,
            "x" * 5000
            + " nul\0byte é́ 😀 日本語のテキスト no\xa0break <|endoftext|> Ωmega",
        ),
        (911, "again " * 300),
        (912, "again " * 40),
        (None, base_text),
        (None, generate_text("nameless", 60)),
        (None, None),
        (-(2**63), generate_text("least", 55)),
        (2**63 - 1, generate_text("least", 55)),
    ]


def documents(spark, rows):
    """Build a multi-partition ``doc_id, text`` DataFrame with extra, conflicting column names."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return add_conflicting_columns(spark.createDataFrame(table).repartition(3))


def add_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def _make_word(number):
    return "".join(
        "ba de fi go ku la me ni po ru".split()[int(digit)] for digit in str(number)
    )
