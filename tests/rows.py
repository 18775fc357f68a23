"""Helpers for building small test DataFrames. All posts, outlets and names are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsdesk.schemas import ENTITY_LABELS

BASE_TIMESTAMP = datetime(2024, 4, 8, tzinfo=timezone.utc)


def make_timestamp(**offset):
    return BASE_TIMESTAMP + timedelta(**offset)


def make_df(spark, spec, rows):
    """Build a DataFrame with the schema of ``spec``, filling missing columns with null."""
    return table(
        spark, spec.ddl, [[row.get(column) for column in spec.columns] for row in rows]
    )


def table(spark, ddl, rows):
    """Build a DataFrame from tuples via Arrow, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_dicts(df):
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_scanned_rows(df):
    """Execute ``df`` and count the rows output by its file scans. The plan must have no shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def evaluate(spark, function, values, sql_type="string"):
    """Apply a column function to values, preserving their order."""
    df = table(spark, f"n int, value {sql_type}", list(enumerate(values)))
    results = collect_dicts(df.select("n", function(df["value"]).alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["n"])]


def headline(id, account="krant", date=BASE_TIMESTAMP, text="", **others):
    row = {
        "id": id,
        "account": account,
        "url": f"u{id}",
        "date": date,
        "headline": text,
    }
    return {**row, **dict.fromkeys(ENTITY_LABELS, []), **others}


def outlet(account, country="noord", importance="national", **others):
    row = {"account": account, "outlet": account.title(), "category": "daily"}
    return {**row, "importance": importance, "country": country, **others}


def payload(id, date=BASE_TIMESTAMP, text="tekst", **others):
    post = {
        "id": id,
        "url": f"u{id}",
        "date": date.isoformat() if isinstance(date, datetime) else date,
        "renderedContent": text,
        "tcooutlinks": [],
        "conversationId": 1,
        "media": None,
        **dict.fromkeys(["replyCount", "retweetCount", "likeCount", "quoteCount"], 0),
    }
    return json.dumps({**post, **others})


def make_landed_line(line_id, account, text, cycle_no=1):
    fetched_at = make_timestamp(hours=12, minutes=cycle_no)
    row = {
        "line_id": line_id,
        "account": account,
        "cycle_no": cycle_no,
        "fetched_at": fetched_at,
    }
    return {**row, "payload": text}


NAMED_ENTITIES = [
    {"surface": surface, "label": label, "lemma": lemma or surface}
    for surface, label, lemma in [
        ("Gent", "GPE", None),
        ("Den Haag", "GPE", None),
        ("Anna de Wit", "PERSON", None),
        ("Universiteit Gent", "ORG", None),
        ("Gentse Feesten", "EVENT", None),
        ("Belgen", "NORP", "Belg"),
        ("Noordzee", "LOC", None),
        ("Afsluitdijk", "FAC", None),
        ("maandag", "DATE", None),
    ]
]


def generate_annotated_examples(n_examples):
    """Generate headlines with entity spans for synthetic towns and people, plus edge cases."""
    rng = random.Random(1)

    def make_word(suffix=""):
        syllables = rng.choices(["ba", "lo", "mer", "stu", "kwi", "ren"], k=4)
        return "".join(syllables).title() + suffix

    def make_example(n):
        town = rng.choice(["Gent", *map(make_word, ["dam", "dam", "gem", "gem"])])
        prefix, name, label, suffix = rng.choice(
            [
                ("Brand in ", town, "GPE", " geblust"),
                ("😀 ", town, "GPE", " viert feest"),
                (
                    "Volgens ",
                    f"{make_word()} de {make_word('mans')}",
                    "PERSON",
                    ": geen nieuws",
                ),
            ]
        )
        span = {"start_pos": len(prefix), "end_pos": len(prefix + name), "label": label}
        return n, n % 4 == 0, prefix + name + suffix, [{**span, "lemma": name}]

    invalid_spans = [
        None,
        {"label": "GPE"},
        {"start_pos": 2, "end_pos": 99, "label": "GPE"},
    ]
    edge_cases = [
        (-1, False, "Gent", None),
        (-2, False, "geen", invalid_spans),
        (-3, True, "", []),
    ]
    rows = [*map(make_example, range(n_examples)), *edge_cases]
    return [
        dict(zip(["example_id", "held_out", "headline", "spans"], row)) for row in rows
    ]


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
