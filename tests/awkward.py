"""A small edge-case dataset with many ties, nulls, boundary timestamps and unusual strings.

All data, including the malformed lines and lists, is synthetic.
"""

import random
from datetime import timedelta, timezone

import pyarrow.parquet as pq

from newsdesk import schemas
from tests.rows import NAMED_ENTITIES, make_timestamp, make_df, outlet, payload

LARGE_ID_BASE = 2**62
MAX_INT = 2**31 - 1
ACCOUNTS = ["krant"] * 4 + ["Krant", "KRANT", "007", "_radio", "wereld", "los", "é tv"]
LEMMAS = ["Gent"] * 4 + [
    "gent",
    "",
    "a:b",
    "Den Haag",
    'q"\\{,}',
    "NULL",
    "😀",
    "～",
    None,
]
WORDS = [
    *[entity["surface"] for entity in NAMED_ENTITIES],
    *[
        "Den\N{NBSP}Haag",
        "Sint - Jan",
        "Universiteit",
        "STORMwind",
        "vaccin",
        "Oliver",
        "LIVEblog",
    ],
    *[
        "#Storm",
        "#storm#x",
        "a#b",
        "#İΣ",
        "#𝐀",
        "𝐀#b",
        "RT",
        "FAV",
        ":-)",
        ";D)",
        "@wie",
        "|",
    ],
    *[
        "[a b]",
        "[open",
        "https://t.example/x",
        "--x.example/a",
        "WWW.a",
        '"',
        ",",
        "\\",
        "😀",
    ],
    *[
        "\n",
        "\r\n",
        "\r",
        "\t",
        "\x0b",
        "\N{LINE SEPARATOR}",
        "\x85",
        "Premiums",
        "breakinglive",
    ],
]
TEXT_VARIANTS = [
    "Een twee, drie vier!",
    "een TWEE drie  vier",
    "één twee drie vier",
    "te kort",
    "",
]
MEDIA_JSON_SAMPLES = [
    *[
        None,
        "null",
        " null ",
        "[]",
        "[ ]",
        "{}",
        "3",
        '"photo"',
        "[",
        "[] x",
        "",
        '[{"type": 1}]',
    ],
    *[
        '[{"type": "photo"}, {}]',
        '[{"type": "Photo"}]',
        '[{"type": ""}]',
        '[[{"type": "x"}]]',
    ],
    *['{"type": "photo"}', '[{"type": "none"}]', "[null]", '[{"type": null}]'],
]
ARRAY_LITERALS = [
    *[None, "{}", "{a}", '{"a b",NULL,null,"NULL",""}', '{"\\"\\\\\\x"}', '{"a\nb"}'],
    "{é\N{NBSP}}",
    *["", "{", "{a,}", "{,}", "{a b}", '{"a"b}', "{{a}}", " {a}", "{a}\n", '{"a}', "a"],
]
OUTLET_CSV_HEADER = "outlet,outlet_id,account,category,importance,country\n"
OUTLET_CSV_FILES = {
    "a/1.csv": (
        OUTLET_CSV_HEADER
        + "'De, ''Krant''',1,krant,daily,national,zuid\r\n\r\nNieuw,x,nieuw,tv,local,z"
    ),
    "a/B.csv": OUTLET_CSV_HEADER
    + 'Eerder,-2,nieuw,tv,local,z,extra\n"Q",,q, tv ,local,z\n',
    "_b/.c.csv.gz": OUTLET_CSV_HEADER + "007,,007,daily,national,noord\n",
    "b/é+%41:[x].csv.bak": OUTLET_CSV_HEADER
    + "Los,99999999999999999999,los,tv,local,z\n",
    "b/twice.csv": OUTLET_CSV_HEADER + "Dubbel,1,dubbel,tv,local,z\n" * 2,
    "b/short.csv": OUTLET_CSV_HEADER + "Goed,1,goed,tv,local,z\nKort,1,kort\r\n,,,,,\n",
    "b/empty.csv": "",
    "c.csv/notes.txt": OUTLET_CSV_HEADER + "Nee,1,nee,tv,local,z\n",
    "b/UPPER.CSV": OUTLET_CSV_HEADER + "Nee,1,nee,tv,local,z\n",
}


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    choice = rng.choice

    def random_list(values, max_size):
        return rng.choices(values, k=rng.randint(0, max_size))

    def random_text():
        if rng.random() < 0.3:
            return choice(TEXT_VARIANTS)
        return choice([" ", " ", ""]).join(random_list(WORDS, 8))

    def random_count():
        return choice([None, 0, 0, 1, 2, 7, -3, MAX_INT])

    def random_timestamp(day_offsets):
        hours = choice([0, 1, 6, 12, 22, 23])
        minutes = choice([0, 0, 10, 20])
        return make_timestamp(
            days=choice(day_offsets),
            hours=hours,
            minutes=minutes,
            microseconds=choice([0, 0, 1, -1]),
        )

    def make_headline(headline_id, list_factory):
        return {
            "id": headline_id,
            "account": choice(ACCOUNTS),
            "url": choice(["", " u "]),
            "date": random_timestamp([-40, -9, -8, -7, -2, 0]),
            "headline": random_text(),
            "media": choice(MEDIA_JSON_SAMPLES),
            **{column: random_count() for column in schemas.COUNT_COLUMNS},
            **{column: list_factory() for column in schemas.LIST_COLUMNS},
        }

    def make_landed_post(line_id):
        date = random_timestamp([-50_000, -9, 0, 0, 1, 1, 2]).astimezone(
            timezone(timedelta(hours=-5))
        )
        media = choice([None, "null", 2.0, [{"b": 1, "a": "é"}]])
        valid_payload = payload(
            LARGE_ID_BASE + rng.randint(190, 260),
            date,
            random_text(),
            likeCount=random_count(),
            media=media,
        )
        invalid_payloads = [
            None,
            "",
            valid_payload[:40],
            valid_payload + "x",
            "{}",
            payload(1, "nu"),
            payload(None),
            payload("1"),
        ]
        cycle_no = choice([-1, 5, 7])
        return {
            "line_id": line_id,
            "account": choice([*ACCOUNTS, "nieuw", "ver"]),
            "cycle_no": cycle_no,
            "fetched_at": random_timestamp([{-1: 0, 5: 1, 7: 2}[cycle_no]]),
            "payload": (
                choice(invalid_payloads) if rng.random() < 0.2 else valid_payload
            ),
        }

    def generate_fetched_posts(fetch_id):
        account = choice([*ACCOUNTS, "nieuw"])
        cycle_no = choice([-1, 2, 3, 9])
        for feed_pos in range(1, rng.randint(2, 7)):
            post = {
                "id": LARGE_ID_BASE + rng.randint(180, 330),
                "url": "",
                "date": random_timestamp([-50_000, 0, 1, 1, 1, 2, 2, 3]),
                "rendered_content": random_text(),
                "tcooutlinks": random_list(LEMMAS, 2),
                "conversation_id": LARGE_ID_BASE + rng.randint(200, 215),
                "media": choice(MEDIA_JSON_SAMPLES),
                **{
                    name: random_count()
                    for name in schemas.POST_COLUMNS
                    if name.endswith("_count")
                },
            }
            row = {
                "fetch_id": fetch_id,
                "feed_pos": feed_pos,
                "cycle_no": choice([cycle_no] * 9 + [3]),
                "fetched_at": random_timestamp([2]),
                "account": choice([account] * 9 + ["krant"]),
                **{name: value for name, value in post.items() if rng.random() < 0.96},
            }
            yield from [row] * choice([1] * 14 + [2])

    def make_annotated_headline(example_id):
        annotations = [
            (0, 4, "GPE"),
            (0, 4, "ORG"),
            (None, 4, "GPE"),
            (0, 4, None),
            (3, 900, "LOC"),
        ]
        spans = [
            dict(zip(["start_pos", "end_pos", "label"], annotation))
            for annotation in random_list(annotations, 3)
        ]
        return {
            "example_id": example_id,
            "held_out": example_id % 4 == 0,
            "headline": choice(["Gent ", "😀 Gent", ""]) + random_text(),
            "spans": choice([None, spans, spans, [*spans, None]]),
        }

    def random_lemmas():
        return choice([None, [], [], random_list(LEMMAS, 1), random_list(LEMMAS, 3)])

    person_names = [f"naam {n}" for n in range(70)]
    headlines = [make_headline(LARGE_ID_BASE + n, random_lemmas) for n in range(200)]
    headlines += [
        {
            **make_headline(-n, random_lemmas),
            "persons": person_names[n:],
            "headline": "Gent en Den Haag " * 900,
        }
        for n in range(3)
    ]
    headlines.append(
        {
            **make_headline(7, random_lemmas),
            "account": "oud",
            "date": make_timestamp(days=-30_000),
        }
    )
    extra_entities = [
        ("Sint-Jan", "GPE", "b"),
        ("Sint - Jan", "ORG", "a"),
        (" ", "GPE", "leeg"),
    ]
    return {
        "headlines": headlines,
        "legacy_headlines": [
            make_headline(LARGE_ID_BASE + n, lambda: choice(ARRAY_LITERALS))
            for n in range(190, 240)
        ],
        "landed_posts": [make_landed_post(n) for n in range(200)],
        "fetched_posts": [row for n in range(60) for row in generate_fetched_posts(n)],
        "annotated_headlines": [make_annotated_headline(n) for n in range(60)],
        "gazetteer": NAMED_ENTITIES
        + [dict(zip(schemas.GAZETTEER.columns, entity)) for entity in extra_entities],
        "outlet_files": [
            {"path": path, "content": content}
            for path, content in OUTLET_CSV_FILES.items()
        ],
        "outlets": [
            *map(outlet, ["krant", "007", "nieuw", "stil", "oud"]),
            outlet("Krant", "Noord", category="tv"),
            outlet("_radio", "zuid", "International"),
            outlet("wereld", "zuid", "international"),
            outlet("ver", "west", "international"),
        ],
    }


def write_dataset(spark, output_dir, tables):
    for name, rows in tables.items():
        spec = getattr(schemas, name.upper())
        pq.write_table(
            make_df(spark, spec, rows).toArrow(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
