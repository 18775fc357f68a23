import json
from decimal import Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st

from newsdesk.operators.decode import (
    get_accepted_posts,
    decode_lines,
    get_rejected_lines,
)
from newsdesk.schemas import LANDED_POSTS
from tests.rows import (
    make_timestamp,
    make_df,
    make_landed_line,
    payload,
    collect_dicts,
    collect_sorted_tuples,
)

VALID_PAYLOAD = payload(1)


def make_payload_with_raw_value(key, raw_json):
    """Append ``key`` with a raw JSON value to a valid payload, even if the key already exists."""
    return f'{VALID_PAYLOAD[:-1]}, "{key}": {raw_json}}}'


# Synthetic payloads by expected rejection reason. Those under None look malformed but are valid.
PAYLOADS_BY_VERDICT = {
    "bad_json": [
        *[
            None,
            "",
            " ",
            "null",
            "3",
            '"x"',
            "[]",
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
            "\N{BOM}" + VALID_PAYLOAD,
        ],
        *[
            VALID_PAYLOAD + suffix
            for suffix in (
                "x",
                ",",
                ",1",
                "]",
                ",1]",
                "}",
                VALID_PAYLOAD,
                "," + VALID_PAYLOAD,
                "\x0b",
            )
        ],
        VALID_PAYLOAD.replace('"', "'"),
        *[
            make_payload_with_raw_value("extra", text)
            for text in ("NaN", "01", "+1", "1.", '"\t"', r'"\x"', "[1,]")
        ],
    ],
    "missing_key": [
        "{}",
        VALID_PAYLOAD.replace("likeCount", "likecount"),
        json.dumps({"post": json.loads(VALID_PAYLOAD)}),
        payload(None, "nu").replace("media", "medium"),
    ],
    "bad_date": [
        payload(None, date) for date in (None, "", 20240408, "2024-02-30T00:00:00Z")
    ]
    + [payload(1, [make_timestamp().isoformat()])],
    "null_required": [payload(None), payload("x", url=None), payload(1, text=None)]
    + [make_payload_with_raw_value("id", "null")],
    "bad_type": [
        *[
            make_payload_with_raw_value("id", text)
            for text in ('"1"', "1.0", "1e2", "true", "[1]", str(2**63))
        ],
        *[
            make_payload_with_raw_value("likeCount", text)
            for text in ('"1"', "0.0", str(2**31), str(-(2**31) - 1))
        ],
        *[
            make_payload_with_raw_value("tcooutlinks", text)
            for text in ('"a"', "[1]", '["a", 1]', '[["a"]]', "{}")
        ],
        *[payload(1, url=1), payload(1, text={}), payload(1, conversationId=10**50)],
    ],
    None: [
        f" \t{VALID_PAYLOAD}\r\n",
        VALID_PAYLOAD.replace('"id"', r'"\u0069d"'),
        '{"id": "first", "likeCount": {}, ' + VALID_PAYLOAD[1:],
        make_payload_with_raw_value("extra", '{"id": "x", "id": 1e400}'),
        make_payload_with_raw_value("likeCount", "-0"),
        payload(-(2**63), likeCount=2**31 - 1, replyCount=None, conversationId=None),
        *[payload(1, tcooutlinks=links) for links in (None, [None], ["a", None])],
    ],
}


def decode(spark, payloads):
    lines = [
        make_landed_line(line_id, "krant", text)
        for line_id, text in enumerate(payloads)
    ]
    return decode_lines(make_df(spark, LANDED_POSTS, lines))


def test_assigns_first_matching_rejection_reason(spark):
    cases = [
        (text, reason)
        for reason, texts in PAYLOADS_BY_VERDICT.items()
        for text in texts
    ]
    decoded = decode(spark, [text for text, _ in cases])
    expected_rejects = [
        (n, reason, text) for n, (text, reason) in enumerate(cases) if reason
    ]
    assert (
        collect_sorted_tuples(
            get_rejected_lines(decoded), "line_id", "reason", "payload"
        )
        == expected_rejects
    )
    assert get_accepted_posts(decoded).count() == len(PAYLOADS_BY_VERDICT[None])


def test_values_are_decoded_exactly(spark):
    text = ' "é😀"\n\\ '
    post = payload(
        2**63 - 1,
        "2024-04-07T19:00:00.000001-05:00",
        text,
        tcooutlinks=["b", None, "b"],
        conversationId=2**53 + 1,
        likeCount=None,
        replyCount=1,
        retweetCount=2,
        quoteCount=3,
        account="not the polled one",
    )
    assert collect_dicts(get_accepted_posts(decode(spark, [post]))) == [
        {
            "line_id": 0,
            "cycle_no": 1,
            "account": "krant",
            "id": 2**63 - 1,
            "url": f"u{2**63 - 1}",
            "date": make_timestamp(microseconds=1),
            "rendered_content": text,
            "tcooutlinks": ["b", None, "b"],
            "conversation_id": 2**53 + 1,
            "media": None,
            "reply_count": 1,
            "retweet_count": 2,
            "like_count": None,
            "quote_count": 3,
        }
    ]


def test_media_preserves_any_json_value(spark):
    texts = [
        '"null"',
        r'"a\"b"',
        "2.0",
        "false",
        "[]",
        str(10**40),
        '[{"z":null,"a":[1.5,"é"]}]',
    ]
    posts = get_accepted_posts(
        decode(spark, [make_payload_with_raw_value("media", text) for text in texts])
    )
    assert collect_sorted_tuples(posts, "line_id", "media") == list(enumerate(texts))


def test_media_preserves_numbers_not_representable_as_doubles(spark):
    texts = ["9007199254740993.0", "0.12345678901234567890123", "1e400", "-1E-400"]
    texts.append(
        r'[{"a 1.5 \"2\"":-0.10,"b":[7,"-3e9\\",true,1.00000000000000000001]}]'
    )
    posts = get_accepted_posts(
        decode(spark, [make_payload_with_raw_value("media", text) for text in texts])
    )
    assert collect_sorted_tuples(posts, "line_id", "media") == list(enumerate(texts))


def containers(values):
    members = st.dictionaries(
        st.sampled_from(["w", "type", "1.5", "media"]), values, max_size=3
    )
    objects = members.map(
        lambda fields: ", ".join(f'"{key}": {fields[key]}' for key in fields)
    )
    arrays = st.lists(values, max_size=4).map(" ,".join)
    return objects.map("{{{}}}".format) | arrays.map("[{}]".format)


JSON_NUMBER_PATTERN = r"-?(0|[1-9][0-9]{0,44})(\.[0-9]{1,25})?([eE][+-]?[0-9]{1,3})?"
NON_NUMERIC_SCALARS = (st.none() | st.booleans() | st.text('a1.e-"\\ \né😀')).map(
    json.dumps
)
JSON_TEXTS = st.recursive(
    st.from_regex(JSON_NUMBER_PATTERN, fullmatch=True) | NON_NUMERIC_SCALARS, containers
)


@settings(max_examples=3)
@given(st.lists(JSON_TEXTS, min_size=60))
@example(
    ['[{"w":9007199254740993.0},{"w":"auto"}]', '[1e400,"x"]', f"[{10**45 + 1},[]]"]
)
def test_media_round_trips_nested_and_mixed_type_json(spark, texts):
    posts = get_accepted_posts(
        decode(spark, [make_payload_with_raw_value("media", text) for text in texts])
    )
    actual = [
        media or "null" for _, media in collect_sorted_tuples(posts, "line_id", "media")
    ]
    parse_lossless = json.JSONDecoder(parse_float=Decimal).decode
    assert [*map(parse_lossless, actual)] == [*map(parse_lossless, texts)]
