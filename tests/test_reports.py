"""Report tests on small synthetic datasets with hand-computed results, including boundary cases."""

import math

import pytest

from newsdesk.reports import queries
from newsdesk.schemas import ENTITY_LABELS
from tests.awkward import write_dataset
from tests.rows import (
    NAMED_ENTITIES,
    make_timestamp,
    headline,
    make_landed_line,
    outlet,
    payload,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, *query_args, **tables):
        return collect_sorted_tuples(
            query(spark, write_dataset(spark, tmp_path, tables), *query_args)
        )

    return run_report


def make_fetched_post(fetch_id, feed_pos, id, date=None, account="krant", **overrides):
    row = {
        "fetch_id": fetch_id,
        "feed_pos": feed_pos,
        "cycle_no": 1,
        "account": account,
    }
    return {
        **row,
        "fetched_at": make_timestamp(days=fetch_id),
        "id": id,
        "date": date,
        **overrides,
    }


def test_stories_cluster_transitively_on_two_shared_entities_within_six_hours(report):
    headlines = [
        headline(1, "a", make_timestamp(hours=1), persons=["A", "B"]),
        headline(
            2, "b", make_timestamp(hours=7), persons=["A", "B", "C"], places=["D"]
        ),
        headline(3, "b", make_timestamp(hours=13), persons=["C"], places=["D"]),
        headline(
            4,
            "c",
            make_timestamp(hours=19, microseconds=1),
            persons=["C"],
            places=["D"],
        ),
        headline(
            5, "c", make_timestamp(hours=1), persons=["A", "A", None], places=["B"]
        ),
        headline(6, "c", make_timestamp(hours=1), persons=None),
    ]
    singletons = [(id, id, 1, 1) for id in (4, 5, 6)]
    clustered = [(id, 1, 3, 2) for id in (1, 2, 3)]
    assert report(queries.story_clusters, headlines=headlines) == clustered + singletons


def test_coverage_session_allows_48_hour_gap_and_requires_two_accounts(report):
    second_start = make_timestamp(hours=97, microseconds=1)
    posts = [
        (1, "a", make_timestamp(microseconds=1)),
        (2, "a", make_timestamp(hours=1)),
        (3, "A", make_timestamp(hours=49)),
        (5, "c", second_start),
        (4, "d", second_start),
        (6, "a", make_timestamp(days=30)),
        (7, "a", make_timestamp(days=31)),
    ]
    headlines = [headline(*post, events=["X", "X"]) for post in posts]
    assert report(queries.entity_coverage_spells, headlines=headlines) == [
        (
            "events",
            "X",
            make_timestamp(microseconds=1),
            make_timestamp(hours=49),
            3,
            2,
            "a",
            49 * 3600 - 1,
        ),
        ("events", "X", second_start, second_start, 2, 2, "d", 0),
    ]


def test_trending_entities_use_seven_calendar_day_lookback_and_keep_top_ten(report):
    tied_names = [f"n{n}" for n in range(9)]
    headlines = [
        headline(1, date=make_timestamp(days=-7, microseconds=-1), persons=["a"]),
        headline(2, date=make_timestamp(days=-7), persons=["b", "c"]),
        headline(3, persons=["a", "b", "c", "once", "once"], places=tied_names),
        headline(
            4,
            date=make_timestamp(days=1, microseconds=-1),
            persons=["a", "b", "c"],
            places=tied_names,
        ),
        headline(5, persons=["c"]),
    ]
    ranked = [("persons", "c", 3, 1, 21 / 8), ("persons", "a", 2, 0, 2)]
    ranked += [("places", name, 2, 0, 2) for name in tied_names[:8]]
    expected = [
        (make_timestamp().date(), rank_no, *row)
        for rank_no, row in enumerate(ranked, start=1)
    ]
    assert report(queries.trending_entities, headlines=headlines) == expected


def test_account_is_stalled_when_inactivity_exceeds_one_day_and_longest_gap(report):
    day_seconds = 86_400
    ages_by_account = {
        "unlisted": [0],
        "day": [day_seconds + 0.5],
        "longer": [day_seconds + 1, day_seconds + 1],
        "slow": [2 * day_seconds, 4 * day_seconds],
        "slower": [2 * day_seconds + 1, 4 * day_seconds + 1],
    }
    posts = [
        (account, make_timestamp(seconds=-age))
        for account, ages in ages_by_account.items()
        for age in ages
    ]
    headlines = [headline(id, *post) for id, post in enumerate(posts)]
    outlets = map(outlet, ["day", "longer", "none", "slow", "slower"])
    actual = report(queries.account_freshness, headlines=headlines, outlets=outlets)
    assert [(account, *rest) for account, _, *rest in actual] == [
        ("day", day_seconds, None, "active"),
        ("longer", day_seconds + 1, 0, "stalled"),
        ("none", None, None, "never"),
        ("slow", 2 * day_seconds, 2 * day_seconds, "active"),
        ("slower", 2 * day_seconds + 1, 2 * day_seconds, "stalled"),
    ]


def test_post_is_missed_only_if_every_fetch_skips_it(report):
    posts = [
        make_fetched_post(1, 1, 10, make_timestamp()),
        make_fetched_post(1, 2, 11, make_timestamp(microseconds=-1)),
        *[make_fetched_post(1, 3, 12, make_timestamp(hours=1))] * 2,
        make_fetched_post(1, 4, 13, make_timestamp(hours=2)),
        make_fetched_post(2, 1, 13, make_timestamp(hours=2)),
        make_fetched_post(2, 2, 1, make_timestamp(days=-1)),
        make_fetched_post(2, 3, 12, make_timestamp(hours=-1)),
        make_fetched_post(2, 4, None, make_timestamp(hours=3)),
        make_fetched_post(3, 1, 14, make_timestamp(days=-1), account="Krant"),
    ]
    missed = report(
        queries.posts_missed_by_polling, fetched_posts=posts, headlines=[headline(1)]
    )
    assert missed == [
        ("krant", 11, make_timestamp(microseconds=-1), 1, "older_than_mark"),
        ("krant", 12, make_timestamp(hours=1), 2, "behind_stale_post"),
    ]


def test_reconciliation_assigns_exactly_one_outcome_per_line(report):
    payloads = [
        "{",
        payload(1),
        payload(2, make_timestamp(microseconds=-1)),
        payload(2),
        payload(2),
        payload(3),
    ]
    lines = [make_landed_line(n, "krant", text) for n, text in enumerate(payloads)]
    lines += [
        make_landed_line(7, "nieuw", payload(4)),
        make_landed_line(8, "nieuw", None),
    ]
    tables = {
        "landed_posts": lines,
        "headlines": [headline(1)],
        "outlets": [outlet("nieuw")],
    }
    assert report(queries.reconcile_landed_lines, **tables) == [
        ("krant", 6, 1, 0, 1, 2, 2),
        ("nieuw", 2, 1, 1, 0, 0, 0),
    ]


def test_edits_are_detected_on_cleaned_text(report):
    versions_by_id = {
        1: ["Storm", "Zware storm", None, "Storm"],
        2: ["Dijk https://t.example/a", "Dijk"],
    }
    posts = [
        make_fetched_post(fetch_id, id, id, rendered_content=text)
        for id, versions in versions_by_id.items()
        for fetch_id, text in enumerate(versions)
    ]
    assert report(queries.edited_headlines, fetched_posts=posts) == [
        (1, 2, "Storm", "Storm", make_timestamp(), make_timestamp(days=3))
    ]


def test_legacy_conflicts_compare_parsed_values(report):
    def make_legacy_row(id, **overrides):
        return headline(id, **{**dict.fromkeys(ENTITY_LABELS, "{}"), **overrides})

    legacy_rows = [
        make_legacy_row(1, persons='{"a",b}', likes=1),
        make_legacy_row(2, persons="{b,a}", likes=2),
        make_legacy_row(3, likes=3),
    ]
    stored_rows = [
        headline(1, persons=["a", "b"]),
        headline(2, persons=["a", "b"], likes=2, quotes=0),
    ]
    actual = report(
        queries.legacy_conflicts, legacy_headlines=legacy_rows, headlines=stored_rows
    )
    assert len(actual) == 17
    assert [row for row in actual if row[1:] != (2, 0, 0)] == [
        ("likes", 2, 1, 1),
        ("persons", 2, 1, 0),
        ("quotes", 2, 1, 0),
    ]


def test_search_scores_whole_words_case_insensitively(report):
    texts = ["Storm, STORM!", "stormen dijk storm stórm", "", "geen nieuws"]
    headlines = [headline(id, text=text) for id, text in enumerate(texts)]
    actual = report(
        queries.search_headlines, ["dijk Storm dijk", "?", "zon"], headlines=headlines
    )
    storm_idf = math.log(1 + 2.5 / 2.5)
    dijk_idf = math.log(1 + 3.5 / 1.5)
    assert [(row[1], row[-1]) for row in actual] == [
        (0, pytest.approx(storm_idf * 4.4 / 3.2)),
        (1, pytest.approx((storm_idf + dijk_idf) * 2.2 / 3.1)),
    ]


def test_entity_variants_are_merged_unless_gazetteer_is_ambiguous(report):
    entries = [("Belgen", "Belg"), ("Belg", "België"), ("A B", "x"), ("a-b", "y")]
    gazetteer = [
        {"surface": surface, "label": "DATE", "lemma": lemma}
        for surface, lemma in entries
    ]
    headlines = [
        headline(1, groups=["belgen", "BELGEN!"], persons=["belgen", "...", "A.B."]),
        headline(2, groups=["belgen", "Belg"], persons=["belgen"]),
    ]
    assert report(
        queries.unify_entity_names, headlines=headlines, gazetteer=gazetteer
    ) == [
        ("groups", "BELGEN!", 1, "belg", "groups", "belgen", 2),
        ("groups", "Belg", 1, "belgië", "groups", "Belg", 1),
        ("groups", "belgen", 2, "belg", "groups", "belgen", 2),
        ("persons", "A.B.", 1, "a b", "persons", "A.B.", 1),
        ("persons", "belgen", 2, "belg", "groups", "belgen", 2),
    ]


def test_only_nulls_in_required_fields_are_violations(report):
    blank_fields = {"url": "", "rendered_content": " "}
    rows = [
        make_fetched_post(1, 1, 1, make_timestamp(), **blank_fields),
        make_fetched_post(1, 2, 2, **blank_fields),
        *[make_fetched_post(1, 3, None)] * 2,
    ]
    assert report(queries.check_required_fields, fetched_posts=rows) == [
        (1, 2, "krant", 2, ["date"]),
        (1, 3, "krant", None, ["id", "url", "date", "rendered_content"]),
    ]


def test_duplicate_ids_are_detected_per_cycle(report):
    rows = [
        make_fetched_post(1, 1, 7, rendered_content="a"),
        make_fetched_post(1, 2, 7, rendered_content="A"),
    ]
    rows += [
        make_fetched_post(2, 1, 7, account="Krant"),
        make_fetched_post(2, 2, 8),
        make_fetched_post(3, 1, 8, cycle_no=2),
    ]
    rows += [make_fetched_post(4, 1, 9), make_fetched_post(4, 2, None)] * 2
    actual = report(queries.duplicate_post_ids, fetched_posts=rows)
    assert actual == [(1, 7, 3, 2, 2, 2), (1, 9, 2, 1, 1, 0)]


def test_known_ids_match_across_accounts_and_new_ids_are_flagged_per_fetch(report):
    rows = [
        *[make_fetched_post(1, 1, 1)] * 2,
        make_fetched_post(1, 2, 2),
        make_fetched_post(2, 1, 2),
        make_fetched_post(2, 2, None),
    ]
    assert report(
        queries.split_known_ids, fetched_posts=rows, headlines=[headline(1, "tv")]
    ) == [
        (1, 1, 1, "known", "tv"),
        (1, 2, 2, "new", None),
        (2, 1, 2, "new", None),
        (2, 2, None, "no_id", None),
    ]


def test_new_ids_are_counted_per_account_and_deduplicated_in_total(report):
    stored_rows = [
        headline(1, "krant"),
        headline(2, "tv"),
        headline(3, "stil", make_timestamp(days=-1)),
    ]
    posts = [
        (2, make_timestamp()),
        (7, make_timestamp()),
        (7, make_timestamp()),
        (None, make_timestamp()),
        (8, None),
        (9, make_timestamp(microseconds=-1)),
    ]
    rows = [make_fetched_post(1, n, *post) for n, post in enumerate(posts)]
    rows += [
        make_fetched_post(2, 1, 7, make_timestamp(), "tv"),
        make_fetched_post(2, 2, 6, make_timestamp(), "tv"),
    ]
    rows += [make_fetched_post(3, 1, 5, make_timestamp(), "unstored")]
    assert report(
        queries.new_posts_per_account, fetched_posts=rows, headlines=stored_rows
    ) == [
        ("krant", make_timestamp(), 4, 1, 2),
        ("stil", make_timestamp(days=-1), 0, 0, 2),
        ("tv", make_timestamp(), 2, 2, 2),
    ]


def test_newest_headline_uses_latest_date_then_highest_id(spark, tmp_path):
    rows = [
        headline(9, "a", make_timestamp(microseconds=-1)),
        headline(2, "a"),
        headline(1, "a", text="x"),
    ]
    data_dir = write_dataset(
        spark, tmp_path, {"headlines": [*rows, headline(3, "Z", text="z")]}
    )
    latest_df = queries.newest_headline_per_account(spark, data_dir)
    actual = [[*row.values()] for row in collect_dicts(latest_df)]
    assert actual == [
        ["Z", 3, make_timestamp(), "u3", "z"],
        ["a", 2, make_timestamp(), "u2", ""],
    ]


def test_daily_history_handles_dst_and_uses_six_calendar_day_lookback(report):
    dates = [
        make_timestamp(days=-9, hours=22),
        make_timestamp(days=-8, hours=22),
        make_timestamp(days=-2),
        make_timestamp(days=-2),
        make_timestamp(),
    ]
    rows = [headline(n, "ab"[n % 2], date) for n, date in enumerate(dates)] + [
        headline(9, "A")
    ]
    actual = report(
        queries.daily_country_history, headlines=rows, outlets=[*map(outlet, "ab")]
    )
    assert [(str(day), *counts) for day, _, *counts in actual] == [
        ("2024-03-30", 1, 1, 1),
        ("2024-04-01", 1, 1, 2),
        ("2024-04-06", 2, 2, 3),
        ("2024-04-08", 1, 1, 3),
    ]


def test_co_mentions_require_at_least_two_shared_headlines(report):
    rows = [headline(n, persons=["b", "b", None], events=["z"]) for n in range(2)]
    rows += [headline(2, persons=["b", "B"]), *map(headline, range(3, 6))]
    actual = report(queries.entity_co_mentions, headlines=rows)
    assert actual == [("events", "z", "persons", "b", 2, 2, 3, 2.0)]


def test_entity_likes_are_normalized_by_account_mean(report):
    posts = [
        ("a", 2),
        ("a", 2),
        ("a", 4),
        ("a", None),
        ("b", 50),
        ("b", 150),
        ("unliked", 0),
    ]
    rows = [
        headline(n, account, likes=likes, places=["Zee"] * 2)
        for n, (account, likes) in enumerate(posts)
    ]
    actual = report(
        queries.entity_engagement, headlines=[*rows, headline(9, "a", likes=0)]
    )
    assert actual == [
        ("places", "Zee", 5, 208, pytest.approx((1 + 1 + 2 + 0.5 + 1.5) / 5))
    ]


def test_outlets_with_equal_engagement_share_a_rank(report):
    max_int = 2**31 - 1
    april = make_timestamp().date().replace(day=1)
    rows = [
        headline(1, "a", likes=max_int),
        headline(2, "a", likes=max_int),
        headline(3, "a"),
    ]
    rows += [
        headline(4, "b", replies=max_int, quotes=max_int),
        headline(5, "c", retweets=1, likes=0),
    ]
    assert report(
        queries.engagement_by_outlet, headlines=rows, outlets=[*map(outlet, "abc")]
    ) == [
        (april, "a", "A", "noord", 3, 0, 0, 2 * max_int, 0, max_int, 1),
        (april, "b", "B", "noord", 1, max_int, 0, 0, max_int, None, 1),
        (april, "c", "C", "noord", 1, 0, 1, 0, 0, 0, 3),
    ]


def test_media_type_comes_from_first_media_item(report):
    photos = ['[{"type": "photo"}, {"type": "video"}]', *['[{"type": "photo"}]'] * 3]
    media = [*photos, None, "null", "[]", "[", "[1]"]
    likes = [1, 2, 5, 100, 3, None, None, None, None]
    rows = [headline(n, media=media[n], likes=likes[n]) for n in range(len(media))]
    assert report(
        queries.engagement_by_media_type, headlines=rows, outlets=[outlet("krant")]
    ) == [
        ("daily", "none", 3, 0, 3, 3),
        ("daily", "other", 2, 1, None, None),
        ("daily", "photo", 4, 5, 27, 3.5),
    ]


def test_thread_summary_uses_latest_fetch_of_each_post(report):
    posts = [
        (1, make_timestamp(), 1, 5),
        (2, None, 1, None),
        (3, make_timestamp(days=9), 1, 1),
        (1, make_timestamp(), 1, 8),
    ]
    posts += [
        (3, make_timestamp(), None, 1),
        (5, make_timestamp(hours=1), 4, 1),
        (6, make_timestamp(hours=2), 4, 1),
        (7, make_timestamp(), 7, 1),
    ]
    rows = [
        make_fetched_post(n, 1, id, date, conversation_id=thread_id, like_count=likes)
        for n, (id, date, thread_id, likes) in enumerate(posts)
    ]
    actual = report(queries.thread_summary, fetched_posts=rows)
    assert actual == [
        (1, 2, make_timestamp(), make_timestamp(), 8, True),
        (4, 2, make_timestamp(hours=1), make_timestamp(hours=2), 2, False),
    ]


def test_syndicated_headlines_require_four_words_and_two_accounts(report):
    rows = [
        headline(3, "b", make_timestamp(), "Dijk, breekt: bij GENT!"),
        headline(2, "a", make_timestamp(), "dijk breekt bij gent"),
        headline(1, "a", make_timestamp(hours=1), "Dijk  breekt-bij Gent"),
        *[headline(n, "c", make_timestamp(), "dijk bréékt bij gent") for n in (4, 5)],
        *[headline(n, str(n), make_timestamp(), "dijk breekt door") for n in (6, 7)],
    ]
    actual = report(queries.syndicated_headlines, headlines=rows)
    assert actual == [
        (
            "dijk breekt bij gent",
            3,
            2,
            2,
            "a",
            make_timestamp(),
            make_timestamp(hours=1),
        )
    ]


def test_reposted_links_exclude_first_post_from_repost_mean(report):
    rows = [
        headline(2, "a", make_timestamp(), "x", links=["l", "l", None], likes=90),
        headline(3, "a", make_timestamp(), "X", links=["l", "m", "L"], likes=None),
        headline(1, "b", make_timestamp(hours=1), "x", links=["l", "m", None], likes=4),
    ]
    actual = report(queries.reposted_links, headlines=rows)
    assert actual == [("l", 3, 2, 2, 2, 90, 4), ("m", 2, 2, 2, 3, None, 4)]


def test_gazetteer_gap_requires_two_accounts_and_no_entry_for_label(report):
    entities = {
        "locations": ["Gent", "Ee", "Ee"],
        "persons": ["Gent"],
        "groups": ["Belg", "Belgen"],
    }
    rows = [headline(1, "a", **entities, places=["Zee"]), headline(2, "A", **entities)]
    assert report(queries.gazetteer_gaps, headlines=rows, gazetteer=NAMED_ENTITIES) == [
        ("groups", "Belgen", 2, 2, True),
        ("locations", "Ee", 2, 2, False),
        ("persons", "Gent", 2, 2, True),
    ]


def test_first_occurrence_is_earliest_line_across_cycles_and_accounts(report):
    lines = [
        make_landed_line(1, "a", payload(7), cycle_no=2),
        make_landed_line(2, "b", payload(7)),
        make_landed_line(3, "b", None),
    ]
    lines += [
        make_landed_line(4, "b", payload(7, text="edited")),
        make_landed_line(5, "a", payload(8), cycle_no=2),
    ]
    actual = report(queries.landing_quality_by_cycle, landed_posts=lines)
    assert actual == [(1, "b", 3, 1, 1, 1), (2, "a", 2, 0, 1, 1)]


def test_marker_audit_reports_only_partially_stripped_words(report):
    texts = [
        "LIVE: Oliver [Liveblogs] @olivetti www.olive.example",
        "Oliver",
        "Oliver2 lilivevE",
    ]
    rows = [
        make_fetched_post(n, 1, n // 2, account=str(n), rendered_content=texts[n])
        for n in range(3)
    ]
    assert report(queries.marker_damage_audit, fetched_posts=rows) == [
        ("Liveblogs", "s", 1, 1),
        ("Oliver", "Or", 2, 3),
        ("lilivevE", "livE", 1, 1),
    ]


def test_citations_use_first_occurrence_and_ignore_urls_and_emails(report):
    posts = [
        (1, "a", None),
        (1, "a", "RT @b: zie @b, @@B en @a"),
        (1, "a", "@later"),
        (2, "a", " RT @b jo@c https://t.example/@d"),
        (3, "b", "RT @a_1 é@a@e"),
        (None, "b", "@a"),
    ]
    rows = [
        make_fetched_post(n, 1, id, None, account, rendered_content=text)
        for n, (id, account, text) in enumerate(posts)
    ]
    outlets = [outlet("a"), outlet("b", "zuid")]
    assert report(
        queries.outlet_citations, fetched_posts=rows * 2, outlets=outlets
    ) == [
        ("a", "B", "noord", None, 1, 0, 0),
        ("a", "b", "noord", "zuid", 2, 1, 1),
        ("b", "a", "zuid", "noord", 1, 0, 2),
        ("b", "a_1", "zuid", None, 1, 1, 0),
    ]


def test_distinctive_words_compare_document_frequency_to_account_share(report):
    account_rows = [
        headline(n, "a", text=f"Storm STORM de {'één' * (n < 2)}") for n in range(4)
    ]
    other_rows = [headline(n, "b", text="de" * (n < 5)) for n in range(4, 16)]
    expected_storm = ("a", "storm", 4, 0, 1, pytest.approx(8 * math.log(4)))
    expected_de = (
        "a",
        "de",
        4,
        1,
        1.25,
        pytest.approx(8 * math.log(3.2) + 2 * math.log(1 / 3.75)),
    )
    assert report(
        queries.distinctive_words_by_outlet, headlines=account_rows + other_rows
    ) == [expected_storm]
    assert report(
        queries.distinctive_words_by_outlet, 3, 0, headlines=account_rows + other_rows
    ) == [expected_de, expected_storm]
    assert (
        report(queries.distinctive_words_by_outlet, 1, 0, headlines=account_rows) == []
    )
