"""Report entry points for a dataset directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsdesk.operators.outlets import join_outlets
from newsdesk.operators.tagging import Gazetteer
from newsdesk.reports import (
    audits,
    citations,
    content,
    engagement,
    entities,
    estimates,
    gazetteer,
    names,
    network,
    polling,
    search,
    stories,
    volume,
)
from newsdesk.schemas import (
    ANNOTATED_HEADLINES,
    FETCHED_POSTS,
    GAZETTEER,
    HEADLINES,
    LANDED_POSTS,
    LEGACY_HEADLINES,
    OUTLETS,
)
from newsdesk.sources.dataset import (
    read_headlines_covering_day,
    read_table,
    repartition_small_input,
)

REPORT_DAY = date(2024, 4, 8)
SEARCH_TERMS = ("storm", "vaccin", "coalitie")
SEARCHES = ("storm dijk", "Coalitie akkoord begroting", "patiënt wachtlijst")


def daily_country_report(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY, zone: str = "UTC"
) -> DataFrame:
    """Count the headlines published on one day per outlet country."""
    headlines = read_headlines_covering_day(spark, data_dir, day, zone)
    return volume.daily_country_report(
        headlines, read_table(spark, data_dir, OUTLETS), day, zone
    )


def published_on(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    zone: str = volume.LOCAL_ZONE,
) -> DataFrame:
    """List the headlines of one local day with their outlet (null for unlisted accounts)."""
    headlines = volume.filter_by_publication_day(
        read_headlines_covering_day(spark, data_dir, day, zone), day, zone
    )
    outlets = read_table(spark, data_dir, OUTLETS)
    enriched = join_outlets(headlines, outlets, "outlet", "country", how="left")
    return enriched.select("id", "date", "account", "outlet", "country", "headline")


def count_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored headlines per outlet country."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return volume.count_by_country(headlines, read_table(spark, data_dir, OUTLETS))


def daily_country_history(
    spark: SparkSession, data_dir: str, zone: str = volume.LOCAL_ZONE
) -> DataFrame:
    """Count headlines per country and local day, with a rolling seven-day total."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return volume.daily_country_history(
        headlines, read_table(spark, data_dir, OUTLETS), zone
    )


def outlet_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outlets and headlines by country, category and importance, with subtotals."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return volume.outlet_volume_rollup(headlines, read_table(spark, data_dir, OUTLETS))


def publishing_rhythm(
    spark: SparkSession, data_dir: str, zone: str = volume.LOCAL_ZONE
) -> DataFrame:
    """Compute each outlet category's headline distribution by local weekday and hour."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return volume.publishing_rhythm(
        headlines, read_table(spark, data_dir, OUTLETS), zone
    )


def newest_headline_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored headline for each account."""
    return volume.newest_headline_per_account(read_table(spark, data_dir, HEADLINES))


def unlisted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored accounts with no matching outlet, which all country reports exclude."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return volume.unlisted_accounts(headlines, read_table(spark, data_dir, OUTLETS))


def account_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlets whose posts have stopped arriving or never arrived."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return volume.account_freshness(headlines, read_table(spark, data_dir, OUTLETS))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetched posts with nulls in required columns."""
    return polling.check_required_fields(read_table(spark, data_dir, FETCHED_POSTS))


def duplicate_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post ids duplicated within a polling cycle."""
    return polling.duplicate_post_ids(read_table(spark, data_dir, FETCHED_POSTS))


def split_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell fetched posts that are stored already from new ones."""
    fetched = read_table(spark, data_dir, FETCHED_POSTS)
    return polling.split_known_ids(fetched, read_table(spark, data_dir, HEADLINES))


def new_posts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by counting new posts per stored account and in total."""
    fetched = read_table(spark, data_dir, FETCHED_POSTS)
    return polling.new_posts_per_account(
        fetched, read_table(spark, data_dir, HEADLINES)
    )


def posts_missed_by_polling(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unstored posts that polling misses by stopping at the first stale post."""
    fetched = read_table(spark, data_dir, FETCHED_POSTS)
    return polling.posts_missed_by_polling(
        fetched, read_table(spark, data_dir, HEADLINES)
    )


def fetch_lag_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from publication to first fetch for each account."""
    return polling.fetch_lag_by_account(read_table(spark, data_dir, FETCHED_POSTS))


def landing_quality_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, first-seen and duplicate lines per cycle and account."""
    return polling.landing_quality_by_cycle(
        repartition_small_input(read_table(spark, data_dir, LANDED_POSTS))
    )


def reconcile_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether an incremental load would insert each landed line, or why it would not."""
    lines = repartition_small_input(read_table(spark, data_dir, LANDED_POSTS))
    headlines = read_table(spark, data_dir, HEADLINES)
    return audits.reconcile_landed_lines(
        lines, headlines, read_table(spark, data_dir, OUTLETS)
    )


def edited_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose headline was edited after the first fetch."""
    return audits.edited_headlines(
        repartition_small_input(read_table(spark, data_dir, FETCHED_POSTS))
    )


def legacy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between the legacy and current headline tables before an import."""
    legacy = read_table(spark, data_dir, LEGACY_HEADLINES)
    return audits.legacy_conflicts(legacy, read_table(spark, data_dir, HEADLINES))


def cleaning_step_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts changed and characters removed by each cleaning step."""
    return polling.cleaning_step_effects(
        repartition_small_input(read_table(spark, data_dir, FETCHED_POSTS))
    )


def marker_damage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that are partially removed when editorial markers are stripped."""
    return polling.marker_damage_audit(
        repartition_small_input(read_table(spark, data_dir, FETCHED_POSTS))
    )


def top_entities_by_country_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most covered entities of each type per country and week."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return entities.top_entities_by_country_week(
        headlines, read_table(spark, data_dir, OUTLETS)
    )


def trending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's top ten entities by coverage increase over the preceding week."""
    return entities.trending_entities(read_table(spark, data_dir, HEADLINES))


def entity_coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each entity's coverage and report which outlet led and by how much."""
    return entities.entity_coverage_spells(read_table(spark, data_dir, HEADLINES))


def gazetteer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored entities mentioned by multiple accounts but missing from the gazetteer."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return gazetteer.gazetteer_gaps(headlines, read_table(spark, data_dir, GAZETTEER))


def evaluate_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate gazetteer tagging against manual annotations, per label."""
    index = Gazetteer.index(read_table(spark, data_dir, GAZETTEER))
    return gazetteer.evaluate_gazetteer(
        read_table(spark, data_dir, ANNOTATED_HEADLINES), index
    )


def engagement_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each outlet's monthly engagement and rank it within its country."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return engagement.engagement_by_outlet(
        headlines, read_table(spark, data_dir, OUTLETS)
    )


def top_headlines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three headlines by engagement per country and day."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return engagement.top_headlines_by_day(
        headlines, read_table(spark, data_dir, OUTLETS)
    )


def engagement_by_media_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the likes of posts with photos, videos or no media, per outlet category."""
    headlines = repartition_small_input(read_table(spark, data_dir, HEADLINES))
    return engagement.engagement_by_media_type(
        headlines, read_table(spark, data_dir, OUTLETS)
    )


def entity_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's likes with the baseline of the outlets that mention it."""
    return engagement.entity_engagement(read_table(spark, data_dir, HEADLINES))


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize threads in which outlets cover a story across multiple posts."""
    return engagement.thread_summary(read_table(spark, data_dir, FETCHED_POSTS))


def top_hashtags_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's twenty most used hashtags."""
    return content.top_hashtags_by_week(read_table(spark, data_dir, HEADLINES))


def keyword_share_by_week(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Compute the share of headlines that mention the search terms per country and week."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return content.keyword_share_by_week(
        headlines, read_table(spark, data_dir, OUTLETS), terms
    )


def syndicated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headlines syndicated across multiple outlets and identify the first publisher."""
    return content.syndicated_headlines(
        repartition_small_input(read_table(spark, data_dir, HEADLINES))
    )


def reposted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles posted more than once, and compare the first post with the reposts."""
    return content.reposted_links(read_table(spark, data_dir, HEADLINES))


def entity_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity pairs that co-occur in at least two headlines, with their lift."""
    return network.entity_co_mentions(read_table(spark, data_dir, HEADLINES))


def entity_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score entities by centrality in the co-mention graph."""
    return network.entity_centrality(read_table(spark, data_dir, HEADLINES))


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the entity co-mention graph."""
    return network.entity_communities(read_table(spark, data_dir, HEADLINES))


def outlet_agenda_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure similarity between outlets based on the entities they cover."""
    return network.outlet_agenda_similarity(read_table(spark, data_dir, HEADLINES))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster headlines across outlets into stories based on shared entities."""
    return stories.story_clusters(read_table(spark, data_dir, HEADLINES))


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct entities per outlet country and week."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return estimates.approx_distinct_entities(
        headlines, read_table(spark, data_dir, OUTLETS)
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement quantiles per country."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return estimates.approx_engagement_quantiles(
        headlines, read_table(spark, data_dir, OUTLETS)
    )


def approx_frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that account for at least 0.1% of all mentions, with estimated counts."""
    return estimates.approx_frequent_entities(read_table(spark, data_dir, HEADLINES))


def search_headlines(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCHES
) -> DataFrame:
    """Run a full-text headline search for each query in ``terms`` and score the matches."""
    return search.search_headlines(
        repartition_small_input(read_table(spark, data_dir, HEADLINES)), terms
    )


def unify_entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map entity spelling and label variants to a canonical form and combine their counts."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return names.unify_entity_names(headlines, read_table(spark, data_dir, GAZETTEER))


def outlet_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mentions and reposts between accounts, within and across countries."""
    fetched = repartition_small_input(read_table(spark, data_dir, FETCHED_POSTS))
    return citations.outlet_citations(fetched, read_table(spark, data_dir, OUTLETS))


def distinctive_words_by_outlet(
    spark: SparkSession,
    data_dir: str,
    min_headlines: int = 3,
    min_score: float = content.MIN_KEYNESS_SCORE,
) -> DataFrame:
    """Find the words that each account uses at a markedly higher rate than other accounts."""
    headlines = repartition_small_input(read_table(spark, data_dir, HEADLINES))
    return content.distinctive_words(headlines, min_headlines, min_score)
