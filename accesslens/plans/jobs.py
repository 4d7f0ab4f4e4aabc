"""One entry point per named query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder of Parquet tables named after their contents
(``access_events``, ``log_lines``, ``board_posts``, ``listing_pages``,
``geo_ranges``, ``traffic_rules``).  Each job reads what it needs and
returns a lazy DataFrame; jobs whose purpose is to store something write
it under the session's shared folder and return what was stored, read
back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import blocklist as B
from accesslens.operators import classify as C
from accesslens.operators import clients as CL
from accesslens.operators import enrich as E
from accesslens.operators import geo as G
from accesslens.operators import graph as GR
from accesslens.operators import intrusion as IN
from accesslens.operators import models as M
from accesslens.operators import parse as PA
from accesslens.operators import posts as P
from accesslens.operators import pseudonyms as PS
from accesslens.operators import reading as RD
from accesslens.operators import reports as R
from accesslens.operators import rulechange as RC
from accesslens.operators import sketches as S
from accesslens.plans import inputs as I
from accesslens.plans import weekly as W
from accesslens.plans.rundate import arrival_date, run_date
from accesslens.session import new_run_dir, shared_dir, store
from accesslens.sources import history as H
from accesslens.sources.events import read_events, write_events
from accesslens.sources import logs as LG
from accesslens.sources import reports as RS
from accesslens.sources import tables


# ---------------------------------------------------------- requests, labels

def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.requests(spark, tables_dir)


def located_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = tables.access_events(spark, tables_dir)
    return C.located(events).select("doc_id", *C.REQUEST_COLUMNS)


def search_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.search_traffic(I.requests(spark, tables_dir), I.rules(spark, tables_dir))


def hack_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.hack(spark, tables_dir)


def user_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.user_traffic(I.requests(spark, tables_dir), I.rules(spark, tables_dir))


def classify_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.classified(spark, tables_dir)


def classify_exclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.classified(spark, tables_dir, exclusive=True)


def label_overlap_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.label_overlap(I.requests(spark, tables_dir), I.rules(spark, tables_dir))


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rule_hit_counts(I.requests(spark, tables_dir), I.rules(spark, tables_dir))


# ------------------------------------------------------------ traffic reports

def country_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_traffic(tables.access_events(spark, tables_dir))


def class_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.class_totals(I.classified(spark, tables_dir))


def top_attack_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_attack_agents(I.classified(spark, tables_dir), 10)


def top_user_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_user_countries(I.classified(spark, tables_dir), 10)


def os_share_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.os_share_by_class(I.classified(spark, tables_dir))


def traffic_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.traffic_by_hour(I.classified(spark, tables_dir))


def traffic_spike_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.traffic_spike_hours(R.traffic_by_hour(I.classified(spark, tables_dir)))


def daily_country_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_country_class(I.classified(spark, tables_dir))


def top_attack_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_attack_ips(I.hack(spark, tables_dir), 10)


def attack_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.attack_paths(I.hack(spark, tables_dir), 20)


# --------------------------------------------------------------- post reports

def match_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.matched(spark, tables_dir, "substring")


def match_posts_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.matched(spark, tables_dir, "exact")


def area_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_area(I.classified(spark, tables_dir))


def post_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.post_hits(spark, tables_dir)


def top_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_posts(I.post_hits(spark, tables_dir), 20)


def top_attacked_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_attacked_posts(I.post_hits(spark, tables_dir), 10)


def top_country_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_country_classes(I.post_hits(spark, tables_dir), 5)


def top_country_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_country_posts(I.post_hits(spark, tables_dir), 10)


def country_board_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_board_share(I.post_hits(spark, tables_dir))


def post_hits_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.post_hits_by_area(I.post_hits(spark, tables_dir))


def unread_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unread_posts(tables.board_posts(spark, tables_dir), I.matched(spark, tables_dir))


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.crawl_coverage(tables.board_posts(spark, tables_dir), I.matched(spark, tables_dir))


def post_views_vs_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.post_views_vs_hits(tables.board_posts(spark, tables_dir), I.post_hits(spark, tables_dir))


def catalogue_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.catalogue_conflicts(tables.board_posts(spark, tables_dir))


def extract_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_posts(tables.listing_pages(spark, tables_dir))


def listing_link_uids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_links(tables.listing_pages(spark, tables_dir)).select(
        "page_id", "position", "href", "uid")


# --------------------------------------------------------- documents, clients

def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = tables.access_events(spark, tables_dir)
    return E.with_event_time(events.select("doc_id", "timestamp")).select("doc_id", "event_time")


def os_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.access_events(spark, tables_dir).select("doc_id", E.os_combine().alias("os_combine"))


def os_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.access_events(spark, tables_dir).select("doc_id", E.os_family().alias("os_family"))


def user_agent_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = tables.access_events(spark, tables_dir).select("doc_id", "user_agent")
    return E.with_user_agent(events)


def client_ip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.client_ip_profile(tables.access_events(spark, tables_dir))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.client_sessions(tables.access_events(spark, tables_dir))


def not_found_scanners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.not_found_scanners(tables.access_events(spark, tables_dir))


def unlocated_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.unlocated_clients(tables.access_events(spark, tables_dir))


def referrer_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.referrer_hosts(tables.access_events(spark, tables_dir))


def response_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.response_status_summary(tables.access_events(spark, tables_dir))


def bytes_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.bytes_by_country(tables.access_events(spark, tables_dir))


def approx_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_distinct_clients(tables.access_events(spark, tables_dir))


def approx_bytes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_bytes_quantiles(tables.access_events(spark, tables_dir))


def approx_distinct_agents_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_distinct_agents_by_day(tables.access_events(spark, tables_dir))


def approx_heavy_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.heavy_paths(tables.access_events(spark, tables_dir))


def approx_post_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    sketches = S.reader_sketches(I.post_hits(spark, tables_dir))
    return S.readers_estimated(store(sketches, new_run_dir(spark, "post-readers"), "sketches"))


def status_class_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = C.located(tables.access_events(spark, tables_dir))
    return R.status_class_timeline(C.classify(events.select("timestamp", "user_agent", "request", "response"),
                                              I.rules(spark, tables_dir)))


def post_reader_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.post_reader_countries(I.post_hits(spark, tables_dir))


def traffic_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.traffic_map(I.classified(spark, tables_dir))


def agent_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.agent_drift(tables.access_events(spark, tables_dir),
                          tables.read_table(spark, tables_dir, "prior_access_events"))


def attack_breakthroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.attack_breakthroughs(C.hack_traffic(C.located(tables.access_events(spark, tables_dir)), I.rules(spark, tables_dir)))


def injection_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients that smuggle SQL, scripts or file paths into requests, and how often they were answered."""
    return IN.injection_attempts(tables.access_events(spark, tables_dir))


def intrusion_trails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each suspected intruder reached after its break-in, and how much data it took away."""
    found = store(attack_breakthroughs(spark, tables_dir), new_run_dir(spark, "intrusions"), "breakthroughs")
    return IN.intrusion_trails(tables.access_events(spark, tables_dir), found)


def rule_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents whose requests would get other labels if signatures ignored case and quotes."""
    return RC.rule_change_impact(I.requests(spark, tables_dir), I.rules(spark, tables_dir))


def shareable_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a copy of the events without client addresses.

    The secret behind the pseudonyms is the ``accesslens.address_secret`` setting; without it every run has a new one.
    """
    target = f"{new_run_dir(spark, 'shareable')}/events"
    secret = spark.conf.get("accesslens.address_secret", None) or token_hex(32)
    events = PS.without_addresses(tables.access_events(spark, tables_dir), secret)
    write_events(events, target, partition_by=())
    return read_events(spark, target, schema=events.schema).select(
        "doc_id", "message", "clientip", "geoip", "user_agent", "os", "request", "timestamp")


def attack_blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest address blocks that hold exactly the harmful bots' addresses."""
    return B.attack_blocklist(tables.access_events(spark, tables_dir), I.rules(spark, tables_dir))


def related_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five posts per post that the same people read."""
    reads = RD.posts_read(I.matched(spark, tables_dir, "exact"), I.requests(spark, tables_dir), I.rules(spark, tables_dir))
    return RD.related_posts(store(reads, new_run_dir(spark, "related-posts"), "reads"))


def returning_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each post read last week, how many of its readers read any post this week."""
    events, rules = tables.access_events(spark, tables_dir), I.rules(spark, tables_dir)
    date = run_date(events, "ingested_at")
    requests = C.distinct_requests(events.unionByName(tables.read_table(spark, tables_dir, "prior_access_events")))
    matched = P.match_posts(C.user_traffic(requests, rules), tables.board_posts(spark, tables_dir), "exact")
    reads = store(RD.posts_read(matched, requests, rules, "timestamp"), new_run_dir(spark, "returning-readers"), "reads")
    return RD.returning_readers(reads, date - dt.timedelta(days=date.weekday()))


def reading_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often people went from one post straight to another within a visit."""
    return RD.reading_flow(RD.readings(tables.access_events(spark, tables_dir), tables.board_posts(spark, tables_dir),
                                       I.rules(spark, tables_dir)))


# ------------------------------------------------------------------ raw lines

def select_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, tables_dir).select("line_id", "file_path", "line_no", "message")
    return PA.select_log_files(lines)


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, tables_dir).select("line_id", "message")
    return PA.parse_access_log(lines).drop("message")


def geo_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.geo_lookup(tables.log_lines(spark, tables_dir), tables.geo_ranges(spark, tables_dir))


def geo_range_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.geo_range_merge(tables.geo_ranges(spark, tables_dir))


def parse_failures_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, tables_dir).select("file_path", "message")
    return PA.parse_failures_by_file(PA.parse_access_log(lines))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PA.repeated_lines(tables.log_lines(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, tables_dir)
    parsed = PA.parse_access_log(lines.select("line_id", "file_path", "message"))
    return PA.late_lines(parsed, run_date(lines, "landed_at"))


# ------------------------------------------------- stored and published outputs

def _week(spark: SparkSession, tables_dir: str, events: str = "access_events"):
    """What the weekly analysis reads, and the date it runs under."""
    stored = tables.read_table(spark, tables_dir, events)
    return (stored, tables.board_posts(spark, tables_dir), I.rules(spark, tables_dir)), run_date(stored, "ingested_at")


def report_store(spark: SparkSession, tables_dir: str) -> str:
    """The lasting folder of a data folder's published reports, one snapshot beside the other."""
    return f"{shared_dir(spark)}/reports/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"


def weekly_analysis_v3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the later weekly analysis, file its four reports, return them in long form."""
    folder = new_run_dir(spark, "weekly-v3")
    week, date = _week(spark, tables_dir)
    return W.publish(W.analysis_v3(*week, f"{folder}/stages"), f"{folder}/reports", date).drop("run_date")


def weekly_analysis_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the earlier weekly analysis: five reports plus the post-hit export."""
    folder = new_run_dir(spark, "weekly-v2")
    week, date = _week(spark, tables_dir)
    reports, hits = W.analysis_v2(*week, f"{folder}/stages")
    W.export_post_hits(hits, f"{folder}/post_hits", date)
    return W.publish(reports, f"{folder}/reports", date).drop("run_date")


def publish_weekly_reports(spark: SparkSession, tables_dir: str, events: str = "access_events") -> DataFrame:
    """File the later analysis's reports in the lasting store, as the snapshot of the run's date."""
    week, date = _week(spark, tables_dir, events)
    reports = W.analysis_v3(*week, f"{new_run_dir(spark, 'publish')}/stages")
    return W.publish(reports, report_store(spark, tables_dir), date)


def load_dashboard_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's four reports from the store; a run not yet published is published first."""
    root, date = report_store(spark, tables_dir), run_date(tables.access_events(spark, tables_dir), "ingested_at")
    if not RS.is_published(spark, root, date):
        publish_weekly_reports(spark, tables_dir)
    return RS.load_dashboard(spark, root, date)


def week_over_week_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish last week's and this week's reports side by side and compare the two snapshots."""
    dates = []
    for events in ("prior_access_events", "access_events"):
        publish_weekly_reports(spark, tables_dir, events)
        dates.append(run_date(tables.read_table(spark, tables_dir, events), "ingested_at"))
    return RS.compare_reports(spark, report_store(spark, tables_dir), *dates)


def post_hits_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "post-hits-export")
    return W.export_post_hits(I.post_hits(spark, tables_dir), f"{folder}/post_hits",
                              run_date(tables.access_events(spark, tables_dir), "ingested_at"))


def weekly_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "ingest")
    lines = tables.log_lines(spark, tables_dir)
    stored = W.weekly_log_ingest(lines, tables.geo_ranges(spark, tables_dir), f"{folder}/events", run_date(lines, "landed_at"))
    return stored.select(*W.INGEST_COLUMNS, "run_date")


def archive_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "archive")
    return LG.archive_lines(tables.log_lines(spark, tables_dir), f"{folder}/archive")


def board_catalogue_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "catalogue")
    return W.build_catalogue(tables.listing_pages(spark, tables_dir), f"{folder}/catalogue")


def replayed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse replayed documents, store the collapsed event store, list the groups."""
    folder = new_run_dir(spark, "collapsed-events")
    collapsed = CL.collapse_replays(tables.access_events(spark, tables_dir))
    collapsed.write.mode("overwrite").parquet(f"{folder}/events")
    return CL.replayed_documents(spark.read.parquet(f"{folder}/events"))


def event_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge last week's and this week's event store into one history, each request once."""
    folder = new_run_dir(spark, "history")
    for name in ("prior_access_events", "access_events"):
        week = tables.read_table(spark, tables_dir, name)
        history = H.merge_week(week, f"{folder}/events", arrival_date(week, "ingested_at"), f"{folder}/merge-{name}")
    return history.select("doc_id", "run_date", "event_day", "copies")


def weekly_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines and listing pages to a published snapshot, every stage chained.

    Ingest stores events under the run date, the catalogue is rebuilt from
    the pages, the later analysis runs on the stored events and catalogue,
    and its reports are published; the snapshot is returned.
    """
    folder = new_run_dir(spark, "end-to-end")
    lines = tables.log_lines(spark, tables_dir)
    date = run_date(lines, "landed_at")
    stored = W.weekly_log_ingest(lines, tables.geo_ranges(spark, tables_dir),
                                 f"{folder}/events", date)
    posts = W.build_catalogue(tables.listing_pages(spark, tables_dir), f"{folder}/catalogue")
    reports = W.analysis_v3(stored, posts, I.rules(spark, tables_dir), f"{folder}/stages")
    return W.publish(reports, f"{folder}/reports", date)


# ----------------------------------------------------------- graph and models

def attacker_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GR.attacker_clusters(I.hack(spark, tables_dir))


def bot_score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.bot_scores(I.requests(spark, tables_dir), I.rules(spark, tables_dir))


def client_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.client_behavior_clusters(CL.parsed_documents(tables.access_events(spark, tables_dir)))
