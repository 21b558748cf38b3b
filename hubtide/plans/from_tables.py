"""Entry points that read the stored tables under one folder and run a
report: each takes ``(spark, root)`` where ``root`` holds
``<table>.parquet`` folders (``hub_events``, ``activity_history``,
``actor_labels`` ...).  Parameters documented on each report take their
usual values here; hour grids span the lake's days named by the events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubtide.plans import event_tables as typed
from hubtide.plans import marts, names, quality, reports, stars
from hubtide.plans.warehouse import cluster_by_time as _cluster
from hubtide.session import configure, scratch_path
from hubtide.sources.tables import read_table

def _events(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, "hub_events")


def _history(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, "activity_history")


def user_name(spark, root):
    return reports.user_name_rows(_events(spark, root))


def repo_id(spark, root):
    return reports.repo_id_rows(_events(spark, root))


def repo_name(spark, root):
    return reports.repo_name_rows(_events(spark, root))


def org_exists(spark, root):
    return reports.org_exists_rows(_events(spark, root))


def payload_value(spark, root, key: str = "action"):
    return reports.payload_value_rows(_events(spark, root), key)


def count_commits(spark, root):
    return reports.count_commits_rows(_events(spark, root))


def drop_nested(spark, root):
    return reports.drop_nested_rows(_events(spark, root))


def flatten_events(spark, root):
    return reports.flatten_rows(_events(spark, root))


def event_day(spark, root):
    return reports.event_day_rows(_events(spark, root))


def event_weekday(spark, root):
    return reports.event_weekday_rows(_events(spark, root))


def dedup_events(spark, root):
    return reports.dedup_events(_events(spark, root))


def hourly_volume(spark, root):
    return reports.hourly_volume(_events(spark, root))


def type_mix_daily(spark, root):
    return reports.type_mix_daily(_events(spark, root))


def weekday_hour_matrix(spark, root):
    return reports.weekday_hour_matrix(_events(spark, root))


def late_event_report(spark, root):
    return quality.late_event_report(_events(spark, root))


def duplicate_delivery_report(spark, root):
    return quality.duplicate_delivery_report(_events(spark, root))


def org_repo_rollup(spark, root):
    return reports.org_repo_rollup(_events(spark, root))


def top_starred_repos_daily(spark, root):
    return reports.top_starred_repos_daily(_events(spark, root))


def top_pushers(spark, root):
    return reports.top_pushers(_events(spark, root))


def repo_name_collisions(spark, root):
    return reports.repo_name_collisions(_events(spark, root))


def actor_renames(spark, root):
    return reports.actor_renames(_events(spark, root))


def repo_renames(spark, root):
    return reports.repo_renames(_events(spark, root))


def push_commits(spark, root):
    return reports.push_commits(_events(spark, root))


def commit_author_domains(spark, root):
    return reports.commit_author_domains(_events(spark, root))


def push_size_histogram(spark, root):
    return reports.push_size_histogram(_events(spark, root))


def pr_time_to_close(spark, root):
    return reports.pr_time_to_close(_events(spark, root))


def issue_time_to_close(spark, root):
    return reports.issue_time_to_close(_events(spark, root))


def rolling_active_users_7d(spark, root):
    return reports.rolling_active_users_7d(_events(spark, root))


def new_actors_daily(spark, root):
    return reports.new_actors_daily(_events(spark, root))


def weekly_retention(spark, root):
    return reports.weekly_retention(_events(spark, root))


def actor_sessions(spark, root):
    return reports.actor_sessions(_events(spark, root))


def repo_star_running_total(spark, root):
    return reports.repo_star_running_total(_events(spark, root))


def hourly_change(spark, root):
    events = _events(spark, root)
    return reports.hourly_change(spark, events, *reports.lake_hours(events))


def volume_anomalies(spark, root):
    events = _events(spark, root)
    return reports.volume_anomalies(spark, events, *reports.lake_hours(events))


def repo_first_last_seen(spark, root):
    return reports.repo_first_last_seen(_events(spark, root))


def bot_activity_share(spark, root):
    return reports.bot_activity_share(_events(spark, root))


def payload_key_inventory(spark, root):
    return reports.payload_key_inventory(_events(spark, root))


def approx_distinct_actors_daily(spark, root):
    return reports.approx_distinct_actors_daily(_events(spark, root))


def approx_top_repos(spark, root):
    return reports.approx_top_repos(_events(spark, root))


def approx_push_size_quantiles(spark, root):
    return reports.approx_push_size_quantiles(_events(spark, root))


def stratified_event_sample(spark, root):
    return reports.stratified_event_sample(_events(spark, root))


def actor_top_repos(spark, root):
    return reports.actor_top_repos(_events(spark, root))


def daily_activity(spark, root):
    return marts.daily_activity(_history(spark, root))


def repo_activity(spark, root):
    return marts.repo_activity(_history(spark, root))


def user_activity(spark, root):
    return marts.user_activity(_history(spark, root))


def org_activity(spark, root):
    return marts.org_activity(_history(spark, root))


def validate_day(spark, root):
    return quality.validate_day(_history(spark, root))


def cluster_by_time(spark, root):
    return _cluster(_history(spark, root))


def source_freshness(spark, root, as_of: str = "2024-03-02 00:00:00",
                     warn_after: int = 60, error_after: int = 3600):
    return quality.source_freshness(_history(spark, root), as_of, warn_after,
                                    error_after)


def repo_actor_components(spark, root):
    from hubtide.plans.graphs import repo_actor_components as run
    return run(_events(spark, root))


def repo_rank(spark, root):
    from hubtide.plans.graphs import repo_rank as run
    return run(_events(spark, root))


def fork_lineage(spark, root):
    from hubtide.plans.graphs import fork_lineage as run
    return run(_events(spark, root))


def bot_classifier(spark, root):
    from hubtide.plans.models import bot_classifier as run
    return run(_events(spark, root), read_table(spark, root, "actor_labels"))


def actor_activity_clusters(spark, root):
    from hubtide.plans.models import actor_activity_clusters as run
    return run(_events(spark, root))


def daily_volume_forecast(spark, root):
    from hubtide.plans.models import daily_volume_forecast as run
    return run(_events(spark, root), _history(spark, root))


def repo_contributor_concurrency(spark, root):
    return reports.repo_contributor_concurrency(_events(spark, root))


def org_bus_factor(spark, root):
    return reports.org_bus_factor(_events(spark, root))


def pr_merge_rate(spark, root):
    return reports.pr_merge_rate(_events(spark, root))


def first_response_time(spark, root):
    return reports.first_response_time(_events(spark, root))


def activity_full_names(spark, root):
    return names.activity_full_names(_history(spark, root), _events(spark, root))


def related_repos(spark, root):
    return stars.related_repos(_events(spark, root))


def lockstep_stars(spark, root):
    return stars.lockstep_stars(_events(spark, root))


def event_tables(spark, root):
    """Tables go to a fresh folder below the shared checkpoint folder."""
    return typed.write_event_tables(spark, _events(spark, root), scratch_path(spark, "event-tables"))
