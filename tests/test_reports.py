"""Timeline, reports and customer profiles: against SQL, and on made-up rows with the result written out."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyedflow import schemas as S
from keyedflow.functions.columns import to_epoch
from keyedflow.plans import customers, profiles, reports, timeline, widening
from keyedflow.plans.inputs import Inputs
from keyedflow.plans.profiles import publish_profiles, stage_profiles
from keyedflow.session import new_run_folder
from made_up_tables import day, seconds, write_folder


@pytest.fixture(scope="module")
def folder(spark) -> str:
    """Users "a" to "d": "a" ties in its last preferences commit, "b" has no profile, "c" has no game."""
    commits = [(1, S.PREFERENCES, 10, "completed"), (2, S.DEMOGRAPHICS, 11, "completed"), (3, S.PREFERENCES, 12, "completed"), (4, S.PREFERENCES, 13, "inflight")]
    game = lambda commit, key, at, value: {"commit_id": commit, "userId": key, "at": at, "favoriteEsports": value}
    person = lambda key, at, name, country: {"commit_id": 2, "userId": key, "at": at, "name": name, "country": country}
    changes = {
        S.PREFERENCES: [game(1, "a", 5.5, "Chess"), game(3, "a", 6, "Darts"), game(3, "a", 6, "Golf"), game(3, "a", 2, "Polo"), game(1, "b", 5, "Chess"), game(3, "c", 7, None), game(4, "d", 8, "Judo")],
        S.DEMOGRAPHICS: [person("a", 4, "Ana", "Norway"), person("b", 4, None, "Norway"), person("c", 4, "Cy", "Norway"), person("d", 4, "Dee", "Peru")],
    }
    start = [("a", seconds(1), ("Ana",), ("Darts",)), ("c", seconds(2), None, None), ("d", seconds(3), ("Dee",), ("Chess",))]
    return write_folder(spark, commits, changes, start, merged=[(1, 12), (2, 12), (3, 14)])


def test_timeline(spark, folder):
    got = {(r.userId, r.commit_id): (r.valid_from, r.valid_to, r.updatedAt, r.info and tuple(r.info), r.persona and tuple(r.persona)) for r in timeline.profile_timeline(spark, folder).collect()}
    last_game = got["a", 3][4]
    assert last_game in {("Darts",), ("Golf",)}
    assert got == {
        ("a", None): (None, day(10), seconds(1), ("Ana",), ("Darts",)),
        ("a", 1): (day(10), day(11), seconds(5.5), ("Ana",), ("Chess",)),
        ("a", 2): (day(11), day(12), seconds(4), ("Ana",), ("Chess",)),
        ("a", 3): (day(12), None, seconds(6), ("Ana",), last_game),
        ("b", 1): (day(10), day(11), seconds(5), None, ("Chess",)),
        ("b", 2): (day(11), None, seconds(4), (None,), ("Chess",)),
        ("c", None): (None, day(11), seconds(2), None, None),
        ("c", 2): (day(11), day(12), seconds(4), ("Cy",), None),
        ("c", 3): (day(12), None, seconds(7), ("Cy",), (None,)),
        ("d", None): (None, day(11), seconds(3), ("Dee",), ("Chess",)),
        ("d", 2): (day(11), None, seconds(4), ("Dee",), ("Chess",)),
    }


def test_timeline_ends_in_the_full_profiles(spark, sf001):
    last = timeline.profile_timeline(spark, sf001).filter("valid_to is null").select("userId", "info", "persona")
    full = profiles.build_full_profiles(spark, sf001).select("userId", "info", "persona")
    assert last.count() == full.count() and last.exceptAll(full).count() == 0


def test_profiles_that_lag_behind(spark, folder):
    # "a" agrees with the first of its tied rows, "d" with all that completed.
    assert {tuple(r) for r in reports.reconcile_profiles(spark, folder).collect()} == {("b", True, 1, 2), ("c", False, 3, 2)}


def test_freshness(spark, folder):
    got = {str(r.day): tuple(r)[1:] for r in reports.profile_freshness(spark, folder).collect()}
    hours = 3600.0
    assert got == {"2024-01-14": (2, 2, 48 * hours, 48 * hours), "2024-01-12": (2, 2, 24 * hours, 24 * hours)}


def test_freshness_counts_every_user_once(spark, sf001):
    inputs = Inputs(spark, sf001)
    keys = inputs.profiles.select("userId")
    for source in (S.PREFERENCES, S.DEMOGRAPHICS):
        keys = keys.union(inputs.counted(source).join(inputs.merge_log, "commit_id").select("userId"))
    assert reports.profile_freshness(spark, sf001).agg(F.sum("profiles")).first()[0] == keys.distinct().count()


def test_games(spark, folder):
    got = {tuple(r) for r in reports.games_by_country(spark, folder).collect()}
    assert got == {("Norway", "Golf", 1, 0.5, 1), ("Norway", "Chess", 1, 0.5, 1)}


def test_shares_of_a_country_sum_to_one(spark, sf01):
    sums = reports.games_by_country(spark, sf01).groupBy("country").agg(F.sum("share").alias("total")).collect()
    assert sums and all(abs(r.total - 1) < 1e-9 for r in sums)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_zoneless_times_are_utc_in_every_session(spark, sf001, zone):
    utc = {tuple(r) for r in customers.merge_events_into_customers(spark, sf001).collect()}
    # The hour that a change to summer time skips in New York.
    times = spark.sql("select timestamp_ntz'2024-03-10 02:30:00.75' as at union all select timestamp_ntz'1969-12-31 23:59:59.5'")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert {tuple(r) for r in customers.merge_events_into_customers(spark, sf001).collect()} == utc
        assert {r.at for r in to_epoch(times, "at").collect()} == {1710037800, -1}
        assert {r.at for r in to_epoch(times, "at", "millis").collect()} == {1710037800750, -500}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_files_from_before_a_wider_schema_stay_readable(spark, folder):
    table = stage_profiles(spark, Inputs(spark, folder), new_run_folder(spark, "widen"))
    publish_profiles(spark, table)
    stored = {f for _, _, names in os.walk(table.path) for f in names}
    wide = widening.widen_part(spark, table, "info", widening.DETAILS)
    rows = {r.userId: r.info for r in spark.table(f"default.{table.name}").collect()}
    assert tuple(rows["a"]) == ("Ana", None, None, None, None, None) and rows["c"] is None
    assert {f for _, _, names in os.walk(table.path) for f in names} == stored
    assert wide.read(spark).schema["info"].dataType.fieldNames() == ["name", "age", "streetName", "buildingNumber", "city", "country"]
