"""Hand-worked cases for the text and JSON parsers and the scrub planner."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.functions.ranking import ranked_within
from fleetlens.operators import cache as CA
from fleetlens.operators import scrub as SC
from fleetlens.schemas import TABLES

T0 = datetime(2024, 1, 30, tzinfo=timezone.utc)


def probes(spark, lines):
    rows = [("h", "dmsetup status", f"vol{i}", T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, TABLES["host_probes"])


SAMPLE = ("0 8388608 cache 8 5178/1310720 128 963/1638400 24453 7501 5164 492458 0 963 0 "
          "1 writeback 2 migration_threshold 2048 mq 10 random_threshold 4 sequential_threshold 512 "
          "discard_promote_adjustment 1 read_promote_adjustment 4 write_promote_adjustment 8 rw -")
SMALL = "0 4096 cache 8 1/3 64 2/3 0 0 1 1 4 5 6 1 writethrough 2 migration_threshold 100 smq 0 rw -"


def test_cache_sample_truncates(spark):
    parsed = CA.parse_cache_status(CA.cache_lines(probes(spark, [SAMPLE, SMALL, "error: no such device", None])))
    args = CA.with_arg_lists(parsed)
    health = {r.volume: r for r in CA.cache_health(parsed).collect()}
    s = health["vol0"]
    assert (s.cache_pct, s.metadata_pct, s.read_hit_pct, s.write_hit_pct) == (
        Decimal("0.0"), Decimal("0.3"), Decimal("76.5"), Decimal("1.0"))
    assert s.features == "writeback" and s.policy == "mq"
    m = health["vol1"]
    assert (m.cache_pct, m.metadata_pct, m.read_hit_pct, m.write_hit_pct) == (
        Decimal("66.6"), Decimal("33.3"), None, Decimal("50.0"))
    assert m.policy == "smq"
    for bad in ("vol2", "vol3"):
        assert health[bad].parse_ok is False and health[bad].cache_pct is None and health[bad].features is None
    rows = CA.parse_cache_args(args).collect()
    small = [(r.section, r.pos, r.key, r.value) for r in rows if r.volume == "vol1"]
    assert small == [("feature", 0, "writethrough", None), ("core", 0, "migration_threshold", "100")]
    policy = [(r.pos, r.key, r.value) for r in rows if r.volume == "vol0" and r.section == "policy"]
    assert policy == [(0, "random_threshold", "4"), (1, "sequential_threshold", "512"),
                      (2, "discard_promote_adjustment", "1"), (3, "read_promote_adjustment", "4"),
                      (4, "write_promote_adjustment", "8")]


def test_cache_line_without_lists_gives_one_null_row(spark):
    line = "0 4096 cache 8 1/3 64 2/3 0 0 1 1 4 5 6 0 0 smq x"
    rows = CA.parse_cache_args(CA.with_arg_lists(CA.parse_cache_status(CA.cache_lines(probes(spark, [line]))))).collect()
    assert [(r.policy, r.section, r.pos, r.key, r.value) for r in rows] == [("smq", None, None, None, None)]


def test_interval_rates_and_reset(spark):
    rows = [
        ("h", "dmsetup status", "v", T0, "0 1 cache 8 1/2 64 1/2 10 10 10 10 0 0 0 0 0 smq 0"),
        ("h", "dmsetup status", "v", T0 + timedelta(hours=6), "0 1 cache 8 1/2 64 1/2 40 20 10 30 0 0 0 0 0 smq 0"),
        ("h", "dmsetup status", "v", T0 + timedelta(hours=12), "0 1 cache 8 1/2 64 1/2 5 25 10 30 0 0 0 0 0 smq 0"),
    ]
    parsed = CA.parse_cache_status(CA.cache_lines(spark.createDataFrame(rows, TABLES["host_probes"])))
    got = sorted((r.observed_at, r.d_read_hits, r.read_hit_pct, r.write_hit_pct)
                 for r in CA.cache_interval_hit_rates(parsed).collect())
    assert got[0][1:] == (30, Decimal("75.0"), Decimal("0.0"))
    assert got[1][1:] == (-35, None, None)


def status(spark, texts):
    rows = [("c1", "pg stat", None, T0 + timedelta(minutes=10 * i), 0, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TABLES["cluster_outputs"])


def test_status_pairs_and_slots(spark):
    text = "v1: 64 pgs: 1 active+clean+scrubbing+deep, 2 active+scrubbing+deep+repair, 61 active+clean; 4 TiB data"
    co = status(spark, [text, "Error initializing cluster client: timed out"])
    pairs = SC.parse_cluster_status(co).collect()
    assert sorted((r.state or "", r.pg_count or 0) for r in pairs) == [
        ("", 0), ("active+clean", 61), ("active+clean+scrubbing+deep", 1), ("active+scrubbing+deep+repair", 2)]
    slots = sorted((r.observed_at, r.deep_scrubbing, r.has_slot) for r in SC.scrub_slots(co).collect())
    assert [s[1:] for s in slots] == [(3, False), (0, True)]
    clean = SC.latest_clean_counts(co).first()
    assert clean.clean_count == 61


def dump_lines(spark, cluster, pgs):
    lines = ["dumped pgs", "PG_STAT OBJECTS ..."]
    for pg_id, state, stamp in pgs:
        fields = [pg_id] + ["0"] * 10 + [state] + ["x"] * 12 + stamp.split(" ")
        lines.append(" ".join(fields) + " 0")
    lines.append(" sum 1 2 3")
    rows = [(cluster, "pg dump pgs", None, T0, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, TABLES["cluster_outputs"])


def test_scrub_plan_quota(spark):
    pgs = [(f"1.{i:x}", "active+clean", f"2024-01-{1 + i % 28:02d} 00:00:00.5") for i in range(100)]
    pgs.append(("1.zz", "active+clean+scrubbing+deep", "2023-01-01 00:00:00"))
    pgs.append(("2.0", "active+clean", "0.000000 0"))
    co = dump_lines(spark, "c1", pgs)
    dumped = SC.parse_pg_dump(co)
    counts = spark.createDataFrame([("c1", 101)], "cluster_id string, clean_count bigint")
    plan = SC.scrub_plan(dumped, counts, ratio=4).orderBy("rank").collect()
    assert len(plan) == 101 // 4 + 1
    assert plan[0].pg_id == "2.0" and plan[0].last_deep_scrub is None
    assert "1.zz" not in {r.pg_id for r in plan}
    small = spark.createDataFrame([("c1", 3)], "cluster_id string, clean_count bigint")
    assert SC.scrub_plan(dumped, small, ratio=10).count() == 1
    one = SC.scrub_plan(dumped.where(F.col("pg_id").isin("1.0", "1.1", "1.2", "1.3", "1.4")),
                        spark.createDataFrame([("c1", 5)], "cluster_id string, clean_count bigint"), ratio=1).collect()
    assert len(one) == 5 and {r.quota for r in one} == {6} and {r.percent for r in one} == {100}


def test_ranking_matches_row_number_under_skew(spark):
    # one hot group with most rows, ties broken by a unique id
    rows = [("hot" if i % 10 else f"g{i % 7}", i % 13, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, id int").repartition(6)
    ours = ranked_within(df, ["g"], [F.col("k").asc(), F.col("id").asc()])
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")))
    assert sorted(map(tuple, ours.select("g", "id", "rank").collect())) == sorted(map(tuple, want.select("g", "id", "rank").collect()))


def queries(spark, docs):
    rows = [("c1", "pg query", pg, T0 + timedelta(seconds=s), 0, body) for pg, s, body in docs]
    return SC.parse_pg_query(spark.createDataFrame(rows, TABLES["cluster_outputs"]))


def doc(state, stamp):
    return '{"state": "%s", "info": {"stats": {"last_deep_scrub_stamp": "%s"}}}' % (state, stamp)


def test_confirmations(spark):
    old = "2024-01-01 00:00:00"
    obs = queries(spark, [
        ("1.a", 151, doc("active+clean+scrubbing+deep", old)),
        ("1.b", 10, doc("active+clean", "2024-01-30 00:00:10.25")),
        ("1.c", 152, doc("active+clean+scrubbing+deep", old)),
        ("1.c", 5, doc("active+clean", old + ".9")),
        ("1.d", 3, "not json"),
    ])
    req = spark.createDataFrame(
        [("c1", pg, T0, datetime(2024, 1, 1, tzinfo=timezone.utc)) for pg in ("1.a", "1.b", "1.c", "1.d", "1.a")],
        TABLES["scrub_requests"])
    got = {r.pg_id: r.outcome for r in SC.scrub_confirmations(req, obs).collect()}
    assert got == {"1.a": "started", "1.b": "completed", "1.c": "timed_out", "1.d": "timed_out"}


def test_stamp_changes(spark):
    co = dump_lines(spark, "c1", [("1.a", "active+clean", "2024-01-10 00:00:00.1"),
                                  ("1.b", "active+clean", "2024-01-10 00:00:00.1"),
                                  ("1.c", "active+clean", "2024-01-10 00:00:00")])
    obs = queries(spark, [("1.a", 1, doc("x", "2024-01-09 00:00:00")), ("1.b", 1, doc("x", "2024-01-10 00:00:00.9"))])
    obs = obs.withColumn("cluster_id", F.lit("c1"))
    got = {r.pg_id: r.changed for r in SC.scrub_stamp_changes(SC.parse_pg_dump(co), obs).collect()}
    assert got == {"1.a": True, "1.b": False, "1.c": None}


def envelopes(spark, bodies):
    return spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)], TABLES["envelopes"])
