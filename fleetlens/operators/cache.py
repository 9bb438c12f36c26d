"""Cache-volume statistics from ``dmsetup status`` lines.

A cache status line is whitespace-separated tokens, counted from 0:

* 2 is the target type ``cache``;
* 3 metadata block size, 4 metadata ``used/total``;
* 5 cache block size, 6 cache ``used/total``;
* 7 to 13 read hits, read misses, write hits, write misses, demotions,
  promotions, dirty blocks;
* from 14: a feature count and the features, a core-argument count and the
  core arguments, the policy name, a policy-argument count and the policy
  arguments.  Counts are token counts; arguments pair up as key, value.

Lines that do not parse give ``parse_ok = false`` and null counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import previous_within
from fleetlens.functions.text import truncated_pct, ws_tokens
from fleetlens.schemas import PROBE_CACHE_STATUS

KEYS = ["host", "volume", "observed_at"]
COUNTERS = [
    "metadata_block_size", "metadata_used", "metadata_total", "cache_block_size", "cache_used", "cache_total",
    "read_hits", "read_misses", "write_hits", "write_misses", "demotions", "promotions", "dirty",
]
# Token positions of the plain counters (the used/total tokens are split separately).
_PLAIN = {
    "metadata_block_size": 3, "cache_block_size": 5, "read_hits": 7, "read_misses": 8, "write_hits": 9,
    "write_misses": 10, "demotions": 11, "promotions": 12, "dirty": 13,
}
_WHOLE = r"^\d+$"


def cache_lines(host_probes: DataFrame) -> DataFrame:
    """One status line per (host, volume, observed_at).

    Exact repeats count once; if distinct lines share the key, the greatest
    line in byte order is used.  The line is also split into ``tok`` here, as
    an output of the aggregate: a later filter on parse validity is pushed down
    to this point and then reads array elements instead of splitting the line
    again for every counter it checks.
    """
    line = F.max("output")
    return (
        host_probes.where(F.col("probe") == PROBE_CACHE_STATUS)
        .groupBy("host", F.col("subject").alias("volume"), "observed_at")
        .agg(line.alias("line"), ws_tokens(line).alias("tok"))
    )


def _whole(tok: Column) -> Column:
    return F.when(tok.rlike(_WHOLE), tok.try_cast("long"))


def parse_cache_status(lines: DataFrame) -> DataFrame:
    """Typed counters per cache line with ``parse_ok``.  Input: :func:`cache_lines`.

    The line is split once into ``tok`` (kept as a column for the argument
    parsers); every counter then reads from that array.
    """
    toks = lines if "tok" in lines.columns else lines.select(*KEYS, "line", ws_tokens("line").alias("tok"))
    tok = F.col("tok")
    values = {name: _whole(F.get(tok, pos)) for name, pos in _PLAIN.items()}
    for prefix, pos in (("metadata", 4), ("cache", 6)):
        pair = F.get(tok, pos)
        ok_pair = pair.rlike(r"^\d+/\d+$")
        values[f"{prefix}_used"] = F.when(ok_pair, F.substring_index(pair, "/", 1).try_cast("long"))
        values[f"{prefix}_total"] = F.when(ok_pair, F.substring_index(pair, "/", -1).try_cast("long"))
    typed = toks.select(*KEYS, "line", "tok", *[values[c].alias(c) for c in COUNTERS])
    ok = F.col("line").isNotNull() & F.coalesce(F.get(tok, 2) == "cache", F.lit(False))
    for c in COUNTERS:
        ok = ok & F.col(c).isNotNull()
    parsed = typed.withColumn("parse_ok", ok)
    return parsed.select(*KEYS, *[F.when(F.col("parse_ok"), F.col(c)).alias(c) for c in COUNTERS], "parse_ok", "tok")


def _count_at(pos: str | int) -> Column:
    """The list length written at token ``pos``, or null when it is not a whole number.

    No list is longer than its line, so an absurd length means all tokens that are left.
    """
    t, longest = F.get(F.col("tok"), F.col(pos) if isinstance(pos, str) else pos), F.size("tok")
    return F.when(t.rlike(_WHOLE), F.least(F.coalesce(t.try_cast("long"), longest), longest).cast("int"))


def _slice0(start: str, n: str) -> Column:
    """Tokens ``start .. start+n-1`` (0-based); empty when ``n`` is 0 or null."""
    tok = F.col("tok")
    return F.when(F.coalesce(F.col(n), F.lit(0)) > 0, F.slice(tok, F.col(start) + 1, F.col(n))).otherwise(
        F.array().cast("array<string>"))


def with_arg_lists(parsed: DataFrame) -> DataFrame:
    """Add ``features, core_args, policy, policy_args`` to parsed lines (null where the line did not parse).

    Each list's position depends on the length of the one before, so the
    positions are computed one projection at a time and each is evaluated once.
    """
    staged = (
        parsed.withColumn("_feat_n", _count_at(14))
        .withColumn("_core_pos", 15 + F.coalesce(F.col("_feat_n"), F.lit(0)))
        .withColumn("_core_n", _count_at("_core_pos"))
        .withColumn("_policy_pos", F.col("_core_pos") + 1 + F.coalesce(F.col("_core_n"), F.lit(0)))
        .withColumn("_pol_n_pos", F.col("_policy_pos") + 1)
        .withColumn("_pol_n", _count_at("_pol_n_pos"))
        .withColumn("_feat_at", F.lit(15))
        .withColumn("_core_at", F.col("_core_pos") + 1)
        .withColumn("_pol_at", F.col("_pol_n_pos") + 1)
    )
    ok = F.col("parse_ok")
    return staged.select(
        *[c for c in parsed.columns],
        F.when(ok, _slice0("_feat_at", "_feat_n")).alias("features"),
        F.when(ok, _slice0("_core_at", "_core_n")).alias("core_args"),
        F.when(ok, F.get(F.col("tok"), F.col("_policy_pos"))).alias("policy"),
        F.when(ok, _slice0("_pol_at", "_pol_n")).alias("policy_args"),
    )


def _pairs(args: Column) -> Column:
    """Key/value pairs of an argument list (token 2i is the key, 2i+1 the value)."""
    idx = F.sequence(F.lit(0), F.size(args) - 1, F.lit(2))
    return F.when(F.size(args) > 0, F.transform(idx, lambda i: F.struct(
        F.get(args, i).alias("key"), F.get(args, i + 1).alias("value")
    ))).otherwise(F.array().cast("array<struct<key:string,value:string>>"))


def parse_cache_args(arg_lists: DataFrame) -> DataFrame:
    """Feature, core and policy arguments as (section, pos, key, value) rows.

    Input: :func:`with_arg_lists` output; unparsed lines give no rows.  A parsed line with no list entries gives one
    row with null section, pos, key and value.  ``policy`` repeats on every
    row of its line.

    Unparsed lines are dropped by the generator rather than by a filter: a
    filter on ``parse_ok`` would be pushed below the parsing projection and
    repeat the line split once per counter.
    """
    feats = F.transform(F.col("features"), lambda f, i: F.struct(
        F.lit("feature").alias("section"), i.alias("pos"), f.alias("key"), F.lit(None).cast("string").alias("value")))
    def section(name, args):
        return F.transform(_pairs(args), lambda p, i: F.struct(
            F.lit(name).alias("section"), i.alias("pos"), p["key"].alias("key"), p["value"].alias("value")))
    entries = F.concat(feats, section("core", F.col("core_args")), section("policy", F.col("policy_args")))
    none = F.array(F.lit(None).cast(ENTRY_TYPE))
    rows = F.when(F.col("parse_ok"), F.when(F.size(entries) > 0, entries).otherwise(none))
    return arg_lists.select(*KEYS, "policy", F.explode(rows).alias("e")).select(
        *KEYS, "policy", F.col("e.section").alias("section"), F.col("e.pos").cast("int").alias("pos"),
        F.col("e.key").alias("key"), F.col("e.value").alias("value"),
    )


def _hit_pct(hits: str, misses: str) -> Column:
    """Hits as a share of all requests.  The sum is a decimal, since two counters may exceed a bigint."""
    h, m = (F.col(c).cast("decimal(38,0)") for c in (hits, misses))
    return truncated_pct(h, h + m)


ENTRY_TYPE = "struct<section:string,pos:int,key:string,value:string>"


def cache_health(parsed: DataFrame) -> DataFrame:
    """Usage and hit rates per observation, truncated to one decimal.

    Columns: host, volume, observed_at, parse_ok, cache_pct, metadata_pct,
    read_hit_pct, write_hit_pct, demotions, promotions, dirty, features
    (space-joined, empty when none, null when the line did not parse) and
    policy.  The argument lists are read from the same row, so no join is
    needed.
    """
    c = F.col
    return with_arg_lists(parsed).select(
        *KEYS,
        "parse_ok",
        truncated_pct(c("cache_used"), c("cache_total")).alias("cache_pct"),
        truncated_pct(c("metadata_used"), c("metadata_total")).alias("metadata_pct"),
        _hit_pct("read_hits", "read_misses").alias("read_hit_pct"),
        _hit_pct("write_hits", "write_misses").alias("write_hit_pct"),
        "demotions", "promotions", "dirty",
        F.when(c("parse_ok"), F.array_join(c("features"), " ")).alias("features"),
        "policy",
    )


HEALTH_COLUMNS = [
    "host", "volume", "observed_at", "cache_pct", "metadata_pct", "read_hit_pct", "write_hit_pct",
    "demotions", "promotions", "dirty", "features",
]


def latest_cache_health(health: DataFrame) -> DataFrame:
    """Per volume, the health row of its newest parsed observation.

    One aggregation per (host, volume) with ``max_by``, which combines
    partially before the shuffle, so a volume with very many observations
    sends one row per task.  Keys are unique after :func:`cache_lines`, so
    the newest observation is a single row.  Unparsed rows have a null
    ordering value and are skipped by ``max_by`` (not filtered, which would
    repeat the parsing; see :func:`parse_cache_args`).
    """
    cols = [c for c in health.columns if c not in ("host", "volume")]
    newest = health.groupBy("host", "volume").agg(
        F.max_by(F.struct(*cols), F.when(F.col("parse_ok"), F.col("observed_at"))).alias("r"),
        F.max(F.when(F.col("parse_ok"), F.col("observed_at"))).alias("_newest"),
    )
    return newest.where(F.col("_newest").isNotNull()).select(
        "host", "volume", *[F.col(f"r.{c}").alias(c) for c in cols])


def cache_interval_hit_rates(parsed: DataFrame) -> DataFrame:
    """Hit rates between consecutive parsed observations of each volume, from counter differences.

    Unparsed observations are skipped: each parsed row is paired with the
    newest parsed row before it.  A negative difference (counter reset) makes
    both rates null.  The pairing is skew-safe: a volume with a large share of
    all probes is cut into range slices rather than sorted in one task.
    """
    counters = ["read_hits", "read_misses", "write_hits", "write_misses"]
    rows = parsed.where(F.col("parse_ok")).select(*KEYS, *counters)
    lagged = previous_within(rows, ["host", "volume"], ["observed_at"], ["observed_at", *counters], "p")
    lagged = lagged.where(F.col("p").isNotNull())
    lagged = lagged.select(
        *KEYS, F.col("p.observed_at").alias("prev_observed_at"),
        *[(F.col(c) - F.col(f"p.{c}")).alias(f"d_{c}") for c in counters],
    )
    reset = (F.col("d_read_hits") < 0) | (F.col("d_read_misses") < 0) | (F.col("d_write_hits") < 0) | (F.col("d_write_misses") < 0)
    return lagged.select(
        *KEYS, "prev_observed_at", "d_read_hits", "d_read_misses", "d_write_hits", "d_write_misses",
        F.when(~reset, _hit_pct("d_read_hits", "d_read_misses")).alias("read_hit_pct"),
        F.when(~reset, _hit_pct("d_write_hits", "d_write_misses")).alias("write_hit_pct"),
    )


def cache_policy_summary(latest_health: DataFrame) -> DataFrame:
    """Volumes per (policy, feature set) at their latest parsed observation, with mean cache usage."""
    return latest_health.groupBy("policy", F.coalesce("features", F.lit("")).alias("features")).agg(
        F.count(F.lit(1)).alias("volumes"), F.avg(F.col("cache_pct").cast("double")).alias("avg_cache_pct")
    )
