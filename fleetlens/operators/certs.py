"""Certificate expiry from ``x509 text`` dumps and the renewal decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import int_div
from fleetlens.functions.time import AS_OF, instant, utc_date
from fleetlens.schemas import PROBE_CERT_TEXT

# "Not After : Feb  8 12:00:00 2024 GMT": month, day (maybe space-padded), time, year, zone.
NOT_AFTER = r"Not After[ \t]*:[ \t]*([A-Z][a-z]{2}[ \t]+\d{1,2}[ \t]+\d{2}:\d{2}:\d{2}[ \t]+\d{4}[ \t]+GMT)"


def normalise_domain(c) -> "F.Column":
    """Trimmed, lower-cased, one trailing dot removed."""
    d = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.regexp_replace(d, r"\.$", "")


def cert_dumps(host_probes: DataFrame) -> DataFrame:
    return host_probes.where(F.col("probe") == PROBE_CERT_TEXT)


def parse_cert_expiry(host_probes: DataFrame) -> DataFrame:
    """The ``Not After`` instant of each readable dump.  Columns: domain, host, observed_at, not_after."""
    raw = F.regexp_extract(F.col("output"), NOT_AFTER, 1)
    text = F.regexp_replace(raw, r"\s+", " ")
    when = F.try_to_timestamp(text, F.lit("MMM d HH:mm:ss yyyy z"))
    return (
        cert_dumps(host_probes)
        .select("subject", "host", "observed_at", "output")
        .distinct()
        .select(normalise_domain("subject").alias("domain"), "host", "observed_at", when.alias("not_after"))
        .where(F.col("not_after").isNotNull())
    )


def newest_expiry(expiries: DataFrame) -> DataFrame:
    """Per domain, the not_after of the dump with the greatest observed_at (ties: the later not_after)."""
    newest = expiries.groupBy("domain").agg(F.max(F.struct("observed_at", "not_after")).alias("n"))
    return newest.select("domain", F.col("n.not_after").alias("not_after"))


def cert_expiry_calendar(expiries: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per ISO week of expiry (weeks start on Monday, UTC): how many domains' newest certificates expire.

    Shows where renewals bunch up.  ``expired`` counts the domains of the week
    whose certificate had already expired at ``as_of``.  The per-domain
    reduction is a partial aggregate, so a week holding most certificates is
    still counted map-side.
    """
    day = utc_date("not_after")
    newest = newest_expiry(expiries)
    return newest.groupBy(F.date_sub(day, F.weekday(day)).alias("week_start")).agg(
        F.count(F.lit(1)).alias("domains"),
        F.count_if(F.col("not_after") < instant(as_of)).alias("expired"),
        F.min("not_after").alias("first_not_after"),
        F.max("not_after").alias("last_not_after"),
    )


def cert_renewal_status(domains: DataFrame, expiries: DataFrame, as_of=AS_OF, limit_days: int = 7) -> DataFrame:
    """Per domain: expiry of its newest readable certificate, whole days left and ok/renew/missing.

    ``days_left`` is seconds to expiry over 86,400, truncated toward zero.
    """
    newest = newest_expiry(expiries)
    days_left = int_div(F.unix_seconds("not_after") - F.unix_seconds(instant(as_of)), F.lit(86_400))
    return (
        domains.select("domain").distinct()
        .join(newest, "domain", "left")
        .select("domain", "not_after", days_left.cast("long").alias("days_left"))
        .withColumn(
            "status",
            F.when(F.col("not_after").isNull(), F.lit("missing"))
            .when(F.col("days_left") > limit_days, F.lit("ok"))
            .otherwise(F.lit("renew")),
        )
    )


def probed_domains(host_probes: DataFrame) -> DataFrame:
    return cert_dumps(host_probes).select(normalise_domain("subject").alias("domain")).distinct()
