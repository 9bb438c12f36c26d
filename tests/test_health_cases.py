"""Hand-worked boundaries of the health report, servers, retention and certificates."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetlens.functions.text import readable_bytes
from fleetlens.operators import certs as CE
from fleetlens.operators import health as H
from fleetlens.operators import retention as R
from fleetlens.operators.installs import current_install_states
from fleetlens.schemas import TABLES

AS_OF = datetime(2024, 1, 31, 12, tzinfo=timezone.utc)


def test_stale_boundary(spark):
    exactly = AS_OF - timedelta(days=30)
    rows = [
        ("c1", "exact", None, None, exactly, None),
        ("c2", "later", None, None, exactly + timedelta(microseconds=1), None),
        ("c3", "never", None, None, None, None),
    ]
    co = spark.createDataFrame(rows, TABLES["computers"])
    lists = spark.createDataFrame([], "computer_id string, target_groups string")
    got = sorted(r.computer_id for r in H.stale_computers(co, lists).collect())
    assert got == ["c1", "c3"]


def test_failed_titles_merge_and_keep_repeats(spark):
    co = spark.createDataFrame([("c1", "a", None, None, None, None)], TABLES["computers"])
    t = datetime(2023, 1, 1, tzinfo=timezone.utc)
    up = spark.createDataFrame(
        [(u, title, None, "c", "p", t, False, False, False, []) for u, title in (("u1", "T"), ("u2", "t"))],
        TABLES["updates"],
    )
    ins = spark.createDataFrame([("c1", "u1", 5, t), ("c1", "u2", 5, t)], TABLES["install_states"])
    rows = H.failed_installs_by_update(co, current_install_states(ins), up).collect()
    assert [(r.update_title, r.computer_names) for r in rows] == [("T", "a, a")]


def test_os_groups_ignore_case_not_space(spark):
    rows = [("1", "x", None, "Linux", None, None), ("2", "y", None, "linux", None, None),
            ("3", "z", None, "linux ", None, None), ("4", "w", None, None, None, None)]
    got = {r.operating_system: r.computers for r in H.os_distribution(spark.createDataFrame(rows, TABLES["computers"])).collect()}
    assert got == {"Linux": 2, "linux ": 1, None: 1}


def test_readable_bytes(spark):
    values = [152, 568_956, 1024, 1023 * 1024, 1_000 * 1024, 1536 * 1024 * 1024, 0, 5 * 1024 ** 5 + 7, 1024 ** 6 * 3]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r.s for r in df.select(readable_bytes("v").alias("s")).collect()]
    assert got == ["152 bytes", "555 KB", "1.00 KB", "1023 KB", "1000 KB", "1.50 GB", "0 bytes", "5.00 PB", "3072 PB"]


def test_expired_backups_calendar_days(spark):
    files = spark.createDataFrame([
        ("h", "a.bak", 1, datetime(2024, 1, 1, 23, tzinfo=timezone.utc)),
        ("h", "b.bak", 1, datetime(2024, 1, 2, tzinfo=timezone.utc)),
    ], "host string, path string, size_bytes long, modified_at timestamp")
    assert [(r.path, r.age_days) for r in R.expired_backups(files).collect()] == [("a.bak", 30)]


def test_cert_renewal_boundaries(spark):
    def dump(delta_s):
        t = AS_OF + timedelta(seconds=delta_s)
        day = f"{t.day:2d}"
        return f"Validity\n    Not After : {t:%b} {day} {t:%H:%M:%S %Y} GMT\n"

    probes = spark.createDataFrame([
        ("h", "x509 text", "ok.example", AS_OF, dump(691_200)),
        ("h", "x509 text", "Renew.Example.", AS_OF, dump(691_199)),
        ("h", "x509 text", "past.example", AS_OF, dump(-3_600)),
        ("h", "x509 text", "missing.example", AS_OF, None),
        ("h", "x509 text", "garbled.example", AS_OF, "Not After : soon"),
    ], TABLES["host_probes"])
    got = {r.domain: (r.days_left, r.status) for r in CE.cert_renewal_status(
        CE.probed_domains(probes), CE.parse_cert_expiry(probes)).collect()}
    assert got == {
        "ok.example": (8, "ok"), "renew.example": (7, "renew"), "past.example": (0, "renew"),
        "missing.example": (None, "missing"), "garbled.example": (None, "missing"),
    }


def test_cert_newest_dump_wins(spark):
    probes = spark.createDataFrame([
        ("h", "x509 text", "a.example", AS_OF - timedelta(days=2), "Not After : Feb  8 12:00:00 2024 GMT"),
        ("h", "x509 text", "a.example", AS_OF, "Not After : Mar 10 12:00:00 2024 GMT"),
    ], TABLES["host_probes"])
    r = CE.cert_renewal_status(CE.probed_domains(probes), CE.parse_cert_expiry(probes)).first()
    assert r.not_after == datetime(2024, 3, 10, 12)
