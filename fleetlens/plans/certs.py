"""Certificate renewal jobs over ``x509 text`` probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.time import AS_OF
from fleetlens.operators import certs as CE
from fleetlens.plans.output import report_date, write_dated
from fleetlens.session import input_key, job_dir
from fleetlens.sources import read_table


def parse_cert_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    return CE.parse_cert_expiry(read_table(spark, base_dir, "host_probes"))


def cert_renewal_status(spark: SparkSession, base_dir: str, as_of=AS_OF, limit_days: int = 7) -> DataFrame:
    hp = read_table(spark, base_dir, "host_probes")
    return CE.cert_renewal_status(CE.probed_domains(hp), CE.parse_cert_expiry(hp), as_of, limit_days)


def cert_expiry_calendar(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    return CE.cert_expiry_calendar(CE.parse_cert_expiry(read_table(spark, base_dir, "host_probes")), as_of)


def cert_renewal_run(spark: SparkSession, base_dir: str, as_of=AS_OF, limit_days: int = 7,
                     output_dir: str | None = None) -> DataFrame:
    """Whole job: decide ok/renew/missing for every probed domain and write the dated list."""
    out = output_dir or job_dir(spark, "cert_renewal_run", input_key(base_dir))
    return write_dated(cert_renewal_status(spark, base_dir, as_of, limit_days), out, report_date(as_of))
