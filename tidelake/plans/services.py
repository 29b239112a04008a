"""Jobs over service objects: external endpoints, a fixed-width report, services waiting for an ip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.text import int_list_text
from tidelake.operators.ordering import sorted_report
from tidelake.operators.transforms import project_nested
from tidelake.sources.files import table

# Column widths of the service report: namespace, service, ip, ports, in-cluster DNS name.
REPORT_WIDTHS = (20, 50, 20, 30, 100)
CLUSTER_DOMAIN = "svc.cluster.local"


def external_endpoints(services: DataFrame) -> DataFrame:
    """Services whose first load-balancer ingress entry has an ip: namespace, service, ip, ports.

    Only the first entry counts: an entry holding just a hostname drops the service even when a
    later entry has an ip. ``ports`` keeps spec order; null when spec.ports is null.
    """
    first = F.get(F.col("status.loadBalancer.ingress"), 0)
    return project_nested(services, {
        "namespace": F.col("metadata.namespace"),
        "service": F.col("metadata.name"),
        "ip": first.getField("ip"),
        "ports": F.transform(F.col("spec.ports"), lambda p: p.getField("port")),
    }, required=["ip"])


def service_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services reachable from outside the cluster (namespace, name, first ingress ip, ports), for access
    lists and DNS records."""
    return external_endpoints(table(spark, tables_dir, "services"))


def service_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Externally reachable services as fixed-width lines sorted by namespace; columns padded, never cut."""
    eps = external_endpoints(table(spark, tables_dir, "services"))
    dns = F.concat_ws(".", F.col("service"), F.col("namespace"), F.lit(CLUSTER_DOMAIN))
    fields = list(zip([F.col("namespace"), F.col("service"), F.col("ip"), int_list_text(F.col("ports")), dns],
                      REPORT_WIDTHS))
    return sorted_report(eps, fields, [F.col("namespace"), F.col("service")]).select("namespace", "service", "line")


def services_missing_ingress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LoadBalancer services with no ingress entry holding an ip, and why: null, empty or no_ip."""
    svc = table(spark, tables_dir, "services")
    ingress = F.col("status.loadBalancer.ingress")
    has_ip = F.exists(ingress, lambda e: e.getField("ip").isNotNull())
    state = (
        F.when(F.col("status.loadBalancer").isNull() | ingress.isNull(), F.lit("null"))
        .when(F.size(ingress) == 0, F.lit("empty"))
        .when(~has_ip, F.lit("no_ip"))
    )
    out = svc.filter(F.col("spec.type") == "LoadBalancer").select(
        F.col("metadata.namespace").alias("namespace"), F.col("metadata.name").alias("service"), state.alias("state")
    )
    return out.filter(F.col("state").isNotNull())


# Reference SQL (DuckDB) over the service table.
SERVICE_ENDPOINTS_SQL = """
SELECT metadata.namespace AS namespace, metadata.name AS service, status.loadBalancer.ingress[1].ip AS ip,
       list_transform(spec.ports, lambda p: p.port) AS ports
FROM services WHERE status.loadBalancer.ingress[1].ip IS NOT NULL
"""

SERVICE_REPORT_SQL = """
WITH e AS (SELECT metadata.namespace AS namespace, metadata.name AS service, status.loadBalancer.ingress[1].ip AS ip,
                  CASE WHEN spec.ports IS NULL THEN 'None'
                       ELSE '[' || array_to_string(list_transform(spec.ports, lambda p: CAST(p.port AS VARCHAR)), ', ') || ']' END AS ports,
                  metadata.name || '.' || metadata.namespace || '.svc.cluster.local' AS dns
           FROM services WHERE status.loadBalancer.ingress[1].ip IS NOT NULL)
SELECT namespace, service,
  namespace || repeat(' ', greatest(0, 20 - length(namespace))) || service || repeat(' ', greatest(0, 50 - length(service)))
  || ip || repeat(' ', greatest(0, 20 - length(ip))) || ports || repeat(' ', greatest(0, 30 - length(ports)))
  || dns || repeat(' ', greatest(0, 100 - length(dns))) AS line
FROM e
"""

SERVICES_MISSING_INGRESS_SQL = """
SELECT metadata.namespace AS namespace, metadata.name AS service,
  CASE WHEN status.loadBalancer IS NULL OR status.loadBalancer.ingress IS NULL THEN 'null'
       WHEN len(status.loadBalancer.ingress) = 0 THEN 'empty' ELSE 'no_ip' END AS state
FROM services
WHERE spec.type = 'LoadBalancer'
  AND NOT coalesce(list_bool_or(list_transform(status.loadBalancer.ingress, lambda e: e.ip IS NOT NULL)), false)
"""
