"""The wide p95 panel holds exactly the long panel's values for catalogued services."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logpulse.operators.metrics import active_services
from logpulse.plans import reports
from logpulse.sources.tables import read_table
from tests.support import data_folder, mismatches, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_wide_panel_unpivots_to_the_long_panel(spark, scale):
    folder = data_folder(scale)
    services = active_services(read_table(spark, folder, "service_catalog"))
    wide = reports.p95_latency_by_service(spark, folder)
    assert wide.columns == ["time", *services]

    stack = F.stack(F.lit(len(services)), *[x for s in services for x in (F.lit(s), F.col(f"`{s}`"))])
    back = wide.select("time", stack.alias("service", "p95_latency_ms")).where(F.col("p95_latency_ms").isNotNull())
    long = reports.p95_latency_panel(spark, folder).where(F.col("service").isin(services))
    assert not mismatches(spark_rows(back), spark_rows(long))

    # Every minute of the long panel has a row, even if only uncatalogued services were seen.
    minutes = reports.p95_latency_panel(spark, folder).select("time").distinct().count()
    assert wide.count() == minutes


def test_retired_services_get_no_column(spark):
    catalog = spark.createDataFrame(
        [("a", "t", 1, None), ("b", "t", 2, "2026-01-01"), ("c", "u", 3, None)],
        "service string, team string, tier int, retired_on string",
    )
    assert active_services(catalog) == ["a", "c"]
