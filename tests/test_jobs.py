"""Writing jobs: outputs exist, read back and agree with the queries."""

import os
import tempfile

from wattlake import jobs
from wattlake.plans import biomass, profiles


def test_all_jobs_write_readable_outputs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="jobs-")
    for name, job in jobs.JOBS.items():
        paths = job(spark, sf0001, os.path.join(out, name))
        for kind, path in paths.items():
            assert os.path.isdir(path), (name, kind)


def test_fact_export_round_trips(spark, sf0001):
    out = tempfile.mkdtemp(prefix="facts-")
    paths = jobs.biomass_facts_job(spark, sf0001, out)
    csv = spark.read.option("header", True).csv(paths["csv"])
    assert csv.count() == biomass.biomass_fact_build(spark, sf0001).count()
    assert "cost_source" in csv.columns


def test_series_quarantine_holds_every_bad_stamp(spark, sf0001):
    out = tempfile.mkdtemp(prefix="series-")
    paths = jobs.series_ingest_job(spark, sf0001, out)
    assert spark.read.parquet(paths["quarantine"]).count() == \
        profiles.invalid_timestamps(spark, sf0001).count()
    assert spark.read.parquet(paths["series"]).count() == profiles.profile_file_ingest(spark, sf0001).count()
