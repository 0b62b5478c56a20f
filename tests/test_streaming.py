"""Delivery stream: any arrival order and a restart give the batch answer."""

import os
import tempfile

import duckdb

from wattlake.streaming import deliveries as d
from tests.oracle import assert_same


def _deliver(src: str, out: str, parts: int, which: range) -> None:
    """Write some of ``parts`` delivery files cut from the table in a scrambled order."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for i in which:
        con.execute(f"""COPY (SELECT * FROM read_parquet('{src}')
                     WHERE hash(file_name, area, ts_text, received_at) % {parts} = {parts - 1 - i})
                     TO '{out}/part-{i:03d}.parquet' (FORMAT parquet)""")


def test_stream_matches_batch_answer_across_restart(spark, sf0001):
    src = os.path.join(sf0001, "profile_points.parquet")
    root = tempfile.mkdtemp(prefix="deliveries-")
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    state = os.path.join(root, "state")
    _deliver(src, inbox, 5, range(0, 3))
    d.run_delivery_stream(spark, inbox, state, compact_every=2)
    _deliver(src, inbox, 5, range(3, 5))
    d.run_delivery_stream(spark, inbox, state, compact_every=2)
    assert os.path.isdir(os.path.join(state, "compacted_updates", "upto=3"))
    assert_same(d.upserted(spark, state), sf0001, d.PROFILE_STREAM_UPSERT_SQL)
    assert_same(d.totals(spark, state), sf0001, d.HOURLY_COUNTRY_TOTALS_STREAM_SQL)


def test_registered_queries(spark, odd):
    assert_same(d.profile_stream_upsert(spark, odd), odd, d.PROFILE_STREAM_UPSERT_SQL)
    assert_same(d.hourly_country_totals_stream(spark, odd), odd, d.HOURLY_COUNTRY_TOTALS_STREAM_SQL)


def test_a_replaced_table_gives_its_new_values(spark, sf0001):
    src, base = os.path.join(sf0001, "profile_points.parquet"), tempfile.mkdtemp(prefix="replaced-")
    con = duckdb.connect()
    for value in (1.0, 2.0):
        con.execute(f"""COPY (SELECT * REPLACE (({value} * length(area))::DOUBLE AS value) FROM read_parquet('{src}') LIMIT 100)
                     TO '{base}/profile_points.parquet' (FORMAT parquet)""")
        got = {r.value / len(r.area) for r in d.profile_stream_upsert(spark, base).collect()}
        assert got == {value}


def test_a_table_stored_as_a_folder_of_files(spark, sf0001):
    src, base = os.path.join(sf0001, "profile_points.parquet"), tempfile.mkdtemp(prefix="folder-")
    folder = os.path.join(base, "profile_points.parquet")
    os.makedirs(folder)
    _deliver(src, folder, 3, range(3))
    assert_same(d.profile_stream_upsert(spark, base), sf0001, d.PROFILE_STREAM_UPSERT_SQL)
    assert_same(d.hourly_country_totals_stream(spark, base), sf0001, d.HOURLY_COUNTRY_TOTALS_STREAM_SQL)
