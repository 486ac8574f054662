"""Check each catalog query against its reference SQL on edge cases (all skew handling forced on), an archive and empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from clickguard.plans import detectors_sql, streams_sql
from clickguard.plans.catalog import all_queries
from clickguard.plans.shared_sql import VIOLATES_RULES, COUNTS, TOPIC_EVENTS
from tests.support import difference, open_duckdb

QUERIES = all_queries()
REFERENCE_SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def folders(odd_dir, empty_dir, archives):
    return {"odd": odd_dir, "archive": str(archives / "sf0.001"), "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, cramped, folders):
    """Run the selected queries concurrently, since each uses only a core or two, and yield their futures."""

    def run_query(name, dataset):
        return QUERIES[name](
            cramped if dataset == "odd" else spark, folders[dataset]
        ).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (params["name"], params["data"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["odd", "archive", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if REFERENCE_SQL[name]])
def test_query_matches_reference_sql(results, folders, name, data):
    result = results[name, data].result()
    assert difference(result, open_duckdb(folders[data]), REFERENCE_SQL[name]) is None
    assert (
        result.num_rows or data != "odd"
    ), "the odd rows should give every query something to return"


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if not REFERENCE_SQL[name]])
def test_query_without_reference_sql_has_no_nulls(results, name, data):
    result = results[name, data].result()
    assert not any(column.null_count for column in result.columns)
    assert result.num_rows or data != "odd"


@pytest.mark.parametrize(("name", "data"), [("stream_drop_redeliveries", "odd")])
def test_deduplication_keeps_one_source_row_per_event(results, folders, name, data):
    deduplicated = results[name, data].result()
    conn = open_duckdb(folders[data])
    assert (
        difference(
            deduplicated.drop_columns("msg_id"), conn, streams_sql.DISTINCT_EVENTS
        )
        is None
    )
    conn.register("survivors", deduplicated)
    source_rows_sql = """
        SELECT partner, ip, to_timestamp(unix_time) AS event_time, category_id, action_type, msg_id
        FROM messages WHERE msg_id IN (SELECT msg_id FROM survivors)"""
    assert difference(deduplicated, conn, source_rows_sql) is None


@pytest.mark.parametrize(("name", "data"), [("live_broker_to_store_detection", "odd")])
def test_each_live_detector_blocks_ips_flagged_in_its_own_windows(
    results, folders, name, data
):
    # In processing time a backlog arrives all at once, so no minute detector state hits the idle timeout.
    expected_sql = f"""
        WITH {TOPIC_EVENTS}, states AS (SELECT ip, {COUNTS} FROM ev, range(11) r(back) GROUP BY ip, t // 60 - back)
        SELECT DISTINCT ip, 'DStream' AS source_stream FROM states WHERE {VIOLATES_RULES}
        UNION ALL SELECT ip, source_stream FROM ({detectors_sql.STREAM_WINDOW_DETECTOR})"""
    blocked = results[name, data].result().select(["ip", "source_stream"])
    assert difference(blocked, open_duckdb(folders[data]), expected_sql) is None


@pytest.mark.parametrize(("name", "data"), [("live_latency_monitor", "odd")])
def test_latency_monitor_counts_each_record_once(results, folders, name, data):
    result = results[name, data].result()
    expected_sql = "SELECT count(*) AS records FROM topic_records"
    assert (
        difference(result.select(["records"]), open_duckdb(folders[data]), expected_sql)
        is None
    )
