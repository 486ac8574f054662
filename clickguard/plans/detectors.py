"""Run the two streaming detectors over an archived topic or message table as a single backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.operators.decode import decode_events
from clickguard.settings import (
    Detection,
    MinuteDetection,
    WindowDetection,
    load_valid_profiles,
)
from clickguard.sources.tables import read_table, stream_events, stream_table
from clickguard.storage.block_list import WRITE_COLUMNS, BlockList
from clickguard.storage.tables import AppendTable, Load
from clickguard.storage.workspace import work_folder
from clickguard.streaming import minute_detector, monitor, window_detector
from clickguard.streaming.findings import (
    Findings,
    compare_findings,
    explain_disagreements,
)
from clickguard.streaming.job import catch_up_concurrently
from clickguard.streaming.rejects import Rejects
from clickguard.streaming.service import (
    detector,
    validating_detector,
    live_detector,
    run_profiles,
)

_BOTH = (WindowDetection(), MinuteDetection())


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_records")


def _build_block_list(
    spark: SparkSession, data_dir: str, detection: Detection
) -> DataFrame:
    block_list = BlockList(spark, work_folder(spark, "block_list"))
    detector(
        _topic(spark, data_dir), work_folder(spark, "checkpoint"), block_list, detection
    ).catch_up()
    return block_list.read()


def stream_window_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window detector on the topic and return its block list, including expired entries."""
    return _build_block_list(spark, data_dir, WindowDetection())


def stream_minute_state_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the minute-state detector on the topic and return its block list, including expired entries."""
    return _build_block_list(spark, data_dir, MinuteDetection())


def both_detectors_shared_block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the stored block list after both detectors have written to it concurrently."""
    block_list = BlockList(spark, work_folder(spark, "block_list"))
    block_list.register(read_table(spark, data_dir, "block_list"), Load("import"))
    topic = _topic(spark, data_dir)
    catch_up_concurrently(
        *(
            detector(topic, work_folder(spark, "checkpoint"), block_list, detection)
            for detection in _BOTH
        )
    )
    return block_list.read().select(*WRITE_COLUMNS)


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both detectors' flag counts and first detection times per IP on the same topic."""
    findings = {
        detection: Findings(spark, work_folder(spark, "findings"))
        for detection in _BOTH
    }
    topic = _topic(spark, data_dir)
    catch_up_concurrently(
        *(
            detector(topic, work_folder(spark, "checkpoint"), None, *pair)
            for pair in findings.items()
        )
    )
    return compare_findings(*findings.values())


def explain_detector_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each IP flagged by only one detector to the minute-state detector's longer window or idle timeout."""
    events = decode_events(read_table(spark, data_dir, "topic_records"))
    return explain_disagreements(compare_detectors(spark, data_dir), events)


def _run_settings_profiles(
    spark: SparkSession, data_dir: str, kind: type[Detection]
) -> DataFrame:
    profiles = load_valid_profiles(
        read_table(spark, data_dir, "detector_settings"), kind
    )
    return run_profiles(
        _topic(spark, data_dir), profiles, work_folder(spark, "profiles")
    )


def run_window_detector_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window detector for every valid settings profile, each with its own window, slide and TTL.

    ``clickguard detect`` is the live equivalent for one settings file, given by ``stream_properties`` or the default.
    """
    return _run_settings_profiles(spark, data_dir, WindowDetection).withColumnRenamed(
        "flags", "flagged_windows"
    )


def run_minute_detector_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the minute-state detector for every valid settings profile, each with its own window, slide and TTL.

    ``clickguard detect --detector minute`` is the live equivalent for one settings file.
    """
    return _run_settings_profiles(spark, data_dir, MinuteDetection).withColumnRenamed(
        "flags", "flagged_states"
    )


def stream_closed_window_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged windows finalised by the watermark, each appended once."""
    sink = AppendTable(
        spark, work_folder(spark, "closed"), window_detector.CLOSED_WINDOW_SCHEMA
    )
    window_detector.emit_closed_windows(
        _topic(spark, data_dir), work_folder(spark, "checkpoint"), sink
    ).catch_up()
    return sink.read()


def stream_detect_from_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start a detector from another site's partial aggregates and return the flagged windows."""
    warm_start_detector = window_detector.WarmStartDetector(
        spark, work_folder(spark, "handover")
    )
    partials = read_table(spark, data_dir, "window_partials")
    warm_start_detector.job(partials, stream_events(spark, data_dir)).catch_up()
    return warm_start_detector.flagged()


def stream_triggered_block_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window detector's writes, one per IP and 11-second trigger that updates a flagged window."""
    write_log = AppendTable(
        spark, work_folder(spark, "writes"), window_detector.TRIGGERED_WRITE_SCHEMA
    )
    window_detector.log_triggered_writes(
        stream_events(spark, data_dir), work_folder(spark, "checkpoint"), write_log
    ).run_to_end()
    return write_log.read()


def stream_running_state_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute-state detector's running totals for each flagged state updated in a 5-second micro-batch."""
    sink = AppendTable(
        spark, work_folder(spark, "updates"), minute_detector.UPDATE_SCHEMA
    )
    minute_detector.emit_running_updates(
        _topic(spark, data_dir), work_folder(spark, "checkpoint"), sink
    ).run_to_end()
    return sink.read()


def stream_idle_state_eviction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final totals that the minute-state detector emits for each state on eviction."""
    sink = AppendTable(
        spark, work_folder(spark, "evicted"), minute_detector.EVICTED_SCHEMA
    )
    minute_detector.emit_evicted_states(
        _topic(spark, data_dir), work_folder(spark, "checkpoint"), sink
    ).run_to_end()
    return sink.read()


def stream_timeout_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute-state detector's writes when it re-registers bots on state timeout."""
    base_dir = work_folder(spark, "rewrites")
    write_log = AppendTable(spark, f"{base_dir}/log", minute_detector.WRITE_LOG_SCHEMA)
    minute_detector.minute_detector(
        _topic(spark, data_dir),
        f"{base_dir}/checkpoint",
        BlockList(spark, f"{base_dir}/block_list"),
        MinuteDetection(rewrite_on_timeout=True),
        write_log=write_log,
    ).run_to_end()
    return minute_detector.aggregate_write_log(write_log.read())


def live_broker_to_store_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived topic through both live detectors and return their currently active blocks.

    Like ``clickguard detect``, both use wall-clock time and a processing-time trigger. Here the archive replaces
    the broker, a self-cleaning Parquet block list per detector replaces Cassandra, and the queries stop when idle.
    """
    topic = _topic(spark, data_dir)
    jobs = []
    block_lists = []
    for detection in _BOTH:
        block_lists.append(
            BlockList(spark, work_folder(spark, "block_list"), self_cleaning=True)
        )
        jobs.append(
            live_detector(
                topic, work_folder(spark, "checkpoint"), block_lists[-1], detection
            )
        )
    catch_up_concurrently(*jobs, every_seconds=1)
    return DataFrame.union(*(block_list.active() for block_list in block_lists))


def live_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a running detector's accepted and rejected records per minute, alerting on reject rates above 10%."""
    base_dir = work_folder(spark, "guarded")
    block_list = BlockList(spark, f"{base_dir}/block_list")
    reject_store = Rejects(spark, f"{base_dir}/rejects")
    validating_detector(
        _topic(spark, data_dir),
        f"{base_dir}/checkpoint",
        block_list,
        WindowDetection(),
        reject_store,
    ).catch_up()
    return reject_store.per_minute()


def live_latency_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure throughput and latency per micro-batch while a live detector consumes the archived topic."""
    block_list = BlockList(spark, work_folder(spark, "block_list"), self_cleaning=True)
    job = live_detector(
        _topic(spark, data_dir),
        work_folder(spark, "checkpoint"),
        block_list,
        WindowDetection(),
    )
    return spark.createDataFrame(
        list(monitor.monitor_query(job.start())), monitor.HEALTH_SCHEMA
    )
