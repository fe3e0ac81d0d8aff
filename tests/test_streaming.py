"""Streaming jobs over several micro-batches of small made-up capture files."""

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from chargepulse.plans import queries, streams
from chargepulse.schemas import MESSAGE_SCHEMA
from chargepulse.session import fresh_dir
from chargepulse.sources.province import load_province_dim
from chargepulse.sources.streams import capture_stream
from chargepulse.streaming import jobs
from tests import golden


def _notice(request_id, code="100", ok=True, fee="10"):
    # A made-up completion notice.
    return (
        '{"serviceName":"reChargeNotifyReq","bussinessRst":"%s","chargefee":"%s","requestId":"%s",'
        '"receiveNotifyTime":"%s","provinceCode":"%s"}' % ("0000" if ok else "9999", fee, request_id, request_id[:17], code)
    ).encode()


def _land(spark, batches):
    """Write each list of (offset, msg_ts, value) as its own file, oldest first."""
    folder = fresh_dir(spark, "t-capture")
    for i, rows in enumerate(batches):
        sub = f"{folder}/b{i:03d}"
        spark.createDataFrame([("t", 0, o, ts, v) for o, ts, v in rows], MESSAGE_SCHEMA).coalesce(1).write.parquet(sub)
        stamp = time.time() - 1000 + 10 * i
        for name in os.listdir(sub):
            os.utime(os.path.join(sub, name), (stamp, stamp))
    return folder + "/*/*.parquet"


def _facts_stream(spark, path):
    dim = load_province_dim(golden.province_lines(spark))
    return jobs.stream_facts(capture_stream(spark, path, max_files_per_trigger=1), dim)


T0 = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)


def test_running_totals_grow_and_copies_in_later_batches_count_once(spark):
    a = _notice("202603011000000001001")
    b = _notice("202603011005000002001", ok=False)
    path = _land(spark, [[(0, T0, a), (1, T0, b)], [(0, T0, a), (2, T0, a)], [(3, T0, b)]])
    root = fresh_dir(spark, "t-running")
    out = jobs.running_province_totals(spark, _facts_stream(spark, path), root)
    assert [tuple(r) for r in out.select("province", "orders", "successes").collect()] == [("Alpha", 4, 2)]
    log = spark.read.parquet(f"{root}/out").orderBy("batch_id").select("orders").collect()
    counts = [r[0] for r in log]
    assert counts == sorted(counts) and len(counts) == 3


def test_late_notice_counts_towards_its_request_hour(spark):
    early = _notice("202603011000000001001")
    late = _notice("202603010900000001002")
    path = _land(spark, [[(0, T0, early)], [(1, T0 + dt.timedelta(days=2), late)]])
    out = jobs.hourly_event_windows(spark, _facts_stream(spark, path), fresh_dir(spark, "t-hours"))
    got = sorted((r["window_start"].hour, r["orders"]) for r in out.collect())
    assert got == [(9, 1), (10, 1)]


def test_watermark_closes_hours_once_and_drops_later_notices(spark):
    # Hour 10 closes once the watermark passes 11:00; the notice for 10:10 arrives after that.
    rows = [[(0, T0, _notice("202603011000000001001"))],
            [(1, T0, _notice("202603011300000001002"))],
            [(2, T0, _notice("202603011600000001004"))],
            [(3, T0, _notice("202603011010000001003"))]]
    out = jobs.watermarked_hourly(spark, _facts_stream(spark, _land(spark, rows)), fresh_dir(spark, "t-wm"), lateness="1 hour")
    got = sorted((r["window_start"].hour, r["orders"]) for r in out.collect())
    assert got == [(10, 1), (13, 1)]


def test_dedup_keeps_the_earliest_copy_of_a_request(spark):
    first = _notice("202603011000000001001", ok=False)
    retry = _notice("202603011000000001001", ok=True, fee="30")
    path = _land(spark, [[(0, T0, first)], [(1, T0 + dt.timedelta(minutes=5), retry)]])
    out = jobs.deduplicated_notices(spark, _facts_stream(spark, path), fresh_dir(spark, "t-dedup")).collect()
    assert [(r["orders"], r["successes"], float(r["amount"]), r["retries_dropped"]) for r in out] == [(1, 0, 0.0, 1)]


def test_sessions_with_a_lateness_limit_close_in_append_mode(spark):
    # Made-up attempts of one account: two close together, one much later, then a late one.
    def with_account(request_id, ok=True):
        return _notice(request_id, ok=ok)[:-1] + b',"accountNo":"10000000001"}'

    rows = [[(0, T0, with_account("202603011000000001001", ok=False)), (1, T0, with_account("202603011005000001002"))],
            [(2, T0, with_account("202603011200000001003"))],
            [(3, T0, with_account("202603011700000001004"))]]
    stream = _facts_stream(spark, _land(spark, rows))
    out = jobs.account_sessions(spark, stream, fresh_dir(spark, "t-sessions"), lateness="1 hour")
    got = sorted((r["session_start"].hour, r["attempts"], r["failures"], r["succeeded"]) for r in out.collect())
    assert got == [(10, 2, 1, True), (12, 1, 0, True)]


def test_delay_profile_is_exact_for_small_partitions(spark, small_dir):
    delays = {}
    known = queries.recharge_facts(spark, small_dir).select("topic", "partition", "offset", "request_ts")
    arrived = spark.read.parquet(os.path.join(small_dir, "recharge_messages.parquet")).select("topic", "partition", "offset", "msg_ts").distinct()
    delay = F.unix_millis("msg_ts") - F.unix_millis("request_ts")
    for t, p, d in known.join(arrived, ["topic", "partition", "offset"]).select("topic", "partition", delay).collect():
        delays.setdefault((t, p), []).append(d)
    got = {(r[0], r[1]): tuple(r[2:]) for r in streams.stream_late_lateness_profile(spark, small_dir).collect()}
    assert got.keys() == delays.keys()
    for key, (n, *quantiles, largest) in got.items():
        d = sorted(delays[key])
        assert (n, largest) == (len(d), d[-1])
        for percent, value in zip((50, 95, 99), quantiles, strict=True):
            at = -(-percent * n // 100) - 1
            slack = n // 1000
            assert d[max(0, at - slack)] <= value <= d[min(n - 1, at + slack)]


def test_request_key_totals_add_to_stored_ones_after_each_batch(spark):
    path = _land(spark, [[(0, T0, _notice("202603011000000001001"))], [(1, T0, _notice("202603011000000001002"))]])
    # Made-up totals of an earlier run for the same request key.
    prior = spark.createDataFrame([("202603011000000001", 5, Decimal("1.50"), 4, 7)], "period string, orders bigint, amount decimal(38,14), successes bigint, total_latency_ms bigint")
    out = jobs.request_key_totals(spark, _facts_stream(spark, path), prior, fresh_dir(spark, "t-keys"))
    assert sorted((r["batch_id"], r["orders"], r["amount"]) for r in out.collect()) == [(0, 6, Decimal("11.50")), (1, 7, Decimal("21.50"))]


def test_request_key_totals_of_an_ordered_source_keep_only_the_sums(spark):
    """Copies of a message come in one batch and count once there, so no message keys are kept."""
    wave = [(offset, T0, _notice("202603011000000001001")) for offset in (5, 5, 7)]
    path, root = _land(spark, [wave, [(8, T0, _notice("202603011000000001002"))]]), fresh_dir(spark, "t-ordered-keys")
    stream = capture_stream(spark, path, max_files_per_trigger=1)
    facts = jobs.stream_facts(stream, load_province_dim(golden.province_lines(spark)), in_order=True)
    prior = spark.createDataFrame([], "period string, orders bigint, amount decimal(38,14), successes bigint, total_latency_ms bigint")
    out = jobs.request_key_totals(spark, facts, prior, root)
    assert sorted((r["batch_id"], r["orders"], r["amount"]) for r in out.collect()) == [(0, 2, Decimal("20.00")), (1, 3, Decimal("30.00"))]
    assert os.listdir(f"{root}/checkpoint/state") == ["0"]


def test_live_ranking_appends_every_batch(spark, small_dir):
    import uuid

    batches = [[(0, T0, _notice("202603011000000001001", code="?"))], [(1, T0, b"{}"), (2, T0, _notice("202603011000000001002", code="?", ok=False))]]
    stream = capture_stream(spark, _land(spark, batches), max_files_per_trigger=1)
    url = f"jdbc:derby:memory:r{uuid.uuid4().hex[:8]};create=true"
    table = streams.rank_live(spark, stream, small_dir, fresh_dir(spark, "t-rank"), url)
    assert sorted(tuple(r) for r in table.collect()) == [(0, 1, "UNKNOWN", 1, 1.0), (1, 1, "UNKNOWN", 1, 0.0)]


def test_offset_ranges_of_an_ordered_source_keep_no_state(spark):
    """Copies of a message come in one batch; they count once there."""
    wave = [(offset, T0, _notice("20260301100000000001")) for offset in (5, 5, 7)]
    path, root = _land(spark, [wave, [(8, T0, _notice("20260301100000000003"))]]), fresh_dir(spark, "t-ranges")
    rows = jobs.batch_offset_ranges(spark, capture_stream(spark, path, max_files_per_trigger=1), root, in_order=True).collect()
    assert sorted(map(tuple, rows)) == [(0, "t", 0, 5, 7, 2), (1, "t", 0, 8, 8, 1)]
    assert not os.path.exists(f"{root}/checkpoint/state")


def test_main_job_on_an_ordered_source_keeps_no_state(spark, small_dir):
    wave = [(offset, T0, _notice("20260301100000000001")) for offset in (5, 5, 7)]
    path, root = _land(spark, [wave, [(8, T0, _notice("20260301100000000003"))]]), fresh_dir(spark, "t-ordered")
    job, _ = streams.run_kpi_stream(spark, capture_stream(spark, path, max_files_per_trigger=1), small_dir, root, in_order=True)
    assert sorted((r.batch_id, r.orders) for r in job.read("hour_increments").collect()) == [(0, 2), (1, 1)]
    assert not os.path.exists(f"{root}/checkpoint/state")


def test_province_lookup_of_a_stream_lies_in_few_partitions(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        assert streams.static_dim(spark, small_dir).rdd.getNumPartitions() < 5
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
