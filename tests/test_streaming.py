"""Streams fed in two arrivals, restarted, and compared with the batch jobs."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from lakhwise.config import CATEGORY_DIMENSIONS, TARGET
from lakhwise.operators import stats
from lakhwise.operators.dedup import dedup_keep_first
from lakhwise.sources.tables import SCHEMAS
from lakhwise.plans import request_jobs, run_jobs
from lakhwise.streaming import jobs
from tests.oracle import assert_same, duck_tables


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture()
def feed(small_dir):
    """A folder whose tables are folders that two files each arrive in; the second is added later."""
    d = tempfile.mkdtemp(prefix="lakhwise-feed-")
    for t in ["model_runs", "model_terms"]:
        shutil.copy(f"{small_dir}/{t}.parquet", f"{d}/{t}.parquet")
    halves = {}
    for t in ["car_listings", "score_requests"]:
        tab = pq.read_table(f"{small_dir}/{t}.parquet")
        k = tab.num_rows // 2
        os.mkdir(f"{d}/{t}.parquet")
        pq.write_table(tab.slice(0, k), f"{d}/{t}.parquet/part-1.parquet")
        halves[t] = tab.slice(k)

    def arrive():
        for t, rest in halves.items():
            pq.write_table(rest, f"{d}/{t}.parquet/part-2.parquet")
    return d, arrive


def _batch(spark, d, t, parts):
    return spark.read.schema(SCHEMAS[t]).parquet(*[f"{d}/{t}.parquet/part-{i}.parquet" for i in parts])


def test_category_summary_stream_equals_batch_after_each_arrival(spark, feed):
    d, arrive = feed
    first = jobs.stream_category_summary(spark, d)
    want1 = stats.category_summary(dedup_keep_first(_batch(spark, d, "car_listings", [1])),
                                   CATEGORY_DIMENSIONS, TARGET)
    assert _rows(first) == _rows(want1)
    arrive()
    second = jobs.stream_category_summary(spark, d)
    want2 = stats.category_summary(dedup_keep_first(_batch(spark, d, "car_listings", [1, 2])),
                                   CATEGORY_DIMENSIONS, TARGET)
    assert _rows(second) == _rows(want2)
    again = jobs.stream_category_summary(spark, d)
    assert _rows(again) == _rows(want2)


def test_listing_quality_stream_counts_every_row_once(spark, feed):
    d, arrive = feed
    jobs.stream_listing_quality(spark, d)
    arrive()
    jobs.stream_listing_quality(spark, d)
    out = jobs.stream_listing_quality(spark, d).collect()[0]
    raw = _batch(spark, d, "car_listings", [1, 2])
    assert out["rows"] == raw.count()
    assert out["repeats"] == raw.count() - dedup_keep_first(raw).count()


def test_stream_resumes_in_a_new_application(spark, feed, tmp_path):
    """First arrival processed by another process; this one resumes from its checkpoint."""
    import subprocess
    import sys
    from lakhwise.session import OUTPUT_DIR_KEY
    d, arrive = feed
    out_dir = spark.conf.get(OUTPUT_DIR_KEY)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = (
        "import sys; sys.path.insert(0, %r)\n"
        "from lakhwise.session import build_session\n"
        "from lakhwise.streaming import jobs\n"
        "s = build_session('local[2]', shuffle_partitions=4)\n"
        "s.conf.set('lakhwise.output.dir', %r)\n"
        "print(jobs.stream_category_summary(s, %r).count())\n" % (root, out_dir, d))
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    arrive()
    resumed = jobs.stream_category_summary(spark, d)
    want = stats.category_summary(dedup_keep_first(_batch(spark, d, "car_listings", [1, 2])),
                                  CATEGORY_DIMENSIONS, TARGET)
    assert _rows(resumed) == _rows(want)


def test_streams_over_an_empty_feed(spark, small_dir):
    """No listing or log file has arrived yet: zero counts and empty summaries."""
    d = tempfile.mkdtemp(prefix="lakhwise-empty-")
    q = jobs.stream_listing_quality(spark, d).collect()
    assert len(q) == 1 and q[0]["rows"] == 0 and q[0]["repeats"] == 0 and q[0]["unusual_found"] is False
    assert jobs.stream_category_summary(spark, d).count() == 0
    assert jobs.stream_run_metrics(spark, d).count() == 0


def test_price_drift_resumes_between_arrivals(spark, feed):
    d, arrive = feed
    jobs.stream_price_drift(spark, d)
    arrive()
    got = jobs.stream_price_drift(spark, d)
    assert_same(got, duck_tables(d, ["car_listings"]), jobs.PRICE_DRIFT_SQL)


def test_scores_of_two_runs_stay_apart(spark, small_dir):
    for job in (request_jobs.score_request_table, run_jobs.batch_predict_listings, jobs.stream_score_requests):
        first = job(spark, small_dir, run_id=1)
        before = _rows(first)
        assert _rows(job(spark, small_dir, run_id=4)) != before and _rows(first) == before
