"""Physical plans keep the properties large inputs depend on."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from rawzone.operators import landing
from rawzone.operators.loading import feed_rows
from rawzone.plans.feeds import FeedSpec
from rawzone.session import ship_package
from tests.conftest import data_dir
from tests.helpers import write_file


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_loading_csv_rows_needs_no_shuffle(spark, workdir):
    spec = FeedSpec("feed_t", "t", "/landing/t/stmts", "csv", None, "compact", "t.stmts")
    base = os.path.join(workdir, "landing/t/stmts")
    write_file(base, "a.csv", b"id,amt\n1,2\n")
    write_file(base, "b.csv", b"amt,id\n3,4\n")
    plan = _plan(feed_rows(spark, spec, workdir))
    assert "Exchange" not in plan and "FileScan csv" in plan


def test_landing_reports_never_read_file_contents(spark):
    files = landing.read_landing(spark, data_dir("sf0.01"), ["carrier_landing"])
    plan = _plan(landing.file_arrival_lag(files))
    assert "ReadSchema: struct<path:string,modificationTime:timestamp>" in plan


def test_feeds_that_start_together_send_the_package_once():
    sent = []

    def add(path):
        time.sleep(0.2)
        sent.append(path)

    spark = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="made-up", addPyFile=add))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(ship_package, [spark] * 4))
    assert len(sent) == 1
