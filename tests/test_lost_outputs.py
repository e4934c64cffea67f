"""Test that job results are unaffected by repeated shuffle output loss, as on executor failure."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.results import rows
from wikiops.catalog import JOBS


def run_with_shuffle_loss(spark, func):
    """Run `func` while unregistering all shuffle outputs at increasing intervals."""
    spark_env = spark.sparkContext._jsc.sc().env()
    interval_seconds = 0.1
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(func)
        while not wait([future], timeout=interval_seconds).done:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval_seconds *= 1.1
    return future.result()


@pytest.mark.parametrize(
    "name, options",
    [
        ("no_net_change_revisions", {}),
        ("article_link_rank", {"iterations": 3}),
        ("stream_redirect_load", {}),
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample, settings, name, options
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def run_job():
        return rows(JOBS[name](spark, sample, **options))

    assert run_with_shuffle_loss(spark, run_job) == run_job()
