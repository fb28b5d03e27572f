"""Jobs that do not depend on each other run at the same time."""

from threading import Barrier

from wearline.session import side_by_side


def test_jobs_run_side_by_side_and_keep_their_order(spark):
    met = Barrier(2, timeout=30)

    def job(n):
        met.wait()  # fails unless both jobs are running
        return spark.range(n).count()

    assert side_by_side(spark, [lambda: job(3), lambda: job(5)]) == [3, 5]
