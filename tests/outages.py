"""Simulate executor loss in a local Spark session."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event


@contextmanager
def lost_executors(spark, every=4):
    """Kill running tasks and unregister all shuffle output once per ``every`` jobs."""
    sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    status_tracker = sc.statusTracker()
    running_tasks = sc.taskScheduler().taskIdToTaskSetManager()

    def inject_failures():
        n_failures, next_job_id = 0, 0
        while not stop_event.wait(0.02):
            job_id = max(status_tracker.getActiveJobIds(), default=-1)
            task_ids = list(running_tasks.keySet().toArray())
            if job_id >= next_job_id and task_ids:
                sc.env().mapOutputTracker().removeOutputsOnExecutor("driver")
                for task_id in task_ids:
                    sc.killTaskAttempt(task_id, False, "simulated loss")
                n_failures = n_failures + 1
                next_job_id = job_id + every
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert injection_future.result() > 0
