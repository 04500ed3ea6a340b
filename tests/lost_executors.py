"""Simulate executor loss, to the extent possible in a local Spark session."""

from contextlib import contextmanager
from itertools import count
from threading import Event, Thread


@contextmanager
def losing_the_executor(spark):
    """Periodically unregister the only executor's shuffle output to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_outputs():
        # Back off linearly so that the job eventually completes, however slow the machine is.
        for attempt in count(1):
            if stop_event.wait(attempt / 10):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
