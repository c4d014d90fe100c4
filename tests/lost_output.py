"""Simulate the loss of shuffle output caused by executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, every_seconds: float = 0.2
) -> Iterator[set[int]]:
    """Unregister each new shuffle's output once, as soon as any exists. Yield the affected IDs."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    dropped_ids = set()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(every_seconds):
            for shuffle_id in get_shuffle_ids() - existing_ids - dropped_ids:
                try:
                    if tracker.getNumAvailableOutputs(shuffle_id):
                        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                        dropped_ids.add(shuffle_id)
                except Py4JJavaError:
                    if tracker.containsShuffle(shuffle_id):
                        raise

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield dropped_ids
        finally:
            stop_event.set()
        future.result()
