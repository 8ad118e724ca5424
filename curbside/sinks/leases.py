"""Lease-based table write locks that work across threads and applications.

A writer creates a lease file in the namespace directory and acquires the lock if it then finds no
other active lease. It renews the lease while it runs. A killed writer's lease expires, so reruns
need no manual cleanup. A writer that stalls past the lease timeout fails.
"""

import logging
import random
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from curbside.sinks.tables import create_namespace
from curbside.workspace import resolve_hadoop_path

log = logging.getLogger(__name__)

# A lease expires if it is not renewed within this timeout.
LEASE_SECONDS = 120
RENEW_SECONDS = 10
RETRY_SECONDS = 2

_held_leases: ContextVar[tuple["_Lease", ...]] = ContextVar("held_leases", default=())


class LeaseExpired(RuntimeError):
    """Raised when a lease was not renewed in time, so another writer may hold the table lock."""


@contextmanager
def sole_writer(spark: SparkSession, table: str) -> Iterator[bool]:
    """Hold an exclusive write lock on ``table``, blocking until it is available.

    The lock is reentrant. Only the outermost context yields True, and it raises
    :class:`LeaseExpired` on exit if its lease has expired.
    """
    namespace, _, name = table.lower().rpartition(".")
    namespace = namespace or spark.catalog.currentDatabase()
    if any(lease.table == (namespace, name) for lease in _held_leases.get()):
        yield False
        return
    create_namespace(spark, namespace)
    lease = _Lease(spark, namespace, name)
    lease.acquire()
    token = _held_leases.set((*_held_leases.get(), lease))
    try:
        with _run_periodically(lease.renew, RENEW_SECONDS):
            yield True
            confirm_leases()
    finally:
        _held_leases.reset(token)
        lease.release()


def confirm_leases() -> None:
    """Raise :class:`LeaseExpired` if any held lease has expired. Call just before a write."""
    for lease in _held_leases.get():
        if lease.has_lapsed():
            raise LeaseExpired(
                f"The lease on {'.'.join(lease.table)} has lapsed; run the job again"
            )


class _Lease:
    def __init__(self, spark: SparkSession, namespace: str, name: str) -> None:
        self.table = namespace, name
        lease_dir = f"{spark.catalog.getDatabase(namespace).locationUri}/_leases/{name}"
        self.filesystem, self.path = resolve_hadoop_path(
            spark, f"{lease_dir}/{uuid.uuid4().hex}"
        )
        self.written_at = time.time()

    def acquire(self) -> None:
        self._write()
        if self._has_rival():
            log.warning(
                "Waiting for the writer that holds a lease in %s", self.path.getParent()
            )
        while self._has_rival():
            # Back off with jitter so that competing writers retry at different times.
            self.release()
            time.sleep(random.uniform(0.1, 1) * RETRY_SECONDS)
            self._write()

    def has_lapsed(self) -> bool:
        return time.time() - self.written_at >= LEASE_SECONDS

    def renew(self) -> None:
        """Renew the lease. A lease that expires before or during renewal stays expired."""
        if self.has_lapsed():
            return
        started_at = time.time()
        self.filesystem.create(self.path, True).close()
        if not self.has_lapsed():
            self.written_at = started_at

    def release(self) -> None:
        self.filesystem.delete(self.path, False)

    def _write(self) -> None:
        self.written_at = time.time()
        self.renew()

    def _has_rival(self) -> bool:
        """Return whether another writer has an active lease.

        Ages are measured against this lease file's modification time to avoid clock skew: only
        the storage system's clock is used.
        """
        mtimes = {
            status.getPath().getName(): status.getModificationTime()
            for status in self.filesystem.listStatus(self.path.getParent())
        }
        own_mtime = mtimes.pop(self.path.getName())
        return any(
            own_mtime - mtime < LEASE_SECONDS * 1000 for mtime in mtimes.values()
        )


@contextmanager
def _run_periodically(action: Callable[[], None], seconds: float) -> Iterator[None]:
    stop_event = threading.Event()

    def run_until_stopped() -> None:
        while not stop_event.wait(seconds):
            try:
                action()
            except Exception:
                log.exception("Could not renew a lease; trying again")

    thread = threading.Thread(target=run_until_stopped, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
