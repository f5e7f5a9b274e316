"""A lock on a shared file system that prevents concurrent runs of the same job."""

from __future__ import annotations

import os
import socket
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from adtally.errors import ConflictError
from adtally.sources.folders import Folder

LOCK_EXPIRY_SECONDS = 120.0


@contextmanager
def hold_lock(
    folder: Folder, abandoned_after: float = LOCK_EXPIRY_SECONDS
) -> Iterator[None]:
    """Hold the lock stored in `folder`, or raise `ConflictError` if an active run holds it.

    The holder renews a numbered lease with a heartbeat. If a run is killed, its lease expires and
    the next run acquires the following number, so stale locks need no manual cleanup.
    """
    latest_lease = folder.last_name("[0-9]*")
    if (
        latest_lease is not None
        and (folder.idle_seconds(latest_lease) or 0) < abandoned_after
    ):
        raise ConflictError(f"another run holds the lock {folder.path}")
    lease = f"{int(latest_lease or 0) + 1:08d}"
    if not folder.publish(
        lease, "holder", f"{socket.gethostname()} process {os.getpid()}"
    ):
        raise ConflictError(f"another run has just taken the lock {folder.path}")

    released = threading.Event()

    def send_heartbeats() -> None:
        while not released.wait(abandoned_after / 6):
            folder.touch(lease)

    heartbeat = threading.Thread(target=send_heartbeats, daemon=True)
    heartbeat.start()
    try:
        yield
    finally:
        released.set()
        heartbeat.join()
        folder.withdraw(lease)
