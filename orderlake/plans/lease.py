"""A heartbeat-based lease that prevents concurrent writes to a lake without leaving a stale lock after a crash.

A job acquires the lease before its first write, sends heartbeats while writing, and releases it when it ends.
File systems have no atomic compare-and-set, so this guards against a scheduler starting the next job too
early, but not against a race between two jobs that start writing at the same instant.
"""

from __future__ import annotations

import logging
import time
import uuid
from threading import Event, Thread

from orderlake.sources.storage import Location

log = logging.getLogger(__name__)

HEARTBEAT_SECONDS = 5.0
# Lease timeout: a job that has neither released the lease nor sent a heartbeat for this long is presumed dead.
SILENCE_SECONDS = 30.0

_RELEASED_SUFFIX = " signed off"


class OverlappingRunError(RuntimeError):
    """Another job is writing to the lake, or has written to it since this one started."""


class Lease:
    """A job's write lease, stored as two small files in ``folder``. Nothing is written until ``claim`` is called."""

    def __init__(self, folder: Location) -> None:
        self._writer = folder / "writer"
        self._heartbeat = folder / "heartbeat"
        self._signature = uuid.uuid4().hex
        self._expected = self._last_writer()
        self._ended = Event()
        self._beating = Thread(target=self._beat, daemon=True)

    def make_sure_writer_is_gone(self) -> None:
        """Raise unless the previous lease is already released or times out. Never compares clocks across machines."""
        if self._writer.text_or_empty().endswith(_RELEASED_SUFFIX):
            return
        log.info(
            "waiting up to %.0f seconds to see whether the last job is still alive",
            SILENCE_SECONDS,
        )
        last_heartbeat = self._heartbeat.modified_at()
        deadline = time.monotonic() + SILENCE_SECONDS
        while time.monotonic() < deadline:
            time.sleep(HEARTBEAT_SECONDS)
            if (
                self._heartbeat.modified_at() != last_heartbeat
                or self._writer.text_or_empty() != self._expected
            ):
                raise OverlappingRunError("another job is still writing to the lake")

    def wait_for_turn(self) -> None:
        """Block until the lease is released or expires, then acquire it."""
        last_heartbeat = self._heartbeat.modified_at()
        deadline = time.monotonic() + SILENCE_SECONDS
        # The file is briefly empty during acquire and release, so treat an empty file as held and a missing one as free.
        while self._writer.exists() and not self._writer.text_or_empty().endswith(
            _RELEASED_SUFFIX
        ):
            if (heartbeat := self._heartbeat.modified_at()) != last_heartbeat:
                last_heartbeat = heartbeat
                deadline = time.monotonic() + SILENCE_SECONDS
            if time.monotonic() >= deadline:
                break
            time.sleep(HEARTBEAT_SECONDS / 20)
        self._expected = self._last_writer()
        self.claim()

    def claim(self) -> None:
        """Acquire or verify the lease; call before each write. Raises if another job took it since this one started."""
        if self._last_writer() != self._expected:
            raise OverlappingRunError(
                "another job wrote to the lake while this one ran; start it again"
            )
        if self._expected != self._signature:
            self._writer.write_text(self._signature)
            self._expected = self._signature
            self._beating.start()

    def close(self) -> None:
        """Stop the heartbeat thread and release the lease so that the next job does not have to wait."""
        self._ended.set()
        if self._beating.is_alive():
            self._beating.join()
        if self._last_writer() == self._signature:
            self._writer.write_text(self._signature + _RELEASED_SUFFIX)

    def _last_writer(self) -> str:
        return self._writer.text_or_empty().removesuffix(_RELEASED_SUFFIX)

    def _beat(self) -> None:
        while not self._ended.wait(HEARTBEAT_SECONDS):
            self._heartbeat.write_text()
