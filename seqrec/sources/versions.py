"""Versioned output directories with atomic commits and no in-place overwrites.

Each run writes a new subdirectory and then adds a small commit file. Readers use the latest commit,
so a rerun supersedes the previous output and a failed run leaves it intact. Old versions are retained
until their owner deletes them. Concurrent writers to the same directory are not supported.
"""

from __future__ import annotations

import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from seqrec.sources.files import exists, read_json, write_json

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """The output of a single run. Entries added to ``report`` are saved in the commit file."""

    number: int
    path: str
    report: dict[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[1]


class JobResult(NamedTuple):
    """A job's primary output DataFrame and the committed version containing its files and report."""

    rows: DataFrame
    version: Version


class VersionedFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:010d}.json"

    def latest_number(self) -> int:
        """Return the latest committed version number, or 0. Uses exponential search to avoid a directory listing."""

        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._commit_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def version(self, number: int) -> Version:
        commit = read_json(self.spark, self._commit_path(number))
        return Version(number, f"{self.root}/{commit['folder']}", commit["report"])

    def latest(self) -> Version | None:
        number = self.latest_number()
        return self.version(number) if number else None

    def current(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if none has been committed."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No finished output in {self.root}")
        return version

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the ``with`` block exits without an exception."""
        number = self.latest_number() + 1
        version = Version(number, f"{self.root}/v{number:06d}-{uuid.uuid4().hex[:8]}")
        yield version
        write_json(
            self.spark,
            self._commit_path(number),
            {"folder": version.name, "report": version.report},
        )
        _LOG.info("Committed %s: %s", version.path, version.report)
