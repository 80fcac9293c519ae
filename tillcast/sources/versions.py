"""Versioned output directories that are replaced atomically by publishing a new version alongside the old one."""

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillcast.sources import files

PUBLISHED_MARKER = "_PUBLISHED"
VERSION_NAME = re.compile(r"v(\d+)(?:-(.*))?")


class Version(NamedTuple):
    """A numbered version subdirectory. The label identifies the inputs it was built from."""

    number: int
    label: str
    path: str

    @property
    def name(self) -> str:
        """The subdirectory name."""
        return self.path.rpartition("/")[2]


def fingerprint_inputs(*inputs: object) -> str:
    """Return a short, deterministic hash of the inputs for use as a version label."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


class Versions:
    """A directory of versions ``v000001``, ``v000002``, ..., in which the latest published version is current.

    A version is published by writing a marker file after its data. An interrupted write therefore leaves the
    current version intact, and a retry uses a new version number. Data is never overwritten or deleted, so
    concurrent readers are also safe. For external readers, the ``CURRENT`` pointer file always names the
    subdirectory to read. Concurrent writers are not supported.

    Args:
        spark: The Spark session.
        folder: The root directory containing the versions.
        labelled: Whether versions may have labels. If not, the next version's name is predictable, so a long-lived
            instance checks for that path instead of listing the directory again.
    """

    POINTER = "CURRENT"

    def __init__(self, spark: SparkSession, folder: str, labelled: bool = True):
        self._spark = spark
        self._folder = folder
        self._labelled = labelled
        self._listed: list[Version] = []

    def _after(self, versions: list[Version], label: str = "") -> Version:
        next_number = versions[0].number + 1 if versions else 1
        return Version(
            next_number,
            label,
            f"{self._folder}/v{next_number:06d}" + (f"-{label}" if label else ""),
        )

    def _all(self) -> list[Version]:
        """List all versions, including unpublished ones, newest first."""
        versions = self._listed
        if (
            self._labelled
            or not versions
            or not files.exists(self._spark, versions[0].path)
        ):
            matches = filter(
                None,
                map(VERSION_NAME.fullmatch, files.list_dir(self._spark, self._folder)),
            )
            parsed_versions = (
                Version(int(match[1]), match[2] or "", f"{self._folder}/{match[0]}")
                for match in matches
            )
            versions = sorted(parsed_versions, reverse=True)
        while not self._labelled and files.exists(
            self._spark, self._after(versions).path
        ):
            versions = [self._after(versions), *versions]
        self._listed = versions
        return versions

    def published(self) -> Iterator[Version]:
        """Iterate over the published versions, newest first."""
        return (
            version
            for version in self._all()
            if files.exists(self._spark, f"{version.path}/{PUBLISHED_MARKER}")
        )

    def current(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        return next(self.published(), None)

    def current_path(self) -> str:
        """Return the path of the current version."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"Nothing has been published in {self._folder}.")
        return current.path

    def is_at(self, label: str) -> bool:
        """Return whether the current version has the given ``label``."""
        current = self.current()
        return current is not None and current.label == label

    def superseded(self) -> list[Version]:
        """List the versions older than the current one, including unpublished ones, newest first."""
        current = self.current()
        return [
            version
            for version in self._all()
            if current and version.number < current.number
        ]

    def publish(self, write_fn: Callable[[str], None], label: str = "") -> str:
        """Call ``write_fn`` to populate a new version directory, make that version current and return its path."""
        version = self._after(self._all(), label)
        write_fn(version.path)
        # Write the pointer before the marker: a job interrupted between the two is rerun, which updates the pointer again.
        files.write_text_atomic(
            self._spark, f"{self._folder}/{self.POINTER}", version.name
        )
        files.create_marker(self._spark, f"{version.path}/{PUBLISHED_MARKER}")
        return version.path

    def ensure(self, write_fn: Callable[[str], None], label: str) -> str:
        """Like ``publish``, but reuse the current version if it already has the given ``label``."""
        return (
            self.current_path() if self.is_at(label) else self.publish(write_fn, label)
        )
