"""Replace an output atomically by publishing a new version of it.

An output folder holds numbered versions such as ``v00000002_full_5f3a9c1e``. A version is
committed once it has a ``_FINISHED`` marker, and the latest committed version is current.
Spark's overwrite mode would delete the old files before the new ones exist; with versioning,
an interrupted job leaves the previous output intact, and readers never see a partial write.
Each folder supports only one writer at a time.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from beatledger import files

FINISHED_MARKER = "_FINISHED"

_VERSION_NAME_PATTERN = re.compile(
    r"v(?P<number>\d{8})_(?P<label>[a-z0-9-]+)_[0-9a-f]{8}"
)


@dataclass(frozen=True)
class Version:
    """A single version of an output, with a writer-supplied label describing its contents."""

    number: int
    label: str
    path: str


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List all versions, including uncommitted ones, newest first."""
    matches = map(
        _VERSION_NAME_PATTERN.fullmatch,
        sorted(files.list_directory(spark, folder), reverse=True),
    )
    return [
        Version(int(match["number"]), match["label"], f"{folder}/{match[0]}")
        for match in matches
        if match
    ]


def iter_finished_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield committed versions, newest first."""
    for version in list_versions(spark, folder):
        if files.exists(spark, f"{version.path}/{FINISHED_MARKER}"):
            yield version


def get_current_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    return next(iter_finished_versions(spark, folder), None)


def get_current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current version, for use with ``spark.read``."""
    version = get_current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return version.path


def publish(
    spark: SparkSession, folder: str, write: Callable[[str], None], label: str = "full"
) -> str:
    """Write a new version using the ``write`` callback, commit it and return its path."""
    number = 1 + max(
        (version.number for version in list_versions(spark, folder)), default=0
    )
    name = f"v{number:08d}_{label}_{uuid.uuid4().hex[:8]}"
    if not _VERSION_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A label has only lower-case letters, digits and hyphens: {label!r}"
        )
    path = f"{folder}/{name}"
    write(path)
    files.create_marker(spark, f"{path}/{FINISHED_MARKER}")
    return path


def compute_version_label(*inputs: object) -> str:
    """Hash the inputs that determine an output into a version label."""
    return hashlib.sha256(
        json.dumps(inputs, sort_keys=True, default=str).encode()
    ).hexdigest()[:16]


def publish_if_changed(
    spark: SparkSession, folder: str, write: Callable[[str], None], label: str
) -> str:
    """Like ``publish``, but keep the current version if it already has this label."""
    current = get_current_version(spark, folder)
    if current and current.label == label:
        return current.path
    return publish(spark, folder, write, label)
