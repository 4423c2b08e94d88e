"""Access a directory from executor tasks using Spark's own storage configuration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from racelake.sources import files

_S3_SCHEMES = frozenset({"s3", "s3a"})

# Hadoop ``fs.s3a`` settings whose values need no conversion, mapped to their Arrow option names.
_HADOOP_TO_ARROW_S3_OPTIONS = {
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


def build_s3_options(
    bucket: str, get_conf: Callable[[str], str | None]
) -> dict[str, Any]:
    """Convert Hadoop's S3A settings for ``bucket`` to Arrow options. Per-bucket settings override global ones."""

    def get_s3a_conf(name: str) -> str | None:
        return get_conf(f"fs.s3a.bucket.{bucket}.{name}") or get_conf(f"fs.s3a.{name}")

    options: dict[str, Any] = {
        option: value
        for name, option in _HADOOP_TO_ARROW_S3_OPTIONS.items()
        if (value := get_s3a_conf(name))
    }
    if endpoint := get_s3a_conf("endpoint"):
        scheme, _, host = endpoint.rpartition("://")
        options["endpoint_override"] = host.rstrip("/")
        options["scheme"] = scheme or (
            "http" if get_s3a_conf("connection.ssl.enabled") == "false" else "https"
        )
        options["force_virtual_addressing"] = (
            get_s3a_conf("path.style.access") != "true"
        )
    return options


@dataclass(frozen=True)
class StorageLocation:
    """A directory URI and its connection options, created on the driver and opened on executors."""

    uri: str
    options: dict[str, Any] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, directory: str) -> StorageLocation:
        """Resolve ``directory`` the same way Spark does."""
        scheme, _, path = directory.partition("://")
        if scheme not in _S3_SCHEMES:
            directory = files.qualify_path(spark, directory)
            scheme, _, path = directory.partition("://")
        if scheme in _S3_SCHEMES:
            return cls(
                f"s3://{path.rstrip('/')}",
                build_s3_options(
                    path.partition("/")[0], files.get_hadoop_conf(spark).get
                ),
            )
        return cls(quote(directory, safe="/:@"))

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the directory's path within it."""
        if self.uri.startswith("s3://"):
            return fs.S3FileSystem(**self.options), self.uri.removeprefix("s3://")
        return fs.FileSystem.from_uri(self.uri)
