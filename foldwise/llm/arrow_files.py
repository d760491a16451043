"""Resolve Hadoop URIs to Arrow file systems for use inside Spark tasks.

Python workers have no Hadoop client, and Arrow uses different URI schemes and configuration keys.
"""

from collections.abc import Mapping
from typing import NamedTuple, Self
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop S3 config keys (after "fs.s3a." or "fs.s3a.bucket.NAME.") to Arrow option names.
_S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_SCHEMES = ("s3", "s3a", "s3n")
_AZURE_SCHEMES = ("abfs", "abfss", "wasb", "wasbs")


class ArrowFileSystemConfig(NamedTuple):
    """Arrow file system options for a single bucket or storage account.

    If the session has no credentials, Arrow falls back to the executor's, such as an instance role.
    """

    options: Mapping[str, str]

    @classmethod
    def at(cls, spark: SparkSession, uri: str) -> Self:
        """Build the config for ``uri`` from the session's Hadoop configuration."""
        parsed = urlsplit(uri)
        get_conf = spark._jsc.hadoopConfiguration().get
        options = {}
        if parsed.scheme in _S3_SCHEMES:
            for hadoop_key, arrow_key in _S3_SETTINGS.items():
                default = get_conf(f"fs.s3a.{hadoop_key}")
                options[arrow_key] = (
                    get_conf(f"fs.s3a.bucket.{parsed.netloc}.{hadoop_key}") or default
                )
        elif parsed.scheme in _AZURE_SCHEMES:
            options["account_name"] = parsed.hostname.partition(".")[0]
            options["account_key"] = get_conf(f"fs.azure.account.key.{parsed.hostname}")
        return cls({name: value for name, value in options.items() if value})

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a percent-encoded URI to an Arrow file system and a path within it."""
        parsed = urlsplit(uri)
        if parsed.scheme in _S3_SCHEMES:
            return fs.S3FileSystem(**self.options), parsed.netloc + unquote(parsed.path)
        if parsed.scheme in _AZURE_SCHEMES:
            return fs.AzureFileSystem(**self.options), parsed.username + unquote(
                parsed.path
            )
        return fs.FileSystem.from_uri(uri)
