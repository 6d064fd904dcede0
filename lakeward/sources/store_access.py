"""Object store access for executor tasks, using the same endpoint and credentials as Spark's readers and writers."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyarrow import fs

from lakeward.filesystem import Location
from lakeward.settings import ConfigurationError

_S3A = "fs.s3a."

# Hadoop S3A options mapped to their Arrow equivalents.
_S3A_TO_ARROW_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "assumed.role.session.name": "session_name",
    "assumed.role.external.id": "external_id",
}

# Options that affect the caller's identity or how objects are stored, but have no Arrow equivalent.
_UNSUPPORTED = (
    "security.credential.provider.path",
    "delegation.token.binding",
    "encryption.algorithm",
    "server-side-encryption-algorithm",
    "proxy.host",
)

# Providers whose credentials Arrow can also resolve, from the options above or its default credential chain.
_PROVIDERS = {
    "AnonymousAWSCredentialsProvider",
    "AssumedRoleCredentialProvider",
    "DefaultAWSCredentialsProviderChain",
    "DefaultCredentialsProvider",
    "EnvironmentVariableCredentialsProvider",
    "IAMInstanceCredentialsProvider",
    "SimpleAWSCredentialsProvider",
    "TemporaryAWSCredentialsProvider",
}


def open_task_filesystem(
    root: Location, options: Mapping[str, str] | None = None
) -> fs.SubTreeFileSystem:
    """Open an Arrow file system at ``root``, using the session's Hadoop options with ``options`` as overrides."""
    url = urlsplit(root.uri)
    if url.scheme not in ("s3", "s3a"):
        filesystem, path = fs.FileSystem.from_uri(root.uri)
        return fs.SubTreeFileSystem(path, filesystem)
    kwargs = s3_arguments(url.netloc, root.hadoop_options(_S3A) | dict(options or {}))
    return fs.SubTreeFileSystem(url.netloc + url.path, fs.S3FileSystem(**kwargs))


def s3_arguments(bucket: str, options: Mapping[str, str]) -> dict[str, object]:
    """Convert the Hadoop options for ``bucket`` to Arrow ``S3FileSystem`` arguments. Raise on unsupported options."""
    conf = _options_with_prefix(_S3A, options) | _options_with_prefix(
        f"{_S3A}bucket.{bucket}.", options
    )
    providers = {
        name.strip().rpartition(".")[2]
        for name in conf.get("aws.credentials.provider", "").split(",")
    }
    unsupported = [_S3A + name for name in _UNSUPPORTED if name in conf] + sorted(
        providers - _PROVIDERS - {""}
    )
    if unsupported:
        raise ConfigurationError(
            f"listing, copying and deleting cannot use {', '.join(unsupported)}"
        )

    kwargs: dict[str, object] = {
        arg: conf[option]
        for option, arg in _S3A_TO_ARROW_OPTIONS.items()
        if option in conf
    }
    if providers == {"AnonymousAWSCredentialsProvider"}:
        kwargs["anonymous"] = True
    if conf.get("connection.ssl.enabled", "").lower() == "false":
        kwargs["scheme"] = "http"
    if conf.get("path.style.access", "").lower() == "true":
        # Arrow only uses path-style addressing when the endpoint is set explicitly.
        kwargs.setdefault(
            "endpoint_override",
            f"s3.{conf.get('endpoint.region', 'us-east-1')}.amazonaws.com",
        )
    else:
        kwargs["force_virtual_addressing"] = True
    return kwargs


def _options_with_prefix(prefix: str, options: Mapping[str, str]) -> dict[str, str]:
    return {
        name.removeprefix(prefix): value
        for name, value in options.items()
        if name.startswith(prefix) and value
    }
