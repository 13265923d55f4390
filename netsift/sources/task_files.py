"""Shared storage access for Python tasks on any file system that PyArrow supports (mounted, HDFS, S3, GCS, Azure)."""

from urllib.parse import quote, urlparse

from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow file system and the path within it."""
    if not urlparse(location).scheme:
        return LocalFileSystem(), location
    return FileSystem.from_uri(quote(location, safe=":/@"))
