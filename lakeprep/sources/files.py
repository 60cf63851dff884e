"""Single-file operations that run inside Spark tasks.

Spark's writers generate their own file names and its readers skip empty and hidden files, so
jobs that must preserve exact object keys use Arrow's file systems (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark import cloudpickle

CHUNK_BYTES = 4 << 20
PARALLEL_REQUESTS = 16

# Placeholder for an empty path segment. A segment consisting only of this character is escaped with
# an extra one. In escaped paths it is also appended to every file name, so that a file and a folder
# can share a key and no compression codec is inferred from the extension.
PADDING = "@"
PADDED_NAME_PATTERN = f"(?<![^/]){PADDING}(?={PADDING}*(?![^/]))"

_BUFFER_BYTES = 64 << 10
# Keys that need no encoding in either escaped or unescaped mode.
_PLAIN_KEY = re.compile(r"[^\W_][\w.=-]*+(?:/[^\W_][\w.=-]*+)*+", re.ASCII)
_HIDDEN_FROM_HADOOP = re.compile(r"^[_.]")
# Writer artifacts: in-progress temporary files and Hadoop checksum files.
_TEMP_OR_CHECKSUM_FILE = re.compile(r"\.unfinished-|\..*\.crc$")
_ATOMIC_UPLOAD_FILESYSTEMS = ("s3", "gcs", "abfs")
_CODECS = {
    "bz2": "bz2",
    "deflate": "gzip",
    "gz": "gzip",
    "gzip": "gzip",
    "lz4": "lz4",
    "zst": "zstd",
    "zstd": "zstd",
}


def _escape(segment: str) -> str:
    return (
        _HIDDEN_FROM_HADOOP.sub(
            lambda match: f"%{ord(match.group()):02X}", quote(segment, safe="=")
        )
        or PADDING
    )


class Folder:
    """Access to the files under a fully qualified ``uri``, addressed by object key.

    With ``escaped``, file names are percent-encoded so that any object key can be stored on a file
    system and read by Spark, including folder markers, empty segments and names starting with ``_``.
    """

    def __init__(self, uri: str, escaped: bool = False) -> None:
        self.uri = uri
        self.escaped = escaped
        self.compressed_names = "(?!)" if escaped else rf"\.({'|'.join(_CODECS)})$"
        scheme, _, address = uri.partition(":")
        if scheme == "file":
            self.filesystem = fs.LocalFileSystem()
            self.base = "/" + address.lstrip("/")
        else:
            arrow_scheme = "s3" if scheme in ("s3a", "s3n") else scheme
            arrow_uri = f"{arrow_scheme}:{quote(address, safe='/:@')}"
            self.filesystem, self.base = fs.FileSystem.from_uri(arrow_uri)

    def relative_path(self, key: str) -> str:
        """Return the path of ``key`` relative to this folder, guarding against path traversal."""
        if _PLAIN_KEY.fullmatch(key):
            return key
        segments = key.split("/")
        if self.escaped:
            return "/".join(map(_escape, segments))
        if ".." in segments:
            raise OSError(f"key leads out of its folder: {key}")
        return "/".join(
            name if name.strip(PADDING) else PADDING + name for name in segments
        )

    def folder_uri(self, folder: str) -> str:
        """Return the URI of a folder key, for use by Spark readers and the catalog."""
        return self.uri + self._folder_suffix(folder)

    def key_of(self, relative_path: str) -> str:
        """Convert a relative path back to its object key."""
        return (
            unquote(relative_path.replace(PADDING, ""))
            if self.escaped
            else re.sub(PADDED_NAME_PATTERN, "", relative_path)
        )

    def overlapped(self, func: Callable, items: Iterable) -> Iterator:
        """Map ``func`` over ``items``, preserving order. Calls run concurrently for remote stores."""
        if self.filesystem.type_name == "local":
            yield from map(func, items)
            return
        with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
            for batch in batched(items, PARALLEL_REQUESTS):
                yield from pool.map(func, batch)

    def existing(self, folders: Sequence[str]) -> list[str]:
        """Return the keys in ``folders`` that exist."""
        folder_infos = zip(folders, self.overlapped(self._folder_info, folders))
        return [
            folder
            for folder, info in folder_infos
            if info.type == fs.FileType.Directory
        ]

    def folder_time(self, folder: str) -> datetime | None:
        """Return a folder's own modification time in UTC, or None if it is missing or no time is reported."""
        mtime = self._folder_info(folder).mtime
        return mtime and mtime.astimezone(UTC)

    def has_file(self, key: str) -> bool:
        """Return whether a file exists at ``key``."""
        return self.filesystem.get_file_info(self._path(key)).is_file

    def entries(self, folder: str) -> list[tuple[str, fs.FileInfo]]:
        """List the key and file info of each direct child of a folder. Subfolder keys end in a slash."""
        selector = fs.FileSelector(
            self.base + self._folder_suffix(folder), allow_not_found=True
        )
        return [
            (
                self.key_of(info.path[len(self.base) + 1 :])
                + ("" if info.is_file else "/"),
                info,
            )
            for info in self.filesystem.get_file_info(selector)
            if not _TEMP_OR_CHECKSUM_FILE.match(info.base_name)
        ]

    def subfolders(self, folder: str) -> list[str]:
        """Return the sorted keys of the immediate subfolders of ``folder``."""
        return sorted(key for key, info in self.entries(folder) if not info.is_file)

    def read(self, key: str, offset: int = 0) -> Iterator[bytes]:
        """Read a file in bounded-size chunks, starting at ``offset``."""
        with self.filesystem.open_input_file(self._path(key)) as source:
            size = source.size()
            for start in range(offset, size, CHUNK_BYTES):
                yield source.read_at(min(CHUNK_BYTES, size - start), start)

    def read_text(self, key: str, offset: int = 0) -> Iterator[bytes]:
        """Like :meth:`read`, but decompress based on the file extension. Compressed files ignore ``offset``."""
        if codec_match := re.search(self.compressed_names, key):
            with self.filesystem.open_input_stream(
                self._path(key), _CODECS[codec_match[1]]
            ) as source:
                yield from iter(partial(source.read, CHUNK_BYTES), b"")
        else:
            yield from self.read(key, offset)

    def write(self, key: str, chunks: Iterable[bytes]) -> None:
        """Create or replace a file atomically, so readers never see a partial write."""
        if key.endswith("/") and not self.escaped:
            self.make_folder(key)
            return
        path = self._path(key)
        parent = path.rpartition("/")[0]
        temp_path = f"{parent}/.unfinished-{uuid.uuid4().hex}"
        try:
            with self._create(
                temp_path, partial(self.filesystem.open_output_stream, compression=None)
            ) as target:
                for chunk in chunks:
                    target.write(chunk)
            self.filesystem.move(temp_path, path)
        except OSError:
            with suppress(OSError):
                self.filesystem.delete_file(temp_path)
            raise

    def fill(self, key: str, chunks: Iterable[bytes]) -> None:
        """Like :meth:`write`, but write in place on mounted file systems. Use only for files with no readers yet.

        The file is not truncated first, so a retry with the same content is safe even if it is interrupted.
        """
        if self.filesystem.type_name != "local" or key.endswith("/"):
            self.write(key, chunks)
            return
        descriptor = self._create(
            self._path(key),
            partial(os.open, flags=os.O_WRONLY | os.O_CREAT, mode=0o666),
        )
        with open(descriptor, "wb", buffering=_BUFFER_BYTES) as target:
            target.writelines(chunks)
            if os.fstat(descriptor).st_size > target.tell():
                target.truncate()

    def copy(self, source: Folder, source_key: str, target_key: str) -> None:
        """Copy an object from ``source`` into this folder, using a server-side copy where possible."""
        fs_type = self.filesystem.type_name
        if source_key.endswith("/") and not source.escaped:
            self.write(target_key, [])
        elif fs_type in _ATOMIC_UPLOAD_FILESYSTEMS and self.filesystem.equals(
            source.filesystem
        ):
            self.filesystem.copy_file(source._path(source_key), self._path(target_key))
        else:
            self.write(target_key, source.read(source_key))

    def make_folder(self, folder: str) -> None:
        """Create a folder if it does not exist."""
        self.filesystem.create_dir(self.base + self._folder_suffix(folder))

    def _create[File](self, path: str, open_file: Callable[[str], File]) -> File:
        """Open a file for writing. On mounted file systems, create the parent folder only if it is missing."""
        if self.filesystem.type_name == "local":
            with suppress(FileNotFoundError):
                return open_file(path)
        self.filesystem.create_dir(path.rpartition("/")[0])
        return open_file(path)

    def _path(self, key: str) -> str:
        return f"{self.base}/{self.relative_path(key)}{PADDING if self.escaped else ''}"

    def _folder_info(self, folder: str) -> fs.FileInfo:
        return self.filesystem.get_file_info(self.base + self._folder_suffix(folder))

    def _folder_suffix(self, folder: str) -> str:
        return "/" + self.relative_path(folder.removesuffix("/")) if folder else ""


# Pickle this module by value so that executors need pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
