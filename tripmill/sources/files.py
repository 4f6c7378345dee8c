"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 16


class Folder:
    """A directory whose entries are addressed by relative path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(self.path).getFileSystem(self._settings)
        if self._system.getUri().getScheme() == "file":
            # Skip checksum sidecar files, which cannot be renamed atomically with their data files.
            self._system = self._jvm.org.apache.hadoop.fs.RawLocalFileSystem()
            self._system.initialize(self._system.getUri(), self._settings)

    def locate(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def _entry(self, name: str) -> JavaObject:
        return self._new_path(self.locate(name))

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._system.exists(self._entry(name))

    def is_file(self, name: str) -> bool:
        """Return whether a file with this name exists."""
        return self._system.isFile(self._entry(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def modified(self, name: str) -> float:
        """Return an entry's modification time in epoch seconds."""
        return (
            self._system.getFileStatus(self._entry(name)).getModificationTime() / 1000
        )

    def names(self, subdir: str) -> list[str]:
        """Return the sorted non-hidden names in a subdirectory, or an empty list if it is missing."""
        if not self.exists(subdir):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._entry(subdir))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    @contextmanager
    def _opened(self, name: str) -> Iterator[JavaObject]:
        stream = self._system.open(self._entry(name))
        try:
            yield stream
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with self._opened(name) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_character(self, name: str) -> str:
        """Return a file's first non-whitespace byte as a character, or '' if there is none."""
        with self._opened(name) as stream:
            while (byte := stream.read()) >= 0:
                if not chr(byte).isspace():
                    return chr(byte)
        return ""

    def copy_into(self, name: str, output: JavaObject, skip: int = 0) -> None:
        """Copy a file, starting at byte offset `skip`, to an output stream opened by `publishing`."""
        with self._opened(name) as stream:
            stream.seek(skip)
            self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                stream, output, _COPY_BUFFER_BYTES
            )

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique name for a temporary file or subdirectory, which is deleted on exit."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.discard(name)

    @contextmanager
    def publishing(self, name: str, replace: bool = True) -> Iterator[JavaObject]:
        """Yield an output stream to a temporary file that is atomically renamed to `name` on success."""
        with self.draft() as temp_name:
            source = self._entry(temp_name)
            target = self._entry(name)
            output = self._system.create(source)
            try:
                yield output
            finally:
                output.close()
            if not replace and self.exists(name):
                raise FileExistsError(self.locate(name))
            if not self._system.rename(source, target):
                self._rename_strictly(source, target, replace)

    def _rename_strictly(
        self, source: JavaObject, target: JavaObject, replace: bool
    ) -> None:
        """Rename via `FileContext` when `FileSystem.rename` fails, as it does on HDFS if the target exists."""
        hadoop = self._jvm.org.apache.hadoop.fs
        rename_option = (
            hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
        )
        options = self._jvm.java.lang.reflect.Array.newInstance(
            rename_option.getClass(), 1
        )
        options[0] = rename_option
        context = hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(source, target, options)

    def write_text(self, name: str, text: str, replace: bool = True) -> None:
        """Write a small file atomically. Raise `FileExistsError` if it exists and `replace` is False."""
        with self.publishing(name, replace) as output:
            output.write(text.encode())

    def discard(self, name: str) -> None:
        """Delete an entry recursively. Use only on entries that the caller created and named."""
        self._system.delete(self._entry(name), True)
