"""Manage folders and small metadata files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession


class UniqueFolder:
    """A uniquely named folder owned by this run. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = prefix + uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        self._made = _path_type(spark)(self.path)
        self._files = _get_file_system(spark, self._made)

    def discard(self, subfolder: str | None = None) -> None:
        """Immediately delete the folder, or a subfolder written by this run."""
        target = self._made.suffix(f"/{subfolder}") if subfolder else self._made
        self._files.cancelDeleteOnExit(target)
        self._files.delete(target, True)


class ScratchFolder(UniqueFolder):
    """A temporary folder for intermediate results, deleted when the application exits.

    If ``hidden`` is set, readers of the parent folder ignore it.
    """

    def __init__(self, spark: SparkSession, parent: str, hidden: bool = False):
        super().__init__(spark, parent, "_scratch-" if hidden else "scratch-")
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)


class Folder:
    """A folder accessed using the session's Hadoop configuration. Names are relative to its root."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = _path_type(spark)
        self._root = self._path_type(path)
        self._files = _get_file_system(spark, self._root)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._path(name))

    def subfolders(self, name: str = ".") -> list[str]:
        """Return the sorted names of the immediate subfolders of ``name``."""
        entries = self._files.listStatus(self._path(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def files(self) -> list[str]:
        """Return the sorted names of the files directly in this folder."""
        entries = self._files.listStatus(self._root)
        return sorted(entry.getPath().getName() for entry in entries if entry.isFile())

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(
                f"{self._path(name).toString()} was written by another run"
            )

    def hand_over(self, name: str, target_folder: "Folder", new_name: str) -> None:
        """Atomically move a file to another folder, overwriting any existing target file."""
        source = self._path(name)
        target = target_folder._path(new_name)
        # Some file systems support rename with overwrite only through the FileContext API.
        if not self._files.rename(source, target):
            file_context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            overwrite = getattr(
                self._jvm, "org.apache.hadoop.fs.Options$Rename"
            ).OVERWRITE
            options = self._jvm.java.lang.reflect.Array.newInstance(
                overwrite.getClass(), 1
            )
            options[0] = overwrite
            file_context = file_context_cls.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            file_context.rename(source, target, options)

    def _path(self, name: str):
        return self._path_type(self._root, name)


def get_file_signatures(spark: SparkSession, uris: Sequence[str]) -> dict[str, str]:
    """Map each file URI to its size and modification time. All must be on the same file system."""
    paths = list(map(_path_type(spark), map(unquote, uris)))
    entries = map(_get_file_system(spark, paths[0]).getFileStatus, paths)
    signatures = (
        f"{entry.getLen()} bytes at {entry.getModificationTime()}" for entry in entries
    )
    return dict(zip(uris, signatures))


def _path_type(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_file_system(spark: SparkSession, path):
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
