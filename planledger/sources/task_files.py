"""Files that tasks list, read and write themselves, on any store that PyArrow can reach.

Every attempt of a task writes under a name of its own and reports that name in its result.
Readers of such files follow the stored results, so a lost attempt's file is never read.
"""

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle

# These functions travel with the jobs that use them, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def walk_files(folder: str) -> Iterator[tuple[str, FileInfo]]:
    """The address and description of every file in and below a folder, whatever its name."""
    file_system, path = _resolve_uri(folder)
    for info in file_system.get_file_info(FileSelector(path, recursive=True)):
        if info.is_file:
            yield folder + info.path.removeprefix(path), info


def open_file(uri: str) -> pa.NativeFile:
    """A file opened for reading at any offset."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def open_stream(uri: str) -> pa.NativeFile:
    """A file opened for reading from its start, and unpacked if its extension says so."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_stream(path)


@contextmanager
def new_file(
    folder: str, stem: str, extension: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """The address of a new file and a stream to it. It gets its extension once it is whole."""
    uri = f"{folder}/{stem}-{uuid4().hex}{extension}"
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(f"{path}.partial", compression=None) as stream:
        yield uri, stream
    file_system.move(f"{path}.partial", path)
