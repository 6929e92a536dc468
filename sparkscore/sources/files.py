"""Read and write small files (parameters, summaries, markers) on any file system the session can access."""

from __future__ import annotations

import io
import json
import uuid
from pathlib import Path
from typing import Any

import numpy as np
from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute URI compatible with non-Hadoop libraries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def count_files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def remove_at_exit(spark: SparkSession, scratch_folder: str) -> None:
    """Mark a scratch folder created by this application for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_folder)
    fs.deleteOnExit(hadoop_path)


def remove_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    """Recursively delete a scratch folder created by this application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_name = f".{uuid.uuid4().hex}.partial"
    if fs.getScheme() == "file":
        # Hadoop spawns a process per local file to set permissions, which can take longer than a training epoch.
        # Bypass Hadoop unless it has a checksum file for a previous version, which would go stale.
        local_path = Path(fs.pathToFile(hadoop_path).getPath())
        if not local_path.with_name(f".{local_path.name}.crc").exists():
            local_path.parent.mkdir(parents=True, exist_ok=True)
            local_path.with_name(temp_name).write_bytes(content)
            local_path.with_name(temp_name).replace(local_path)
            return

    temp_path = _hadoop_class(spark, "Path")(hadoop_path.getParent(), temp_name)
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        _rename_with_overwrite(spark, temp_path.toString(), path)


def _rename_with_overwrite(spark: SparkSession, source: str, target: str) -> None:
    """Rename with the ``OVERWRITE`` option, which HDFS and object stores require to replace an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    rename_option = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    file_context = _hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(_hadoop_class(spark, "Path")(source), hadoop_path, options)


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a JSON document."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Save a JSON document. Floats round-trip without loss of precision."""
    write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode() + b"\n"
    )


def read_arrays(spark: SparkSession, path: str) -> tuple[Any, dict[str, np.ndarray]]:
    """Load the JSON document and arrays saved by ``write_arrays``."""
    arrays = dict(np.load(io.BytesIO(read_bytes(spark, path)), allow_pickle=False))
    return json.loads(arrays.pop("document").item()), arrays


def write_arrays(
    spark: SparkSession, path: str, document: Any, **arrays: np.ndarray
) -> None:
    """Save a JSON document and named arrays in one ``.npz`` file so they are updated atomically."""
    buffer = io.BytesIO()
    np.savez(buffer, document=json.dumps(document).encode(), **arrays)
    write_bytes(spark, path, buffer.getvalue())
