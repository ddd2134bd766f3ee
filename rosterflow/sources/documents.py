"""Ingest folders of files as documents."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    count_if,
    lit,
    lower,
    md5,
    octet_length,
    substring_index,
    try_element_at,
)

from rosterflow.functions.arrays import typed_literal
from rosterflow.functions.text import substring_after_last
from rosterflow.operators.changes import union_all
from rosterflow.storage.files import SharedFolder
from rosterflow.storage.scratch import materialize

# File extensions supported by the document service, mapped to the MIME types it expects.
MIME_TYPES = {
    "txt": "text/plain",
    "csv": "text/csv",
    "tsv": "text/tab-separated-values",
    "tab": "text/tab-separated-values",
    "html": "text/html",
    "htm": "text/html",
    "doc": "application/msword",
    "ods": "application/vnd.oasis.opendocument.spreadsheet",
    "odt": "application/vnd.oasis.opendocument.text",
    "rtf": "application/rtf",
    "sxw": "application/vnd.sun.xml.writer",
    "xls": "application/vnd.ms-excel",
    "xlsx": "application/vnd.ms-excel",
    "ppt": "application/vnd.ms-powerpoint",
    "pps": "application/vnd.ms-powerpoint",
}


def ingest_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively load files as documents, with the path as title and a MIME type by extension (case-insensitive).

    Spark's file sources skip empty files and names that start with a dot or an underscore. To include them, the
    executors list the folders breadth-first and then read the files through ``pyarrow.fs``.
    """
    folder = SharedFolder(spark, path)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    list_children, read_contents = (
        partial(func, uri=folder.arrow_uri())
        for func in (_children, _read_file_contents)
    )
    levels = []
    folders = spark.sql("SELECT '' AS name")
    while not levels or levels[-1].metrics["folders"]:
        children = folders.mapInArrow(list_children, "name string, is_folder boolean")
        levels.append(materialize(children, "listing", folders=count_if("is_folder")))
        folders = (
            levels[-1].rows.filter("is_folder").repartition(num_partitions, "name")
        )
    files = (
        union_all(*(level.rows for level in levels))
        .filter("NOT is_folder")
        .repartition(num_partitions, "name")
    )

    extension = lower(substring_after_last(substring_index("name", "/", -1), "."))
    return files.mapInArrow(read_contents, "name string, content binary").select(
        concat(lit(folder.absolute_path().rstrip("/")), "name").alias("title"),
        extension.alias("extension"),
        try_element_at(
            typed_literal(MIME_TYPES, "map<string, string>"), extension
        ).alias("mime_type"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        md5("content").alias("content_md5"),
        "content",
    )


def _children(folders: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for name in (name for batch in folders for name in batch["name"].to_pylist()):
        file_infos = fs.get_file_info(FileSelector(root + name))
        if children := [
            child
            for child in file_infos
            if child.type in (FileType.File, FileType.Directory)
        ]:
            rows = [
                {"name": f"{name}/{child.base_name}", "is_folder": not child.is_file}
                for child in children
            ]
            yield pa.RecordBatch.from_pylist(rows)


def _read_file_contents(
    names: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for name in (name for batch in names for name in batch["name"].to_pylist()):
        with fs.open_input_file(root + name) as stream:
            yield pa.record_batch({"name": [name], "content": [stream.read()]})
