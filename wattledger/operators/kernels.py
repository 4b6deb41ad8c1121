"""NumPy and Arrow kernels that run inside Spark tasks, on a batch or a partition of bounded size.

The module is pickled by value, so workers do not need this package installed.
"""

from __future__ import annotations

import os
import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters that Spark escapes in partition directory names.
_RESERVED_PATH_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop each file's first line from a task's `(file_path, from_start, ...)` rows, which must be in scan order."""
    prev_path = None
    for batch in batches:
        nulls = pa.nulls(len(batch) + 1, batch["file_path"].type)
        start_paths = pc.if_else(batch["from_start"], batch["file_path"], nulls[1:])
        lagged_paths = pa.concat_arrays([prev_path or nulls[:1], start_paths])
        yield batch.filter(
            pc.or_kleene(
                start_paths.is_null(), pc.equal(start_paths, lagged_paths[:-1])
            )
        )
        prev_path = lagged_paths[-1:]


def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's `(node, link)` edges with one edge from each node to the minimum of its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges[name].to_numpy() for name in ("node", "link")])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(indices, 2)
    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    is_child = parent != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays(
        [nodes[is_child], nodes[parent[is_child]]], schema=edges.schema
    )


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    """Split batches wherever the string column `key` changes, yielding its value (empty for null) and the other columns."""
    for batch in batches:
        runs = pc.run_end_encode(batch[key].cast(pa.binary()).fill_null(b""))
        data = batch.drop_columns(key)
        run_ends = runs.run_ends.to_pylist()
        for value, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends, strict=False
        ):
            yield value, data.slice(start, end - start)


def _iter_row_groups(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _partition_dir_name(key: str, value: str) -> str:
    return "=".join(
        _RESERVED_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", text)
        for text in (key, value)
    )


def write_runs(
    batches: Iterator[pa.RecordBatch],
    root: str,
    key: str,
    null_name: str,
    prefix: str,
    row_group_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write each run of consecutive rows with the same `key` to a Snappy Parquet file in a `key=value` directory.

    Each task attempt uses its own directory under `root` and yields its name as `folder` after all writes finish.
    """
    attempt_id, has_written = uuid.uuid4().hex, False
    for value, run in groupby(_split_batches_by_key(batches, key), itemgetter(0)):
        partition_dir = os.path.join(
            root,
            attempt_id,
            _partition_dir_name(key, value.decode(errors="replace") or null_name),
        )
        os.makedirs(partition_dir.encode(), exist_ok=True)
        file_path = f"{partition_dir}/{prefix}-{attempt_id}-c{len(os.listdir(partition_dir.encode())):03d}.snappy.parquet"
        row_groups = _iter_row_groups(map(itemgetter(1), run), row_group_bytes)
        first_group = next(row_groups)
        # Arrow omits NaN from min/max statistics, so predicate pushdown would skip rows that Spark sorts highest.
        stats_cols = [
            field.name
            for field in first_group.schema
            if not pa.types.is_floating(field.type)
        ]
        options = {
            "compression": "snappy",
            "write_statistics": stats_cols,
            "store_schema": False,
        }
        with open(file_path.encode(), "xb") as file, pq.ParquetWriter(
            file, first_group.schema, **options
        ) as writer:
            for row_group in chain([first_group], row_groups):
                writer.write_table(row_group)
        has_written = True
    if has_written:
        yield pa.record_batch({"folder": [attempt_id]})


def _find_single_parquet_file(directory: bytes, schema: pa.Schema) -> bytes | None:
    """Return the name of a directory's only file if it is non-empty Snappy Parquet with exactly `schema`, else None."""
    files = [
        entry for entry in os.scandir(directory) if not entry.name.startswith(b".")
    ]
    if (
        len(files) != 1
        or not files[0].is_file()
        or not re.fullmatch(rb"[^_].*\.parquet", files[0].name)
    ):
        return None
    try:
        with open(files[0].path, "rb") as file:
            footer = pq.read_metadata(file)
    except pa.ArrowInvalid:
        return None
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    codecs = {
        row_group.column(index).compression
        for row_group in row_groups
        for index in range(footer.num_columns)
    }
    is_compatible = (
        footer.num_rows
        and codecs == {"SNAPPY"}
        and footer.schema.to_arrow_schema().equals(schema)
    )
    return files[0].name if is_compatible else None


def copy_lone_files(
    batches: Iterator[pa.RecordBatch],
    table: str,
    root: str,
    key: str,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Copy each of a task's `partition` directories of `table` that holds a single file in the `write_runs` format.

    As in `write_runs`, each task attempt yields its own `folder` under `root`. Skipped partitions are listed in `left`.
    """
    attempt_id, skipped = uuid.uuid4().hex, []
    os.mkdir(f"{root}/{attempt_id}".encode())
    for dir_name in chain.from_iterable(
        batch["partition"].to_pylist() for batch in batches
    ):
        source = f"{table}/{dir_name}".encode()
        target = f"{root}/{attempt_id}/{dir_name}".encode()
        is_partition = dir_name == _partition_dir_name(
            key, unquote(dir_name.partition("=")[2])
        ) and os.path.isdir(source)
        if is_partition and (file_name := _find_single_parquet_file(source, schema)):
            os.mkdir(target)
            shutil.copyfile(
                os.path.join(source, file_name), os.path.join(target, file_name)
            )
        else:
            skipped.append(dir_name)
    yield pa.record_batch(
        {"folder": [attempt_id], "left": pa.array([skipped], pa.list_(pa.string()))}
    )
