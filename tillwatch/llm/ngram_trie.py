"""A memory-mapped trie of word ids with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Each level's nodes are sorted by parent, then id. ``pointers`` holds the start offset of each
parent's children, so it is non-decreasing. ``ids`` is also non-decreasing, because each id is stored
as ``base + id + 1``, where ``base`` is the last stored value before its sibling group. A child is
looked up by encoding its id the same way and running a successor search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tillwatch.llm.arrays import lengths_to_offsets, find_run_offsets, stable_argsort
from tillwatch.llm.elias_fano import EliasFano, encode


@dataclass(frozen=True)
class TrieLevel:
    """The nodes of one level, sorted by parent and id. Each ``codes`` array holds one byte per node."""

    parents: np.ndarray
    ids: np.ndarray
    codes: Sequence[np.ndarray] = ()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path. Local files are memory-mapped; remote files must be fetched.

    The URI must include its scheme, since tasks don't know the cluster's default filesystem.
    """
    if not re.match(r"file:/|\w+://", path):
        raise ValueError(f"{path} doesn't name its file system")
    if path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def write_trie(levels: Sequence[TrieLevel], path: str) -> int:
    """Write the levels to an Arrow file that supports zero-copy reads, and return its size in bytes."""
    rows, n_parents = [], 1
    for level in levels:
        sibling_offsets = find_run_offsets(level.parents)
        bases = lengths_to_offsets(level.ids[sibling_offsets[1:] - 1] + 1)[:-1]
        rows.append(
            {
                "pointers": encode(
                    lengths_to_offsets(np.bincount(level.parents, minlength=n_parents))
                ),
                "ids": encode(
                    np.append(
                        0, np.repeat(bases, np.diff(sibling_offsets)) + level.ids + 1
                    )
                ),
                "codes": b"".join(level.codes),
            }
        )
        n_parents = len(level.ids)
    batch = pa.RecordBatch.from_pylist(rows)
    file_system, file_path = _resolve_filesystem(path)
    file_system.create_dir(file_path.rpartition("/")[0])
    with file_system.open_output_stream(file_path) as file:
        with pa.ipc.new_file(file, batch.schema) as writer:
            writer.write_batch(batch)
        return file.tell()


class Trie:
    """Reader that queries a trie file without deserializing it."""

    def __init__(self, path: str) -> None:
        file_system, file_path = _resolve_filesystem(path)
        with file_system.open_input_file(file_path) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        self._levels = [
            (
                EliasFano(pointers.as_buffer()),
                EliasFano(ids.as_buffer()),
                codes.as_buffer(),
            )
            for pointers, ids, codes in zip(*batch.columns, strict=True)
        ]

    def walk(
        self, paths: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Traverse a batch of paths, given as one array of ids per level.

        For each level, yields the indices of the paths that reach it and the codes of their nodes.
        Stops early if no path reaches a level.
        """
        # Sort by prefix so that paths with a common prefix share lookups and have good memory locality.
        rows = stable_argsort(paths[0] << 16 | paths[min(1, len(paths) - 1)] & 0xFFFF)
        nodes = np.zeros(len(rows), np.int64)
        for (pointers, ids, codes), query_ids in zip(self._levels, paths, strict=True):
            query_ids = query_ids.take(rows)
            run_offsets = find_run_offsets(nodes, query_ids)
            nodes, query_ids = nodes.take(run_offsets[:-1]), query_ids.take(
                run_offsets[:-1]
            )
            # The leading 0 shifts the ids by one position, so a range's base is at its start index.
            starts = pointers[nodes]
            ends = pointers[nodes + 1]
            targets = ids[starts] + query_ids + 1
            positions = np.minimum(ids.successor(targets), ends)
            nodes = np.repeat(
                np.where(ids[positions] == targets, positions - 1, -1),
                np.diff(run_offsets),
            )
            rows, nodes = np.compress(nodes >= 0, rows), np.compress(nodes >= 0, nodes)
            if not len(rows):
                return
            code_arrays = np.frombuffer(codes, np.uint8).reshape(-1, len(ids) - 1)
            yield rows, [values.take(nodes) for values in code_arrays]
