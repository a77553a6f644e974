"""Sorted hash arrays that tasks exchange as small blocks and read as memory maps."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

import numpy as np


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as their steps, all lowest bytes first and all
    highest bytes last: the high bytes are mostly zero, which the shuffle's
    compression takes out."""
    steps = np.diff(numbers, prepend=np.uint64(0))
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(block: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(block, np.uint8).reshape(8, -1).T).view("<u8").ravel()
    return np.cumsum(steps, dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    return counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_counts(block: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(block, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def add_up(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, each with the sums of its counts."""
    if not len(keys):
        return keys, *counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[heads], *(np.add.reduceat(own[order], heads) for own in counts)


def _local_path(uri: str) -> str | None:
    parts = urlparse(uri)
    return parts.path if parts.scheme in ("", "file") else None


def file_system(uri: str):
    """The store that a path is in, and the path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def new_array(uri: str, kind: np.dtype, shape: tuple[int, ...]) -> Iterator[Callable[[np.ndarray], None]]:
    """Store an array in a shared folder; the function given appends rows to it.
    A repeated task replaces its file in one step."""
    path = _local_path(uri)
    if path is None:
        system, part = file_system(uri)
        out = system.open_output_stream(part)
    else:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        part = f"{path}.{uuid.uuid4().hex}"
        out = open(part, "wb")
    with out:
        np.lib.format.write_array_header_1_0(
            out, {"descr": np.lib.format.dtype_to_descr(np.dtype(kind)), "fortran_order": False, "shape": shape})
        yield lambda rows: out.write(np.ascontiguousarray(rows, kind).tobytes())
    if path is not None:
        os.replace(part, path)


def save_array(uri: str, array: np.ndarray) -> None:
    with new_array(uri, array.dtype, array.shape) as append:
        append(array)


def map_array(uri: str) -> np.ndarray:
    """Map a stored array into memory.  From a store without local paths it is
    first copied to an unnamed file, which goes with the map."""
    path = _local_path(uri)
    if path is not None:
        return np.load(path, mmap_mode="r")
    system, path = file_system(uri)
    with system.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        while chunk := source.read(1 << 24):
            copy.write(chunk)
        copy.flush()
        copy.seek(0)
        np.lib.format.read_magic(copy)
        shape, _, kind = np.lib.format.read_array_header_1_0(copy)
        return np.memmap(copy, kind, "r", copy.tell(), shape)


# Entries in a bucket of hashes, at least on average.
BUCKET_ENTRIES = 2
# Entries in a bucket, at most on average, however few bytes larger ones would take.
CROWDED_BUCKET = 32
# Files that an array keeps mapped into memory at a time.
MAPPED_FILES = 250
# The largest value of a table's byte says that the value is in the list of large ones.
_LARGE = 255


class HashArray:
    """Sorted 64-bit hashes in files by their top bits, with named tables of values.

    ``sizes`` has the number of hashes of each file; there is a power of two of them.
    Within a file, hashes are dealt to buckets by the bits that come next.  File and bucket
    imply these bits, so only the others are stored: the next 32, and the last ones in as few bytes as
    hold them.  Values take a byte each; larger ones are listed apart with their places.
    """

    def __init__(self, folder: str, sizes: list[int]):
        self.folder, self.sizes = folder, sizes
        self.begins = np.concatenate(([0], np.cumsum(sizes)))
        self._open: dict[tuple[int, str], np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    @staticmethod
    def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
        bits = shards.bit_length() - 1
        return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)

    @staticmethod
    def _layout(size: int, shards: int) -> tuple[int, int, int]:
        """Bits that the file implies, those that the bucket does, and how many of the last ones are stored."""
        implied = shards.bit_length() - 1
        most = max(0, (size // BUCKET_ENTRIES).bit_length() - 1)
        # Fewer buckets where they wouldn't save a byte of the rest.
        bucket = next((bits for bits in range(most, 0, -1) if (32 - implied - bits) % 8 == 0), 0) if implied + most < 32 else 32 - implied
        bucket = max(bucket, min((size // CROWDED_BUCKET).bit_length(), 32 - implied))
        return implied, bucket, 32 - implied - bucket

    @classmethod
    def _parts(cls, hashes: np.ndarray, size: int, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket, next 32 bits and last bits of each hash."""
        implied, bucket, last = cls._layout(size, shards)
        below = hashes << np.uint64(implied)
        own = (below >> np.uint64(64 - bucket)).astype(np.int64) if bucket else np.zeros(len(hashes), np.int64)
        below = below << np.uint64(bucket)
        rest = ((below & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - last)) if last else np.zeros(len(hashes), np.uint64)
        kind = np.uint8 if last <= 8 else np.uint16 if last <= 16 else np.uint32
        return own, (below >> np.uint64(32)).astype(np.uint32), rest.astype(kind)

    @classmethod
    def store(cls, folder: str, shard: int, shards: int, hashes: np.ndarray | None = None, **tables: np.ndarray) -> None:
        """Store ascending ``hashes``, or any table of values that has a row for each of them."""
        if hashes is not None:
            bucket, key, last = cls._parts(hashes, len(hashes), shards)
            sizes = np.bincount(bucket, minlength=1 << cls._layout(len(hashes), shards)[1])
            tables |= {"bucket": np.concatenate(([0], np.cumsum(sizes))).astype(np.uint32), "key": key, "last": last}
        for name, table in tables.items():
            if name in ("bucket", "key", "last"):
                save_array(f"{folder}/{shard}.{name}.npy", table)
                continue
            large = np.flatnonzero(table.ravel() >= _LARGE)
            save_array(f"{folder}/{shard}.{name}.npy", np.minimum(table, _LARGE).astype(np.uint8))
            save_array(f"{folder}/{shard}.{name}.large.npy", np.stack([large, table.ravel()[large].astype(np.int64)]))

    def _map(self, shard: int, name: str) -> np.ndarray:
        found = self._open.pop((shard, name), None)
        if found is None:
            if len(self._open) >= MAPPED_FILES:
                del self._open[next(iter(self._open))]  # the one not used for longest
            found = np.asarray(map_array(f"{self.folder}/{shard}.{name}.npy"))
        self._open[shard, name] = found
        return found

    def hashes(self, shard: int) -> np.ndarray:
        """All hashes of a file."""
        return self.hashes_between(self.begins[shard], self.begins[shard + 1])

    def hashes_between(self, begin: int, end: int) -> np.ndarray:
        """The hashes from one position to another of the same file, put together again."""
        shard = int(np.searchsorted(self.begins, begin, "right")) - 1
        begin, end = int(begin - self.begins[shard]), int(end - self.begins[shard])
        implied, _, last = self._layout(self.sizes[shard], len(self.sizes))
        begins = self._map(shard, "bucket")
        first = int(np.searchsorted(begins, np.uint32(begin), "right")) - 1
        beyond = int(np.searchsorted(begins, np.uint32(end)))
        sizes = np.diff(np.clip(begins[first: beyond + 1].astype(np.int64), begin, end))
        found = np.repeat(np.arange(first, beyond, dtype=np.uint64), sizes)
        found = (found << np.uint64(32)) | self._map(shard, "key")[begin:end]
        found = (found << np.uint64(last)) | self._map(shard, "last")[begin:end]
        return found | (np.uint64(shard) << np.uint64(64 - implied)) if implied else found

    def _joined(self, file: int, files: int) -> tuple[list[int], int]:
        """Which filled files go into one of ``files`` larger ones, and how many hashes they have."""
        many = len(self.sizes) // files
        shards = [shard for shard in range(file * many, (file + 1) * many) if self.sizes[shard]]
        return shards, sum(self.sizes[shard] for shard in shards)

    def join_hashes(self, folder: str, file: int, files: int) -> None:
        """Store the hashes of consecutive files as one of ``files`` larger ones, a part at a time."""
        shards, size = self._joined(file, files)
        kinds = [part.dtype for part in self._parts(np.zeros(0, np.uint64), size, files)]
        ends = np.zeros((1 << self._layout(size, files)[1]) + 1, np.uint32)
        with (new_array(f"{folder}/{file}.key.npy", kinds[1], (size,)) as add_keys,
              new_array(f"{folder}/{file}.last.npy", kinds[2], (size,)) as add_lasts):
            for shard in shards:
                bucket, key, last = self._parts(self.hashes(shard), size, files)
                add_keys(key)
                add_lasts(last)
                sizes = np.bincount(bucket - bucket[0])
                ends[bucket[0] + 1: bucket[0] + 1 + len(sizes)] += sizes.astype(np.uint32)
        save_array(f"{folder}/{file}.bucket.npy", np.cumsum(ends, dtype=np.uint32))

    def join_table(self, folder: str, file: int, files: int, name: str) -> None:
        """Store a table of values as ``join_hashes`` does the hashes."""
        shards, size = self._joined(file, files)
        large, begin = [np.zeros((2, 0), np.int64)], 0
        width = self._map(shards[0], name).shape[1:] if shards else ()
        with new_array(f"{folder}/{file}.{name}.npy", np.uint8, (size, *width)) as add_values:
            for shard in shards:
                values = self._map(shard, name)
                add_values(values)
                large.append(self._map(shard, f"{name}.large") + [[begin], [0]])
                begin += values.size
        save_array(f"{folder}/{file}.{name}.large.npy", np.concatenate(large, axis=1))

    def _values(self, shard: int, name: str, at: np.ndarray) -> np.ndarray:
        """Rows of a table as whole numbers."""
        table = self._map(shard, name)
        found = table[at].reshape(len(at), -1).astype(np.int64)
        row, column = np.nonzero(found == _LARGE)
        if len(row):
            places, values = self._map(shard, f"{name}.large")
            found[row, column] = values[np.searchsorted(places, at[row] * found.shape[1] + column)]
        return found

    def _places(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        """Where ascending hashes of a file stand in it, or -1."""
        size = self.sizes[shard]
        bucket, key, last = self._parts(hashes, size, len(self.sizes))
        begins, keys, lasts = (self._map(shard, name) for name in ("bucket", "key", "last"))
        begin, end = begins[bucket].astype(np.int64), begins[bucket + 1].astype(np.int64)
        # Keys are spread evenly over a bucket, so the first guess is a few steps off at most.
        low = begin + ((key.astype(np.int64) * (end - begin)) >> 32)
        ahead = np.flatnonzero(low < end)
        ahead = ahead[keys[low[ahead]] < key[ahead]]
        while len(ahead):
            low[ahead] += 1
            ahead = ahead[low[ahead] < end[ahead]]
            ahead = ahead[keys[low[ahead]] < key[ahead]]
        behind = np.flatnonzero(low > begin)
        behind = behind[keys[low[behind] - 1] >= key[behind]]
        while len(behind):
            low[behind] -= 1
            behind = behind[low[behind] > begin[behind]]
            behind = behind[keys[low[behind] - 1] >= key[behind]]
        # A few neighbours share their key and differ in their last bits.
        found = np.full(len(hashes), -1)
        open_ = np.flatnonzero(low < end)
        while len(open_):
            at = low[open_]
            open_, at = open_[keys[at] == key[open_]], at[keys[at] == key[open_]]
            hit = lasts[at] == last[open_]
            found[open_[hit]] = at[hit]
            open_ = open_[~hit]
            low[open_] += 1
            open_ = open_[low[open_] < end[open_]]
        return found

    def find(self, hashes: np.ndarray, **widths: int) -> tuple[np.ndarray, ...]:
        """Position of each hash among all, or -1, then its values from each table
        named, which has that many columns; zeros if the hash is absent."""
        back, *found = self.find_distinct(hashes, **widths)
        return tuple(values[back] for values in found)

    def find_distinct(self, hashes: np.ndarray, **widths: int) -> tuple[np.ndarray, ...]:
        """As ``find`` for the distinct hashes, after the place of each given hash among these."""
        wanted, back = np.unique(hashes, return_inverse=True)
        place = np.full(len(wanted), -1)
        values = [np.zeros((len(wanted), width), np.int64) for width in widths.values()]
        cuts = np.searchsorted(self.shard_of(wanted, len(self.sizes)), np.arange(len(self.sizes) + 1))
        for shard in np.flatnonzero(np.diff(cuts) * np.array(self.sizes)):
            at = self._places(shard, wanted[cuts[shard]: cuts[shard + 1]])
            hit = np.flatnonzero(at >= 0)
            span, at = cuts[shard] + hit, at[hit]
            place[span] = at + self.begins[shard]
            for name, found in zip(widths, values, strict=True):
                found[span] = self._values(shard, name, at)
        return back, place, *values
