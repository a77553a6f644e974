"""Compact hash arrays give back what was stored in them."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm.arrays import HashArray, pack_counts, unpack_counts


@pytest.mark.parametrize("shards", [1, 2, 32, 4096])
@pytest.mark.parametrize("size", [0, 1, 5, 3000, 200_000])
def test_stored_hashes_are_found(tmp_path, shards, size):
    rng = np.random.default_rng(size + shards)
    hashes = rng.integers(0, 2**64, size, np.uint64)
    if size > 100:  # neighbours that differ in their last bits alone, and the ends of the range
        hashes[:40] = hashes[40:80] ^ np.uint64(1)
        hashes[-2:] = 0, 2**64 - 1
    hashes = np.unique(hashes)
    owner = HashArray.shard_of(hashes, shards)
    count = rng.integers(0, 300, len(hashes))
    links = rng.choice([0, 1, 254, 255, 256, 2**33], (len(hashes), 3))
    sizes = np.bincount(owner, minlength=shards)
    for shard in np.flatnonzero(sizes):
        own = owner == shard
        HashArray.store(str(tmp_path), shard, shards, hashes=hashes[own], count=count[own])
        HashArray.store(str(tmp_path), shard, shards, links=links[own])
    array = HashArray(str(tmp_path), sizes.tolist())
    assert all((array.hashes(shard) == hashes[owner == shard]).all() for shard in np.flatnonzero(sizes))
    queries = np.concatenate([hashes, hashes ^ np.uint64(2), rng.integers(0, 2**64, 1000, np.uint64)])
    rng.shuffle(queries)
    place, found_count, found_links = array.find(queries, count=1, links=3)
    expected = np.searchsorted(hashes, queries)
    known = np.isin(queries, hashes)
    assert (place == np.where(known, expected, -1)).all()
    assert (found_count[known, 0] == count[expected[known]]).all() and not found_count[~known].any()
    assert (found_links[known] == links[expected[known]]).all() and not found_links[~known].any()


def test_counts_above_32_bits():
    counts = np.array([0, 1, 2**32, 2**40 + 3])
    assert (unpack_counts(pack_counts(counts)) == counts).all()


@pytest.mark.parametrize("size", [0, 5, 3000, 200_000])
def test_joined_files_hold_the_same(tmp_path, size):
    rng = np.random.default_rng(size)
    hashes = np.unique(rng.integers(0, 2**64, size, np.uint64))
    owner = HashArray.shard_of(hashes, 64)
    links = rng.choice([0, 1, 255, 2**33], (len(hashes), 3))
    parts = HashArray(str(tmp_path / "parts"), np.bincount(owner, minlength=64).tolist())
    for shard in np.unique(owner):
        HashArray.store(parts.folder, shard, 64, hashes=hashes[owner == shard], links=links[owner == shard])
    for file in range(4):
        parts.join_hashes(str(tmp_path / "whole"), file, 4)
        parts.join_table(str(tmp_path / "whole"), file, 4, "links")
    whole = HashArray(str(tmp_path / "whole"), np.bincount(owner // 16, minlength=4).tolist())
    place, found = whole.find(np.append(hashes, hashes ^ np.uint64(2)), links=3)
    assert (place == np.append(np.arange(len(hashes)), np.full(len(hashes), -1))).all()
    assert (found[: len(hashes)] == links).all()
    for shard in np.unique(owner):
        assert (whole.hashes_between(*parts.begins[shard: shard + 2]) == hashes[owner == shard]).all()
