"""Pack small records into one row per bucket, so each costs a few shuffle bytes instead of a row.

A record consists of a document id, a non-negative ``mark`` and an optional 64-bit key.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACK_SCHEMA = "bucket int, size int, ids binary, marks binary, keys binary"

# Thresholds at which a varint needs one more byte.
_VARINT_LIMITS = np.array([1 << 7 * n for n in range(1, 10)], np.uint64)


def encode_packs(
    buckets: np.ndarray,
    ids: np.ndarray,
    marks: np.ndarray,
    keys: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Encode records as ``PACK_SCHEMA`` rows in stable order. Close adjacent ids compress best."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int32)
    ids = ids[order].astype(np.uint64)
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    offsets = np.append(bucket_starts, len(order))
    xor_deltas = ids ^ np.roll(ids, 1)
    xor_deltas[bucket_starts] = ids[bucket_starts]
    key_bytes, keys = (
        (0, np.empty(0, "<u8")) if keys is None else (8, keys[order].astype("<u8"))
    )
    return pa.record_batch(
        {
            "bucket": buckets[bucket_starts],
            "size": np.diff(offsets).astype(np.int32),
            "ids": _to_varints(xor_deltas, offsets),
            "marks": _to_varints(marks[order].astype(np.uint64), offsets),
            "keys": split_bytes(keys, key_bytes * offsets),
        }
    )


def decode_packs(packs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode ``PACK_SCHEMA`` rows into the ids, marks and keys of all their records."""
    ids, marks, keys = (
        concat_bytes(packs[name].combine_chunks()) for name in ("ids", "marks", "keys")
    )
    sizes = packs["size"].to_numpy()
    prefix_xor = np.bitwise_xor.accumulate(np.append(np.uint64(0), _from_varints(ids)))
    ids = prefix_xor[1:] ^ prefix_xor[np.cumsum(sizes) - sizes].repeat(sizes)
    return ids.view(np.int64), _from_varints(marks).view(np.int64), keys.view("<u8")


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a buffer into one binary value per pair of consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Concatenate binary values into a single byte array."""
    list_array = pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary()))
    return np.frombuffer(pc.binary_join(list_array, b"")[0].as_py(), np.uint8)


def _to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    sizes = _VARINT_LIMITS.searchsorted(values, "right") + 1
    starts = np.cumulative_sum(sizes, include_initial=True)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return split_bytes(data, starts[offsets])


def _from_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint64)
    pending = np.arange(len(positions))
    while len(positions):
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values
