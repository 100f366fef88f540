"""Ragged arrays stored as flat values and offsets, for zero-copy sharing between Arrow and NumPy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Use the same seed as Spark's xxhash64 so that Python and SQL produce identical hashes.
HASH_SEED = 42


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each non-empty run of unsigned integers using the byte width of its largest value."""
    values = values.astype("<u8")
    thresholds = np.uint64(256) ** np.arange(1, 8, dtype=np.uint64)
    widths = 1 + np.searchsorted(
        thresholds, np.maximum.reduceat(values, offsets[:-1]), side="right"
    )
    lengths = np.diff(offsets)
    data = values.view(np.uint8).reshape(-1, 8)[_low_byte_mask(widths, lengths)]
    return from_bytes_and_offsets(data, lengths_to_offsets(widths * lengths))


def unpack_runs(packed: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`pack_runs`, given the number of values in each run."""
    data, offsets = to_bytes_and_offsets(packed)
    padded = np.zeros((lengths.sum(), 8), np.uint8)
    padded[_low_byte_mask(np.diff(offsets) // lengths, lengths)] = data
    return padded.view("<u8").ravel()


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Encode each run of unsigned integers as LEB128, which is compact when most are small."""
    values = values.astype(np.uint64)
    thresholds = np.uint64(128) ** np.arange(1, 10, dtype=np.uint64)
    byte_offsets = lengths_to_offsets(
        1 + np.searchsorted(thresholds, values, side="right")
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> np.uint64(7)
        positions = positions[has_more] + 1
    return from_bytes_and_offsets(data, byte_offsets[offsets])


def unpack_varints(packed: pa.Array) -> np.ndarray:
    """Decode the output of :func:`pack_varints` into a flat array of unsigned integers."""
    data, _ = to_bytes_and_offsets(packed)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint64)
    pending_indices = np.arange(len(positions))
    while len(positions):
        has_more = data[positions - 1] >= 128
        positions = positions[has_more] - 1
        pending_indices = pending_indices[has_more]
        values[pending_indices] = (
            values[pending_indices] << np.uint64(7) | data[positions] & 127
        )
    return values


def serialize_table(
    table: pa.Table | pa.RecordBatch, compression: pa.Codec | None = None
) -> bytes:
    """Serialize a table or record batch to the Arrow IPC file format."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression)
    with pa.ipc.new_file(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def to_object_array(strings: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python objects; several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's bytes."""
    values = to_object_array(strings.cast(pa.large_binary()))
    return np.array(
        [xxhash.xxh64_intdigest(value, HASH_SEED) for value in values], np.uint64
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.values, words.offsets.to_numpy().astype(np.int64)


def _low_byte_mask(widths: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(8) < widths[:, None], lengths, axis=0)
