"""Static range asymmetric numeral systems (Duda, 2013) with interleaved coders (Giesen, 2014), for token ids.

Token ``i`` of a block is assigned to coder ``i mod n_lanes``. The coders have 64-bit states and share one stream of
32-bit words. Decoding a block requires only the frequency table. The block layout is little-endian:

    header       "rANS", n_ids (uint32), n_lanes (uint32), ids per checkpoint (uint32)
    checkpoints  for each: stream offset (uint32), the CRC-32 of its ids as uint32, coder states (uint64 each)
    stream       uint32 words

Decoding can begin at any checkpoint, so the chunks between checkpoints can be decoded and verified independently.
"""

import struct
import zlib

import numpy as np

SCALE_BITS = 20

_TOTAL_FREQUENCY = 1 << SCALE_BITS
_STATE_LOWER_BOUND = 1 << 31
_MAX_LANES = 1024
_STEPS_PER_CHECKPOINT = 512
_MAGIC = b"rANS"
_HEADER_FORMAT = "<4sIII"


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to frequencies that sum to ``2 ** SCALE_BITS``. Every observed id gets a nonzero frequency."""
    seen = counts > 0
    if seen.sum() > _TOTAL_FREQUENCY:
        raise ValueError(f"at most {_TOTAL_FREQUENCY} different ids can be coded")
    frequencies = seen + np.floor(
        counts / max(counts.sum(), 1) * (_TOTAL_FREQUENCY - seen.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


class RansCodec:
    """Encodes and decodes blocks using a static frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = self._frequencies.cumsum() - self._frequencies
        self._id_at = np.arange(len(frequencies), dtype=np.uint32).repeat(frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token ids as one block. They are encoded in reverse so that they decode in order."""
        ids = ids.astype("<u4")
        if not self._frequencies[ids].all():
            raise ValueError("an id has no frequency")
        n_lanes = min(len(ids) // _STEPS_PER_CHECKPOINT + 1, _MAX_LANES)
        interval = n_lanes * _STEPS_PER_CHECKPOINT
        checkpoints = np.zeros(-(-len(ids) // interval), _checkpoint_dtype(n_lanes))
        lane_states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        words, n_words = [], 0
        for start in reversed(range(0, len(ids), n_lanes)):
            step_ids = ids[start : start + n_lanes].astype(np.intp)
            states = lane_states[: len(step_ids)]
            frequencies = self._frequencies[step_ids]
            renorm_lanes = (states >> (63 - SCALE_BITS) >= frequencies).nonzero()[0]
            words.append(states[renorm_lanes].astype("<u4").tobytes())
            n_words += len(renorm_lanes)
            states[renorm_lanes] >>= 32
            states += (
                states // frequencies * (_TOTAL_FREQUENCY - frequencies)
                + self._starts[step_ids]
            )
            if start % interval == 0:
                checkpoints[start // interval] = (
                    n_words,
                    zlib.crc32(ids[start : start + interval]),
                    lane_states,
                )
        checkpoints["place"] = n_words - checkpoints["place"]
        header = struct.pack(_HEADER_FORMAT, _MAGIC, len(ids), n_lanes, interval)
        return b"".join([header, checkpoints.tobytes(), *reversed(words)])

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return a block's token ids in ``[start, stop)``, decoding only the chunks that overlap that range."""
        try:
            magic, n_ids, n_lanes, interval = struct.unpack_from(_HEADER_FORMAT, block)
            offset = struct.calcsize(_HEADER_FORMAT)
            checkpoints = np.frombuffer(
                block, _checkpoint_dtype(n_lanes), -(-n_ids // interval), offset
            )
            words = np.frombuffer(block, "<u4", offset=offset + checkpoints.nbytes)
        except (struct.error, ValueError, ZeroDivisionError) as error:
            raise CorruptBlockError("the header does not fit the block") from error
        if magic != _MAGIC or not n_lanes:
            raise CorruptBlockError("not a block of coded ids")
        stop = n_ids if stop is None else min(stop, n_ids)
        chunk_indices = range(start // interval, -(-stop // interval))
        chunks = [
            self._decode_stretch(
                checkpoints[i], words, min(interval, n_ids - i * interval)
            )
            for i in chunk_indices
        ]
        n_skipped = chunk_indices.start * interval
        return np.concatenate([np.empty(0, "<u4"), *chunks])[
            start - n_skipped : stop - n_skipped
        ]

    def _decode_stretch(
        self, checkpoint: np.void, words: np.ndarray, n_ids: int
    ) -> np.ndarray:
        lane_states = checkpoint["states"].copy()
        offset = int(checkpoint["place"])
        ids = np.empty(n_ids, "<u4")
        for start in range(0, n_ids, len(lane_states)):
            states = lane_states[: n_ids - start]
            slots = states & (_TOTAL_FREQUENCY - 1)
            step_ids = self._id_at[slots.view(np.int64)].astype(np.intp)
            ids[start : start + len(step_ids)] = step_ids
            states >>= SCALE_BITS
            states *= self._frequencies[step_ids]
            states += slots - self._starts[step_ids]
            renorm_lanes = (states < _STATE_LOWER_BOUND).nonzero()[0]
            if offset + len(renorm_lanes) > len(words):
                raise CorruptBlockError("the stream ends early")
            states[renorm_lanes] = (
                states[renorm_lanes] << 32 | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint["checksum"]:
            raise CorruptBlockError("a checksum does not match")
        return ids
