"""Token shard file format: fixed-width bit-packed ids with an index, all little-endian::

    blocks      token ids, ``block_ids`` per block and ``bits`` bits each, LSB first
    BLOCK       end byte offset and CRC-32 of each block
    DOCUMENT    id and end token offset of each document
    FOOTER      magic bytes, ``bits``, ``block_ids``, block count and document count

Training jobs do not need Spark: ``ShardReader`` fetches any range of ids with a single read.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

MAGIC = b"TOKBITS1"
BLOCK_DTYPE = np.dtype([("stop", "<i8"), ("crc32", "<u4")])
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("stop", "<i8")])
FOOTER = struct.Struct("<8sIIQQ")


class CorruptShardError(ValueError):
    """Raised when a file is truncated, corrupt or not a token shard."""


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids, which must be below ``2 ** bits``. Each group of eight takes ``bits`` bytes."""
    groups = np.pad(ids.astype(np.uint64), (0, -len(ids) % 8)).reshape(-1, 8)
    padded = np.zeros((len(groups), bits + 8), np.uint8)
    for lane in range(8):
        offset, shift = divmod(lane * bits, 8)
        padded[:, offset : offset + 8].view("<u8")[:, 0] |= groups[:, lane] << shift
    return padded[:, :bits].tobytes()[: (len(ids) * bits + 7) // 8]


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Decode the ids encoded by ``pack``, zero-padded to a multiple of eight."""
    groups = np.empty((-(-len(data) // bits), 8), np.uint32)
    padded = data + bytes(bits + 8)
    for lane in range(8):
        offset, shift = divmod(lane * bits, 8)
        lane_view = np.ndarray(len(groups), "<u8", padded, offset, strides=(bits,))
        groups[:, lane] = (lane_view >> shift) & ((1 << bits) - 1)
    return groups.ravel()


class ShardWriter:
    """Streaming shard writer that buffers only the index and one partial block."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.empty(0, np.int32)
        self._blocks: list[tuple[int, int]] = []
        self._documents: list[np.ndarray] = []
        self.n_ids = self.n_docs = 0

    @property
    def size(self) -> int:
        """Estimated file size in bytes if the shard were finished now."""
        return self.n_ids * self._bits // 8 + self.n_docs * DOCUMENT_DTYPE.itemsize

    def add(self, doc_ids: pa.Array, ids: np.ndarray, end_offsets: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and each document's end offset."""
        documents = np.empty(len(doc_ids), DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        documents["stop"] = end_offsets.astype(np.int64) + self.n_ids
        self._documents.append(documents)
        self.n_ids, self.n_docs = self.n_ids + len(ids), self.n_docs + len(doc_ids)
        self._waiting = np.append(self._waiting, ids)
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush any partial block, then write the index and footer."""
        if len(self._waiting):
            self._write_block()
        for table in (np.array(self._blocks, BLOCK_DTYPE), *self._documents):
            self._stream.write(table.tobytes())
        counts = len(self._blocks), self.n_docs
        self._stream.write(FOOTER.pack(MAGIC, self._bits, self._block_ids, *counts))

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        packed = pack(block, self._bits)
        self._stream.write(packed)
        self._blocks.append((self._stream.tell(), zlib.crc32(packed)))


class ShardReader:
    """Random-access reader for an open shard. Document ``n`` starts at token ``offsets[n]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - FOOTER.size
        footer = file.read_at(FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        if not footer.startswith(MAGIC):
            raise CorruptShardError("the file does not end like a token shard")
        _, self.bits, self._block_ids, n_blocks, n_docs = FOOTER.unpack(footer)
        index_size = n_blocks * BLOCK_DTYPE.itemsize + n_docs * DOCUMENT_DTYPE.itemsize
        index = file.read_at(index_size, footer_offset - index_size)
        blocks = np.frombuffer(index, BLOCK_DTYPE, n_blocks)
        documents = np.frombuffer(index, DOCUMENT_DTYPE, n_docs, blocks.nbytes)
        self._block_offsets = np.append(0, blocks["stop"])
        self._checksums = blocks["crc32"]
        self.offsets = np.append(0, documents["stop"])
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])

    def document(self, doc_index: int) -> np.ndarray:
        """Read the token ids of the document at ``doc_index``."""
        return self.ids(self.offsets[doc_index], self.offsets[doc_index + 1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at ``[start, stop)``, reading and verifying only the blocks needed."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        first_block, offset = divmod(start, self._block_ids)
        bounds = self._block_offsets[first_block : -(-stop // self._block_ids) + 1]
        data = self._file.read_at(bounds[-1] - bounds[0], bounds[0])
        blocks = np.split(np.frombuffer(data, np.uint8), bounds[1:] - bounds[0])[:-1]
        for block_index, block in enumerate(blocks, first_block):
            if zlib.crc32(block) != self._checksums[block_index]:
                raise CorruptShardError(
                    f"block {block_index} does not match its checksum"
                )
        return unpack(data, self.bits)[offset : offset + stop - start]
