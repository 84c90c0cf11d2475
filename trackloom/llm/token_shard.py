"""Token shard file format, with sequential writes and random-access reads.

::

    blocks          concatenated token ids of all documents, encoded with ``pfor``
    block index     start offset of each block, then the final end offset  8 bytes each
    documents       doc_id, null flag and token count                      17 bytes each
    trailer         block count, document count and magic "PFORIDS1"       24 bytes
"""

import struct

import numpy as np
import pyarrow as pa

from trackloom.llm.batches import lengths_to_offsets
from trackloom.llm.pfor import BLOCK, decode_blocks, encode_blocks
from trackloom.llm.tokenizing import TOKEN_DTYPE

_MAGIC = b"PFORIDS1"
_TRAILER_FORMAT = "<qq8s"
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])


class ShardWriter:
    """Streaming writer that flushes full blocks and buffers both indexes until ``finish``."""

    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self.n_documents = self.n_tokens = 0
        self._stream = stream
        self._percentile = percentile
        self._unwritten = np.empty(0, TOKEN_DTYPE)
        self._block_starts: list[np.ndarray] = []
        self._documents: list[bytes] = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and document offsets."""
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        columns = [doc_ids.fill_null(0).to_numpy(), is_null, np.diff(offsets)]
        self._documents.append(
            np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes()
        )
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        buffered = np.concatenate([self._unwritten, token_ids])
        full_blocks, self._unwritten = np.split(
            buffered, [len(buffered) // BLOCK * BLOCK]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Write the last block, the indexes and the trailer."""
        self._write_blocks(self._unwritten)
        index = np.concatenate([*self._block_starts, [self._stream.tell()]]).astype(
            _OFFSET_DTYPE
        )
        trailer = struct.pack(_TRAILER_FORMAT, len(index) - 1, self.n_documents, _MAGIC)
        self._stream.writelines([index.tobytes(), *self._documents, trailer])

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        data, block_offsets = encode_blocks(token_ids, self._percentile)
        self._block_starts.append(self._stream.tell() + block_offsets)
        self._stream.write(data)


class ShardReader:
    """Random-access reader for a token shard.

    Document i has id ``doc_ids[i]`` and token ids ``read(bounds[i], bounds[i + 1])``.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_start = max(file.size() - struct.calcsize(_TRAILER_FORMAT), 0)
        trailer = self._bytes(trailer_start, file.size())
        if not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        documents_start = trailer_start - n_documents * _DOCUMENT_DTYPE.itemsize
        index_start = documents_start - (n_blocks + 1) * _OFFSET_DTYPE.itemsize
        self._index = np.frombuffer(
            self._bytes(index_start, documents_start), _OFFSET_DTYPE
        )
        documents = np.frombuffer(
            self._bytes(documents_start, trailer_start), _DOCUMENT_DTYPE
        )
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.bounds = lengths_to_offsets(documents["n_tokens"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, fetching only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, BLOCK)
        block_offsets = self._index[first_block : (stop + BLOCK - 1) // BLOCK + 1]
        data = np.frombuffer(self._bytes(block_offsets[0], block_offsets[-1]), np.uint8)
        token_ids = decode_blocks(data, block_offsets[:-1] - block_offsets[0])
        return token_ids[offset_in_block : offset_in_block + stop - start].astype(
            TOKEN_DTYPE, copy=False
        )

    def _bytes(self, start: int, stop: int) -> bytes:
        return self._file.read_at(stop - start, start)
