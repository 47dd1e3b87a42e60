"""Array views over a file's bytes, either held in memory or loaded lazily with range reads."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_PAGE_BYTES = 4096


class PagedFile:
    """File wrapper that fetches pages on demand, coalescing adjacent pages into one request."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        # The OS only allocates physical memory for the pages of this array that are written to.
        self.data = np.zeros(file.size(), np.uint8)
        self._is_fetched = np.zeros(len(self.data) // _PAGE_BYTES + 1, bool)

    def fetch(self, byte_offsets: np.ndarray) -> None:
        """Load any uncached pages containing the given byte offsets into ``data``."""
        pages = byte_offsets // _PAGE_BYTES
        missing_pages = np.unique(pages[~self._is_fetched[pages]])
        for page_range in filter(
            len, np.split(missing_pages, np.flatnonzero(np.diff(missing_pages) > 1) + 1)
        ):
            start = int(page_range[0]) * _PAGE_BYTES
            target = self.data[start : start + len(page_range) * _PAGE_BYTES]
            target[:] = np.frombuffer(self._file.read_at(len(target), start), np.uint8)
        self._is_fetched[missing_pages] = True


class PagedArray:
    """Lazy array view over a ``PagedFile`` that supports integer array indexing."""

    def __init__(self, file: PagedFile, start: int, items: np.ndarray):
        self._file = file
        self._start = start
        self._items = items

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        byte_offsets = self._start + indices * self._items.strides[0]
        self._file.fetch(
            np.concatenate([byte_offsets, byte_offsets + self._items.itemsize - 1])
        )
        return self._items[indices]


Source = PagedFile | memoryview | bytes
Items = PagedArray | np.ndarray


def view_items(
    source: Source, start: int, dtype: str, count: int, stride: int = 0
) -> Items:
    """View ``count`` items from byte offset ``start``, ``stride`` bytes apart (contiguous if 0)."""
    data = source.data if isinstance(source, PagedFile) else source
    items = np.ndarray(count, dtype, data, start, (stride or np.dtype(dtype).itemsize,))
    return PagedArray(source, start, items) if isinstance(source, PagedFile) else items


def read_items(source: Source, start: int, dtype: str, count: int) -> np.ndarray:
    """Read ``count`` contiguous items from byte offset ``start`` into memory."""
    return view_items(source, start, dtype, count)[np.arange(count)]
