"""Words of long texts, some at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Letters a-z, digits and everything outside ASCII; for text whose A-Z are already lower-cased.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NO_WORD = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def slices(data: bytes, gap: re.Pattern = _NO_WORD, size: int = 1 << 20) -> Iterator[bytes]:
    """``data`` in slices of about ``size`` bytes that end where ``gap`` matches, so no word is cut."""
    start = 0
    while len(data) - start > size:
        end = m.start() if (m := gap.search(data, start + size)) else len(data)
        yield data[start:end]
        start = end
    yield data[start:]
