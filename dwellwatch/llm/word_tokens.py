"""Token ids of whole texts with a word-level BPE file of the tokenizers library.

The supported files drop white space, lower-case, split letters from other
characters and apply BPE to each part.  Texts are therefore cut at white
space, and between an ASCII letter and a following ASCII mark or digit; every
distinct chunk is encoded once.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles

from dwellwatch.llm.chunks import ChunkTable

#: Text encoded at once; the arrays of a block take some 30 times its size.
BLOCK_BYTES = 1 << 19
KNOWN_CHUNKS = 400_000

# Letters of Latin-1: one code point in every normal form, with simple lower case.
_PLAIN = re.compile("[a-zÀ-ÖØ-Þà-öø-ÿ]+")
# Lower case for A to Z, and one space for all white space.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[0x09:0x0E] = 0x20
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[0x21:0x7F] = ~_LETTER[0x21:0x7F]
# Byte-level BPE writes the bytes that are no visible Latin-1 character as
# code points from 256 on, in order.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


def fold_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased words of a block of texts with one space after each.

    Returns them with the start of every word, and the number of words before each text.
    """
    folded, cuts = _FOLDED[data], np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    # Texts must not touch: the space after a word may belong to the next text.
    cuts = np.append(cuts[(folded[cuts - 1] != 0x20) & (folded[cuts] != 0x20)], len(data))
    folded = np.insert(folded, cuts, 0x20)
    inside = folded != 0x20
    opens, kept = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    kept[1:] |= inside[:-1]
    first = np.searchsorted(np.flatnonzero(opens), offsets + np.searchsorted(cuts, offsets))
    return folded[kept], np.flatnonzero(opens[kept]), first


class WordTokenizer:
    """Encodes blocks of texts exactly as ``Tokenizer.encode`` does, without special tokens added."""

    def __init__(self, path: str, known_chunks: int = KNOWN_CHUNKS):
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self._chunks = ChunkTable(self._encode_chunks, known_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        tokenize, library = self.library.model.tokenize, self.library
        out = []
        for chunk in map(str.rstrip, chunks):
            if _PLAIN.fullmatch(chunk):
                if not chunk.isascii():
                    chunk = chunk.lower().encode().decode("latin-1").translate(_BYTE_LEVEL)
                out.append([t.id for t in tokenize(chunk)])
            else:
                out.append(library.encode(chunk, add_special_tokens=False).ids)
        return out

    def encode_block(self, texts: pa.Array, data: np.ndarray,
                     offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and the number of ids before each text (and after the last)."""
        buffer, starts, first_word = fold_texts(data, offsets)
        splits = np.flatnonzero(_LETTER[buffer[:-1]] & _MARK[buffer[1:]]) + 1
        text_begins = np.append(starts, len(buffer))[first_word]
        starts = np.sort(np.concatenate([starts, splits]), kind="stable")
        ids, first = self._chunks.encode_block(buffer, starts, np.searchsorted(starts, text_begins))
        return self._encode_special(texts, ids, first)

    def _encode_special(self, texts: pa.Array, ids: np.ndarray,
                        first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts that hold a special token's string as a whole."""
        holds = np.zeros(len(texts), bool)
        for content in self.special:
            holds |= pc.match_substring(texts, content).fill_null(False).to_numpy(zero_copy_only=False)
        if not holds.any():
            return ids, first
        parts = [np.array(self.library.encode(texts[i].as_py(), add_special_tokens=False).ids, np.int32)
                 if holds[i] else ids[first[i]:first[i + 1]] for i in range(len(texts))]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@lru_cache(maxsize=2)
def load_tokenizer(name: str, known_chunks: int = KNOWN_CHUNKS) -> WordTokenizer:
    """The tokenizer file that was sent to this machine under ``name``."""
    return WordTokenizer(SparkFiles.get(name), known_chunks)
