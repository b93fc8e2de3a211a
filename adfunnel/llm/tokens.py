"""Token ids of many texts at once with a byte-level BPE vocabulary.

The vocabulary's splitting pattern never joins a word with the white space behind
it, so a text's ids are those of its words (each with the white space before it),
one after the other. A word that recurs in a batch is encoded once.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from adfunnel.llm.words import Words, hash_spans, ragged

#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space beyond ASCII: texts with it are encoded whole, as are those with a special token.
END_OF_TEXT = "<|endoftext|>"  # one id where a text has it, the first after the ranks
_WHOLE = r"<\|endoftext\|>|[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


class Tokenizer:
    """Encoder over a file of ranks: one base64 token and its id per line."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.size = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.size[rank] = len(token)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else self.encoding.encode_ordinary(text),
                        dtype=np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end and each text's first place (n + 1 of them); a null text has no ids."""
        texts = texts.fill_null("")
        special = pc.match_substring_regex(texts, _WHOLE).to_numpy(zero_copy_only=False)
        words = Words(texts)
        # A text's first word has no white space before it, or shares it with nothing: heads and tails are encoded one by one.
        inner = np.ones(len(words), dtype=bool)
        filled = np.flatnonzero(np.diff(words.first))
        inner[words.first[filled]] = False
        inner[special[words.doc]] = False
        at = np.flatnonzero(inner)
        start, end = words.end[at - 1], words.end[at]
        first, inverse = np.unique(hash_spans(words.buf, start, end), return_index=True, return_inverse=True)[1:]
        order = np.argsort(first)
        mark = np.zeros(len(words.buf) + 1, dtype=np.int8)
        mark[start[first]] += 1
        mark[end[first]] -= 1
        text = words.buf[np.cumsum(mark[:-1], dtype=np.int8) > 0].tobytes().decode()
        ids = self._encode(text)
        ends = np.cumsum((end - start)[first[order]])
        cut = np.searchsorted(np.cumsum(self.size[ids]), ends) + 1 if len(ends) else ends
        where, size = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        where[order], size[order] = np.concatenate([[0], cut[:-1]]), np.diff(cut, prepend=0)
        # Pieces in the order of the texts: each text's head, its inner words, its tail.
        raw, pool, places, sizes = words.buf.tobytes(), [ids], [], []
        total = len(ids)
        for d in range(len(texts)):
            a, b = int(words.offsets[d]), int(words.offsets[d + 1])
            i, j = int(words.first[d]), int(words.first[d + 1])
            head, tail = (b, b) if special[d] or i == j else (int(words.end[i]), int(words.end[j - 1]))
            for piece in (raw[a:head], raw[tail:b]):
                extra = self._encode(piece.decode()) if piece else ids[:0]
                pool.append(extra)
                places.append(total)
                sizes.append(len(extra))
                total += len(extra)
        pool = np.concatenate(pool)
        inner_size, inner_at = size[inverse], where[inverse]
        # Interleave heads, inner words and tails: sort keys are the places in the text.
        rank = np.concatenate([words.first[:-1] * 2 + np.arange(len(texts)) * 4, at * 2 + words.doc[at] * 4 + 1,
                               words.first[1:] * 2 + np.arange(len(texts)) * 4 + 2])
        both = np.array(places, np.int64).reshape(-1, 2), np.array(sizes, np.int64).reshape(-1, 2)
        order = np.argsort(rank, kind="stable")
        place = np.concatenate([both[0][:, 0], inner_at, both[0][:, 1]])[order]
        length = np.concatenate([both[1][:, 0], inner_size, both[1][:, 1]])[order]
        owner = np.concatenate([np.arange(len(texts)), words.doc[at], np.arange(len(texts))])[order]
        count = np.bincount(owner, length, len(texts)).astype(np.int64)
        return pool[ragged(place, length)], np.concatenate([[0], np.cumsum(count)])
