"""Cutting texts into stretches that byte-level BPE encodes independently, and remembering them.

The split patterns of byte-level BPE vocabularies start a new piece at every single space that
stands between two characters other than white space, and before and after every such line break.
Encoding the stretches between these places one by one therefore gives the ids of the whole text,
so a very long text never has to be encoded in one call, and a stretch met before need not be
encoded again.
"""

from __future__ import annotations

import re
from itertools import islice

import numpy as np

CUT = re.compile(r"(?<=\S) (?=\S)")
WORD_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)|(?<=\S\n)(?=\S)")
SPACED_WORD = re.compile(r" \S+")


def long_stretches(text: str, size: int = 1 << 16) -> list[str]:
    """``text`` in stretches of about ``size`` characters; longer only where no cut is possible."""
    if len(text) <= size:
        return [text]
    out, start = [], 0
    while len(text) - start > size:
        cut = CUT.search(text, start + size)
        if cut is None:
            break
        out.append(text[start : cut.start()])
        start = cut.start()
    out.append(text[start:])
    return out


def words(text: str) -> list[str]:
    """The shortest independent stretches: words with the single space before them, line breaks."""
    out = []
    for line in text.split("\n"):
        parts = line.split(" ")
        if "" in parts or not line.isprintable():
            return WORD_CUT.split(text)
        out.append(parts[0])
        out += [" " + p for p in parts[1:]]
        out.append("\n")
    return out[:-1]


def in_groups(texts, size: int = 64, longest: int = 1 << 20):
    """Lists of up to ``size`` neighbouring texts; a list ends early once it holds ``longest`` characters (or words)."""
    group, length = [], 0
    for t in texts:
        group.append(t)
        length += len(t)
        if len(group) == size or length >= longest:
            yield group
            group, length = [], 0
    if group:
        yield group


class WordIds:
    """Token ids of independent stretches by a byte-level ``tokenizers.Tokenizer``.

    A call of the tokenizer costs much more than a word in it, so words are encoded as one text and
    their ids told apart by the number of bytes that each token stands for.
    """

    def __init__(self, tokenizer, width: int, at_once: int = 8192):
        self.tokenizer, self.type, self.at_once = tokenizer, f"<u{width}", at_once
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, i in vocabulary.items():  # one character for each byte
            self.n_bytes[i] = len(token)
        for i, token in tokenizer.get_added_tokens_decoder().items():
            self.n_bytes[i] = len(token.content.encode())

    def _alone(self, stretch: str) -> bytes:
        return np.array(self.tokenizer.encode(stretch, add_special_tokens=False).ids, self.type).tobytes()

    def _together(self, words: list[str]) -> list[bytes]:
        text = "".join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.type)
        token_ends = np.cumsum(self.n_bytes[ids])
        word_ends = np.cumsum([len(w) for w in words] if text.isascii() else [len(w.encode()) for w in words])
        last = np.searchsorted(token_ends, word_ends)
        if last[-1] != len(ids) - 1 or (token_ends[last] != word_ends).any():
            return list(map(self._alone, words))
        data, ends = ids.tobytes(), ((last + 1) * ids.itemsize).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def __call__(self, stretches: list[str]) -> list[bytes]:
        """The ids of each stretch as little-endian integers of ``width`` bytes."""
        spaced = [s for s in stretches if SPACED_WORD.fullmatch(s)]
        found = {}
        for i in range(0, len(spaced), self.at_once):
            part = spaced[i : i + self.at_once]
            found.update(zip(part, self._together(part)))
        return [found[s] if s in found else self._alone(s) for s in stretches]


class Memo:
    """Results of ``encode`` by stretch, within one Python worker.

    ``encode`` maps a list of stretches to a list of results. The memory is bounded: after
    ``limit`` new entries those not used since the last time are forgotten. Stretches over
    ``longest`` characters are never kept.
    """

    def __init__(self, encode, limit: int = 400_000, longest: int = 64):
        self.encode, self.limit, self.longest = encode, limit, longest
        self.known, self.older = {}, {}

    def by_text(self, texts: list[str]) -> list[list]:
        """The results for the words of each text; the words of all texts are looked up together."""
        parts = [words(t) if t else [] for t in texts]
        found = iter(self([w for p in parts for w in p]))
        return [list(islice(found, len(p))) for p in parts]

    def __call__(self, stretches: list[str]) -> list:
        unknown = set(stretches).difference(self.known)
        if not unknown:
            return list(map(self.known.get, stretches))
        new = {s: self.older[s] for s in unknown if s in self.older}
        missing = list(unknown.difference(new))
        new.update(zip(missing, self.encode(missing)))
        self.known.update(new)
        found = list(map(self.known.get, stretches))
        for s in new:
            if len(s) > self.longest:
                del self.known[s]
        if len(self.known) > self.limit:
            self.known, self.older = {}, self.known
        return found
