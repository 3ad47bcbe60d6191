"""Token ids of whole texts, fast: every distinct piece between spaces is encoded once and remembered."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Collection, Iterable
from itertools import islice
from sys import getsizeof

import numpy as np

# Bytes that one Python worker spends on remembered pieces. Beyond that it forgets the newer half: common
# words come early.
REMEMBERED_BYTES = 200_000_000
# What the table of pieces takes for each of them, beside the piece and its ids.
ENTRY_BYTES = 80
# Longer pieces, such as paragraphs in scripts without spaces, hardly come again and are forgotten at once.
LONGEST_REMEMBERED = 64
# Texts cut at a time: bounds the pieces in memory.
TEXTS_AT_ONCE = 200
# Runs of white space within which a split pattern may keep characters together.
_LONG_RUN = re.compile(r"\s\s(?:\s|\Z)")
_SPACE_STARTS = re.compile(r"(?<=\S)(?=\s)")
_MARKS = frozenset(".,;:!?")
# Letters that no normal form changes or joins, and words made of them alone.
_LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº")
_WORD = re.compile(rf"\s?[{_LETTERS}]+")
# Python's ``split`` takes these for white space, split patterns do not.
_CONTROLS = "\x1c\x1d\x1e\x1f"
_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in _CONTROLS)
_loaded: dict[str, PieceEncoder] = {}


def cut_pieces(text: str | None) -> list[str]:
    """``text`` cut where white space starts: "a b" is "a", " b". No usual split pattern joins across these cuts."""
    if not text:
        return []
    if "\0" in text or _LONG_RUN.search(text):
        return _SPACE_STARTS.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (default: the environment's TOKENIZER_DIR).

    Read where the job starts and sent along with its tasks, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class PieceMemory:
    """Encodes whole texts piece by piece and remembers the ids of each distinct piece.

    For vocabularies that never join characters across the start of a white-space run, which holds
    for the usual word-splitting patterns, encoding the pieces ``word`` and `` word`` one by one gives
    the ids of the whole text. Subclasses say how new pieces are encoded.
    """

    # how ids are stored: little-endian integers
    kind = "<u4"

    def __init__(self) -> None:
        self._ids: dict[str, bytes] = {}
        self._size = 0

    def cut(self, text: str | None) -> list[str]:
        """``text`` in pieces whose ids, one after the other, are those of the text."""
        return cut_pieces(text)

    def encode_pieces(self, pieces: list[str]) -> Iterable[bytes]:
        """The ids of each piece, as integers of type ``kind``."""
        raise NotImplementedError

    def _memory(self, pieces: Collection[str]) -> int:
        """Memory that these remembered pieces take."""
        ids = map(self._ids.__getitem__, pieces)
        return sum(map(getsizeof, pieces)) + sum(map(getsizeof, ids)) + ENTRY_BYTES * len(pieces)

    def _learn(self, new: set[str]) -> None:
        ids = self._ids
        # punctuation after a letter starts a word of its own, so "word," needs only "word" and ","
        ends: dict[str, str] = {}
        wanted = set()
        for piece in new:
            if piece[-1:] in _MARKS and len(piece) <= LONGEST_REMEMBERED:
                core = piece.rstrip(".,;:!?")
                if core[-1:].isalpha():
                    ends[piece] = core
                    wanted.update((core, piece[len(core):]))
                    continue
            wanted.add(piece)
        parts = list(wanted.difference(ids))
        ids.update(zip(parts, self.encode_pieces(parts)))
        for piece, core in ends.items():
            ids[piece] = ids[core] + ids[piece[len(core):]]
        self._size += self._memory(parts) + self._memory(ends)

    def encode(self, texts: list[str | None], end_id: int | None = None) -> list[bytes]:
        """Each text's ids, followed by ``end_id`` if given, as integers of type ``kind``; null is empty."""
        end, out = b"" if end_id is None else np.array([end_id], self.kind).tobytes(), []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            if self._size > REMEMBERED_BYTES:
                self._ids = dict(islice(self._ids.items(), len(self._ids) // 2))
                self._size = self._memory(self._ids)
            cut = [self.cut(text) for text in texts[at:at + TEXTS_AT_ONCE]]
            # a small table of what these texts hold is faster to look up than the whole memory
            distinct = set().union(*cut)
            unknown = distinct.difference(self._ids)
            self._learn(unknown)
            ids = dict(zip(distinct, map(self._ids.__getitem__, distinct)))
            out.extend(b"".join(map(ids.__getitem__, pieces)) + end for pieces in cut)
            long = [p for p in unknown if len(p) > LONGEST_REMEMBERED]
            self._size -= self._memory(long)
            for piece in long:
                del self._ids[piece]
        return out


class PieceEncoder(PieceMemory):
    """Encodes texts with a tokenizer of the ``tokenizers`` library, without special tokens."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        # two bytes an id where the vocabulary allows
        self._code, self.kind = ("H", "<u2") if self._tokenizer.get_vocab_size() <= 1 << 16 else ("I", "<u4")
        self._merge = self._tokenizer.model.tokenize
        self._forms = self._letter_forms()
        # a vocabulary without white space needs no pieces that differ only in what stands before the word
        self._drops_spaces = all(self._forms.get(ord(c)) == "" and len(self._split(f"a{c}a")) == 2 for c in _SPACES)

    @classmethod
    def load(cls, definition: str) -> PieceEncoder:
        """The worker's encoder for this definition, built on first use."""
        if definition not in _loaded:
            _loaded[definition] = cls(definition)
        return _loaded[definition]

    def _split(self, text: str) -> list[str]:
        """The words that the tokenizer merges one by one, in the characters that its vocabulary uses."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [word for word, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _letter_forms(self) -> dict[int, str]:
        """What becomes of each letter, and of white space before a word, in the vocabulary's characters.

        Empty if the tokenizer doesn't turn a word into its letters' forms, one after the other.
        """
        forms = {ord(c): "".join(self._split(c)) for c in _LETTERS}
        added = self._tokenizer.get_added_tokens_decoder().values()
        if self._split(_LETTERS) != [_LETTERS.translate(forms)] or not all(token.special for token in added):
            return {}
        for space in _SPACES:
            words = self._split(space + "a")
            if len(words) == 1 and words[0].endswith(forms[ord("a")]):
                forms[ord(space)] = words[0].removesuffix(forms[ord("a")])
        return forms

    def cut(self, text: str | None) -> list[str]:
        if text and self._drops_spaces and not any(c in text for c in _CONTROLS):
            return text.split()
        return cut_pieces(text)

    def encode_pieces(self, pieces: list[str]) -> Iterable[bytes]:
        # plain words go straight to the merges: normalising and splitting them costs more than merging
        forms, merge, code = self._forms, self._merge, self._code
        plain = [p != "" and ord(p[0]) in forms and _WORD.fullmatch(p) is not None for p in pieces]
        others = [p for p, known in zip(pieces, plain) if not known]
        found = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for piece, known in zip(pieces, plain):
            ids = [token.id for token in merge(piece.translate(forms))] if known else next(found).ids
            yield array(code, ids).tobytes()


def checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
