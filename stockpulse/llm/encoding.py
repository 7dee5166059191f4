"""Token ids of texts, through the ``tokenizers`` library.

Natural text repeats its words, so each distinct word is encoded once and its
ids are looked up afterwards.  That gives the same ids as encoding whole texts,
because tokens never span the places where a text is cut.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

#: Words kept per worker before those seen in one text only are forgotten (about 150 bytes each).
CACHED_WORDS = 1_000_000
#: A text is cut into stretches of this size, at places where no token can span the cut.
_STRETCH = 1 << 20
_CUT = re.compile(rb"[!-~](?=[ \n])")
_CONTROL = re.compile(rb"[\x1c-\x1f]")
#: White space other than space and line feed; the last three only begin such characters.
_OTHER_SPACE = (b"\t", b"\r", b"\x0b", b"\x0c", b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")
_UNIT = re.compile(r"\s*\S+|\s+")
_TWO_SPACES = re.compile(r"\s\s")
_ASCII_WORD = re.compile(rb"( ?[A-Za-z]+)([.,;:!?#$%&*|]*)")
#: Plain words: letters whose lower case is one letter, then marks that no rule treats apart.
_PLAIN = re.compile(r"( ?)([A-Za-zÀ-ÖØ-Þà-öø-ÿ]+)([.,;:!?#$%&*|]*)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (chr(256 + i) for i in range(256))
    return {b: chr(b) if b in own else next(rest) for b in range(256)}


class _Pieces(dict):
    """Ids of pieces that the vocabulary's merges see alone; the mapping keeps those asked for by key."""

    def __init__(self, model):
        super().__init__()
        self.model, self.letters = model, _byte_letters()

    def merged(self, piece: str) -> list[int]:
        if piece.isascii():  # letters or marks, which stand for themselves
            as_letters = piece.replace(" ", self.letters[32])
        else:
            as_letters = piece.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.model.tokenize(as_letters)]

    def __missing__(self, piece: str) -> array:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[piece] = array("I", self.merged(piece))
        return ids


class Encoder(dict):
    """Ids of many texts at once.

    ``drops_space``: the tokenizer lower-cases and drops white space, so words
    are cut at white space; otherwise each word keeps the space before it.
    The mapping itself holds the number of each cached word.
    """

    def __init__(self, path: str, drops_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.drops_space = Tokenizer.from_file(path), drops_space
        self.pieces = _Pieces(self.tokenizer.model)
        self._clear()

    def _clear(self) -> None:
        self.clear()
        self.flat, self.starts, self.counts = array("I"), array("q"), array("q")
        self.again = bytearray()  # 1 for words that a later text used too

    def _forget(self) -> None:
        """Make room; words that several texts use stay, unless they are too many."""
        flat, starts, counts = self.flat, self.starts, self.counts
        common = [(word, n) for word, n in self.items() if self.again[n]]
        self._clear()
        if len(common) <= CACHED_WORDS // 2:
            for word, n in common:
                self._keep(word, flat[starts[n] : starts[n] + counts[n]])

    def _keep(self, word: bytes, ids) -> int:
        number = self[word] = len(self.starts)
        self.starts.append(len(self.flat))
        self.counts.append(len(ids))
        self.flat.extend(ids)
        self.again.append(0)
        return number

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _with_marks(self, word: bytes, letters: bytes, marks: str) -> int:
        """Keep a word of letters and marks.  Its letters are a word of their own,
        so that their ids are kept once, whatever marks follow them."""
        if letters == word:
            return self._keep(word, self.pieces.merged(word.decode()))
        number = self[letters]
        self.again[number] = 1
        start = self.starts[number]
        return self._keep(word, self.flat[start : start + self.counts[number]] + self.pieces[marks])

    def __missing__(self, word: bytes) -> int:
        if plain := _ASCII_WORD.fullmatch(word):
            letters, marks = plain.groups()
            return self._with_marks(word, letters.lower() if self.drops_space else letters, marks.decode())
        text = word.decode()
        if plain := _PLAIN.fullmatch(text):
            space, letters, marks = plain.groups()
            return self._with_marks(word, (letters.lower() if self.drops_space else space + letters).encode(), marks)
        return self._keep(word, self._whole(text))

    def _words(self, text: bytes) -> list[bytes] | None:
        """The text in parts that no token spans; None if it must be encoded whole."""
        if self.drops_space:
            return text.split()
        odd = any(s in text for s in _OTHER_SPACE)
        if odd and _CONTROL.search(text):
            return None
        if any(s in text for s in (b"  ", b" \n", b"\n ", b"\n\n")) or odd and _TWO_SPACES.search(text.decode()):
            return None if _CONTROL.search(text) else [w.encode() for w in _UNIT.findall(text.decode())]
        return text.replace(b" ", b"\xff ").replace(b"\n", b"\xff\n\xff").split(b"\xff")

    def _ids(self, text: bytes) -> np.ndarray:
        if len(self) >= CACHED_WORDS:
            self._forget()
        words, known = self._words(text), len(self.starts)
        if words is None:
            return np.array(self._whole(text.decode()), np.uint32)
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        np.frombuffer(self.again, np.uint8)[numbers[numbers < known]] = 1
        counts = np.frombuffer(self.counts, np.int64)[numbers] if words else numbers
        total = int(counts.sum())
        if not total:
            return np.empty(0, np.uint32)
        starts = np.frombuffer(self.starts, np.int64)[numbers]
        before = np.cumsum(counts) - counts
        return np.frombuffer(self.flat, np.uint32)[np.repeat(starts - before, counts) + np.arange(total)]

    def encode(self, text: bytes | None) -> np.ndarray:
        """Ids of a UTF-8 text; none for a null or empty one."""
        text = text or b""
        if len(text) <= _STRETCH:
            return self._ids(text)
        parts, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + _STRETCH)
            end = cut.end() if cut else len(text)
            parts.append(self._ids(text[at:end]))
            at = end
        return np.concatenate(parts)


_encoders: dict[tuple[str, bool], Encoder] = {}


def encoder(path: str, drops_space: bool) -> Encoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    if (path, drops_space) not in _encoders:
        _encoders[path, drops_space] = Encoder(path, drops_space)
    return _encoders[path, drops_space]
