"""Fast, exact tokenizer output as packed id bytes, for use inside Spark tasks.

Byte-pair tokenizers split a text into words first, and a word never spans the
gap between a non-space character and the space that follows it. So a text can
be cut before such spaces and the ids of its parts joined. Words repeat a lot,
so their ids are remembered; only new words reach the tokenizer itself.
"""

from __future__ import annotations

import os
import re
import struct

from tokenizers import Tokenizer

ID_BYTES = 4
#: Words remembered per Python worker. When the memory is full, the later half
#: goes: frequent words are met, and so remembered, first.
REMEMBERED_WORDS = 700_000
#: Longer words are encoded each time, so that memory stays bounded.
REMEMBERED_LENGTH = 64

# Tokenizers do not count the four separators U+001C to U+001F as white space.
_UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Latin letters with punctuation after them or none, and perhaps the same again on a new line.
#: These letters have one form only, and lower-casing them needs no context.
_LETTERS_AND_MARKS = r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([.,;:!?#$%&]*)"
_PLAIN_WORD = re.compile(rf"{_LETTERS_AND_MARKS}(?:\n{_LETTERS_AND_MARKS})?")
_ENCODERS: dict[str, "TextEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "TextEncoder":
    """The encoder for a vocabulary file, one per Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; none are added around a text.

    The name of a special token within a text becomes that token, as the tokenizer has it.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # How this vocabulary spells " Ab": with a mark for the space or without, in lower case or not.
        probe = self._spelling(" Ab")
        self._space, self._lower = probe[:-2], probe.endswith("ab")
        self._line = self._spelling("\n")
        letters = [chr(c) for c in range(0xc0, 0x100) if chr(c).isalpha()]
        self._letters = str.maketrans({c: self._spelling(c) for c in letters if c.islower() or not self._lower})
        self._known: dict[str, bytes] = {}

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, straight from the tokenizer."""
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in found]

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; null counts as empty."""
        if not text:
            return b""
        first, *words = text.split(" ")
        if not first or first[-1].isspace():
            return self._encode_units(text)
        for _ in range(2):
            try:
                return self._first_word(first) + b"".join(map(self._known.__getitem__, words))
            except KeyError:
                if not self._learn({w for w in words if w not in self._known}):
                    break
        return self._encode_units(text)  # words too long to remember, or white space that touches a space

    def _first_word(self, word: str) -> bytes:
        """Ids of a word without a space before it. It is remembered with one, unlike all others."""
        found = self._known.get(" " + word)
        if found is None:
            found = self.encode_plain([word])[0]
            if len(word) <= REMEMBERED_LENGTH and len(self._known) < REMEMBERED_WORDS:
                self._known[" " + word] = found
        return found

    def _learn(self, new: set[str]) -> bool:
        """Remember words that follow a space; false if white space touches a space."""
        if any(not w or w[-1].isspace() or w[0].isspace() for w in new):
            return False
        known = self._known
        if len(known) + len(new) > REMEMBERED_WORDS:
            for word in list(known)[REMEMBERED_WORDS // 2:]:
                del known[word]
        other = []
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                continue
            if plain := _PLAIN_WORD.fullmatch(word):
                known[word] = self._encode_word(*plain.groups())
            else:
                other.append(word)
        known.update(zip(other, self.encode_plain([" " + w for w in other])))
        return True

    def _encode_word(self, word: str, marks: str, next_word: str | None, next_marks: str | None) -> bytes:
        """Ids of a space and a plain word, by the merge rules alone."""
        parts = [self._space + self._spell_letters(word), marks]
        if next_word:
            parts += [self._line, self._spell_letters(next_word), next_marks]
        found = [token.id for part in parts if part for token in self._model.tokenize(part)]
        return struct.pack(f"<{len(found)}I", *found)

    def _spell_letters(self, letters: str) -> str:
        if self._lower:
            letters = letters.lower()
        return letters if letters.isascii() else letters.translate(self._letters)

    def _spelling(self, text: str) -> str:
        """The characters that stand for the text's bytes in the vocabulary."""
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        return "".join(piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _encode_units(self, text: str) -> bytes:
        """Cut before every run of white space, whatever it consists of."""
        units = _UNIT.findall(text)
        distinct = list(dict.fromkeys(units))
        ids = dict(zip(distinct, self.encode_plain(distinct)))
        return b"".join([ids[u] for u in units])
