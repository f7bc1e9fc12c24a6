"""Token ids of texts by a word-wise tokenizer, with every distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

#: Words that a worker remembers the ids of.
KNOWN_WORDS = 1_000_000

#: A word of Western letters and the marks after it, which such tokenizers cut apart. An apostrophe may
#: start a token of its own, so words that hold one are left to the tokenizer.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

_encoders: dict[str, Callable[[list[str]], list[bytes]]] = {}


def _printable_bytes() -> dict[int, str]:
    """The letter that byte-level vocabularies write each byte as: itself if printable, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def word_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids, as bytes of 32-bit integers.

    The tokenizer must drop white space, lower-case, and cut letters from other marks, so that a text's ids
    are those of its words. Each new word is encoded once per worker and then looked up. A word of Western
    letters goes straight to the tokenizer's merge model, which spares the rules that would not change it.
    """
    if path in _encoders:
        return _encoders[path]
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, letters = Tokenizer.from_file(path), _printable_bytes()
    merges = tokenizer.model.tokenize
    words: dict[bytes, bytes] = {}

    def part(text: str) -> bytes:
        """Ids of lower-case letters, or of marks."""
        key = text.encode()
        found = words.get(key)
        if found is None:
            symbols = text if text.isascii() else key.decode("latin-1").translate(letters)
            found = words[key] = array("i", [token.id for token in merges(symbols)]).tobytes()
        return found

    def encode(texts: list[str]) -> list[bytes]:
        split = [text.encode().split() for text in texts]
        if len(words) > KNOWN_WORDS:
            words.clear()
        rest = []
        for word in {word for text in split for word in text if word not in words}:
            text = word.decode()
            plain = _PLAIN.fullmatch(text)
            if not plain:
                rest.append((word, text))
            elif plain[2]:
                words[word] = part(plain[1].lower()) + part(plain[2])
            else:
                words[word] = part(text.lower())
        for (word, _), found in zip(rest, tokenizer.encode_batch_fast([text for _, text in rest], add_special_tokens=False)):
            words[word] = array("i", found.ids).tobytes()
        return [b"".join(map(words.__getitem__, text)) for text in split]

    _encoders[path] = encode
    return encode
