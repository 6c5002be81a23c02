"""Token ids of many texts with a public tokenizer file, encoding each distinct word once.

The split patterns of the supported tokenizers never join what stands before white
space with what stands after it, nor a letter with the punctuation behind it. A text
can thus be cut there, and the ids of its parts put together are the ids of the whole.
"""

from __future__ import annotations

import os
import re
import sys
import types
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are encoded together until they have this many letters.
LETTERS_TOGETHER = 500_000
#: Longer words, such as lines of a script without spaces, are encoded anew each time.
LONGEST_KNOWN = 64
#: White space that a cut at each space and line end would divide, with the word behind it.
#: Python counts four separators as white space that the tokenizers don't.
_WIDE = re.compile(r"([^\S\x1c-\x1f]{3,}[\S\x1c-\x1f]*|[^\S\x1c-\x1f]{2,}\Z)")
_DOUBLE = r"[\s\v\x1c-\x1f\x85\p{Z}]{2}"
#: Latin letters that stay letters, with no marks of their own, when they are lower-cased.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]"
_PLAIN = re.compile(f"(\\n?)({_LETTERS}+)")
#: Punctuation that is cut off behind a letter.
_END = r"[!-&(-/:-@\[-`{-~]+"


def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file; special tokens in a text are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class _Spelling(dict):
    """How the tokenizer hands letters to its model, for ``str.translate``."""

    def __init__(self, tokenizer):
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def of(self, text: str) -> str:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return "".join(x for x, _ in self._splitter.pre_tokenize_str(text))

    def __missing__(self, letter: int) -> str:
        self[letter] = self.of(chr(letter))
        return self[letter]


class _Words(dict):
    """Ids of words, each behind a space or with the line end that it begins with; unknown ones are encoded."""

    def __init__(self, encode: Callable[[str], bytes], model, spelling: _Spelling, older: dict[str, bytes]):
        self._encode, self._model, self._spelling, self.older = encode, model, spelling, older
        self._space = spelling.of(" a").removesuffix(spelling.of("a"))
        self._line = encode("\n")

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if plain := _PLAIN.fullmatch(word):
                line, letters = plain.groups()
                spelled = letters.translate(self._spelling)
                ids = array("I", [x.id for x in self._model.tokenize(spelled if line else self._space + spelled)]).tobytes()
                if line:
                    ids = self._line + ids
            else:
                ids = self._encode(word if word[:1] == "\n" else f" {word}")
        if len(word) <= LONGEST_KNOWN:
            self[word] = ids
        return ids


class Encoder:
    """Ids as little-endian unsigned 32-bit bytes, with a bounded memory of known words.

    When half of the memory is full, the words not met since the last time are forgotten.
    """

    def __init__(self, path: str, known_words: int = 600_000):
        self._tokenizer = load_tokenizer(path)
        self._model, self._spelling = self._tokenizer.model, _Spelling(self._tokenizer)
        self._most = known_words // 2
        self._known = self._words({})

    def _words(self, older: dict[str, bytes]) -> _Words:
        return _Words(self._encode, self._model, self._spelling, older)

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words; those that differ only in the punctuation behind them share one known word."""
        ended = pc.if_else(pc.match_substring_regex(words, f"{_LETTERS}{_END}$"), words, None)
        cut = pc.extract_regex(ended, f"(?s)^(?P<bare>.*{_LETTERS})(?P<end>{_END})$")
        bare = pc.coalesce(pc.struct_field(cut, "bare"), words).dictionary_encode()
        ends = pc.fill_null(pc.struct_field(cut, "end"), "").dictionary_encode()
        of_bare = pa.array(map(self._known.__getitem__, bare.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary())
        of_ends = pa.array(map(self._encode, ends.dictionary.to_pylist()), pa.large_binary())
        return pc.binary_join_element_wise(of_bare.take(bare.indices), of_ends.take(ends.indices), pa.scalar(b"", pa.large_binary()))

    def _together(self, texts: list[str]) -> list[bytes]:
        """Ids of some texts, whose distinct words are looked up once for all of them."""
        if len(self._known) > self._most:
            self._known.older = {}
            self._known = self._words(self._known)
        firsts, others, starts = [], [], []
        doubles = pc.match_substring_regex(pa.array(texts, pa.large_string()), _DOUBLE)
        for text, double in zip(texts, doubles.to_pylist(), strict=True):
            starts.append(len(firsts))
            for at, part in enumerate(_WIDE.split(text) if double else (text,)):
                first, space, rest = (part, "", "") if at % 2 else part.replace("\n", " \n").partition(" ")
                firsts.append(self._encode(first) if first else b"")
                others.append(space + rest)
        words = pc.split_pattern(pa.array(others, pa.large_string()), " ")
        distinct = words.values.dictionary_encode()
        ids = pa.concat_arrays([self._look_up(distinct.dictionary), pa.array(firsts, pa.large_binary())])
        which, ends = distinct.indices.to_numpy().copy(), words.offsets.to_numpy()
        which[ends[:-1]] = np.arange(len(ids) - len(firsts), len(ids))  # each part's first word has no space before it
        found = ids.take(pa.array(which))
        by_text = pa.ListArray.from_arrays(pa.array(ends[[*starts, len(firsts)]]), found)
        return pc.binary_join(by_text, pa.scalar(b"", pa.large_binary())).to_pylist()

    def many(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text; a null text is empty."""
        waiting: list[str] = []
        letters = 0
        for text in texts:
            waiting.append(text or "")
            letters += len(waiting[-1])
            if letters >= LETTERS_TOGETHER:
                yield from self._together(waiting)
                waiting, letters = [], 0
        if waiting:
            yield from self._together(waiting)

    def ids(self, text: str | None) -> bytes:
        """Ids of the whole text; a null text is empty."""
        return next(self.many([text]))


def worker_encoder(path: str) -> Encoder:
    """This Python worker's encoder for ``path``: a worker serves many tasks, and its known words stay."""
    state = sys.modules.setdefault("docketlink_worker_state", types.ModuleType("docketlink_worker_state"))
    encoders = state.__dict__.setdefault("encoders", {})
    if path not in encoders:
        encoders[path] = Encoder(path)
    return encoders[path]
