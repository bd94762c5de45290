"""Token ids of whole texts with a public tokenizer file.

A space between two other characters always separates tokens in the tokenizers used here, and the ids of
" word" do not depend on what stands around it.  Texts are cut there, each distinct piece is encoded
once, and the texts' ids are put together from the pieces.  Other white space is left inside the
pieces where the tokenizer keeps it, so the ids equal those of the whole text.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD_SPACE = re.compile(r"\s | \s")
_PLAIN_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ž"  # each stays one letter in lower case
_SYMBOLS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")
MAX_WORDS = 400_000  # remembered per worker, about 80 MB
LONG = 64  # characters from which a piece is not remembered


class TextEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._known: dict[str, bytes] = {}
        # Vocabularies mark either the tokens that end a word or those that begin with a space.
        tokens = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ends_words = any(t.endswith("</w>") for t in tokens)
        self._plain = re.compile(rf"[{_LETTERS}]+[{re.escape(_SYMBOLS)}]*" if self._ends_words else r" \S(?:[^ ]*\S)?")
        letters = "".join(re.findall(f"[{_LETTERS}]", "".join(map(chr, range(0x180)))))
        normalizer = self._tokenizer.normalizer
        self._ignores_case = normalizer is not None and normalizer.normalize_str(letters) == letters.lower()
        self._edge = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._edge[[i for t, i in tokens.items() if (t.endswith("</w>") if self._ends_words else t[0] == "Ġ")]] = True

    @property
    def id_bytes(self) -> int:
        """The bytes that every id of the vocabulary fits into."""
        return 2 if len(self._edge) <= 1 << 16 else 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not texts:
            return []
        if self._ends_words:  # such tokenizers drop all white space
            pieces, unused = pc.ascii_split_whitespace(pa.array(texts, pa.large_string())), " "
        else:
            pieces, unused = pc.split_pattern(pa.array(map(self._marked, texts), pa.large_string()), "\0"), "\0"
        coded = pieces.flatten().dictionary_encode()
        # One long string turns into Python's strings much faster than an array does.
        whole = pa.LargeListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary)
        distinct = pc.binary_join(whole, pa.scalar(unused, pa.large_string()))[0].as_py().split(unused)
        if len(self._known) > MAX_WORDS:
            self._known.clear()
        new = list(filterfalse(self._known.__contains__, distinct))
        self._known.update(self._pieces(new))
        found = pa.array(map(self._known.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        for piece in new:
            if len(piece) >= LONG:
                del self._known[piece]
        _, offsets, ids = found.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[pieces.offsets.to_numpy()].tolist()
        out = [ids[a:b].to_pybytes() if b > a else b"" for a, b in zip(ends, ends[1:])]
        return out if self._ends_words else [self._each([text])[0] if "\0" in text else ids for text, ids in zip(texts, out)]

    def _marked(self, text: str) -> str:
        """The text with a zero character where it may be cut; one that holds such characters is encoded whole."""
        if "\0" in text:
            return ""
        return _PLAIN_SPACE.sub("\0 ", text) if _ODD_SPACE.search(text) else text.replace(" ", "\0 ")

    def _pieces(self, new: list[str]) -> dict[str, bytes]:
        """The ids of each new piece.

        Punctuation after a word ends as a word of its own where tokens mark the ends of words.  Words are then
        encoded without it, and in lower case if the tokenizer ignores case, so fewer are left to encode.
        """
        words = [w for w in new if len(w) < LONG and self._plain.fullmatch(w)]
        if self._ends_words:
            stems = [w.rstrip(_SYMBOLS) for w in words]
            tails = [w[len(stem):] for w, stem in zip(words, stems)]
            if self._ignores_case:
                stems = list(map(str.lower, stems))
            known = self._together(list(dict.fromkeys(filterfalse(self._known.__contains__, stems))))
            marks = list(set(tails))
            after = dict(zip(marks, self._each(marks)))
            out = known | {w: (known.get(stem) or self._known[stem]) + after[tail] for w, stem, tail in zip(words, stems, tails)}
        else:
            out = self._together(words)
        others = [p for p in new if p not in out]
        return out | dict(zip(others, self._each(others)))

    def _together(self, words: list[str]) -> dict[str, bytes]:
        """The ids of plain words, of which each has one token at an edge.

        They are encoded many at a time, which takes half as long, and told apart by these tokens.
        """
        texts = [(" " if self._ends_words else "").join(words[k: k + 100]) for k in range(0, len(words), 100)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in self._encoded(texts)), dtype="<u4")
        edges = np.flatnonzero(self._edge[ids])
        if len(edges) != len(words):
            raise ValueError("the tokenizer does not keep words apart")
        ends = (4 * (edges + 1 if self._ends_words else np.append(edges[1:], len(ids)))).tolist()
        raw = ids.tobytes()
        return {word: raw[a:b] for word, a, b in zip(words, [0, *ends], ends)}

    def _each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self._encoded(texts)]

    def _encoded(self, texts: list[str]) -> list:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file."""
    return TextEncoder(path)
