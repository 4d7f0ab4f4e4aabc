"""Token ids of whole texts, by a tokenizer that lower-cases and drops white space.

Such a tokenizer gives a word the same ids wherever it stands, so each word is
encoded once and looked up from then on; which words are equal is told by their
hashes, many texts at a time.  Most words are letters, perhaps with one mark after
them.  The mark is looked up by itself, and letters are encoded many words at a time
and told apart by the vocabulary's word-end entries.
"""

from __future__ import annotations

import json
import os
from unicodedata import is_normalized

import numpy as np

from accesslens.llm.wordhash import ranges, word_bounds, word_hashes

#: Words remembered by one Python worker, in two halves; when the newer is full, the older is forgotten.
REMEMBERED = 600_000
_MARK, _LOWER = (np.isin(np.arange(256), list(chars)) for chars in (b".,!?;:", b"abcdefghijklmnopqrstuvwxyz"))


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content, from ``folder`` or else from ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Encodes texts to little-endian ids of :attr:`width` bytes each."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(content)
        words = self.tokenizer.get_vocab()
        self.width = 2 if max(words.values()) < 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        # Composed lower-case letters need no normalising, only the merges.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = json.loads(content)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(max(words.values()) + 1, dtype=bool)
        if suffix:
            self.ends[[i for word, i in words.items() if word.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids; many texts at once are quicker, as each distinct word is looked up once."""
        lower = [t.replace("Σ", "σ").lower() for t in texts]
        # Lower-casing comes after normalising in the tokenizer, so it may come first only where nothing needs normalising.
        normal = [is_normalized("NFC", t) and is_normalized("NFC", low) for t, low in zip(texts, lower)]
        found = iter(self._encode_normal([low for low, ok in zip(lower, normal) if ok]))
        return [next(found) if ok else self._plain([t])[0] for t, ok in zip(texts, normal)]

    def _encode_normal(self, texts: list[str]) -> list[bytes]:
        forms = [t.encode("utf-8") for t in texts]
        data = b"\n".join(forms)
        starts, ends = word_bounds(data)
        letters = np.frombuffer(data, dtype=np.uint8)
        apart = ends[(ends - starts > 1) & _MARK[letters[ends - 1]] & _LOWER[letters[ends - 2]]] - 1
        starts, ends = np.sort(np.r_[starts, apart]), np.sort(np.r_[ends, apart])
        _, first, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        ids = self._known([data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        upto = np.cumsum([0, *map(len, ids)])
        every = np.frombuffer(b"".join(ids), dtype=self.dtype)[ranges(upto[word] // self.width, upto[word + 1] // self.width)].tobytes()
        # Where each text's first word is, and how many bytes of ids come before it.
        words = np.searchsorted(starts, np.cumsum([0, *(len(f) + 1 for f in forms)]))
        before = np.r_[0, np.cumsum(upto[word + 1] - upto[word])][words].tolist()
        return [every[a:b] for a, b in zip(before, before[1:])]

    def _known(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words, looked up or learnt."""
        if 2 * len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        new = [w for w in words if w not in known]
        # Words still in use move to the newer half.
        known.update({w: older[w] for w in new if w in older})
        self._learn([w for w in new if w not in known])
        return list(map(known.__getitem__, words))

    def _plain(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=self.dtype).tobytes()
                for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, new: list[bytes]) -> None:
        words = b" ".join(new).decode("utf-8").split(" ") if new else []
        self._learn_letters([w for w in words if w.isalpha()])
        others = [w for w in words if not w.isalpha()]
        self.known.update(zip([w.encode("utf-8") for w in others], self._plain(others)))

    def _learn_letters(self, words: list[str]) -> None:
        groups = [words[i:i + 500] for i in range(0, len(words), 500)]
        joined = [" ".join(g) for g in groups]
        for group, text, one in zip(groups, joined, self.merges.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(one.ids, dtype=self.dtype)
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * self.width).tolist()
            if len(cuts) == len(group):
                data = ids.tobytes()
                self.known.update(zip(text.encode("utf-8").split(b" "), [data[a:b] for a, b in zip([0, *cuts], cuts)]))
            else:
                self.known.update(zip(text.encode("utf-8").split(b" "), self._plain(group)))


_made: dict[int, WordTokenizer] = {}


def tokenizer_of(content: str) -> WordTokenizer:
    """The worker's tokenizer for this vocabulary, kept from task to task with the words it knows."""
    key = hash(content)
    if key not in _made:
        _made.clear()
        _made[key] = WordTokenizer(content)
    return _made[key]
