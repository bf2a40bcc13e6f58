"""Token ids of whole texts, encoding each distinct word once.

A tokenizer that splits in front of white space before it looks up its
vocabulary gives a text the ids of its words, one after the other.  Most words
repeat, so a worker keeps their ids and only sends new ones to the tokenizer.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

# Characters with Unicode's White_Space property, without space and newline.
RARE_WHITE = "\t\v\f\r\x85\xa0  -     　"
RARE = re.compile(f"[{RARE_WHITE}]")
PART = re.compile(f"[ \n{RARE_WHITE}]*[^ \n{RARE_WHITE}]+|[ \n{RARE_WHITE}]+")
# A control character that no vocabulary joins with others keeps words apart.
MARK = "\x02"
# Latin letters, perhaps with punctuation behind: one or two units for every tokenizer.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+([.,;:!?]*)")
PUNCTUATION = re.compile("[.,;:!?]+")


def text_parts(text: str) -> list[str | tuple[str]]:
    """Parts whose ids, in order, are the text's ids.

    A string stands for itself with a space in front, a tuple for exactly its text.
    """
    if ("  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " "
            or RARE.search(text)):
        return [(part,) for part in PART.findall(text)]
    parts = text.split(" ")
    parts[0] = (parts[0],)
    return parts


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without added special tokens.

    ``max_words`` bounds the memory of kept ids.  Beyond it only words seen
    since the last clearing stay; that changes the speed and not the result.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # read when it first encodes
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.known: dict[str | tuple[str], bytes] = {}
        self.before: dict[str | tuple[str], bytes] = {}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = re.compile("|".join(map(re.escape, [MARK, *special])))
        between = self.tokenizer.encode(f" {MARK}", add_special_tokens=False).ids
        self.mark_id, self.mark_length = between[-1], len(between)
        # A vocabulary marks where units end, or which tokens begin with a space.
        self.suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edge[[i for token, i in vocabulary.items() if (
            token.endswith(self.suffix) if self.suffix else token[0] == "Ġ")]] = True
        # Units that spaces already part need no pattern to be found.
        self.unit_tokenizer = self.tokenizer
        if self.suffix:
            self.unit_tokenizer = Tokenizer.from_file(path)
            self.unit_tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.max_words:
            self.before, self.known = self.known, {}
        parts = [text_parts(t) for t in texts]
        new = set().union(*parts).difference(self.known)
        kept = new & self.before.keys()
        self.known.update((part, self.before[part]) for part in kept)
        self._learn(new - kept)
        ids = self.known.__getitem__
        return [b"".join(map(ids, p)) for p in parts]

    def _learn(self, new: set[str | tuple[str]], at_once: int = 200) -> None:
        alone, marked, units = [], [], {}
        for part in new:
            if isinstance(part, tuple) or self.odd.search(part):
                alone.append(part)
            elif not self.suffix:
                units[part] = 1
            elif plain := PLAIN.fullmatch(part):
                units[part] = 2 if plain[1] else 1
            else:
                marked.append(part)
        self._learn_joined(list(units), " ", at_once, lambda group, ids: self._bounds(ids, [
            units[word] for word in group]), self.unit_tokenizer)
        self._learn_joined(marked, f" {MARK} ", at_once,
                           lambda group, ids: self._between_marks(ids), self.tokenizer)
        texts = [p[0] if isinstance(p, tuple) else f" {p}" for p in alone]
        self.known.update((p, ids.tobytes())
                          for p, ids in zip(alone, self._ids(texts, self.tokenizer)))

    def _learn_joined(self, words: list[str], between: str, at_once: int,
                      bounds: Callable[[list[str], np.ndarray], tuple[list[int], list[int]]],
                      tokenizer: Tokenizer) -> None:
        """Encode many words as one text, as each call of the tokenizer costs time."""
        groups = [words[i:i + at_once] for i in range(0, len(words), at_once)]
        texts = [" " + between.join(group) for group in groups]
        if self.suffix and tokenizer is self.unit_tokenizer:
            texts = [PUNCTUATION.sub(r" \g<0>", text) for text in texts]
        for group, ids in zip(groups, self._ids(texts, tokenizer)):
            raw = ids.tobytes()
            for word, a, b in zip(group, *bounds(group, ids), strict=True):
                self.known[word] = raw[4 * a:4 * b]

    def _bounds(self, ids: np.ndarray, units: list[int]) -> tuple[list[int], list[int]]:
        """Where each word starts and ends, from the number of its units."""
        edges = np.flatnonzero(self.edge[ids])
        if self.suffix:
            ends = (edges[np.cumsum(units) - 1] + 1).tolist()
            return [0, *ends[:-1]], ends
        return edges.tolist(), [*edges[1:].tolist(), len(ids)]

    def _between_marks(self, ids: np.ndarray) -> tuple[list[int], list[int]]:
        ends = np.flatnonzero(ids == self.mark_id) + 1
        return [0, *ends.tolist()], [*(ends - self.mark_length).tolist(), len(ids)]

    @staticmethod
    def _ids(texts: list[str], tokenizer: Tokenizer) -> list[np.ndarray]:
        encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in encoded]


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary file."""
    return WordEncoder(path)
