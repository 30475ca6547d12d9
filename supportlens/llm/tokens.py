"""Token ids of many texts, with each distinct word tokenized once."""

from __future__ import annotations

import json
import os

import numpy as np
import regex
from tokenizers import Tokenizer

from .frames import kept

#: Characters of a text that are split into words at once.
_SLICE = 1 << 20

#: Byte-level tokenizers write bytes that don't print as the characters from U+0100 on, in order.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}


class WordTokenizer:
    """Encodes texts for tokenizers whose tokens never reach across a blank or newline.

    Texts repeat their words, so ids are kept by word.  The memory is bounded:
    ``most_words`` entries, after which the older half of the words is dropped.
    """

    def __init__(self, definition: str, most_words: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.most_words = most_words
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}
        self.split = self._word_split(json.loads(definition))

    @staticmethod
    def _word_split(definition: dict):
        """The pattern that splits words, if texts are only normalized and split before merging."""
        steps = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
        normal = {x["type"] for x in (definition.get("normalizer") or {}).get("normalizers", [])}
        plain = [x["type"] for x in steps] == ["Split", "ByteLevel"] and not steps[1]["use_regex"] and not steps[1]["add_prefix_space"]
        if plain and normal == {"NFC", "Replace", "Lowercase"} and steps[0]["behavior"] == "Removed" and steps[0]["invert"]:
            return regex.compile(steps[0]["pattern"]["Regex"]).findall
        return None

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = self.parts[part] = np.array([t.id for t in self.tokenizer.model.tokenize(part)], np.uint32).tobytes()
        return ids

    def _learn(self, words: list[str]) -> None:
        if len(self.words) + len(words) > self.most_words:
            for known in [self.words, self.parts]:
                for word in list(known)[: len(known) // 2]:
                    del known[word]
            self.words[""] = b""
        rest = []
        for word in words:
            if self.split and word.isascii() and word.isprintable():
                self.words[word] = b"".join(map(self._part, self.split(word.lower())))
            elif self.split:
                parts = self.split(self.tokenizer.normalizer.normalize_str(word))
                self.words[word] = b"".join(self._part(x.encode().decode("latin-1").translate(_BYTE_CHARACTERS)) for x in parts)
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.words[word] = np.array(found.ids, np.uint32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        out, at = [], 0
        while at < len(text):
            end = text.find(" ", at + _SLICE)
            end = len(text) if end < 0 else end
            part = text[at:end]
            words = (part.lower() if part.isascii() else part).replace("\n", " ").split(" ")
            try:
                out.append(b"".join(map(self.words.__getitem__, words)))
            except KeyError:
                for _ in range(2):  # making room can drop words that this text needs
                    self._learn([x for x in set(words) if x not in self.words])
                out.append(b"".join(map(self.words.__getitem__, words)))
            at = end
        return np.frombuffer(b"".join(out), np.uint32)


def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process for a definition, with the words it has learned."""
    return kept(hash(definition), lambda: WordTokenizer(definition))
