"""Byte-pair encoding and decoding of whole texts, exactly as a tokenizer file defines it.

A word's parts lie in a short contiguous array beside the merge ranks of neighbouring
parts.  The lowest rank is found by scanning, its boundary is deleted, and only the two ranks
beside it are looked up again.  Words are short, so scanning beats any heap, and each
word is encoded once per task.  The few very long ones link their parts and keep the ranks in a
heap, which merges in the same order.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.memo import Memo

NEVER = 1 << 60
LONG_WORD = 500


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the letters from
    U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordVocabulary:
    """A vocabulary of words: lower-cased, white space dropped, word ends marked."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(m): rank for rank, m in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**self.ids, **self.special}.items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.letters = dict(enumerate(byte_letters()))
        # Words recur with other capitals and beside other signs.
        self.word_ids = Memo(lambda word: tuple(self.merge(self.spell(word))))

    def spell(self, word: str) -> str:
        """A word in byte letters."""
        return word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)

    def merge(self, word: str) -> list[int]:
        """The ids of one word of byte letters."""
        parts, known = [*word[:-1], word[-1] + self.end], self.ranks.get
        if len(parts) > LONG_WORD:
            return [self.ids[p] for p in self.merge_linked(parts) if p in self.ids]
        ranks = [known(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NEVER:
            i = ranks.index(lowest)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = known((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = known((parts[i], parts[i + 1]), NEVER)
        return [self.ids[p] for p in parts if p in self.ids]

    def merge_linked(self, parts: list[str | None]) -> Iterator[str]:
        """The merged parts of a long word: lowest rank first, then the leftmost."""
        known, n = self.ranks.get, len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank, i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := known(pair)) is not None]
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if parts[i] is None or j == n or (parts[i], parts[j]) != pair:
                continue  # One of the two has been merged since.
            parts[i], parts[j], after[i] = pair[0] + pair[1], None, after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (rank := known(new := (parts[k], parts[after[k]]))) is not None:
                    heappush(heap, (rank, k, new))
        return filter(None, parts)

    def encode_plain(self, text: str) -> list[int]:
        """The ids of a text without special tokens."""
        # White space only separates words, so which kind it is makes no difference.
        normal = unicodedata.normalize("NFC", text)
        # Letter by letter: a final sigma has no form of its own here.
        lower = normal.lower() if "Σ" not in normal else "".join(c.lower() for c in normal)
        ids = []
        for word in self.words.findall(lower):
            ids += self.word_ids[word]
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a text; names of special tokens in it become their ids."""
        if not self.marks.search(text):
            return self.encode_plain(text)
        ids, at = [], 0
        for mark in self.marks.finditer(text):
            ids += self.encode_plain(text[at : mark.start()]) + [self.special[mark.group()]]
            at = mark.end()
        return ids + self.encode_plain(text[at:])

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, separated by spaces; ids without a token are left out."""
        known = self.tokens
        return " ".join([known[i] for i in ids if i in known])


def encode_decode(text: str | Column, vocabulary: str) -> Column:
    """A struct of ``ids`` (array of int) and ``decoded`` (string) for a text column.

    ``vocabulary`` is the path of a tokenizer file that every executor can read.  A null text
    counts as empty: no ids, and an empty string decoded.
    """
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordVocabulary(vocabulary)

        def chunk(word: str) -> tuple[bytes, str]:
            ids = known.encode(word)
            return array("i", ids).tobytes(), known.decode(ids)

        # No word and no composed letter reaches across white space.
        seen = Memo(chunk)
        for batch in batches:
            ids, offsets, decoded = [], [0], []
            for text in batch:
                found = [seen[w] for w in (text.as_py() or "").replace("\n", " ").split(" ")]
                ids.append(b"".join(i for i, _ in found))
                offsets.append(offsets[-1] + len(ids[-1]) // 4)
                decoded.append(" ".join(d for _, d in found if d))
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], fields=list(kind))

    return run(F.col(text) if isinstance(text, str) else text)
