"""Word-piece token counts in one pass over each word, without building the pieces.

The vocabulary is a trie.  Where no longer piece fits, greedy longest match would emit some
pieces and go on with what is left of the text read so far.  How many pieces, and the trie
node of the rest, depend on the node alone, so both are computed once per node.  Counting
then never looks at a character twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.memo import Memo

# A run of letters and digits, or any other visible character by itself.
WORD = re.compile(r"[^\W_]+|[^\w\s]|_")
START, INSIDE, NOWHERE = 0, 1, -1


class PieceCounter:
    """Counts the greedy longest-match pieces of single words.

    ``first`` holds the pieces that may begin a word, ``later`` those that may continue one.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        ends = [False, False]
        for root, pieces in ((START, first), (INSIDE, later)):
            for piece in filter(None, pieces):
                node = root
                for letter in piece:
                    node = self.next[node].setdefault(letter, len(self.next))
                    if node == len(self.next):
                        self.next.append({})
                        ends.append(False)
                ends[node] = True
        # Emitted pieces and the node of the rest, from the roots outwards.
        self.popped, self.rest = [0] * len(self.next), [NOWHERE] * len(self.next)
        layer = [START, INSIDE]
        while layer:
            below = []
            for parent in layer:
                for letter, node in self.next[parent].items():
                    below.append(node)
                    if ends[node]:
                        self.popped[node], self.rest[node] = 1, INSIDE
                        continue
                    count, at = self.popped[parent], self.rest[parent]
                    while at != NOWHERE and letter not in self.next[at]:
                        count, at = count + self.popped[at], self.rest[at]
                    if at != NOWHERE:
                        self.popped[node], self.rest[node] = count, self.next[at][letter]
            layer = below

    def count(self, word: str) -> int:
        """The number of pieces of a word, or 0 if they cannot cover it."""
        count, node = 0, START
        for letter in word:
            while letter not in self.next[node]:
                count, node = count + self.popped[node], self.rest[node]
                if node == NOWHERE:
                    return 0
            node = self.next[node][letter]
        while node != INSIDE:
            count, node = count + self.popped[node], self.rest[node]
            if node == NOWHERE:
                return 0
        return count


def from_model(path: str) -> PieceCounter:
    """A counter over the pieces of a sentence-piece model; its word mark tells the first ones."""
    model = SentencePieceProcessor(model_file=path)
    kept = (i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    pieces = [model.id_to_piece(i) for i in kept]
    return PieceCounter((p[1:] for p in pieces if p[0] == "▁"), (p for p in pieces if p[0] != "▁"))


def token_counts(text: str | Column, counter: PieceCounter) -> Column:
    """A struct of ``n_words``, ``n_tokens`` and ``n_unknown`` for a text column.

    Words are runs of letters and digits, and single other characters.  A word that the
    pieces cannot cover is one unknown token.  A null or empty text has none of either.
    """
    kind = pa.struct([("n_words", pa.int64()), ("n_tokens", pa.int64()), ("n_unknown", pa.int64())])

    def measure(chunk: str) -> tuple[int, int, int]:
        counts = [counter.count(w) for w in WORD.findall(chunk)]
        unknown = counts.count(0)
        return len(counts), sum(counts) + unknown, unknown

    @F.arrow_udf("struct<n_words:long,n_tokens:long,n_unknown:long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = Memo(measure)
        for batch in batches:
            rows = []
            for text in batch:
                found = [seen[chunk] for chunk in (text.as_py() or "").split()]
                words, tokens, unknown = map(sum, zip(*found)) if found else (0, 0, 0)
                rows.append({"n_words": words, "n_tokens": tokens, "n_unknown": unknown})
            yield pa.array(rows, kind)

    return run(F.col(text) if isinstance(text, str) else text)
