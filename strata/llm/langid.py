"""Language identification: Viterbi over per-word scores, with a penalty for switching.

A word's score for a language is the log-likelihood of its letter n-grams in texts of that
language.  Only languages that are written in the word's script are candidates.  The best
path over the words labels spans of a text that mixes languages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
GRAMS = (1, 2, 3)
LAST_LETTER = 0x323AF
BLOCK_WORDS = 1 << 16
UNKNOWN = "und"
FAR = -30.0

# First and last code point of the letters of each script.
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "armenian": ((0x530, 0x58F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF), (0x750, 0x77F)),
    "devanagari": ((0x900, 0x97F),),
    "thai": ((0xE00, 0xE7F),),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF)),
    "hangul": ((0xAC00, 0xD7AF),),
}


class Alphabet:
    """Lower-case form and script of every letter, as arrays over code points."""

    def __init__(self):
        letters = [chr(c) if chr(c).isalpha() else "" for c in range(LAST_LETTER + 1)]
        lower = (c.lower() for c in letters)
        self.fold = np.array([ord(x) if len(x) == 1 else ord(c or "\0") for c, x in zip(letters, lower)], np.uint64)
        self.script = np.full(LAST_LETTER + 1, len(SCRIPTS), np.uint8)
        for i, spans in enumerate(SCRIPTS.values()):
            for first, last in spans:
                self.script[first : last + 1] = i

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text's code points, and where each run of letters starts and ends."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(codes > LAST_LETTER, 0, codes)  # No letters lie beyond.
        edges = np.diff((self.fold[codes] > 0).astype(np.int8), prepend=0, append=0)
        return codes, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)

    def grams(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each length, the bucket of the n-gram that ends at each code point.

        All that is not a letter counts as one mark, so n-grams see the start of a word.
        """
        folded = self.fold[codes]
        mixed, out = np.zeros(len(codes), np.uint64), []
        for n in range(max(GRAMS)):
            before = np.zeros(len(codes), np.uint64)
            before[n:] = folded[: len(codes) - n]
            mixed = (mixed ^ before) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)
            if n + 1 in GRAMS:
                out.append((mixed >> np.uint64(40)).astype(np.int64) % BUCKETS)
        return out


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per n-gram bucket and language, and the languages of each script."""

    languages: tuple[str, ...]
    weights: np.ndarray  # buckets x languages
    scripts: np.ndarray  # scripts x languages: whether the language uses the script


def fit(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_documents: int = 6_000,
    least_documents: int = 500,
    seed: int = 11,
) -> LanguageModel:
    """Fit a model on about ``sample_documents`` random rows that have a text and a language.

    Of each language about ``least_documents`` are drawn at least, or all if it has no more.
    Each task counts its own part; only counts per language reach the caller.  Without such
    rows the model knows no language.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = dict(known.groupBy("lang").count().collect())
    total = sum(sizes.values())
    if total > sample_documents:
        share = {name: min(1.0, max(sample_documents / total, least_documents / n)) for name, n in sizes.items()}
        known = known.sampleBy("lang", share, seed)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        alphabet = Alphabet()
        found = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        letters = defaultdict(lambda: np.zeros(len(SCRIPTS) + 1, np.int64))
        for batch in batches:
            for body, name in zip(batch["text"], batch["lang"]):
                codes, _, _ = alphabet.words(body)
                inside = alphabet.fold[codes] > 0
                for buckets in alphabet.grams(codes):
                    found[name] += np.bincount(buckets[inside], minlength=BUCKETS)
                letters[name] += np.bincount(alphabet.script[codes[inside]], minlength=len(SCRIPTS) + 1)
        for name, counts in found.items():
            yield pd.DataFrame({"lang": [name], "counts": [counts.tobytes()], "letters": [letters[name].tolist()]})

    parts = known.repartition(16).mapInPandas(count, "lang string, counts binary, letters array<long>").collect()
    languages = tuple(sorted({p["lang"] for p in parts}))
    counts = np.zeros((BUCKETS, len(languages)))
    letters = np.zeros((len(SCRIPTS) + 1, len(languages)))
    for p in parts:
        i = languages.index(p["lang"])
        counts[:, i] += np.frombuffer(p["counts"], np.int64)
        letters[:, i] += p["letters"]
    shares = (counts + 0.5) / (counts.sum(axis=0) + 0.5 * BUCKETS)
    # A language uses a script that holds at least a hundredth of its letters.
    scripts = letters > 0.01 * letters.sum(axis=0)
    return LanguageModel(languages, np.log(shares).astype(np.float32), scripts)


def word_scores(
    model: LanguageModel, alphabet: Alphabet, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Words x languages: log-likelihoods less the word's best, and no less than ``FAR``.

    Languages that do not use a word's script get ``FAR``; a script that no language uses
    says nothing.
    """
    blocks = []
    for at in range(0, len(starts), BLOCK_WORDS):
        first, last = starts[at : at + BLOCK_WORDS], ends[at : at + BLOCK_WORDS]
        part = codes[first[0] : last[-1]]
        sums = sum(model.weights[b] for b in alphabet.grams(part))
        sums[alphabet.fold[part] == 0] = 0
        scores = np.add.reduceat(sums, first - first[0], axis=0)
        usable = model.scripts[alphabet.script[part[first - first[0]]]]
        scores = np.where(usable, scores, -np.inf)
        top = scores.max(axis=1, keepdims=True)
        blocks.append(np.where(np.isfinite(top), np.maximum(scores - np.where(np.isfinite(top), top, 0), FAR), 0))
    return np.concatenate(blocks)


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word that maximises the scores less ``penalty`` per switch.

    ``scores`` is words x languages.  Ties keep the language, and then prefer the first.
    """
    best = int(scores.sum(axis=0).argmax())
    # No stretch of words gains as much as one switch costs: then one language is best.
    gain = np.cumsum(scores - scores[:, [best]], axis=0)
    low = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    if (gain - low).max() <= penalty:
        return np.full(len(scores), best)
    rows = scores.tolist()
    total, back = rows[0], []
    for row in rows[1:]:
        top = max(total)
        leader, changed = total.index(top), top - penalty
        back.append([i if t >= changed else leader for i, t in enumerate(total)])
        total = [s + (t if t >= changed else changed) for s, t in zip(row, total)]
    path = [total.index(max(total))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def identify(text: str | Column, model: LanguageModel, penalty: float = 20.0) -> Column:
    """A struct of ``lang``, ``score`` and ``spans`` for a text column.

    ``lang`` is the language whose spans hold most letters (ties: alphabetical) and
    ``score`` their share of all letters.  ``spans`` lists ``start, end, lang`` in
    characters, from the first word of each stretch to the end of its last.  Words in a
    script that no language uses count for none of them; a text without others gets the first
    language, with score 0 and no span.  A text that is null or has no letter has language
    ``und``, score 0 and no span; so has every text if the model knows no language.
    """
    returns = "lang string, score double, spans array<struct<start:int,end:int,lang:string>>"

    def label(body: str | None, alphabet: Alphabet) -> dict:
        codes, starts, ends = alphabet.words(body or "")
        readable = model.scripts.any(axis=1)[alphabet.script[codes[starts]]]
        if not readable.any():
            known = len(starts) and model.languages
            return {"lang": model.languages[0] if known else UNKNOWN, "score": 0.0, "spans": []}
        path = best_path(word_scores(model, alphabet, codes, starts, ends), penalty)
        cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
        letters = np.bincount(path, weights=(ends - starts) * readable, minlength=len(model.languages))
        top = int(letters.argmax())
        return {
            "lang": model.languages[top],
            "score": float(letters[top] / (ends - starts).sum()),
            "spans": [
                {"start": int(starts[a]), "end": int(ends[b - 1]), "lang": model.languages[path[a]]}
                for a, b in zip(cuts, cuts[1:])
            ],
        }

    @F.arrow_udf(returns)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alphabet = Alphabet()
        kind = pa.struct(
            [
                ("lang", pa.string()),
                ("score", pa.float64()),
                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))),
            ]
        )
        for batch in batches:
            yield pa.array([label(x.as_py(), alphabet) for x in batch], kind)

    # Not deterministic for the planner: a later filter must not run it a second time.
    return run.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
