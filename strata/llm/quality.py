"""Quality rules: repetition counts, and divergence from a language's usual text.

Ordinary text of a language has a stable mix of character classes and of common words.
A document is compared with the mixes of every language found in the corpus by
Jensen-Shannon distance; one that is far from all of them is boilerplate, shouting, a
table dump or noise.  Everything is a column expression, evaluated row by row, so neither
a long document nor a hot source moves any data.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import unused

# Sets spelled out character by character match several times faster than ranges.
SPACE = r"[ \t\n\x0B\f\r]"
PLAIN = f"[{ascii_lowercase}{SPACE[1:-1]}]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Character classes besides white space and lower-case letters, and what belongs to none.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "stop": r".,;:!?'\"()\-"}


@dataclass(frozen=True)
class LanguageMix:
    """Usual shares of character classes, and of common words among all words, in a language."""

    lang: str
    classes: tuple[float, ...]
    words: dict[str, float]


@dataclass(frozen=True)
class Limits:
    """Largest distances (0 to 1) that pass, and the lengths from which they are judged."""

    class_distance: float = 0.185
    word_distance: float = 0.38
    min_chars: int = 600
    min_words: int = 150


def _measured(docs: DataFrame, text: str) -> tuple[DataFrame, dict[str, Column]]:
    """Add the arrays that the measures share; return them with the measures."""
    body, parts, words, rest, lines = unused(docs, "body", "parts", "words", "rest", "lines")
    out = (
        docs.withColumn(body, F.coalesce(F.col(text), F.lit("")))
        .withColumn(parts, F.split(body, SPACE))
        .withColumn(words, F.array_remove(parts, ""))
        .withColumn(rest, F.regexp_replace(F.regexp_replace(body, PLAIN, ""), r"[\p{Ll}\p{Lo}\p{M}]+", ""))
        .withColumn(lines, F.filter(F.split(body, "\n"), lambda x: x.rlike(SPACE.replace("[", "[^"))))
    )
    # Lengths take a pass over the text each, so they are stored before they are shared.
    (lengths,) = unused(out, "lengths")
    counted = [
        F.length(body),
        F.size(parts) - 1,
        F.length(rest),
        F.size(words),
        F.length(F.regexp_replace(rest, SYMBOLS.replace("[", "[^") + "+", "")),
        F.size(lines) - F.size(F.array_distinct(lines)),
        *(F.length(F.regexp_replace(rest, f"[^{c}]+", "")) for c in CLASSES.values()),
    ]
    out = out.withColumn(lengths, F.array(*counted))
    chars, white, left, n, symbols, repeats, *named = (F.get(lengths, i) for i in range(len(counted)))
    return out, {
        "words": F.col(words),
        "n_words": n.cast("long"),
        "chars": chars,
        "word_chars": (chars - white).cast("long"),
        "n_symbols": symbols.cast("long"),
        "n_dup_lines": repeats.cast("long"),
        "classes": [white, chars - left - white, *named, left - reduce(Column.__add__, named)],
    }


def language_mixes(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    top_words: int = 40,
    max_word_length: int = 6,
) -> list[LanguageMix]:
    """Each language's mix, fitted on all documents that name their language.

    None is left out, so that a language with few documents in a large table has a mix too.
    The share of a character class is its median over documents, so that junk in the
    corpus does not shift it.  Common words are its ``top_words`` most frequent lower-case words of at most
    ``max_word_length`` letters (ties: alphabetical).  A few rows per language reach the
    caller.  Documents without a language or text do not count.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    measured, m = _measured(known, "text")
    share = lambda i: F.when(m["chars"] > 0, m["classes"][i] / m["chars"])
    usual = [F.percentile_approx(share(i), 0.5).alias(f"c{i}") for i in range(len(CLASSES) + 3)]
    totals = measured.groupBy("lang").agg(F.sum(m["n_words"]).alias("n"), *usual).collect()
    counted = (
        known.select("lang", F.explode(F.split("text", SPACE)).alias("word"))
        .where((F.length("word") <= max_word_length) & F.col("word").rlike(r"^[\p{Ll}\p{Lo}]+$"))
        .groupBy("lang", "word")
        .count()
    )
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top_words)
    common: dict[str, dict[str, int]] = {}
    for r in top.collect():
        common.setdefault(r["lang"], {})[r["word"]] = r["count"]
    mixes = []
    for t in sorted(totals, key=lambda r: r["lang"]):
        if t["n"]:
            classes = [t[f"c{i}"] for i in range(len(usual))]
            words = {w: c / t["n"] for w, c in sorted(common.get(t["lang"], {}).items())}
            mixes.append(LanguageMix(t["lang"], tuple(c / sum(classes) for c in classes), words))
    return mixes


def _term(p: Column, q: Column | float) -> Column:
    """One bin's part of twice the Jensen-Shannon divergence, in bits."""
    q = q if isinstance(q, Column) else F.lit(float(q))
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return part(p) + part(q)


def _distance(twice: Column) -> Column:
    return F.sqrt(F.greatest(twice / 2, F.lit(0.0)))


def judge(
    docs: DataFrame,
    mixes: list[LanguageMix],
    text: str = "text",
    out: str = "quality",
    limits: Limits = Limits(),
) -> DataFrame:
    """Add a struct column ``out`` with the counts, distances and verdict of each document.

    Its fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed`` (under ten words, or over a fifth of them in repeated five-word
    windows), ``lang`` (the nearest mix), ``class_distance`` and ``word_distance`` to it,
    and ``kept``: not ``base_failed`` and within both limits.  A distance is null, and not
    judged, below its minimum length.  Null text counts as empty and fails.  Without mixes
    only the base rules decide.  A column that already has
    the name ``out`` is replaced; all others stay.
    """
    columns = [c for c in docs.columns if c.lower() != out.lower()]
    measured, m = _measured(docs, text)
    words, n = m["words"], m["n_words"].cast("int")
    hashes, pairs, places, common, kinds, firsts, terms = unused(
        measured, "hashes", "pairs", "places", "common", "kinds", "firsts", "terms"
    )

    # Windows found more than once are equal neighbours after sorting (hash, place) pairs.
    # Common words are counted as runs of their sorted occurrences.  Each step reads the
    # arrays of the one before only, so that large arrays are copied as seldom as possible.
    window = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS)))
    windows = F.transform(F.sequence(F.lit(0), n - WINDOW_WORDS), window)
    vocabulary = sorted({w for x in mixes for w in x.words})
    step = {hashes: F.when(n > WINDOW_WORDS, windows).otherwise(F.array().cast("array<long>"))}
    if vocabulary:
        step[common] = F.sort_array(F.filter(words, lambda w: w.isin(vocabulary)))
    measured = measured.withColumns(step)

    pair = lambda h, i: F.struct(h.alias("h"), i.alias("i"))
    repeats_any = F.size(F.array_distinct(hashes)) < F.size(hashes)
    step = {pairs: F.when(repeats_any, F.sort_array(F.transform(hashes, pair)))}
    if vocabulary:
        step[kinds] = F.array_distinct(common)
    measured = measured.withColumns(step)

    beside = lambda i: F.get(F.col(pairs), i)["h"]
    again = F.filter(pairs, lambda p, i: (p["h"] == beside(i - 1)) | (p["h"] == beside(i + 1)))
    step = {places: F.sort_array(F.transform(again, lambda p: p["i"]))}
    if vocabulary:
        step[firsts] = F.transform(kinds, lambda k: F.array_position(F.col(common), k).cast("int"))
    measured = measured.withColumns(step)

    fresh = lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(F.col(places), i + 1) - p, F.lit(WINDOW_WORDS)))
    repeated = F.coalesce(F.aggregate(F.transform(places, fresh), F.lit(0), lambda a, x: a + x), F.lit(0))
    if vocabulary:
        # One constant, so that the plan stays small however many languages there are.
        usual = json.dumps({w: [x.words.get(w, 0.0) for x in mixes] for w in vocabulary})
        shares = F.from_json(F.lit(usual), "map<string,array<double>>")
        end = lambda i: F.coalesce(F.get(F.col(firsts), i + 1), F.size(common) + 1)
        term = lambda k, i: F.struct(
            ((end(i) - F.get(F.col(firsts), i)) / n).alias("p"), F.element_at(shares, k).alias("q")
        )
        measured = measured.withColumn(terms, F.transform(kinds, term))

    # The nearest language is the one whose common words cover most of the text.
    nearest, best, repeats = unused(measured, "nearest", "best", "repeats")
    if vocabulary:
        cover = lambda i: F.aggregate(terms, F.lit(0.0), lambda a, t: a + F.least(t["p"], F.get(t["q"], i)))
        each = F.sequence(F.lit(0), F.lit(len(mixes) - 1))
        covers = F.transform(each, lambda i: F.struct(cover(i).alias("c"), (-i).alias("i")))
        measured = measured.withColumn(nearest, -F.array_max(covers)["i"])
        of = lambda values: F.get(F.array(*(F.lit(float(v)) for v in values)), F.col(nearest))
        by_class = (_term(m["classes"][k] / m["chars"], of(x.classes[k] for x in mixes)) for k in range(len(CLASSES) + 3))
        known = of(math.fsum(x.words.values()) for x in mixes)
        share = lambda t: F.get(t["q"], F.col(nearest))
        by_word = F.aggregate(terms, known, lambda a, t: a + _term(t["p"], share(t)) - share(t))
        by_word += _term(1 - F.size(common) / n, 1 - known)
        distances = F.struct(
            F.get(F.array(*(F.lit(x.lang) for x in mixes)), F.col(nearest)).alias("lang"),
            F.when(m["chars"] >= limits.min_chars, _distance(reduce(Column.__add__, by_class))).alias("c"),
            F.when(n >= limits.min_words, _distance(by_word)).alias("w"),
        )
    else:
        distances = F.lit(None).cast("struct<lang:string,c:double,w:double>")
    measured = measured.withColumn(best, distances).withColumn(repeats, repeated.cast("long"))
    near = F.col(best)
    within = lambda distance, limit: F.coalesce(distance <= limit, F.lit(True))
    failed = (m["n_words"] < 10) | (100 * F.col(repeats) > 20 * m["n_words"])
    verdict = F.struct(
        *(m[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines")),
        F.col(repeats).alias("n_repeat_words"),
        failed.alias("base_failed"),
        near["lang"].alias("lang"),
        near["c"].alias("class_distance"),
        near["w"].alias("word_distance"),
        (
            ~failed & within(near["c"], limits.class_distance) & within(near["w"], limits.word_distance)
        ).alias("kept"),
    )
    # A generator keeps later filters on the verdict from evaluating it a second time.
    return measured.select(*(F.col(f"`{c}`") for c in columns), F.explode(F.array(verdict)).alias(out))
