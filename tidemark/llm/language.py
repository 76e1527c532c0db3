"""Language identification by cross-parsing against suffix automata.

Each language has a word list, the words that most of its documents hold, and the
automaton of all substrings of that list. A text is cut greedily into the longest
phrases that occur in a list; the language that needs the fewest phrases wins. Missing transitions are
filled in as "end the phrase and start again", which makes the parse one table
lookup per character, done for many stretches of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.corpus import held_out, table, text_slices

UNDETERMINED = "und"
#: Symbols that stand for no letter, for the end of a stretch and for letters in no word list.
_GAP, _PAD, _FOREIGN = range(3)
_OWN = 60
_SHARED = 32
_STRETCH = 256
_PHRASE = 1 << 30
#: Added to a text's letters when its phrases are set against them, so that short texts don't stand out.
_FEW_LETTERS = 50
#: Letters that belong together: two Chinese characters or kana, or up to 24 letters of another script.
_WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]{1,2}|[\p{L}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]{1,24}"


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def _symbol_table(sample: np.ndarray) -> np.ndarray:
    """Symbol of every code point: frequent letters have their own, others share one by block."""
    points, n = np.unique(sample, return_counts=True)
    seen = _letters()[points]
    points, n = points[seen], n[seen]
    frequent = points[np.argsort(-n, kind="stable")[:_OWN]]
    group = _OWN + (np.arange(0x110000) >> 7) % _SHARED
    group[frequent] = np.arange(len(frequent))
    used = np.unique(group[points])
    number = np.full(_OWN + _SHARED, _FOREIGN, np.uint8)
    number[used] = _FOREIGN + 1 + np.arange(len(used))
    return np.where(_letters(), number[group], np.uint8(_GAP))


def _symbols(points: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Letters as symbol numbers, each run of other characters as one gap."""
    symbol = table[points]
    keep = symbol != _GAP
    keep[1:] |= symbol[:-1] != _GAP
    return symbol[keep]


def _suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the minimal automaton of all substrings; state 0 starts."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = step[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(step)
                step.append(dict(step[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
        last = new
    return step


def _parse_table(automaton: list[dict[int, int]], base: int, width: int) -> np.ndarray:
    """Next row offset for each state and each of ``width`` symbols, marked where a phrase ends."""
    restart = np.full(width, base | _PHRASE, np.int32)
    for symbol, target in automaton[0].items():
        restart[symbol] = (base + target * width) | _PHRASE
    out = np.tile(restart, (len(automaton), 1))
    for state, step in enumerate(automaton):
        for symbol, target in step.items():
            out[state, symbol] = base + target * width
        out[state, _PAD] = base + state * width
    return out.ravel()


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    symbols: np.ndarray
    roots: np.ndarray
    steps: np.ndarray
    phrase_bits: float

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases needed per text and language, and the letters of each text."""
        parts = [_symbols(_code_points(text), self.symbols) for text in texts]
        letters = np.array([np.count_nonzero(part) for part in parts])
        stretches = np.array([-(-len(part) // _STRETCH) for part in parts])
        lanes = np.full((int(stretches.sum()), _STRETCH), _PAD, np.uint8)
        first = np.concatenate(([0], np.cumsum(stretches)))
        flat = lanes.ravel()
        for at, part in zip(first, parts):
            flat[at * _STRETCH : at * _STRETCH + len(part)] = part
        state = np.repeat(self.roots[:, None], len(lanes), axis=1)
        ended = np.ones(state.shape, np.int32)
        for column in np.ascontiguousarray(lanes.T):
            after = self.steps[state + column]
            ended += after >> 30
            state = after & (_PHRASE - 1)
        total = np.concatenate((np.zeros((len(self.roots), 1), np.int64), np.cumsum(ended, axis=1)), axis=1)
        return (total[:, first[1:]] - total[:, first[:-1]]).T, letters

    def predict(self, texts: list[str]) -> pd.DataFrame:
        counts, letters = self.phrases(texts)
        weight = np.exp2(-self.phrase_bits * (counts - counts.min(axis=1, keepdims=True)))
        best = counts.argmin(axis=1)
        names = np.array(self.languages, object)[best]
        return pd.DataFrame(
            {
                "lang": np.where(letters > 0, names, UNDETERMINED),
                "score": np.where(letters > 0, 1 / weight.sum(axis=1), 0.0),
                "rate": counts.min(axis=1) / (letters + _FEW_LETTERS),
            }
        )


def fit_language(docs: DataFrame, words_per_language: int = 6_000) -> LanguageModel:
    """Learn from all texts of ``docs(doc_id, text, lang)``, held-out ids left out.

    Every word of every text is counted, once per document. A language's list holds
    the ``words_per_language`` words that are in most of its documents, so its
    automaton doesn't grow with the corpus. Longer runs of letters count as several
    words, and so do texts in scripts without spaces.
    """
    usable = docs.filter(~held_out("doc_id") & F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))
    counts = usable.select("lang", F.explode(found).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    rows = counts.withColumn("place", place).filter(F.col("place") <= words_per_language)
    words: dict[str, list[str]] = {}
    for row in rows.orderBy("lang", "place").collect():
        words.setdefault(row["lang"], []).append(row["word"])
    joined = {lang: _code_points(" ".join(["", *listed, ""])) for lang, listed in words.items()}
    symbols = _symbol_table(np.concatenate([np.zeros(0, np.uint32), *joined.values()]))
    width = max(int(symbols.max()), _FOREIGN) + 1
    if not joined:
        steps = _parse_table([{}], 0, width)
        return LanguageModel([UNDETERMINED], symbols, np.zeros(1, np.int32), steps, 1.0)
    roots, tables, size = [], [], 0
    for points in joined.values():
        roots.append(size)
        tables.append(_parse_table(_suffix_automaton(_symbols(points, symbols).tolist()), size, width))
        size += len(tables[-1])
    if size >= _PHRASE:
        raise ValueError("the word lists are too large; lower words_per_language")
    bits = float(np.log2(max(map(len, joined.values()))))
    return LanguageModel(list(joined), symbols, np.array(roots, np.int32), np.concatenate(tables), bits)


def language_of(model: LanguageModel, text: str | Column) -> Column:
    """Struct (lang, score, rate): the language that parses a text into fewest phrases.

    ``rate`` is the number of these by letter. A null text or one without letters
    is ``und`` with score 0; ties go to the language that sorts first.
    """
    shipped = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rate double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shipped.value.predict(part) for part in text_slices(batch)]
            yield pd.concat(found, ignore_index=True) if found else pd.DataFrame({"lang": [], "score": [], "rate": []})

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = table(spark, data_dir, "documents")
    found = language_of(fit_language(docs), "text")
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def keep_identified(docs: DataFrame, share: float = 0.9995, margin: float = 1.25) -> DataFrame:
    """The documents of ``docs(doc_id, text, lang)`` that are written in a learned language.

    Documents without a letter go, and so do those that need more phrases for
    their letters than texts of any learned language: over ``margin`` times as many
    as ``share`` of all labelled documents keep to. Random letters, encoded data and
    other languages are told by that. Without labelled documents, letters are all
    that counts.
    """
    found = language_of(fit_language(docs), "text")
    labelled = docs.filter(~held_out("doc_id") & F.col("lang").isNotNull() & F.col("text").isNotNull())
    rates = labelled.select(F.round(found["rate"], 3).alias("rate"))
    usual = rates.agg(F.percentile("rate", share)).first()[0]
    fluent = F.lit(True) if usual is None else found["rate"] <= margin * usual
    return docs.filter((found["lang"] != UNDETERMINED) & fluent)
