"""Language identification by multilingual mixture inference.

A language is a distribution over byte n-grams, learned from labelled texts.
A document is read as a mixture of languages: expectation-maximisation
estimates the proportions that make its n-grams likeliest.  Languages join
the document's set while the gain in likelihood is worth their penalty, and
the one with the largest proportion is the prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arclake.llm.batches import keep_and_fill, keep_rows, map_columns
from arclake.llm.grams import gram_codes
from arclake.sources.tables import load

GRAM_BYTES = 4
GRAM_BITS = 16
#: Labelled texts that a language is learned from, at most about.
TEXTS_PER_LANGUAGE = 3000
#: Log-likelihood that each further language must gain, per log of the
#: number of n-grams.  Neighbouring n-grams overlap, so it exceeds one half.
PENALTY = 4.0
STEPS = 12
UNDETERMINED = "und"

_NO_LETTERS = bytes(32 if b < 128 and not chr(b).isalpha() else b for b in range(256))


def has_letters(text: str | None) -> bool:
    """Whether a text has a letter; number signs such as ½ or Ⅷ are none."""
    return any(map(str.isalpha, text or ""))


def _codes(text: str) -> np.ndarray:
    """N-grams of the lower-cased text, other ASCII characters as spaces."""
    data = text.lower().encode("utf-8", "surrogatepass").translate(_NO_LETTERS)
    return gram_codes(b"  " + b" ".join(data.split()) + b"  ", GRAM_BYTES, GRAM_BITS)


@dataclass
class LanguageModel:
    """``ratio[l, g]``: likelihood of n-gram g in language l, relative to the
    language where it is likeliest."""

    languages: list[str]
    ratio: np.ndarray

    def proportions(self, text: str | None) -> dict[str, float]:
        """The chosen languages with their proportions of the text; none if it
        has no letters (or nothing was learned)."""
        if not self.languages or not has_letters(text):
            return {}
        likely = self.ratio[:, _codes(text)]
        count = likely.shape[1]
        weight, _ = _mixture(likely)
        order = np.argsort(-weight, kind="stable")
        singles = np.log(likely[order[:2]]).sum(axis=1)
        order[:2] = order[:2][np.argsort(-singles, kind="stable")]
        chosen, best = order[:1], singles.max()
        shares = np.ones(1)
        for size in range(2, len(order) + 1):
            shares_now, value = _mixture(likely[order[:size]])
            if value - best < PENALTY * np.log(count):
                break
            chosen, shares, best = order[:size], shares_now, value
        return {self.languages[i]: float(s) for i, s in zip(chosen, shares)}

    def predict(self, text: str | None) -> tuple[str, float]:
        """Main language and its proportion; equal ones by name."""
        found = self.proportions(text)
        if not found:
            return UNDETERMINED, 0.0
        lang = min(found, key=lambda name: (-found[name], name))
        return lang, min(1.0, found[lang])


def _mixture(likely: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions by expectation-maximisation, and their log-likelihood."""
    weight = np.full(len(likely), 1 / len(likely), dtype=np.float32)
    for _ in range(STEPS):
        weight = weight * (likely @ (1 / (weight @ likely))) / likely.shape[1]
    return weight, float(np.log(weight @ likely).sum(dtype=np.float64))


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id, text, lang``, rows without text or label aside.

    A hashed sample of about ``texts_per_language`` texts bounds the work for
    each language; the n-grams are counted by the tasks.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 1 << GRAM_BITS), np.float32))
    languages = sorted(sizes)
    shares = F.create_map(*(F.lit(x) for n in languages for x in (n, min(2**31, 2**31 * texts_per_language // sizes[n]))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < shares[F.col("lang")])

    def start():
        def count(langs, texts):
            out = ([], [], [])
            for lang in set(langs):
                total = np.zeros(1 << GRAM_BITS, np.int64)
                for own, text in zip(langs, texts):
                    if own == lang:
                        total += np.bincount(_codes(text), minlength=1 << GRAM_BITS)
                grams = np.flatnonzero(total)
                for column, values in zip(out, ([lang] * len(grams), grams.tolist(), total[grams].tolist())):
                    column.extend(values)
            return out

        return count

    counted = map_columns(chosen, ["lang", "text"], {"lang": "string", "gram": "long", "n": "long"}, start, rows=4096)
    counts = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    # At most one row per language and n-gram comes back.
    found = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts[[languages.index(x) for x in found["lang"]], found["gram"].to_numpy(int)] += found["n"].to_numpy(float)
    chance = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, (chance / chance.max(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document: the main language and
    its proportion.  Texts that are null or have no letters are ``und``, 0."""

    def start():
        return lambda ids, texts: (ids, *zip(*(model.predict(t) for t in texts)))

    return map_columns(docs, ["doc_id", "text"], {"doc_id": "long", "lang_pred": "string", "score": "double"}, start)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told, with their main language
    where ``lang`` is null.  If the model has learned no language, all that
    have letters, as they are."""
    if not model.languages:
        return keep_rows(docs, "text", lambda: lambda texts: [has_letters(t) for t in texts])

    def start():
        return lambda texts: [None if (lang := model.predict(t)[0]) == UNDETERMINED else lang for t in texts]

    return keep_and_fill(docs, "text", "lang", start)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is set aside for testing, by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def language_job(spark, tables_dir: str) -> DataFrame:
    """Languages of ``documents``, learned from three quarters of its labels."""
    docs = load(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out(4, 2)))
    return identify_languages(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
