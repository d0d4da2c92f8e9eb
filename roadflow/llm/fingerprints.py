"""Text fingerprints by consistent weighted sampling.

A text is a set of words weighted by their counts: a word that stands there
three times gives three draws, for its first, second and third occurrence. The
draws are dealt into as many ranges as a fingerprint has samples, and the least
draw of each range is its sample. Two texts share a sample with a probability
equal to their generalised Jaccard similarity: the sum of the smaller weights
over that of the larger.

A short text leaves ranges empty. Such a range draws all words again for itself,
so every sample counts, however few words there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The standard error of a likeness is then at most 0.045.
SAMPLES = 128


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _draws(words: Column) -> Column:
    """An odd number for each occurrence of each word, from the words' sorted hashes."""

    def numbered(starts: Column) -> Column:
        def occurrences(start: Column, i: Column) -> Column:
            last = F.coalesce(F.get(starts, i + 1), F.size(words)) - start - 1
            return F.transform(F.sequence(F.lit(0), last), lambda n: F.xxhash64(F.get(words, start), n).bitwiseOR(F.lit(1)))

        return F.flatten(F.transform(starts, occurrences))

    first = F.transform(words, lambda word, i: F.when(~F.get(words, i - 1).eqNullSafe(word), i))
    return _with(F.array_compact(first), numbered)


def _samples(draws: Column, samples: int) -> Column:
    """The least draw of each range; the ranges' even lower bounds are sorted in among the draws."""
    bounds = F.array(*[F.lit(((i << 64) // samples - (1 << 63)) & ~1) for i in range(samples)])
    odd = lambda x: x.bitwiseAND(F.lit(1)) == 1

    def least(line: Column) -> Column:
        places = F.array_compact(F.transform(line, lambda x, i: F.when(~odd(x), i)))
        again = lambda i: F.array_min(F.transform(draws, lambda x: F.xxhash64(x, i)))
        return F.transform(places, lambda place, i: F.when(odd(F.get(line, place + 1)), F.get(line, place + 1)).otherwise(again(i)))

    return _with(F.sort_array(F.concat(draws, bounds)), least)


def fingerprint(text: Column, samples: int = SAMPLES) -> Column:
    """A text's fingerprint: eight hexadecimal digits per sample.

    Equal texts have equal ones. Null texts and texts without words share one that no
    other text has.
    """
    words = F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), r"[ \t-\r]+"), lambda word: word != "")
    found = _with(F.sort_array(F.transform(words, lambda word: F.xxhash64(word))), _draws)
    digits = lambda x: F.lpad(F.hex(F.coalesce(x, F.lit(-1)).bitwiseAND(F.lit((1 << 32) - 1))), 8, "0")
    return F.lower(F.array_join(F.transform(_with(found, lambda draws: _samples(draws, samples)), digits), ""))


def fingerprints(rows: DataFrame, texts: list[str], samples: int = SAMPLES) -> DataFrame:
    """The rows with the fingerprint of each of the named text columns in place of the text.

    Repeated rows and all other columns stay as they are, and an empty table gives no rows.
    """
    return rows.withColumns({name: fingerprint(rows[name], samples) for name in texts})


def likeness(left: Column, right: Column, samples: int = SAMPLES) -> Column:
    """The share of equal samples in two fingerprints, an estimate of their texts' similarity from 0 to 1."""
    return sum((F.substring(left, 8 * i + 1, 8) == F.substring(right, 8 * i + 1, 8)).cast("int") for i in range(samples)) / float(samples)
