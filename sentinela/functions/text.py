"""Column expressions for text: accent folding, term normalization, tokenizers
and stop-word filtering.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation (or, for the array lambdas, inside the
JVM) on every executor; no Python runs per row.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six characters that count as whitespace in tokens and log lines:
# space, tab, line feed, carriage return, form feed and vertical tab.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\u000B]"

# Runs of ASCII letters and the ASCII apostrophe; the letter tokenizers.
LETTER_RUN = "[a-zA-Z']"

NON_ASCII = "[^\\x00-\\x7F]"


@functools.lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Non-ASCII characters whose canonical decomposition keeps one ASCII
    character, and that character.

    Folding is "decompose (NFD), then delete everything outside ASCII".  A
    character either decomposes to exactly one ASCII character plus marks, or
    contributes nothing, so a one-to-one ``translate`` followed by deleting the
    remaining non-ASCII characters gives the same result without a Python UDF.
    The table is generated from the running Python's Unicode database.
    """
    source, target = [], []
    for code in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= code <= 0xDFFF:
            continue
        decomposed = unicodedata.normalize("NFD", chr(code))
        kept = [c for c in decomposed if ord(c) < 0x80]
        if kept:
            source.append(chr(code))
            target.append(kept[0])
    return "".join(source), "".join(target)


def fold_accents(col: Column | str) -> Column:
    """NFD, then every non-ASCII character deleted; case kept, NULL stays NULL.

    ``Ação`` -> ``Acao``, ``Straße`` -> ``Strae``; a no-break space vanishes and
    joins its neighbours; text already in decomposed form folds the same way.
    """
    source, target = _fold_table()
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.translate(c, source, target), NON_ASCII, "")


def normalize_term(col: Column | str) -> Column:
    """Word-list line preparation: fold accents, lower-case, delete every
    space (U+0020, inner ones too); tabs and punctuation stay."""
    return F.replace(F.lower(fold_accents(col)), F.lit(" "), F.lit(""))


def whitespace_tokens(col: Column | str) -> Column:
    """Lower-cased tokens split at every single whitespace character.

    Trailing whitespace is dropped first, so leading and inner empty tokens
    stay while trailing ones do not; ``''`` gives ``['']``, and NULL or
    all-whitespace text gives an empty list.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(F.lower(c), WHITESPACE_CLASS + "+\\z", "")
    return (
        F.when(c.isNull(), F.array().cast("array<string>"))
        .when(F.length(c) == 0, F.array(F.lit("")))
        .when(~c.rlike("[^ \\t\\n\\r\\f\\u000B]"), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1))
    )


def letter_tokens(col: Column | str, min_length: int = 1) -> Column:
    """Maximal runs of A-Z, a-z and ``'`` in text order, case kept.

    Runs shorter than ``min_length`` are dropped.  A greedy ``{n,}`` over the
    character class matches exactly the maximal runs of at least ``n``
    characters.  NULL text gives an empty list.
    """
    c = F.col(col) if isinstance(col, str) else col
    quantifier = "+" if min_length <= 1 else "{%d,}" % min_length
    tokens = F.regexp_extract_all(c, F.lit(LETTER_RUN + quantifier), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def without_words(tokens: Column | str, words: Iterable[str] | DataFrame, ignore_case: bool = True) -> Column:
    """Drop listed words from a token array, keeping order and repeats.

    With ``ignore_case`` a token is dropped when its lower-case form equals the
    lower-case form of a listed word.  The list is inlined as an ``IN`` set,
    which the optimizer turns into a hash-set probe.  A list too long for that
    comes as a table and is not applied here but by
    ``operators.lookup.drop_listed``, once each token is a row.
    """
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    if isinstance(words, DataFrame):
        return t
    if ignore_case:
        listed = sorted({w.lower() for w in words if w is not None})
    else:
        listed = sorted({w for w in words if w is not None})
    if not listed:
        return t
    literals = [F.lit(w) for w in listed]
    if ignore_case:
        return F.filter(t, lambda x: ~F.lower(x).isin(*literals))
    return F.filter(t, lambda x: ~x.isin(*literals))


def clean_label(col: Column | str) -> Column:
    """Category labels compared without padding or case (accents kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(" ")))


def counted(values: Column) -> Column:
    """``value, n`` for each distinct element of an array, ascending.

    Counting inside the row needs no shuffle.  The array is sorted, and each
    value's run ends where the next one starts.
    """

    def let(value: Column, body) -> Column:
        # Evaluates ``value`` once, however often ``body`` uses it.
        return F.element_at(F.transform(F.array(value), body), 1)

    def runs(s: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(s) - 1, F.lit(0)))
        starts = F.filter(places, lambda i: (F.size(s) > 0) & ((i == 0) | ~F.get(s, i).eqNullSafe(F.get(s, i - 1))))
        return let(
            starts,
            lambda at: F.transform(
                at,
                lambda p, j: F.struct(
                    F.get(s, p).alias("value"), (F.coalesce(F.get(at, j + 1), F.size(s)) - p).cast("bigint").alias("n")
                ),
            ),
        )

    return let(F.sort_array(values), runs)
