import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row string, block string"


def _words(rng, count):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(count))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: copies, near copies, a shared passage, NULLs, an empty
    and a blank text, one long text, and letters of several bytes."""
    rng = random.Random(3)
    base, shared = _words(rng, 120), _words(rng, 40)
    texts = [base, base, base.replace(" ", "  ", 3), base + " end", base[4:], _words(rng, 90) + " " + shared, shared + " " + _words(rng, 70),
             None, "", " \n\t", "One", "one", "é ß 漢字 Ünïcode", _words(rng, 6000), base.upper(), _words(rng, 19), shared + "\n" + shared]
    return [(3 * i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 5 else None, len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The documents, with further columns whose names operators use themselves."""
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
