"""Small document tables with the odd rows that real corpora hold."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, shard int, row int"
PROSE = ("the quick brown fox jumps over the lazy dog while seven wizards mix potions "
         "in a quiet tower near the old harbour and nobody asks why they do it").split()


def prose(start: int, n: int) -> str:
    """Made-up text: the same words in another order for every start."""
    return " ".join(PROSE[(start * 7 + i * (start % 5 + 1) + i * i // 9) % len(PROSE)] + str((start + i) % 11) for i in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """Nulls in every column, empty and blank texts, a very long text, copies,
    near copies, a repeated row, and columns named like results."""
    rows = [(i, prose(i, 30 + i % 9), "en" if i % 2 else "xx", f"s{i % 3}", 1, 2) for i in range(60)]
    base = prose(100, 200)
    rows += [(100, base, "en", "s0", None, 0), (101, base, None, None, 1, 0), (102, base.replace("tower", "Castle", 1), "en", "s1", 1, 0),
             (103, None, "en", "s1", 1, 0), (104, "", "en", "s1", 1, 0), (105, " \n\t ", None, "s2", 1, 0),
             (106, prose(3, 60_000), "en", "s2", 1, 0), (107, "Five!", "en", None, 1, 0), (108, "five!", "en", None, 1, 0),
             (109, "é ﬁ  double  spaces ▁ and 😀\n", "xx", "s0", 1, 0), (None, "no id here", "en", "s0", 1, 0)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
