import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, key int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls in every column, empty and long texts, repeated rows, and
    columns whose names the operators use themselves."""
    words = "one two three four five six seven eight nine ten eleven twelve".split()
    long = " ".join(words[k * k % 11] + str(k % 97) for k in range(30_000))
    plain = "A plain text about nothing, with some more words to read. It has two sentences and no junk at all."
    rows = [(1, plain, "en", "b", 9, "r", 1), (1, plain, "en", "b", 9, "r", 1), (2, plain + " End.", None, None, None, None, None),
            (None, plain, "en", "a", 1, None, 2), (None, None, None, None, None, None, None), (3, None, "en", "a", 0, "x", 3),
            (4, "", "en", "a", 0, "x", 3), (5, " \n\t ", "en", "c", 4, "x", 3), (6, long, "en", "c", 4, "x", 3),
            (7, "Ünïcode İΣ \U0001f600 \x00 <|endoftext|> \x1c\x85\xa0 é", "de", "c", 4, "x", 3), (8, "word", "en", "a", 4, "x", 3)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
