import os

import pytest


@pytest.fixture(scope="session")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def documents(spark):
    """Rows made up for the tests: copies, near copies, NULLs, white space, a long text, clashing column names."""
    base = " ".join(f"word{i}" for i in range(60))
    long = " ".join(str(i * i) for i in range(30_000))
    rows = [
        (1, base, "a"), (2, base.replace(" ", "\n"), "a"), (3, base + " end", "b"), (4, base.upper(), None),
        (5, None, "b"), (6, "", "a"), (7, " \t\n", None), (8, "one two", "b"), (9, "one  two", "b"),
        (10, long, "a"), (11, "don't  stop\n\n now 　 é😀 </s>", "c"), (12, "x" * 3000, "c"), (12, "x" * 3000, "c"),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr(
        "*", "'clash' as key", "1 as n", "'clash' as token", "0 as size", "'x' as label"
    )
