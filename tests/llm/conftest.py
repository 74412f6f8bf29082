"""Small made-up texts with odd rows: null, empty, blank, repeated and very long ones."""

import pytest
from pyspark.sql import functions as F

WORDS = ["the", "Tree", "river,", "stone.", "über", "naïve", "runs", "over", "hill", "x1"]


def text(seed: int, n: int) -> str:
    state, out = seed * 7919 + 13, []
    for i in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(state >> 8) % len(WORDS)] + str(state % 97) + ("\n" if i % 17 == 16 else ""))
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_docs(spark):
    long = text(3, 4000)
    near = text(5, 200).split(" ")
    near[100] = "changed"
    rows = [(1, text(1, 50), "b", 1), (2, text(1, 50), None, 1), (3, None, "a", None), (4, "", "a", 0), (5, " \t\n ", "b", 4),
            (6, long, "b", 9), (7, text(5, 200), "c", 3), (8, " ".join(near), "c", 3), (9, "two words", "c", 2),
            (10, "Two WORDS", "d", 2), (11, "a  b \n c\t", "é", 2), (12, "<|endoftext|> ends ▁ here ", "é", 2), (13, text(7, 30), "a", 5)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")
    # Further columns that share names with columns the operators make.
    return df.withColumn("part", F.lit(1)).withColumn("size", F.lit("x")).withColumn("words", F.lit(None).cast("int")).cache()
