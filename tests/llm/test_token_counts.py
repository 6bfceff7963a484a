"""Token spans and their attribution to lines.  The texts and the small vocabulary are made up."""

import numpy as np

from warung.llm.token_counts import attribute, token_counts


def test_a_crossing_token_goes_to_the_section_with_most_of_it():
    counts, crossing = attribute(np.array([2, 5, 7, 10]), np.array([0, 3, 6, 10]))
    # Token 2-5 lies one byte in the first and two in the second section; 5-7 is a tie.
    assert counts.tolist() == [1, 2, 1] and crossing == 2


def test_counts_add_up_and_odd_texts_have_none(spark):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"\n\n": 257}
    texts = ["ab\nab é", "\n\n\n", "", None, "ab" * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = [r.c for r in df.select("id", token_counts(df, ranks).alias("c")).orderBy("id").collect()]
    assert [r.n_tokens for r in rows] == [6, 2, 0, 0, 5000]
    assert all(sum(r.sections) == r.n_tokens for r in rows)
    assert rows[0].sections == [2, 4]
    assert df.limit(0).select(token_counts(df, ranks)).count() == 0
