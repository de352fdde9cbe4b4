"""Token counts against the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import random

from shelfspark.llm.token_counts import count_tokens, load_tokenizer, tokenizer_file, whole_tokens

PIECES = ["the", "The", "HOUSE", "house", "don't", "'s", "'stop", "we'll", "naïve", "NAÏVE", "é", "́", "ß", "İ", "ΟΔΟΣ", "σ",
          "123", "4", "½", "…", "!!!", "?", "-", "--", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>x", "<|", "|>",
          "😀", "👩‍👩‍👧", "中文字", "한국어", "한", "antidisestablishmentarianism", "</w>", "x</w>", "\x00",
          "\x1c", "\x85", "\xa0", " ", "​", "﻿", "a_b", "foo.bar(baz)", "q" * 70, "\U0001d5d4"]
SPACES = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x0c", "", "", ""]


def test_counts_equal_those_of_the_tokenizer(spark):
    r = random.Random(8)
    texts = [None, "", " ", "\n", "word", "x" * 50_000, "the house " * 300_000]
    texts += ["".join(r.choice(PIECES) + r.choice(SPACES) for _ in range(r.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(chr(r.choice([r.randrange(32, 0x250), r.randrange(0x300, 0x3000), r.randrange(0x1F300, 0x1F700)]))
                      for _ in range(r.randint(1, 40))) for _ in range(3000)]
    texts += [texts[10]] * 3
    tokenizer = load_tokenizer(tokenizer_file())
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
            for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    assert sorted(map(tuple, count_tokens(frame.repartition(5), tokenizer_file()).collect())) == want
    assert count_tokens(frame.limit(0), tokenizer_file()).collect() == []


def test_most_vocabulary_strings_are_whole_tokens():
    whole = whole_tokens(tokenizer_file())
    assert len(whole) > 30_000 and {"the", "house", "ü"} <= set(whole)
