"""Prefix token counts against the tokenizer run on every prefix."""

import os
import random

import pytest
from tokenizers import Tokenizer

from balancete.llm.token_counts import PrefixCounter, longest_prefix, token_counts, tokens_in_prefix

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def counter():
    with open(PATH, encoding="utf-8") as f:
        return PrefixCounter(f.read())


def check_all_prefixes(counter, library, text):
    table = counter.table(text)
    assert len(table) == len(text)
    for n in range(len(text) + 1):
        assert tokens_in_prefix(table, n) == len(library.encode(text[:n], add_special_tokens=False).ids), (text, n)


# Invented texts with odd white space, contractions, numerals and special strings.
@pytest.mark.parametrize("text", [
    "", " ", "  ", "\n\n", "Hello, world", "a  b", "a   b\n\n  c \n", "end  ", "\n\nWord", "x\n \ny", "tab\t\tq",
    "they'll we've it's 'tis 're'x ''s 'sa 'lla !'re", " 's 'll", "  'll go", "\n'll", "café naïve Straße ½ ² ٣ 一二",
    "\x1c\x1d a\x1fb", "a  b 　c d", "🙂🙂 👩‍👩‍👧 ok", "foo!<|endoftext|>bar", "foo  <|endoftext|>  bar", "<|endoftext|><|endoftext|> x",
    "<|endoft", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "--------------------------------  ======",
])
def test_every_prefix(counter, library, text):
    check_all_prefixes(counter, library, text)


def test_random_texts(counter, library):
    rng = random.Random(5)
    parts = ["the", " the", "  ", "\n", "'", "'s", "'ll", "re", "123", " 4", ".", "...", "é", "ß", "\t", " ", "Token", "ization", "<|endoftext|>", " ", "漢字"]
    for _ in range(300):
        check_all_prefixes(counter, library, "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))))


def test_documents(spark, library):
    texts = [None, "", "word " * 700, "one two", "one two", "x" * 30_000]
    rows = [(i if i else None, t, "other") for i, t in enumerate(texts)]
    out = token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), PATH, keep_tables=True).collect()
    assert [r["doc_id"] for r in out] == [r[0] for r in rows]
    for row, text in zip(out, texts):
        text = text or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 512)
        assert row["chars_within_limit"] == longest_prefix(row["prefix_tokens"], 512)
        if n > 512:
            assert len(library.encode(text[: row["chars_within_limit"]], add_special_tokens=False).ids) <= 512


def test_empty_table(spark):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
