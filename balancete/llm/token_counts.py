"""Exact token counts at every prefix of a text.

Byte-pair encoding has a useful property: the last token of each prefix is the
only vocabulary entry that ends there and that the encoder keeps apart from the
last token before it. Walking a text once with that rule gives the token count
of every prefix, so that "how many tokens are the first n characters" and "how
much of this text fits a budget" need no further encoding. The counts are kept
as one signed byte per character: the change from the prefix before.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# White space as the byte-level split pattern sees it; Python's own class also
# holds four control characters.
SPACE = "\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A lone space between two visible characters always starts a new piece.
BOUNDARY = re.compile(f"(?<=[^{SPACE}]) (?=[^{SPACE}])")
SPACE_RUN_WITH_BLANK = re.compile(f" [{SPACE}]|[{SPACE}] ")
# Where cutting a text can change how the part before the cut is split.
CUT_CHANGES_SPLIT = re.compile(f"'|[{SPACE}][{SPACE}]")
RUN = re.compile(f"[{SPACE}]+")

PUNCTUATION = string.punctuation.replace("'", "")

MAX_CACHED_WORDS = 300_000
MAX_CACHED_PIECES = 800_000
MAX_CACHED_PAIRS = 500_000
MAX_CACHED_BEGINNINGS = 100_000
# Beginnings of words are kept at every so many bytes, up to a length.
SHARED_STEP, LONGEST_SHARED = 4, 16


def _byte_letters() -> list[str]:
    """The printable stand-in for each byte value: itself if visible, else the next free letter from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def _steps_between(counts: list[int]) -> bytes:
    return array("b", map(sub, counts[1:], counts)).tobytes()


class _Cache(dict):
    """A dictionary that works out missing values and starts afresh when it is full."""

    def __init__(self, make, most: int):
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


class PrefixCounter:
    """Token counts of all prefixes of a text for one byte-level BPE tokenizer."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary = frozenset(self.tokenizer.get_vocab(with_added_tokens=False))
        self.longest = max(map(len, self.vocabulary))
        self.letters = _byte_letters()
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.apart = _Cache(self._stay_apart, MAX_CACHED_PAIRS)
        self.beginnings = _Cache(self._walk, MAX_CACHED_BEGINNINGS)
        self.pieces = _Cache(lambda piece: _steps_between([0, *self._piece(piece)]), MAX_CACHED_PIECES)
        self.spaced = _Cache(self._word, MAX_CACHED_WORDS)

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        return [t.value for t in self.tokenizer.model.tokenize(pair[0] + pair[1])] == [t for t in pair if t]

    def _walk(self, text: str) -> tuple[list[str], list[int]]:
        """Last token and token count of every prefix; words that begin alike share the walk over their beginning."""
        vocabulary, apart = self.vocabulary, self.apart
        begun = (len(text) - 1) // SHARED_STEP * SHARED_STEP
        if 0 < begun <= LONGEST_SHARED:
            last, counts = self.beginnings[text[:begun]]
            last, counts = last.copy(), counts.copy()
        else:
            begun, last, counts = 0, [""], [0]
        token = last[-1]
        for end in range(begun, len(text)):
            # exactly one token can end here: most often the one before, longer by this letter
            token += text[end]
            start = end + 1 - len(token)
            if not (token in vocabulary and apart[last[start], token]):
                for start in range(end, max(-1, end - self.longest), -1):
                    token = text[start : end + 1]
                    if token in vocabulary and apart[last[start], token]:
                        break
            last.append(token)
            counts.append(counts[start] + 1)
        return last, counts

    def _piece(self, piece: str) -> list[int]:
        """Counts after each character of a piece that the tokenizer never splits before encoding."""
        data = piece.encode()
        counts = self._walk("".join(map(self.letters.__getitem__, data)))[1]
        if len(data) == len(piece):
            return counts[1:]
        return [n for n, after in zip(counts[1:], [*data[1:], 0]) if after & 0xC0 != 0x80]

    def _word(self, word: str) -> bytes:
        """Steps of a word and the blank before it; letters with punctuation after them need no splitting."""
        letters = word.rstrip(PUNCTUATION)
        if letters.isalpha():
            return self.pieces[" " + letters] + self.pieces[word[len(letters) :]]
        return self._steps(" " + word)

    def _split(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _steps(self, text: str) -> bytes:
        """Change of the count at each character of a text without special tokens."""
        pieces = self._split(text)
        if not CUT_CHANGES_SPLIT.search(text):
            return b"".join(map(self.pieces.__getitem__, pieces))
        counts, base, skip = [0], 0, 0
        for piece, following in zip(pieces, [*pieces[1:], ""]):
            whole = upto = self._piece(piece)
            if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():
                # a contraction cut short is an apostrophe and letters
                upto = [sum(self._piece(p)[-1] for p in self._split(piece[:n])) for n in range(1, len(piece))] + whole[-1:]
            ahead = following[:1] if following and RUN.match(following) and RUN.fullmatch(piece) else ""
            if ahead:
                # the last blank before a word goes with the word, unless the text is cut there
                upto = self._piece(piece + ahead)
            counts += [base + n for n in upto[skip:]]
            base += whole[-1]
            skip = len(ahead)
        return _steps_between(counts)

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        first, *rest = BOUNDARY.split(text) if SPACE_RUN_WITH_BLANK.search(text) else text.split(" ")
        return b"".join([self._steps(first), *map(self.spaced.__getitem__, rest)])

    def table(self, text: str) -> bytes:
        """One signed byte per character: how the token count changes from the prefix before."""
        if self.special is None or not (found := list(self.special.finditer(text))):
            return self._plain(text)
        out, at = [], 0
        for m in found:
            # until its last character, a special token is ordinary text that follows the text before it
            cut = self._plain(text[at : m.end() - 1])
            before = int(np.frombuffer(self._plain(text[at : m.start()]), np.int8).sum(dtype=np.int64))
            out += [cut, np.int8(before + 1 - np.frombuffer(cut, np.int8).sum(dtype=np.int64)).tobytes()]
            at = m.end()
        return b"".join([*out, self._plain(text[at:])])


def tokens_in_prefix(table: bytes, n_chars: int) -> int:
    """Token count of the first ``n_chars`` characters."""
    return int(np.frombuffer(table, np.int8)[:n_chars].sum(dtype=np.int64))


def longest_prefix(table: bytes, budget: int) -> int:
    """Length in characters of the longest prefix that has at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(table, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text", keep_tables: bool = False
) -> DataFrame:
    """Per document: size in bytes, tokens of the whole text, and how much of it fits ``limit`` tokens.

    Returns the id, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``chars_within_limit``
    (the longest prefix of at most ``limit`` tokens); with ``keep_tables`` also
    ``prefix_tokens``, the table that ``tokens_in_prefix`` and ``longest_prefix``
    answer from. A NULL text counts as empty; repeated rows and NULL ids are
    returned as they come; other columns are not read. The tokenizer file (a few
    MB) is read once and broadcast.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": f.read()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        if "counter" not in known:  # a worker keeps it, and the words it has seen, for its next tasks
            known["counter"] = PrefixCounter(known["tokenizer"])
        counter = known["counter"]
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                table = counter.table(text)
                total = tokens_in_prefix(table, len(table))
                fits = len(table) if total <= limit else longest_prefix(table, limit)
                rows.append((len(text.encode()), total, total > limit, fits, table if keep_tables else None))
            columns = list(zip(*rows)) if rows else [[]] * 5
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()]
            arrays = [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))]
            yield pa.RecordBatch.from_arrays(arrays[: 6 if keep_tables else 5], names=names)

    wanted = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    names = [id_col, "n_bytes", "n_tokens", "over_limit", "chars_within_limit", *["prefix_tokens"] * keep_tables]
    schema = f"`{id_col}` {dict(wanted.dtypes)[id_col]}, n_bytes long, n_tokens long, over_limit boolean, chars_within_limit long" + ", prefix_tokens binary" * keep_tables
    return wanted.mapInArrow(count, schema)
