"""Counts the tokens of texts for a tokenizer that ends its words with a mark.

Most words of ordinary text are tokens of their own. Which ones is proven once
per job, before any text is read: every string of the vocabulary is split and
merged by the tokenizer itself, and those that come out as one token are kept.
Texts are then split at white space; a word among the proven ones counts as one
token, and only the others are split further and merged. Words are merged
independently of their neighbours, so the sum is the count for the whole text.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tillroll.llm.texts import TextFunction, column, map_texts

#: Counts of so many different words are remembered by one task; then it starts anew.
REMEMBERED = 200_000


def whole_words(tokenizer: Tokenizer) -> frozenset[str]:
    """The words, as the tokenizer normalises them, that it encodes as a single token."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    found = set()
    for text in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False):
        word = text.strip(" ")
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(word)
        if word and " " not in word and len(pieces) == 1 and len(tokenizer.model.tokenize(pieces[0][0])) == 1:
            found.add(word)
    return frozenset(found)


def load(path: str) -> Tokenizer:
    """Read a tokenizer file; refuse one that joins words across white space."""
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        raise ValueError(f"{path}: words are not split before they are merged")
    pieces = [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str("a\n\n b"))]
    if pieces != ["a", "b"]:
        raise ValueError(f"{path}: white space is part of the tokens, so words can't be counted one by one")
    return tokenizer


@lru_cache(maxsize=2)
def _restored(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def counter(definition: str, whole: frozenset[str]) -> TextFunction:
    """A function from UTF-8 texts to their numbers of tokens."""
    tokenizer = _restored(definition)
    normalised, split, merged = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    known = dict.fromkeys(whole, 1)

    def count(text: str) -> int:
        if any(token in text for token in added):
            return len(tokenizer.encode(text, add_special_tokens=False))
        total = 0
        for word in normalised(text).split(" "):
            n = known.get(word)
            if n is None:
                if len(known) > len(whole) + REMEMBERED:
                    known.clear()
                    known.update(dict.fromkeys(whole, 1))
                n = known[word] = sum(len(merged(piece)) for piece, _ in split(word))
            total += n
        return total

    return lambda texts: [[0 if text is None else count(text.decode("utf-8", "replace")) for text in texts]]


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text", keep: Iterable[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's text.

    Counts are those of the tokenizer's library without begin and end tokens;
    strings of special tokens inside a text count as that library reads them.
    Null and empty texts have 0 of both. Rows stay as they are, repeated ones
    included; an empty table gives an empty one; columns named like the new
    ones are replaced. Bytes that are not UTF-8 count as replacement characters.
    """
    tokenizer = load(str(Path(tokenizer_file)))
    definition, whole = tokenizer.to_str(), whole_words(tokenizer)
    sized = df.withColumn("_n_bytes", F.coalesce(F.octet_length(column(text)), F.lit(0)).cast("long"))
    names = [c for c in (df.columns if keep is None else keep) if c.lower() != "n_bytes"]
    made = [T.StructField("n_tokens", T.LongType())]
    return map_texts(sized, text, lambda: counter(definition, whole), made, [*names, "_n_bytes"]).withColumnRenamed("_n_bytes", "n_bytes")
