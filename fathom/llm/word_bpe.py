"""Encode texts with a byte-pair vocabulary of whole words, and decode them again.

Distinct words go into a trie, whose depth-first order visits every prefix once.
The encoding of a prefix is that of a shorter one plus a last token, so a prefix
needs to keep only its last token: it is the one that ends the prefix and stands
next to the last token of what is left. All words that begin alike share this work.

The vocabulary's own rules for normalising texts and splitting them into words
come from its file through the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fathom.llm.shared import read_table
from fathom.session import ship_package

VOCABULARY = "word_bpe_49k.json"
#: Texts encoded together.
SLICE_ROWS = 200
#: Entries that a worker keeps of words and of token pairs before it starts anew.
CACHE_ENTRIES = 1_000_000
#: Longer words are not remembered.
CACHED_LETTERS = 64
#: White space at which texts can be cut without changing their encoding.
CHUNK = re.compile(r"[^ \t\n\r]+")
#: Texts of these characters only need lower case before they are split into words: the printable ones of Latin-1.
PLAIN = re.compile(r"[\t\n\r -~¡-ÿ]*")


class PrefixTrie:
    """Words as a trie in depth-first order: each with the length of the prefix it shares with the one before.

    It takes no more memory than the words, however long they are.
    """

    def __init__(self, words: Iterable[str]) -> None:
        self.words = sorted(set(words))

    def walk(self) -> Iterator[tuple[int, str]]:
        before = ""
        for word in self.words:
            shared = len(os.path.commonprefix((before, word)))
            yield shared, word
            before = word


class WordEncoder:
    """Byte-pair encoding of single words by their merge ranks."""

    def __init__(self, vocabulary: dict[str, int], merges: list, word_end: str) -> None:
        self.ids, self.word_end = vocabulary, word_end
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.endings = {token[k:] for token in vocabulary for k in range(len(token))}
        self.adjoining: dict[tuple[str, str], bool] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Join neighbours, best rank and then leftmost first, until no rule applies."""
        while ranked := [(self.ranks[pair], k) for k, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in self.ranks]:
            at = min(ranked)[1]
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        if token.endswith(self.word_end) and token != self.word_end:
            bare = token[: -len(self.word_end)]
            return [*bare[:-1], bare[-1] + self.word_end]
        return list(token)

    def adjoin(self, left: str, right: str) -> bool:
        """Whether the two tokens can stand side by side: merging their letters gives just these two."""
        pair = (left, right)
        if pair not in self.adjoining:
            if len(self.adjoining) >= CACHE_ENTRIES:
                self.adjoining.clear()
            self.adjoining[pair] = self.merge(self.symbols(left) + self.symbols(right)) == [left, right]
        return self.adjoining[pair]

    def last_token(self, word: str, n: int, path: list[str], end: str = "") -> str:
        """The last token of the first ``n`` letters, given those of all shorter prefixes. ``end`` marks a whole word."""
        tokens, length = [], 1
        while length <= n and (token := word[n - length : n] + end) in self.endings:
            if token in self.ids:
                tokens.append((length, token))
            length += 1
        for length, token in reversed(tokens):
            if length == n or self.adjoin(path[n - length], token):
                return token
        raise ValueError(f"no token of the vocabulary ends {word[max(0, n - 100) : n]!r}")

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The ids of each distinct word."""
        found, path = {}, [""]
        for shared, word in PrefixTrie(words).walk():
            del path[shared + 1 :]
            for n in range(len(path), len(word)):
                path.append(self.last_token(word, n, path))
            token = self.last_token(word, len(word), path, self.word_end)
            ids, at = [self.ids[token]], len(word) + len(self.word_end) - len(token)
            while at:
                ids.append(self.ids[path[at]])
                at -= len(path[at])
            found[word] = ids[::-1]
        return found


class TextEncoder:
    """Whole texts to ids. Words and stretches between white space are encoded once and remembered."""

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as stored:
            rules = json.load(stored)
        self.rules = Tokenizer.from_file(file)
        self.words = WordEncoder(rules["model"]["vocab"], rules["model"]["merges"], rules["model"]["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.pattern = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.known: dict[str, bytes] = {}

    def _cut(self, text: str) -> list[str]:
        """The words of a plain text, else its stretches between white space."""
        return self.pattern.findall(text.lower()) if PLAIN.fullmatch(text) and "<|" not in text else CHUNK.findall(text)

    def _split(self, stretch: str) -> list[str]:
        """Words and special tokens of a stretch, in the vocabulary's own letters.

        Printable ASCII needs none of the library's conversions but lower case.
        """
        if stretch.isascii() and stretch.isprintable() and "<|" not in stretch:
            return self.pattern.findall(stretch.lower())
        out = []
        for k, part in enumerate(self.cut.split(stretch)):
            out += [part] if k % 2 else [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        stretches = [self._cut(text) for text in texts]
        new = {s: self._split(s) for s in set(chain.from_iterable(stretches)).difference(self.known)}
        words = set(chain.from_iterable(new.values()))
        ids = {w: self.known[w] for w in words if w.isascii() and w in self.known}
        ids |= {w: pack("<I", i) for w, i in self.special.items()}
        ids |= {w: pack(f"<{len(found)}I", *found) for w, found in self.words.encode(words.difference(ids)).items()}
        self.known |= {s: b"".join(map(ids.__getitem__, found)) for s, found in new.items()}
        encoded = [b"".join(map(self.known.__getitem__, found)) for found in stretches]
        for long in (s for s in new if len(s) > CACHED_LETTERS):
            del self.known[long]
        if len(self.known) > CACHE_ENTRIES:
            self.known.clear()
        return encoded


_ENCODERS: dict[str, TextEncoder] = {}


def load_encoder(file: str) -> TextEncoder:
    """The encoder of a vocabulary file, once per worker process."""
    if file not in _ENCODERS:
        _ENCODERS[file] = TextEncoder(file)
    return _ENCODERS[file]


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``tokens``: the ids of the whole text as little-endian unsigned 32-bit numbers.

    Other columns must not be named tokens. Null, empty and blank texts give no
    ids. Every executor must be able to read the vocabulary file.
    """
    return _replace(docs, text_col, "tokens", "binary", lambda texts: load_encoder(vocabulary).encode([t or "" for t in texts]))


def decode_texts(encoded: DataFrame, vocabulary: str, token_col: str = "tokens") -> DataFrame:
    """Replace the ids by ``decoded``: the vocabulary's tokens with a space between each two, special ones included.

    No ids, or null, give an empty text. An id that the vocabulary lacks is left out.
    """

    def decode(tokens: list[bytes | None]) -> list[str]:
        rules = load_encoder(vocabulary).rules
        names = _TOKENS.setdefault(vocabulary, {i: t for t, i in rules.get_vocab(with_added_tokens=True).items()})
        return [" ".join(names[i] for i in np.frombuffer(t or b"", dtype="<u4").tolist() if i in names) for t in tokens]

    return _replace(encoded, token_col, "decoded", "string", decode)


_TOKENS: dict[str, dict[int, str]] = {}


def _replace(df: DataFrame, old: str, new: str, kind: str, convert) -> DataFrame:
    """A table whose first columns pass through Arrow unchanged and whose column ``old`` becomes ``new``."""
    ship_package(df.sparkSession)
    rest = [c for c in df.columns if c != old]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                changed = pa.array(convert(part.column(len(rest)).to_pylist()), pa.binary() if kind == "binary" else pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[: len(rest)], changed], names=[*rest, new])

    layout = df.select(rest).schema.add(new, kind)
    return df.select(*rest, old).mapInArrow(run, layout)


def document_encodings(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary)
    encoded = encoded.select("doc_id", "tokens", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"))
    return decode_texts(encoded, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
