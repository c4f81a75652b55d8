"""Byte-pair encoding and decoding of whole texts with forced boundaries.

A merge can only join two symbols when the result is a token, so two neighbouring bytes that occur
together inside no token of the vocabulary always end up in different tokens. A text can be cut
between them and the fragments encoded independently.

In a text of plain Latin characters these are the places where white space, letters, digits and marks
meet. The vocabulary is searched for tokens that would span such a place; if there are none, the whole
text is cut there and its fragments go to a merge table in one call. Other texts are cut before white
space and then between all ASCII pairs that no token holds and where the tokenizer's own pattern ends a
word, and the tokenizer itself reads fragments that the worker hasn't seen before.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

# Unicode White_Space, which is what the tokenizers' patterns mean by \s
_SPACE = "\t-\r \x85\xa0  -     　"
_FRAGMENT = re.compile(f" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[ \n.,!])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Fragments a worker remembers before it starts anew; bounds its memory.
REMEMBERED = 100_000
#: Letters below this code point are the same in every version of Unicode and in normal form.
_LATIN_END = "\u0250"
_WORD_END = " "
#: What the pattern of byte-level vocabularies does: a word takes the space before it.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What the pattern of vocabularies with word ends does: each digit is a word, white space is dropped.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _of_kind(kind: str) -> str:
    """The plain characters whose Unicode category starts with one of `kind`."""
    return "".join(chr(c) for c in range(0x21, ord(_LATIN_END)) if unicodedata.category(chr(c))[0] in kind)


_LETTERS, _DIGITS, _MARKS = _of_kind("L").replace("\u0130", ""), _of_kind("N"), _of_kind("PS")
_NOT_PLAIN = re.compile(f"[^\t\n {re.escape(_LETTERS + _DIGITS + _MARKS)}]")
# Marks and digits as words of their own: a contraction, one digit, or a run of marks.
_APART = re.compile(f"[{re.escape(_MARKS + _DIGITS)}](?:(?<=')(?:[stmd]|re|ve|ll)|(?<![{_DIGITS}])[{re.escape(_MARKS)}]+|)")
_WORKERS: dict[int, "FragmentEncoder"] = {}


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; `folder` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class FragmentEncoder:
    """Encodes and decodes as `Tokenizer.encode(text, add_special_tokens=False)` and
    `Tokenizer.decode(ids, skip_special_tokens=False)` do, without truncation and padding."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(source)["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.forced = self._forced_pairs(model["vocab"])
        self.merges = self._merge_table(model)
        self.plain = self.merges is not None and self._ends_words_by_kind(json.loads(source))
        self.known: dict[str, bytes] = {}

    def _forced_pairs(self, vocabulary: dict[str, int]) -> set[str]:
        inside = set()
        for token in vocabulary:
            word = token.removesuffix(self.suffix) if self.suffix else token
            inside.update(word[i : i + 2] for i in range(len(word) - 1))
        special = set("".join(self.added))
        norm, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        chars = [chr(c) for c in range(0x21, 0x7F) if chr(c) not in special or chr(c).isalnum()]
        folded = {c: norm.normalize_str(c) if norm else c for c in chars}
        return {
            a + b
            for a in chars
            for b in chars
            if folded[a] + folded[b] not in inside and len(split.pre_tokenize_str(folded[a] + folded[b])) == 2
        }

    def _merge_table(self, model: dict) -> tiktoken.Encoding | None:
        """The vocabulary as byte strings whose ids are also the order of the merges, if they are; a word
        end is a zero byte, which merges first."""
        vocabulary, merged = model["vocab"], [self._merged_id(model, m) for m in model["merges"]]
        base = [i for t, i in vocabulary.items() if len(t.removesuffix(self.suffix) if self.suffix else t) == 1]
        if merged != sorted(merged) or max(base) > merged[0] or self.tokenizer.pre_tokenizer is None:
            return None
        byte_of = _byte_of_char()
        ranks = {}
        for token, i in vocabulary.items():
            ends = bool(self.suffix) and token.endswith(self.suffix)
            word = token.removesuffix(self.suffix) if ends else token
            if token not in self.added:
                ranks[bytes(byte_of[c] for c in word) + _WORD_END.encode() * ends] = i
        pattern = f"[^{_WORD_END}]+{_WORD_END}" if self.suffix else _BYTE_LEVEL
        return tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def _ends_words_by_kind(self, settings: dict) -> bool:
        """Whether plain texts can be cut wherever white space, letters, digits and marks meet: the tokenizer's
        pattern has a word end there, and no token spans one but for contractions."""
        byte_of = _byte_of_char()
        for token in settings["model"]["vocab"]:
            word = token.removesuffix(self.suffix) if self.suffix else token
            text = bytes(byte_of.get(c, 0) for c in word).decode("utf-8", "replace").removeprefix("" if self.suffix else " ")
            if token not in self.added and not _NOT_PLAIN.search(text) and len(_APART.sub(" \\g<0> ", text).split()) > 1:
                if not (self.suffix == "" and text.isdigit()):
                    return False
        split = settings["pre_tokenizer"]
        if self.suffix:
            return split.get("pretokenizers", [{}])[0].get("pattern") == {"Regex": _WORDS}
        return split["type"] == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and not self.tokenizer.normalizer

    @staticmethod
    def _merged_id(model: dict, pair: str | list[str]) -> int:
        return model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)]

    def _word(self, part: str) -> bytes | None:
        """The ids of a part that is one word of Latin letters and needs only the merge table."""
        word = part[1:] if part[0] == " " else part
        if not word.isalpha() or max(word) >= _LATIN_END:
            return None
        if self.suffix:
            word = word.lower()
            if not word.isalpha():  # a letter that folds to a letter and a mark
                return None
            part = word + _WORD_END
        return self.merges.encode_to_numpy(part, disallowed_special=()).tobytes()

    def _cut(self, fragment: str) -> list[str]:
        cuts = [i for i in range(1, len(fragment)) if fragment[i - 1 : i + 1] in self.forced]
        return [fragment[i:j] for i, j in zip([0, *cuts], [*cuts, len(fragment)], strict=True)]

    def _learn(self, fragments: set[str]) -> None:
        """Add the ids of fragments to those known."""
        rest = []
        for fragment in fragments:
            ids = self._word(fragment) if self.merges else None
            if ids is None:
                rest.append(fragment)
            else:
                self.known[fragment] = ids
        cut = {f: self._cut(f) for f in rest}
        whole = [f for f, parts in cut.items() if len(parts) == 1]
        self.known.update(zip(whole, self._encode_parts(whole), strict=True))
        if len(whole) < len(rest):
            parts = {p for f in rest for p in cut[f]}
            self._learn(parts.difference(self.known))
            self.known.update((f, b"".join([self.known[p] for p in cut[f]])) for f in rest)

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """The tokenizer's ids of each part. An added token always stands alone, so it can separate many
        parts in one call, which is much faster than a call for each."""
        if not self.added or any(t in p for p in parts for t in self.added if t[0] in p):
            found = self.tokenizer.encode_batch(parts, add_special_tokens=False)
            return [np.array(f.ids, dtype="<u4").tobytes() for f in found]
        separator, own = next(iter(self.added.items()))
        out = []
        for at in range(0, len(parts), 2000):
            some = parts[at : at + 2000]
            ids = np.array(self.tokenizer.encode(separator.join(some), add_special_tokens=False).ids, dtype="<u4")
            ends = np.append(np.flatnonzero(ids == own), len(ids)).tolist()
            data, start = ids.tobytes(), 0
            for end in ends:
                out.append(data[4 * start : 4 * end])
                start = end + 1
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        found = [self._encode_plain(t) for t in texts]
        others = iter(self._encode_fragments([t for t, ids in zip(texts, found, strict=True) if ids is None]))
        return [next(others) if ids is None else ids for ids in found]

    def _encode_plain(self, text: str) -> bytes | None:
        """The ids of a text of plain Latin characters, or None for others."""
        if not self.plain or _NOT_PLAIN.search(text) or any(t in text for t in self.added):
            return None
        if self.suffix:
            text = _APART.sub(" \\g<0> ", text.lower().replace("\n", " ").replace("\t", " ")) + _WORD_END
        return self.merges.encode_to_numpy(text, disallowed_special=()).tobytes()

    def _encode_fragments(self, texts: list[str]) -> list[bytes]:
        split = [_FRAGMENT.findall(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = set().union(*split)
        self._learn(new)
        return [b"".join([self.known[f] for f in fragments]) for fragments in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids as `encode` gives them. A tokenizer without a decoder separates its tokens
        by spaces; a byte-level one joins their bytes."""
        tokens = [self.tokens[i] for i in memoryview(ids).cast("I")]
        if self.tokenizer.decoder is None:
            return " ".join(tokens)
        return self.tokenizer.decoder.decode(tokens)


def encoder(source: str) -> FragmentEncoder:
    """This worker's encoder for a tokenizer file's content, made on first use."""
    key = hash(source)
    if key not in _WORKERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _WORKERS[key] = FragmentEncoder(source)
    return _WORKERS[key]


def shared_tokenizer(spark: SparkSession, name: str, folder: str | None = None):
    """A tokenizer file broadcast to the executors, which need no copy of it. Its size is that of the
    file, a few megabytes."""
    return spark.sparkContext.broadcast(tokenizer_json(name, folder))


def text_batches(batch: pa.RecordBatch, rows: int = 128) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of a batch with the texts of its last column; a null text is empty."""
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        yield part, [t or "" for t in part.column(part.num_columns - 1).to_pylist()]


def encode(documents: DataFrame, tokenizer: str, folder: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) per row: the whole text's token ids as little-endian unsigned 32-bit
    integers, and the text they decode to. A null text is empty and has no ids. Rows are handled
    one by one, so repeated rows give repeated results; other columns are not read."""
    shared = shared_tokenizer(documents.sparkSession, tokenizer, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for part, texts in text_batches(batch):
                ids = own.encode(texts)
                decoded = [own.decode(i) for i in ids]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    return documents.select(doc_id, text).toDF("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema[doc_id].dataType.simpleString()}, ids binary, decoded string")
