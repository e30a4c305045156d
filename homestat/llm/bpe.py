"""Byte-pair encoding of whole texts, long ones in parallel pieces.

A long text is cut into pieces that are encoded as separate rows on any
machine. Neighbouring results are then joined like a tree, half to half.
Around each join a window of the text is encoded again and grown until it
reaches a word start that the right half has found as well; from there on both
agree on every token, so the joined result equals encoding the text at once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.tables import in_slices, read_table

PIECE_CHARS = 32_768
FIRST_WINDOW = 64
WORD_START = np.uint32(1 << 31)  # marks the first token of a word
TOKENIZER_FILE = "byte_bpe_50k.json"


# How a byte-level tokenizer splits text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: itself if printable, else the next free one from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """A byte-level BPE tokenizer, read from its JSON definition, that can join encoded halves of a text."""

    def __init__(self, definition: str):
        parts, symbols = json.loads(definition), _byte_symbols()
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in added}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)
        sizes = {i: len(token) for token, i in ranks.items()} | {i: len(t.encode()) for t, i in added.items()}
        self.byte_length = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
        self.decimal = [str(i) for i in range(len(self.byte_length))]
        self.margin = max([1, *(len(t.encode()) for t in added)])
        self.added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.words = regex.compile(WORDS)

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def decode(self, ids: list[int]) -> str:
        return self.encoding.decode(ids)

    def encode_marked(self, text: str) -> np.ndarray:
        """Token ids with WORD_START set on the first token of each word."""
        ids = np.array(self.encode(text), np.uint32)
        parts = self.added.split(text) if self.added else [text]
        words = [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words.findall(part))]
        word_ends = np.cumsum([len(w.encode()) for w in words])
        token_ends = np.cumsum(self.byte_length[ids])
        ids[np.searchsorted(token_ends, np.concatenate(([0], word_ends[:-1])), "right")] |= WORD_START
        return ids

    def _word_starts(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token index and byte position of each word start."""
        ends = np.cumsum(self.byte_length[ids & ~WORD_START])
        at = np.flatnonzero(ids & WORD_START)
        return at, np.concatenate(([0], ends))[at]

    def join(self, left: tuple[bytes, np.ndarray], right: tuple[bytes, np.ndarray]) -> tuple[bytes, np.ndarray]:
        """Text and marked ids of two neighbouring halves as those of the whole."""
        (a, a_ids), (b, b_ids) = left, right
        text = a + b
        if not a or not b:
            return text, np.concatenate((a_ids, b_ids))
        # Only the end of the left half can change with what follows. The last word start well before
        # the cut may lie in a run of spaces that the cut interrupts, so the one before it is final.
        index, position = self._word_starts(a_ids)
        last = max(np.searchsorted(position, len(a) - self.margin, "right") - 2, 0)
        keep, start = index[last], position[last]
        b_index, b_position = self._word_starts(b_ids)
        width = FIRST_WINDOW
        while True:
            end = len(a) + width
            while end < len(text) and text[end] & 0xC0 == 0x80:  # inside a character
                end += 1
            window = self.encode_marked(text[start:end].decode())
            if end >= len(text):
                return text, np.concatenate((a_ids[:keep], window))
            w_index, w_position = self._word_starts(window)
            w_position = w_position + start - len(a)
            final = np.searchsorted(w_position, end - len(a) - self.margin, "right") - 1
            _, i, j = np.intersect1d(w_position[:max(final, 0)], b_position, return_indices=True)
            if len(i):
                return text, np.concatenate((a_ids[:keep], window[:w_index[i[0]]], b_ids[b_index[j[0]]:]))
            width *= 2

    def join_all(self, halves: list[tuple[bytes, np.ndarray]]) -> np.ndarray:
        while len(halves) > 1:
            halves = [self.join(*halves[i:i + 2]) if i + 1 < len(halves) else halves[i] for i in range(0, len(halves), 2)]
        return halves[0][1] & ~WORD_START


_codecs: dict[str, Codec] = {}


def _codec(definition: str) -> Codec:
    """The codec of a tokenizer definition, built once per Python process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(definition)
    return _codecs[key]


def token_ids(codec: Codec, ids: list[int]) -> tuple:
    """The token ids themselves."""
    return len(ids), np.asarray(ids, np.int32)


def round_trip_digests(codec: Codec, ids: list[int]) -> tuple:
    """Token count, SHA-256 of the decimal ids joined by commas, and SHA-256 of the decoded text."""
    listed = ",".join(map(codec.decimal.__getitem__, ids))
    return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()


IDS = "n_tokens long, ids array<int>"
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def encode_texts(docs: DataFrame, tokenizer_file: str, columns: str = IDS,
                 describe: Callable[[Codec, list[int]], tuple] = token_ids, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text, any other columns) with a byte-level BPE tokenizer.

    Returns doc_id and what ``describe`` makes of the token ids, as declared
    in ``columns``. The ids equal those of encoding the whole text at once.
    A NULL text counts as empty and has no tokens. The tokenizer file is read
    here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    names = ["doc_id", *[c.split()[0] for c in columns.split(", ")]]
    schema = f"doc_id long, {columns}"

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(definition.value)
        for batch in in_slices(batches):
            rows = [(i, *describe(codec, codec.encode(t))) for i, t in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(rows, columns=names)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(definition.value)
        for batch in in_slices(batches):
            yield batch.assign(ids=[codec.encode_marked(t).tobytes() for t in batch["text"]])

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        codec, group = _codec(definition.value), group.sort_values("pos")
        ids = codec.join_all([(t.encode(), np.frombuffer(i, np.uint32)) for t, i in zip(group["text"], group["ids"])])
        return pd.DataFrame([(group["doc_id"].iloc[0], *describe(codec, ids.tolist()))], columns=names)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= piece_chars).mapInPandas(whole, schema)
    long = texts.where(F.length("text") > piece_chars).withColumn("row", F.monotonically_increasing_id())
    cut = long.select(
        "row", "doc_id",
        F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{piece_chars}}}"), F.lit(0))).alias("pos", "text"))
    encoded = cut.repartition("row", "pos").mapInPandas(pieces, "row long, doc_id long, pos int, text string, ids binary")
    return short.unionByName(encoded.groupBy("row").applyInPandas(joined, schema))


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_texts(read_table(spark, root, "documents"), path, DIGESTS, round_trip_digests)
