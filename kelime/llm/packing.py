"""Packing documents into fixed windows of tokens, neighbours first.

Documents are split into shards of lexically close texts, wherever they are
stored.  Each shard keeps a BM25 inverted index of the pieces that do not fill a
window of their own; a seed piece retrieves its best unused neighbours, which
fill up its window.  The neighbour that no longer fits is cut, and its rest
returns to the index.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelime.llm.tables import let, words_of

WINDOW = 1024
#: Documents that a shard's index holds at a time.
SHARD = 2048
K1, B = 1.2, 0.75
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def encoder(folder: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text under the byte-level vocabulary in ``folder``.

    The rank file holds the vocabulary of ``byte_bpe_50k.json`` and gives the
    same ids several times faster; texts that spell out a special token, which
    ranks do not have, go to the full tokenizer.
    """
    import tiktoken
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = [t.content for t in full.get_added_tokens_decoder().values()]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if any(s in text for s in special):
            return np.array(full.encode(text, add_special_tokens=False).ids, "<u4")
        return fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)
    return encode


class Index:
    """BM25 inverted index over the unused pieces of one shard."""

    def __init__(self, texts: list[str]):
        counts = [Counter(t.split()) for t in texts]
        lengths = np.array([c.total() for c in counts], float)
        norm = K1 * (1 - B + B * lengths / max(1.0, lengths.mean() if len(texts) else 1.0))
        found_in = Counter(chain.from_iterable(counts))
        number = {term: i for i, term in enumerate(found_in)}
        holders = np.fromiter(found_in.values(), np.int64, len(found_in))
        # All (piece, term) pairs, by piece for the queries and by term for the postings.
        terms = np.fromiter(map(number.__getitem__, chain.from_iterable(counts)), np.int64)
        tf = np.fromiter(chain.from_iterable(c.values() for c in counts), float)
        pieces = np.repeat(np.arange(len(texts)), [len(c) for c in counts])
        rarity = np.log1p((len(texts) - holders + 0.5) / (holders + 0.5))
        weights = rarity[terms] * tf * (K1 + 1) / (tf + norm[pieces])
        # Postings and terms stay in one array each: most terms have one piece, and are never looked up.
        by_term = np.argsort(terms, kind="stable")
        self.postings, self.weights = pieces[by_term], weights[by_term]
        self.ends = np.cumsum(holders)
        self.starts = self.ends - holders
        # A term of one piece retrieves nothing.
        shared = holders[terms] > 1
        self.terms = terms[shared]
        self.of_piece = np.searchsorted(pieces[shared], np.arange(len(texts) + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> list[int]:
        """All unused pieces that share a term with the seed, best first."""
        terms = self.terms[self.of_piece[seed]:self.of_piece[seed + 1]]
        if not len(terms):
            return []
        lists = [slice(a, b) for a, b in zip(self.starts[terms].tolist(), self.ends[terms].tolist(), strict=True)]
        scores = np.bincount(np.concatenate([self.postings[s] for s in lists]),
                             np.concatenate([self.weights[s] for s in lists]), len(unused))
        found = np.flatnonzero((scores > 0) & unused)
        return found[np.argsort(-scores[found], kind="stable")].tolist()


def pack_shard(ids: list[np.ndarray], texts: list[str], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length); every token lies in exactly one piece.

    All but the last sequence are full.
    """
    begin = [0] * len(ids)
    for at, own in enumerate(ids):
        while len(own) - begin[at] >= window:
            yield [(at, begin[at], window)]
            begin[at] += window
    unused = np.array([len(own) > start for own, start in zip(ids, begin, strict=True)])
    # The index holds what is left to pack: the part of each text after its full windows.
    index = Index([t[len(t) * start // len(own):] for t, own, start in zip(texts, ids, begin, strict=True)])
    open_pieces, seed = [], 0
    room = window
    while unused.any():
        # The seed is the oldest unused piece; without lexical neighbours the next one follows.
        while not unused[seed]:
            seed += 1
        for at in [seed, *index.neighbours(seed, unused), None]:
            if at is None or not unused[at]:
                continue
            take = min(room, len(ids[at]) - begin[at])
            open_pieces.append((at, begin[at], take))
            begin[at] += take
            room -= take
            unused[at] = begin[at] < len(ids[at])
            if not room:
                yield open_pieces
                open_pieces, room = [], window
                break
    if open_pieces:
        yield open_pieces


def pack(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    A document's tokens are those of its whole text and one end mark, 0.
    Returns a row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset.  Null text counts as empty and gives the end mark
    alone.  Repeated rows are packed each for itself, further columns are
    ignored and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, sequence = encoder(tokenizer_dir), TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                part = batch.slice(at, SHARD)
                names, texts = part.column(0).to_pylist(), part.column(1).to_pylist()
                ids = [np.append(encode(t), np.uint32(END_OF_DOCUMENT)).astype("<u4") for t in texts]
                rows = []
                for pieces in pack_shard(ids, texts, window):
                    offset = 0
                    for doc, start, length in pieces:
                        crc = zlib.crc32(ids[doc][start:start + length].tobytes())
                        rows.append((names[doc], start, length, crc, len(ids[doc]), sequence, offset))
                        offset += length
                    sequence += 1
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                      [c.split()[0] for c in SCHEMA.split(", ")])

    text = F.coalesce("text", F.lit(""))
    # Smallest and largest word hash: texts with many words in common often agree on them.
    keys = let(F.transform(words_of(text), lambda word: F.xxhash64(word)),
               lambda h: F.struct(F.array_min(h).alias("low"), F.array_max(h).alias("high")))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), keys.alias("near"))
            .repartitionByRange("near", "doc_id").sortWithinPartitions("near", "doc_id")
            .select("doc_id", "text").mapInArrow(run, SCHEMA))
