"""Byte-pair encoding and decoding with forced boundaries.

A token never spans two bytes that stand side by side in no vocabulary entry, so
the text can be cut at every such pair before any merge is tried: at each space,
and inside words where no entry joins the two bytes. The fragments are encoded
independently and their ids concatenated; recurring strings between spaces come
from a bounded cache.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

CACHED_BYTES = 1 << 25
ENTRY_BYTES = 200  # what a cached string takes besides its characters
LONG_FRAGMENT = 200
PART_BYTES = 1 << 18
# Latin letters and marks, general punctuation and currency signs: all Unicode versions treat these alike.
FAMILIAR = regex.compile(r"[\u0000-\u036F\u1E00-\u1EFF\u2000-\u206F\u20A0-\u20BD]*+")
TOKENIZER_FILE = "word_bpe_49k.json"


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Bpe:
    """Encoder and decoder for a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        split, byte_level = spec["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or byte_level["type"] != "ByteLevel" or spec["decoder"]:
            raise ValueError("only lower-casing word-end byte-pair tokenizers without a decoder are supported")
        self.word = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.splitter = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), split["behavior"].lower(), split["invert"])
        ids, end = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.inner = np.array([ids[c] for c in letters])
        self.final = np.array([ids[c + end] for c in letters])

        self.joined = np.zeros((256, 256), bool)
        for token in ids:
            inside = [byte_of[c] for c in token.removesuffix(end)]
            self.joined[inside[:-1], inside[1:]] = True

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges])
        self.rank_of_pair = np.argsort(pairs)
        self.pairs = pairs[self.rank_of_pair]
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.rank = {pair: k for k, pair in enumerate(pairs.tolist())}

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {t: struct.pack("<I", i) for t, i in special.items()}
        self.any_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        names = {i: t for t, i in (ids | special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.strings: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.cached = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text, as little-endian unsigned 32-bit integers."""
        cut = [self.any_special.split(t) if "<" in t else [t] for t in texts]
        cut = [[p if k % 2 else self.normal(p).replace("\n", " ").split(" ") for k, p in enumerate(pieces)] for pieces in cut]
        self.learn({s for pieces in cut for part in pieces[::2] for s in part})
        packed = self.strings.__getitem__
        return [b"".join([self.special[p] if k % 2 else b"".join(map(packed, p)) for k, p in enumerate(pieces)]) for pieces in cut]

    def normal(self, text: str) -> str:
        """The text composed and in lower case, with the tokenizers library's Unicode tables where versions differ."""
        if FAMILIAR.fullmatch(text):
            return unicodedata.normalize("NFC", text).lower()
        return self.normalizer.normalize_str(text)

    def split(self, text: str) -> list[str]:
        """The words of a string without spaces."""
        return self.word.findall(text) if FAMILIAR.fullmatch(text) else [w for w, _ in self.splitter.pre_tokenize_str(text)]

    def learn(self, strings: set[str]) -> None:
        """Encode the strings without spaces that the cache lacks."""
        if self.cached > CACHED_BYTES:
            self.strings.clear()
            self.words.clear()
            self.cached = 0
        found = {s: self.split(s) for s in strings if s not in self.strings}
        new = list({w for words in found.values() for w in words if w not in self.words})
        self.words.update(zip(new, self.merge(new)))
        self.strings.update((s, b"".join([self.words[w] for w in words])) for s, words in found.items())
        self.cached += sum(4 * len(s) + ENTRY_BYTES for group in (found, new) for s in group)

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each distinct word.

        All fragments advance together: a round joins, in each, the leftmost
        neighbours of the best rank, until no fragment has neighbours to join.
        """
        if not words:
            return []
        encoded = [w.encode() for w in words]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum([len(w) for w in encoded])
        starts = np.concatenate([[0], ends[:-1]])
        token = self.inner[data]
        token[ends - 1] = self.final[data[ends - 1]]
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joined[data[:-1], data[1:]]
        cut[starts] = True
        place, piece = np.arange(len(data)), np.cumsum(cut)

        long = np.bincount(piece)[piece] > LONG_FRAGMENT
        done = [self.merge_long(place[piece == p], token[piece == p]) for p in np.unique(piece[long])]
        place, piece, token = place[~long], piece[~long], token[~long]
        none = len(self.merged)
        while len(token):
            first = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            rank = np.full(len(token), none)
            pair = token[:-1] << 32 | token[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), none - 1)
            joins = (self.pairs[at] == pair) & (piece[1:] == piece[:-1])
            rank[:-1][joins] = self.rank_of_pair[at[joins]]
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(token))))
            ready = best == none
            done.append((place[ready], token[ready]))
            hit = np.flatnonzero((rank == best) & ~ready)
            hit = hit[np.concatenate([[True], piece[hit][1:] != piece[hit][:-1]])[: len(hit)]]
            token[hit] = self.merged[rank[hit]]
            left = ~ready
            left[hit + 1] = False
            place, piece, token = place[left], piece[left], token[left]

        place, token = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        packed = token[order].astype("<u4").tobytes()
        bounds = (4 * np.searchsorted(place[order], np.append(starts, len(data)))).tolist()
        return [packed[a:b] for a, b in zip(bounds, bounds[1:])]

    def merge_long(self, place: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same merges for one long fragment, from a heap: near-linear in its length."""
        token, n = token.tolist(), len(token)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(r, k, a, b) for k, (a, b) in enumerate(zip(token, token[1:])) if (r := self.rank.get(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            r, k, a, b = heapq.heappop(heap)
            gone = after[k]
            if token[k] != a or gone < 0 or token[gone] != b:
                continue
            token[k], token[gone] = int(self.merged[r]), -1
            after[k] = after[gone]
            if after[k] >= 0:
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b >= 0 and (r := self.rank.get(token[a] << 32 | token[b])) is not None:
                    heapq.heappush(heap, (r, a, token[a], token[b]))
        kept = np.array(token) >= 0
        return place[kept], np.array(token)[kept]

    def decode(self, ids: bytes) -> str:
        """The tokens' text, one space between tokens."""
        return " ".join(map(self.names.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids)))


@lru_cache(maxsize=2)
def _bpe(definition: str) -> Bpe:
    return Bpe(definition)


def bpe_codes(spark: SparkSession, text: str | Column, tokenizer: str) -> Column:
    """Struct of ``ids`` (packed little-endian unsigned 32-bit) and ``decoded`` for a text column.

    The tokenizer file is read here and sent to the executors, which need no copy.
    Null and empty texts have no ids and decode to an empty text.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _bpe(definition.value)
        for texts in batches:
            # Small parts leave as soon as they are ready; a longer text is a part of its own.
            ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.flatnonzero(np.diff(ends // PART_BYTES)) + 1
            for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
                ids = bpe.encode([t or "" for t in texts[first:last].to_pylist()])
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())], ["ids", "decoded"])

    return codes(text)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``ids`` and ``decoded`` in its place.

    Whole texts of any length are encoded, one row in and one row out; columns of
    these two names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "ids", "decoded")]
    coded = docs.select(*kept, bpe_codes(docs.sparkSession, docs[text], tokenizer).alias("ids"))
    return coded.select(*kept, "ids.ids", "ids.decoded")


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    coded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), path)
    return coded.select(
        "doc_id",
        F.expr("CAST(octet_length(ids) / 4 AS BIGINT)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
