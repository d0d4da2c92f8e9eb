"""Exact BPE encoding without replaying merges, and decoding by an offset table.

An Aho-Corasick automaton finds every token that occurs in a word. From the
left, the encoder takes the longest token that fits next to the one before it
and steps back when it runs into a dead end. Two neighbouring tokens fit if no
merge would have joined across their border before both were complete; a word
split into fitting neighbours throughout is what the merges themselves would
produce. Each position is given up at most once, so time is linear in length.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadflow.llm.tables import slices, table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Stands for the end of a word, behind the characters 0 to 255 that stand for its bytes.
_END = "Ā"
#: Encoded words a task keeps; it starts anew beyond that.
_KEPT_WORDS = 400_000


def _byte_letters() -> dict[str, str]:
    """The letter a byte-level vocabulary writes for each byte: itself if printable, else the next free one from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Maps a word to its token ids as little-endian 32-bit integers, encoding it when it is first asked for."""

    def __init__(self, settings: dict) -> None:
        super().__init__()
        model = settings["model"]
        ids, suffix, letters = model["vocab"], model["end_of_word_suffix"], _byte_letters()
        self.specials = {t["content"]: np.uint32(t["id"]).tobytes() for t in settings["added_tokens"]}
        self.split = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(map(regex.escape, self.specials)) or "(?!)")
        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token, pair = ids[left + right], (ids[left], ids[right])
            self.joined[pair] = rank
            self.rank.setdefault(token, rank)
            self.parts.setdefault(token, pair)
        self.finder = ahocorasick.Automaton()
        for text, token in ids.items():
            if text not in self.specials:
                ends = text.endswith(suffix)
                word = "".join(letters[c] for c in text.removesuffix(suffix)) + _END * ends
                self.finder.add_word(word, (len(word), token))
        self.finder.make_automaton()

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges keep these neighbours apart, told by undoing their own merges, latest first."""
        before = float("inf")
        while True:
            if self.joined.get((left, right), before) < before:
                return False
            made_left, made_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if made_left > made_right:
                before, left = made_left, self.parts[left][1]
            elif made_right >= 0:
                before, right = made_right + 1, self.parts[right][0]
            else:
                return True

    def __missing__(self, word: str) -> bytes:
        letters = word.encode("utf-8").decode("latin-1") + _END
        open_at: list[list[tuple[int, int]]] = [[] for _ in letters]
        for last, found in self.finder.iter(letters):
            open_at[last - found[0] + 1].append(found)  # the longest ends up last
        taken: list[tuple[int, int]] = []
        at, lost = 0, set()
        while at < len(letters):
            while open_at[at]:
                size, token = open_at[at].pop()
                if at + size not in lost and (not taken or self.fits(taken[-1][1], token)):
                    taken.append((size, token))
                    at += size
                    break
            else:
                if not taken:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                lost.add(at)
                at -= taken.pop()[0]
        if len(self) >= _KEPT_WORDS:
            self.clear()
        ids = self[word] = np.array([token for _, token in taken], "<u4").tobytes()
        return ids

    def words(self, text: str) -> list[str]:
        """The normalised text's words in order."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        text = text.lower() if "Σ" not in text and "İ" not in text else "".join(c.lower() for c in text)
        return self.split.findall(text)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; the special tokens' own strings become their ids."""
        found, start = [], 0
        for match in self.special.finditer(text) if "<|" in text else ():
            found += [*map(self.__getitem__, self.words(text[start : match.start()])), self.specials[match[0]]]
            start = match.end()
        return b"".join([*found, *map(self.__getitem__, self.words(text[start:]))])


class OffsetDecoder:
    """All tokens' strings in one buffer, and where each begins."""

    def __init__(self, settings: dict) -> None:
        strings = {i: text for text, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}
        pieces = [f"{strings[i]} ".encode() if i in strings else b"" for i in range(max(strings) + 1)]
        self.starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.letters = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' strings with a space between them."""
        sizes = self.starts[ids + 1] - self.starts[ids]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.letters[places].tobytes()[:-1]


def tokenizer_settings(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file's JSON text, from a folder or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, settings: str) -> DataFrame:
    """(doc_id, token_ids) of every whole text; token_ids holds little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens. Repeated rows give repeated results,
    an empty table gives none, and other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(json.loads(settings))
        for batch in slices(batches, "text"):
            ids = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, token_ids binary")


def decode_documents(encoded: DataFrame, settings: str) -> DataFrame:
    """Add ``decoded``, the text that the token_ids stand for, to encoded documents."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = OffsetDecoder(json.loads(settings))
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = [decoder.decode(np.frombuffer(ids or b"", "<u4").astype(np.int64)) for ids in part.column("token_ids").to_pylist()]
                decoded = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    settings = tokenizer_settings()
    decoded = decode_documents(encode_documents(table(spark, folder, "documents"), settings), settings)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokenized_documents(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, token_ids, n_tokens) of every document, ready for training."""
    encoded = encode_documents(documents, tokenizer_settings(folder))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
