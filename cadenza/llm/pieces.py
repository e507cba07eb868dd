"""Encoding texts with a SentencePiece model, and decoding them again."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.textarrays import slices

MARK = "▁"
CHUNK = re.compile(f"[ {MARK}]+[^ {MARK}]*")  # the model takes a mark in a text for a space


class ChunkEncoder:
    """Encodes texts by segmenting each distinct marked word once.

    A marked word is a run of white-space marks with the characters after it.
    When no piece of the model has a mark after another character, no piece
    crosses the start of a marked word, so a text's ids are those of its
    marked words in order. Models with such pieces encode whole texts.

    The table of known words is dropped when it exceeds ``max_words``, which
    bounds the memory of a task; dropped words are simply segmented again.
    """

    def __init__(self, model: bytes, max_words: int = 400_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.separable = (not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
                          and self._keeps_text())
        self.mark = self.model.piece_to_id(MARK)
        self.max_words = max_words
        self._forget()

    def _keeps_text(self) -> bool:
        """Whether the model leaves text as it is but for one mark in front."""
        probe = "  a  ﬁ½\té\n b "
        return self.model.decode(self.model.encode(probe)) == probe

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.table = np.empty(0, np.int32)  # the ids of all known words
        self.sizes = np.empty(0, np.int64)

    def _learn(self, chunks: Iterable[str]) -> None:
        new = [c for c in chunks if c not in self.index]
        # The model puts a mark in front of every text, so one space goes; a
        # lone mark has no text left and is its own piece.
        found = self.model.encode([c[1:] for c in new], num_threads=1)
        found = [ids if len(c) > 1 else [self.mark] for c, ids in zip(new, found)]
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.table = np.concatenate([self.table, np.fromiter((i for ids in found for i in ids), np.int32)])
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64, len(found))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin and end."""
        if not self.separable:
            lists = self.model.encode(texts, num_threads=1)
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            flat = np.fromiter((i for ids in lists for i in ids), np.int32, int(sizes.sum()))
            return flat, np.concatenate([[0], np.cumsum(sizes)])
        if len(self.index) > self.max_words:
            self._forget()
        chunks = [CHUNK.findall(" " + t) if t else [] for t in texts]
        self._learn({c for listed in chunks for c in listed})
        at = np.fromiter((self.index[c] for listed in chunks for c in listed), np.int64)
        # Join the ids back by position: a gather from the table of all words.
        begins = np.cumsum(self.sizes) - self.sizes
        length = self.sizes[at]
        ends = np.cumsum(length)
        flat = self.table[np.arange(int(ends[-1]) if len(ends) else 0)
                     + np.repeat(begins[at] - (ends - length), length)]
        words = np.concatenate([[0], np.cumsum([len(c) for c in chunks])]).astype(np.int64)
        return flat, np.concatenate([[0], ends])[words]


def load_model(spark, path: str) -> str:
    """Ship a model file to every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode the whole ``text`` of each row and decode the ids again.

    Returns ``doc_id``, ``ids`` (the model's ids, without begin or end) and
    ``decoded`` (what the model's decoder makes of them). A NULL text counts
    as empty and has no ids. Other columns are ignored; repeated rows are
    each encoded. Rows are encoded where they are read, without a shuffle.
    """
    name = load_model(documents.sparkSession, model_path)
    rows = documents.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as f:
            encoder = ChunkEncoder(f.read())
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                texts = [t or "" for t in part.column("text").to_pylist()]
                flat, bounds = encoder.encode(texts)
                decoded = encoder.model.decode([flat[a:b].tolist() for a, b in zip(bounds, bounds[1:])])
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(encode, schema)


def digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of the ids (in decimal, joined by
    commas) and of the decoded text, to compare encodings without storing them."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
