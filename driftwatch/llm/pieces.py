"""SentencePiece encoding that giant documents run in parallel.

Texts up to ``chunk_chars`` are encoded where they lie. A longer one is cut into chunks, and what
one chunk must know of the others depends on how the model was trained.

A model of scored pieces (unigram) stands for the pieces with the largest sum of scores. A piece may
reach over a chunk's end, so a chunk is first described by a transfer matrix: the best score from
every offset at which the piece before it may end, to every offset at which its own last
piece may end in the next chunk. Matrices combine associatively (with maximum for addition
and addition for multiplication). The combined path fixes where each chunk really begins and
ends, and then every chunk is encoded on its own.

A model of merges (BPE) stands for what its merges give in their order, which is not the best sum.
No merge joins two characters that stand side by side in no piece, such as a letter and the blank
after it. So a chunk's state is a single place, its first such cut: from there to the next
chunk's cut, the ids are those that the whole text would get.

Characters that no piece covers become byte pieces, so decoding gives the exact text back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 32_768
MODEL_FILE = "piece_bpe_32k.model"
# Fields appended to a stored model: no changes to the text (no blank put in front, none removed),
# and best-path search in place of merging.
_AS_IS = b"\x1a\x04\x18\x00\x20\x00"
_BEST_PATH = b"\x12\x02\x18\x01" + _AS_IS
# What an uncovered character costs below the lowest score, as in the SentencePiece library.
_UNKNOWN_COST = 10.0
_MARK = "▁"
_BLOCK = 512
# The library adds scores in single precision; longer stretches without a sure cut are searched here.
_LIBRARY_CHARS = 2048


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class PieceCodec:
    """Encodes and decodes single texts, and describes chunks of long ones.

    ``merges`` tells that the model was trained by merging; by default its scores do, which are then the
    merges' whole numbers.
    """

    def __init__(self, model: bytes, merges: bool | None = None) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model + _AS_IS)
        size = self.library.get_piece_size()
        self.merges = all(self.library.get_score(i).is_integer() for i in range(size)) if merges is None else merges
        if not self.merges:
            self.library = sentencepiece.SentencePieceProcessor(model_proto=model + _BEST_PATH)
        self.bytes_of, self.byte_ids, self.scores, self.pieces = [], {}, {}, {}
        for i in range(size):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif self.library.is_control(i) or self.library.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                text = piece.replace(_MARK, " ")
                self.pieces[text], self.scores[text] = i, self.library.get_score(i)
                self.bytes_of.append(text.encode())
        self.reach = max(map(len, self.pieces))
        self.pairs = {p[i:i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.unknown = min(self.scores.values()) - _UNKNOWN_COST
        # An uncovered character is charged to the first of its byte pieces.
        self.score_of = np.zeros(size)
        self.score_of[list(self.pieces.values())] = list(self.scores.values())
        self.score_of[[i for b, i in self.byte_ids.items() if b & 0xC0 != 0x80]] = self.unknown

    def _sure_cut(self, text: str, start: int) -> int:
        """The first place from ``start`` on that no piece can span."""
        pairs = self.pairs
        for at in range(max(1, start), len(text)):
            if text[at - 1:at + 1] in pairs:
                continue
            return at
        return len(text)

    def _steps(self, text: str, at: int) -> Iterator[tuple[int, float]]:
        """Ends and scores of the pieces that begin at ``at``."""
        single = False
        for end in range(at + 1, min(len(text), at + self.reach) + 1):
            score = self.scores.get(text[at:end])
            if score is not None:
                single |= end == at + 1
                yield end, score
        if not single:
            yield at + 1, self.unknown

    def _search(self, text: str) -> list[int]:
        """Ids of the best path in double precision."""
        best, back = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
        for at in range(len(text)):
            for end, score in self._steps(text, at):
                if best[at] + score > best[end]:
                    best[end], back[end] = best[at] + score, at
        ids, end = [], len(text)
        while end:
            piece = text[back[end]:end]
            ids += reversed([self.pieces[piece]] if piece in self.pieces else self._as_bytes(piece))
            end = back[end]
        return ids[::-1]

    def _as_bytes(self, text: str) -> list[int]:
        return [self.byte_ids[b] for b in text.encode("utf-8", "replace")]

    def segment(self, text: str) -> list[int]:
        """Ids of a stretch of text, with nothing put in front of it."""
        if _MARK in text:  # the library takes this character for a blank
            first, *rest = text.split(_MARK)
            ids = self.segment(first)
            for part in rest:
                ids += self._as_bytes(_MARK) + self.segment(part)
            return ids
        if self.merges:
            return self.library.encode(text)
        ids, blocks, start = [], [], 0
        while start < len(text):
            end = self._sure_cut(text, start + _BLOCK)
            if end - start <= _LIBRARY_CHARS:
                blocks.append(text[start:end])
            else:
                for found in self.library.encode(blocks, num_threads=1):
                    ids += found
                blocks = []
                ids += self._search(text[start:end])
            start = end
        for found in self.library.encode(blocks, num_threads=1):
            ids += found
        return ids

    def encode(self, text: str | None) -> list[int] | None:
        """Ids of a whole text, which gets a blank in front; none for an empty one."""
        return None if text is None else self.segment(" " + text) if text else []

    def decode(self, ids: list[int] | None) -> str | None:
        if ids is None:
            return None
        table = self.bytes_of
        return b"".join([table[i] for i in ids])[1:].decode("utf-8", "replace")

    def transfer(self, text: str, length: int) -> np.ndarray:
        """The transfer matrix of the chunk ``text[:length]``; what follows is the next chunk's start.

        Entry (i, j) is the best score from offset i to offset j past the chunk's end. Past the
        first sure cut all beginnings share one path, so only their scores up to there differ.
        """
        reach, width = self.reach, len(text) + 1
        rows = np.full((width, reach), -np.inf)
        for offset in range(min(reach, width)):
            rows[offset, offset] = 0.0
        at = 0
        while at < length:
            if at >= reach and self._sure_cut(text, at) == at:
                far = at
                while (cut := self._sure_cut(text, far + _BLOCK)) < length - reach:
                    far = cut
                if far > at:
                    rows[far] = rows[at] + self.score(text[at:far])
                    at = far
            for end, score in self._steps(text, at):
                np.maximum(rows[end], rows[at] + score, out=rows[end])
            at += 1
        out = np.full((reach, reach), -np.inf)
        ends = rows[length:length + reach]
        out[:, :len(ends)] = ends.T
        return out

    def score(self, text: str) -> float:
        """The best path's sum of scores."""
        return float(self.score_of[self.segment(text)].sum())


def chain(matrices: list[np.ndarray]) -> list[int]:
    """The offsets at which consecutive chunks begin on the best path through all of them.

    The last chunk has nothing after it, so the path ends at its offset 0.
    """
    sums = [np.where(np.arange(len(matrices[0])) == 0, 0.0, -np.inf)]
    for matrix in matrices:
        sums.append((sums[-1][:, None] + matrix).max(axis=0))
    offsets = [0]
    for before, matrix in zip(reversed(sums[:-1]), reversed(matrices)):
        offsets.append(int(np.argmax(before + matrix[:, offsets[-1]])))
    return offsets[::-1][:-1]


def _small(batch: pd.Series, rows: int = 256) -> Iterator[pd.Series]:
    """A batch in small parts, so that only a part's results are in memory at a time."""
    for start in range(0, len(batch), rows):
        yield batch.iloc[start:start + rows]


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS, merges: bool | None = None) -> DataFrame:
    """``docs`` as a column ``row`` (all its columns) with ``token_ids``.

    A null text gives null, an empty one no ids. Rows may repeat. ``merges`` is as in :class:`PieceCodec`.
    """
    merges = PieceCodec(model, merges).merges
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<int>")
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(shared.value, merges)
        for texts in batches:
            for part in _small(texts):
                yield pd.Series([None if t is None else np.array(codec.encode(t), dtype=np.int32) for t in part],
                                dtype=object)

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    long = F.coalesce(F.length(F.col("row")[text_col]) > chunk_chars, F.lit(False))
    short = rows.where(~long).withColumn("token_ids", whole(F.col("row")[text_col]))
    giant = rows.where(long).withColumns({c: F.xxhash64(F.lit(c), F.col("row")[text_col]) for c in ("key1", "key2")})
    encode_giants = _encode_merged_giants if merges else _encode_giants
    encoded = encode_giants(giant.select("key1", "key2", F.col("row")[text_col].alias("text"))
                            .dropDuplicates(["key1", "key2"]), shared, chunk_chars)
    return short.unionByName(giant.join(encoded, ["key1", "key2"]).select("row", "token_ids"))


def _joined_ids() -> Column:
    return F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "ids"))), lambda p: p["ids"])).alias("token_ids")


def _encode_merged_giants(texts: DataFrame, shared, chunk_chars: int) -> DataFrame:
    """Ids of each text (key1, key2, text) by merging, between the first sure cuts of its chunks.

    A chunk without a sure cut belongs to the one before it.
    """
    @F.pandas_udf("int")
    def first_cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(shared.value, True)
        for parts in batches:
            cuts = [codec._sure_cut(part, 1) for part in parts]
            yield pd.Series([cut if cut < len(part) else None for cut, part in zip(cuts, parts)], dtype="Int32")

    lines = texts.select("key1", "key2", F.concat(F.lit(" "), "text").alias("line"))
    starts = F.sequence(F.lit(chunk_chars), F.greatest(F.length("line"), F.lit(chunk_chars)), F.lit(chunk_chars))
    cuts = (lines.select("key1", "key2", "line", F.explode(starts).alias("start"))
            .select("key1", "key2", "start", F.expr(f"substring(line, start + 1, {chunk_chars})").alias("part"))
            .repartition("key1", "key2", "start").select("key1", "key2", (F.col("start") + first_cut("part")).alias("cut"))
            .groupBy("key1", "key2").agg(F.sort_array(F.collect_list("cut")).alias("cuts")))
    ends = F.concat(F.col("cuts"), F.array(F.length("line")))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(shared.value, True)
        for parts in batches:
            yield pd.Series([np.array(codec.segment(part), dtype=np.int32) for part in parts], dtype=object)

    return (lines.join(cuts, ["key1", "key2"])
            .select("key1", "key2", "line", F.posexplode(F.arrays_zip(
                F.concat(F.array(F.lit(0)), F.col("cuts")).alias("begin"), ends.alias("end"))).alias("chunk", "at"))
            .select("key1", "key2", "chunk", F.expr("substring(line, at.begin + 1, at.end - at.begin)").alias("part"))
            .repartition("key1", "key2", "chunk").select("key1", "key2", "chunk", encode("part").alias("ids"))
            .groupBy("key1", "key2").agg(_joined_ids()))


def _encode_giants(texts: DataFrame, shared, chunk_chars: int) -> DataFrame:
    """Ids of each text (key1, key2, text), found chunk by chunk."""
    reach = PieceCodec(shared.value, False).reach
    line = F.concat(F.lit(" "), "text")
    starts = F.sequence(F.lit(0), F.length("text"), F.lit(chunk_chars))
    chunks = (texts.select("key1", "key2", line.alias("line"), F.posexplode(starts).alias("chunk", "start"))
              .select("key1", "key2", "chunk", F.expr(f"substring(line, start + 1, {chunk_chars + reach})").alias("text"))
              .repartition("key1", "key2", "chunk"))

    @F.pandas_udf("array<double>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(shared.value, False)
        for parts in batches:
            yield pd.Series([codec.transfer(t, min(len(t), chunk_chars)).ravel() for t in parts], dtype=object)

    def connect(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("chunk")
        begins = chain([np.array(m).reshape(reach, reach) for m in table["matrix"]])
        return pd.DataFrame({"key1": table["key1"], "key2": table["key2"], "chunk": table["chunk"],
                             "begin": begins, "end": begins[1:] + [0]})

    # A text's matrices are a small fixed part of its own length, so one task can join them up.
    bounds = (chunks.select("key1", "key2", "chunk", describe("text").alias("matrix"))
              .groupBy("key1", "key2").applyInPandas(connect, "key1 long, key2 long, chunk int, begin int, end int"))

    @F.pandas_udf("array<int>")
    def trace(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        codec = PieceCodec(shared.value, False)
        for parts in batches:
            yield pd.Series([np.array(codec.segment(t[b:min(len(t), chunk_chars) + e]), dtype=np.int32)
                             for t, b, e in zip(*parts)], dtype=object)

    return (chunks.join(bounds, ["key1", "key2", "chunk"])
            .select("key1", "key2", "chunk", trace("text", "begin", "end").alias("ids"))
            .groupBy("key1", "key2").agg(_joined_ids()))


def decode_ids(ids_col, model: bytes, spark):
    """Column with the texts that ``ids_col`` stands for; null for null."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(shared.value)
        for ids in batches:
            for part in _small(ids):
                yield pd.Series([codec.decode(None if i is None else i.tolist()) for i in part], dtype=object)

    return decode(ids_col)
