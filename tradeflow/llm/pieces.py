"""SentencePiece encoding and decoding of byte-pair models with byte fallback.

Encoding finds, without a merge queue, exactly the pieces that repeated
merging would end with. An Aho-Corasick automaton lists the pieces that match
at each position. From left to right the longest piece is taken that is
*compatible* with the piece before it: merging the two pieces' text anew gives
the same two pieces. Where none is, the search goes back one piece and marks
the position as failed in a bit field, so no position is tried twice.

No piece has a space after another character, so a text is encoded one
space-led unit at a time, and a bounded cache holds the units seen.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame

SPACE = "▁"
CACHED_UNITS = 300_000
CACHED_LENGTH = 64
LAST = 1 << 60
_UNITS = re.compile(r" +[^ ]*")


class PieceCodec:
    """Encodes and decodes with the vocabulary and scores of a serialised model."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        self.pieces: list[str] = []
        self.scores: list[float] = []
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            self.pieces.append(piece)
            self.scores.append(vocabulary.get_score(i))
            if vocabulary.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                self.ids[piece] = i
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that reach over a space")
        self.of_byte = {i: b for b, i in self.bytes.items()}
        by_score = {x: n for n, x in enumerate(sorted({-self.scores[i] for i in self.ids.values()}))}
        #: place of each piece's merge among all merges, best score first
        self.rank = {p: by_score[-self.scores[i]] for p, i in self.ids.items()}
        self.whole = {p for p in self.ids if self.merge(p) == [p]}
        self.matcher = ahocorasick.Automaton()
        for piece in self.whole:
            self.matcher.add_word(piece, len(piece))
        self.matcher.make_automaton()
        self._halves: dict[str, list[str]] = {}
        self._fits: dict[tuple[str, str], bool] = {}
        self._shorter: dict[str, str] = {}
        self._cache: dict[str, str] = {}
        self._older: dict[str, str] = {}
        self._texts = {i: p.replace(SPACE, " ") for i, p in enumerate(self.pieces) if i not in self.of_byte}

    def merge(self, text: str, until: int = 1) -> list[str]:
        """The pieces that merging the best-scored neighbours ends with, or the first ``until`` parts left."""
        parts = list(text)
        ranks = [self.rank.get(a + b, LAST) for a, b in zip(parts, parts[1:])]
        while len(parts) > until and (best := min(ranks, default=LAST)) < LAST:
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = self.rank.get(parts[k - 1] + parts[k], LAST)
            if k < len(ranks):
                ranks[k] = self.rank.get(parts[k] + parts[k + 1], LAST)
        return parts

    def halves(self, piece: str) -> list[str]:
        """The two parts whose merge made ``piece``."""
        known = self._halves.get(piece)
        if known is None:
            known = self._halves[piece] = self.merge(piece, until=2)
        return known

    def compatible(self, left: str, right: str) -> bool:
        """True if merging both pieces' text anew ends with these two pieces.

        The merges that built them are taken back, latest first. At each step
        the parts at the border must not have a better merge than the one
        just taken back, or it would have joined them.
        """
        key = (left, right)
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) >= CACHED_UNITS:
                self._fits.clear()
            known = self._fits[key] = self._compatible(left, right)
        return known

    def _compatible(self, left: str, right: str) -> bool:
        if left[-1] == SPACE and right[0] == SPACE:  # runs of spaces: pieces of equal score
            return self.merge(left + right) == [left, right]
        undone, rank = LAST, self.rank
        while True:
            if rank.get(left + right, LAST) < undone:
                return False
            if len(left) == len(right) == 1:
                return True
            of_left = rank[left] if len(left) > 1 else -1
            of_right = rank[right] if len(right) > 1 else -1
            if of_right >= of_left:  # of equal merges the left one comes first
                undone, right = of_right + 1, self.halves(right)[0]
            else:
                undone, left = of_left, self.halves(left)[1]

    def shorter(self, piece: str) -> str:
        """The longest piece that ``piece`` begins with, itself excluded; "" if there is none."""
        known = self._shorter.get(piece)
        if known is None:
            known = next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.whole), piece[:-1][:1])
            self._shorter[piece] = known
        return known

    def split(self, text: str) -> list[str]:
        """``text`` cut into its pieces; a character without a piece stands alone."""
        size, longest, fits = len(text), self.matcher.iter_long, self._fits
        chosen = [text[end + 1 - n : end + 1] for end, n in longest(text)]
        if sum(map(len, chosen)) == size and all([fits.get(p) or self.compatible(*p) for p in zip(chosen, chosen[1:])]):
            return chosen  # the longest piece fits everywhere

        def match(at: int) -> str:
            if at == size:
                return ""
            end, n = next(longest(text, at), (-1, 0))
            return text[at : end + 1] if n and end + 1 - n == at else text[at : at + 1]

        failed = bytearray(size + 1)
        chosen, at, piece = [], 0, match(0)
        while at < size:
            while piece:
                end = at + len(piece)
                if not failed[end] and (not chosen or fits.get((chosen[-1], piece)) or self.compatible(chosen[-1], piece)):
                    chosen.append(piece)
                    at = end
                    piece = match(at)
                    break
                piece = self.shorter(piece)
            else:
                failed[at] = 1
                last = chosen.pop()
                at -= len(last)
                piece = self.shorter(last)
        return chosen

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a text that begins with spaces and has none further on."""
        pieces, known = self.split(unit.replace(" ", SPACE)), self.ids.get
        ids = [known(p) for p in pieces]
        if None in ids:
            ids = [i for p in pieces for i in ([known(p)] if p in self.ids else [self.bytes[b] for b in p.encode("utf-8", "replace")])]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the space that encoding puts first is dropped."""
        return self._decode(ids).removeprefix(" ")

    def _decode(self, ids: list[int]) -> str:
        try:
            return "".join([self._texts[i] for i in ids])
        except KeyError:  # the bytes of a character are decoded together
            out = b"".join(bytes([self.of_byte[i]]) if i in self.of_byte else self._texts[i].encode() for i in ids)
            return out.decode("utf-8", "replace")

    def _learn(self, unit: str, odd: dict[str, str]) -> str:
        """The unit's ids, from the cache's older half or anew; ``odd`` gets its decoding if that differs."""
        joined = self._older.get(unit)
        if joined is None:
            ids = self.encode_unit(unit)
            joined = "".join([f",{i}" for i in ids])
            if (back := self._decode(ids)) != unit:
                odd[unit] = back
                return joined
        if len(unit) <= CACHED_LENGTH:
            if len(self._cache) >= CACHED_UNITS:
                self._older, self._cache = self._cache, {}
            self._cache[unit] = joined
        return joined

    def encode(self, text: str) -> tuple[str, str]:
        """(decimal ids, each led by a comma; the text that they decode to).

        Units are decoded when they are first encoded; only those that come
        back unchanged are kept, so the decoding of the others is at hand.
        """
        if not text:
            return "", ""
        spaced = " " + text.replace(SPACE, " ")
        units = _UNITS.findall(spaced)
        ids = list(map(self._cache.get, units))
        if None in ids:
            odd: dict[str, str] = {}
            ids = [i or self._learn(u, odd) for i, u in zip(ids, units)]
            if odd:
                spaced = "".join([odd.get(u, u) for u in units])
        return "".join(ids), spaced[1:]


def _digests(model):
    def run(batches):
        codec = _codec(model.value)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column("_text").to_pylist():
                ids, back = codec.encode(text or "")
                counts.append(ids.count(","))
                of_ids.append(hashlib.sha256(ids[1:].encode()).hexdigest())
                of_text.append(hashlib.sha256(back.encode("utf-8", "replace")).hexdigest())
            kept = batch.drop_columns(["_text"])
            yield pa.record_batch(
                [*kept.columns, pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                [*kept.schema.names, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def _lists(model):
    def run(batches):
        codec = _codec(model.value)
        for batch in batches:
            done = [codec.encode(t or "") for t in batch.column("_text").to_pylist()]
            ids = [[int(i) for i in joined.split(",")[1:]] for joined, _ in done]
            kept = batch.drop_columns(["_text"])
            yield pa.record_batch(
                [*kept.columns, pa.array(ids, pa.list_(pa.int32())), pa.array([t for _, t in done], pa.string())],
                [*kept.schema.names, "ids", "decoded"],
            )

    return run


_codecs: dict[str, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """One codec per model and Python worker, so its cache serves later tasks too."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def _rows(docs: DataFrame, text: Column, keep: list[str], model_path: str):
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(*keep, text.alias("_text"))
    return rows, model, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_text").schema)


def encode_pieces(docs: DataFrame, text: Column, keep: list[str], model_path: str) -> DataFrame:
    """``docs``' columns ``keep`` with the token ``ids`` of each text and the text ``decoded`` from them.

    NULL and empty texts have no tokens. No begin or end token is added.
    """
    rows, model, fields = _rows(docs, text, keep, model_path)
    return rows.mapInArrow(_lists(model), f"{fields}, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, text: Column, keep: list[str], model_path: str) -> DataFrame:
    """As ``encode_pieces``, with the number of tokens and SHA-256 digests in place of ids and text."""
    rows, model, fields = _rows(docs, text, keep, model_path)
    return rows.mapInArrow(_digests(model), f"{fields}, n_tokens long, ids_sha256 string, decoded_sha256 string")
