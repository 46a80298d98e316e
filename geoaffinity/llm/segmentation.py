"""Sampled SentencePiece segmentations, without repeats, and their decoding.

All ways to cut a text into vocabulary pieces form a lattice.  The most likely
cuts under random Gumbel noise are a sample without replacement.  The search
for them keeps a frontier of regions: a beginning that is fixed, and the rest
of the lattice at the place where the next choice must differ.  A region's best
noisy value is drawn from its total probability, so the region with the largest
value holds the next sample, and only that region is opened.

The lattice is built once for each distinct word of a batch, since no piece
crosses a word's end.  Piece probabilities follow the rank in the vocabulary.
"""

from __future__ import annotations

import bisect
import itertools
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from .frames import free_name
from .words import _BYTE_CODES, SpanHasher, bounded_slices, gather_spans, mix, text_buffer

_SPACE = 32


class Pieces:
    """A SentencePiece vocabulary as byte strings, and which of them begin at each place of a text."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        texts, self.log_p, self.byte_id = [], np.full(model.get_piece_size(), -np.inf), np.full(256, -1)
        known: dict[bytes, int] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                texts.append(bytes([int(piece[3:5], 16)]))
                self.byte_id[texts[-1][0]] = i
            elif model.is_control(i) or model.is_unknown(i):
                texts.append(b"")
            else:
                texts.append(piece.replace("▁", " ").encode())
                known[texts[-1]] = i
        ranks = np.arange(len(texts)) + 10.0
        self.log_p = -np.log(ranks) - np.log(np.log(len(texts)))
        self.log_p[self.byte_id[self.byte_id >= 0]] = self.log_p.min() - 5.0
        self.length = np.array([len(t) for t in texts], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        # every beginning of a piece, to stop looking where no longer piece can follow
        beginnings = sorted({t[:n] for t in known for n in range(1, len(t) + 1)})
        data = np.frombuffer(b"".join(beginnings), np.uint8)
        ends = np.cumsum([len(b) for b in beginnings])
        starts = ends - np.array([len(b) for b in beginnings])
        self._hash = SpanHasher(_BYTE_CODES[data])(starts, ends)
        self._piece = np.array([known.get(b, -1) for b in beginnings])
        self._tables, left = [], np.arange(len(beginnings))
        while len(left):
            table = np.full(1 << 21, -1, np.int32)
            slot = self._slot(self._hash[left], len(self._tables))
            table[slot] = left
            self._tables.append(table)
            left = left[table[slot] != left]

    @staticmethod
    def _slot(code: np.ndarray, table: int) -> np.ndarray:
        return ((code >> np.uint64(7 * table)) & np.uint64((1 << 21) - 1)).astype(np.int64)

    def _find(self, code: np.ndarray) -> np.ndarray:
        found = np.full(len(code), -1, np.int32)
        for i, table in enumerate(self._tables):
            at = table[self._slot(code, i)]
            found = np.where((at >= 0) & (self._hash[at] == code), at, found)
        return found

    def edges(self, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of each piece in ``data``; ``end`` is where the word around each byte ends."""
        code = SpanHasher(_BYTE_CODES[data])
        alive, size, starts, pieces = np.arange(len(data)), 1, [], []
        while len(alive):
            alive = alive[alive + size <= end[alive]]
            found = self._find(code(alive, alive + size))
            alive, found = alive[found >= 0], found[found >= 0]
            piece = self._piece[found]
            starts.append(alive[piece >= 0])
            pieces.append(piece[piece >= 0])
            size += 1
        start, piece = np.concatenate(starts), np.concatenate(pieces)
        # characters without a piece of their own may be spelt in bytes
        first = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.append(first, len(data)))
        wide = np.zeros(len(data), np.int64)
        wide[first] = width
        single = np.zeros(len(data), bool)
        single[start[self.length[piece] == wide[start]]] = True
        spelt = np.repeat(~single[first], width)
        at = np.flatnonzero(spelt)
        return np.concatenate([start, at]), np.concatenate([piece, self.byte_id[data[at]]])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of the id runs between ``offsets``, without the space put before each text."""
        data, ends = gather_spans(self.bytes, self.start[ids], self.length[ids])
        at, raw = ends[offsets].tolist(), data.tobytes()
        return pa.array([raw[a + 1: b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])], pa.string())


@lru_cache(maxsize=1)
def worker_pieces(model_file: str) -> Pieces:
    """One vocabulary for all tasks of a Python worker."""
    return Pieces(model_file)


class Lattice:
    """The lattice of a batch of texts; paths are arrays with the chosen edge at each byte where a piece starts."""

    def __init__(self, pieces: Pieces, texts: pa.Array, seeds: np.ndarray):
        data, offsets = text_buffer(texts)
        filled = offsets[:-1] < offsets[1:]
        self.data = np.insert(data, offsets[:-1][filled], _SPACE)
        self.offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        self.pieces, self.seeds = pieces, seeds
        space = self.data == _SPACE
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[self.offsets[:-1][filled]] = True
        self.word = np.flatnonzero(opens)
        word_end = np.append(self.word[1:], len(self.data))
        self.row = np.searchsorted(self.offsets, self.word, side="right") - 1
        code = SpanHasher(_BYTE_CODES[self.data])(self.word, word_end)
        _, one, self.kind = np.unique(code, return_index=True, return_inverse=True)
        # distinct words side by side
        text, at = gather_spans(self.data, self.word[one], (word_end - self.word)[one])
        self.kind_start, self.length = at[:-1], word_end - self.word
        end = np.repeat(at[1:], np.diff(at))
        start, piece = pieces.edges(text, end)
        left = (end - np.arange(len(text)))[start]
        # by distance to the word's end, then place, longest piece first, in one number
        longest = int(pieces.length.max()) + 1
        order = np.argsort((left * (len(text) + 1) + start) * longest - pieces.length[piece])
        start, self.piece, left = start[order], piece[order], left[order]
        self.first, self.count = np.zeros(len(text) + 1, np.int64), np.zeros(len(text) + 1, np.int64)
        new = np.flatnonzero(np.diff(start, prepend=-1))
        self.first[start[new]], self.count[start[new]] = new, np.diff(np.append(new, len(start)))
        self.choices = self.count[start]
        # log probability of everything from each place to its word's end, nearest places first
        total = np.full(len(text) + 1, -np.inf)
        total[at] = 0.0
        log_p, target = pieces.log_p[self.piece], start + pieces.length[self.piece]
        rest = np.zeros(len(start))
        levels = np.flatnonzero(np.diff(left, prepend=-1))
        groups = np.searchsorted(new, np.append(levels, len(start)))
        inner = np.zeros(len(text) + 1)
        for i, (a, b) in enumerate(zip(levels, np.append(levels[1:], len(start)))):
            ends = target[a:b]
            rest[a:b] = log_p[a:b] + np.where(ends == end[start[a:b]], 0.0, inner[ends])
            group = new[groups[i]: groups[i + 1]]
            inner[start[group]] = np.logaddexp.reduceat(rest[a:b], group - a)
        with np.errstate(invalid="ignore"):
            self.log_q = rest - inner[start]
        self.q = np.exp(self.log_q)

    def uniform(self, row: np.ndarray, place: np.ndarray, draw: int) -> np.ndarray:
        """Numbers in (0, 1) that depend on the row's seed, the place in its text and the draw."""
        x = self.seeds[row] ^ mix((place - self.offsets[row]).astype(np.uint64) * np.uint64(64) + np.uint64(draw))
        return ((mix(x) >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)

    def gumbel(self, row: np.ndarray, place: np.ndarray, draw: int) -> np.ndarray:
        return -np.log(-np.log(self.uniform(row, place, draw)))

    def walk(self, path: np.ndarray, word: np.ndarray, skip: np.ndarray, draw: int) -> None:
        """Draw pieces for each ``word`` from ``skip`` bytes into it to its end."""
        while True:
            on = skip < self.length[word]
            word, skip = word[on], skip[on]
            if not len(word):
                return
            at = self.kind_start[self.kind[word]] + skip
            place = self.word[word] + skip
            edge, last = self.first[at].copy(), self.first[at] + self.count[at] - 1
            u = self.uniform(self.row[word], place, draw)
            moving = np.arange(len(edge))
            while len(moving):
                chance = self.q[edge[moving]]
                more = (u[moving] >= chance) & (edge[moving] < last[moving])
                u[moving] -= chance
                moving = moving[more]
                edge[moving] += 1
            path[place] = edge
            skip = skip + self.pieces.length[self.piece[edge]]

    def sample(self, k: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """``k`` paths, their log probabilities and log chances to be among ``k`` samples; -inf where there is no path."""
        rows, every = len(self.offsets) - 1, np.arange(len(self.word))
        byte_row = np.repeat(np.arange(rows), np.diff(self.offsets))
        paths, log_p, value = [], np.full((k, rows), -np.inf), np.full((k + 1, rows), -np.inf)
        regions = {"row": np.zeros(0, np.int64), "value": np.zeros(0), "place": np.zeros(0, np.int64),
                   "path": np.zeros(0, np.int64), "used": np.zeros((0, k), np.int64)}
        value[0] = self.gumbel(np.arange(rows), self.offsets[:-1], 0)
        opened = self.offsets[:-1].copy()  # from here on a path is new
        used = np.full((rows, k), -1)
        for i in range(k):
            path = np.full(len(self.data), -1, np.int64)
            if i == 0:
                self.walk(path, every, np.zeros(len(every), np.int64), 1)
            else:
                best = np.full(rows, -1)
                top = regions["value"] == value[i][regions["row"]]
                best[regions["row"][top]] = np.flatnonzero(top)
                live = np.flatnonzero((best >= 0) & np.isfinite(value[i]))
                pick = best[live]
                opened = self.offsets[1:].copy()
                opened[live], used = regions["place"][pick], np.full((rows, k), -1)
                used[live] = regions["used"][pick]
                source = np.full(rows, -1)
                source[live] = regions["path"][pick]
                for j, old in enumerate(paths):
                    same = (source[byte_row] == j) & (np.arange(len(path)) < opened[byte_row])
                    path[same] = old[same]
                word = np.searchsorted(self.word, opened[live], side="right") - 1
                skip = opened[live] - self.word[word]
                at = self.kind_start[self.kind[word]] + skip
                edge = np.empty(len(live), np.int64)
                for n, (a, c, banned, u) in enumerate(zip(self.first[at].tolist(), self.count[at].tolist(), used[live].tolist(),
                                                          self.uniform(live, opened[live], 4 * i + 2).tolist())):
                    free = [(e, q) for e, q in enumerate(self.q[a: a + c].tolist(), a) if e not in banned]
                    sums = list(itertools.accumulate(q for _, q in free))
                    edge[n] = free[min(bisect.bisect_right(sums, u * sums[-1]), len(free) - 1)][0]
                path[opened[live]] = edge
                later = (self.word > np.repeat(opened, np.diff(np.searchsorted(self.row, np.arange(rows + 1))))) & \
                    np.isin(self.row, live)
                self.walk(path, np.concatenate([word, every[later]]), np.concatenate(
                    [skip + self.pieces.length[self.piece[edge]], np.zeros(later.sum(), np.int64)]), 4 * i + 1)
                regions["value"][pick] = -np.inf
            paths.append(path)
            place = np.flatnonzero(path >= 0)
            edge, row = path[place], byte_row[place]
            sums = np.concatenate([[0.0], np.cumsum(self.log_q[edge])])
            begin = np.searchsorted(row, np.arange(rows + 1))
            reached = np.isfinite(value[i])
            log_p[i] = np.where(reached, sums[begin[1:]] - sums[begin[:-1]], -np.inf)
            # what a later sample may do instead, at each new piece
            new = place >= opened[row]
            place, edge, row = place[new], edge[new], row[new]
            before = sums[:-1][new] - sums[begin[row]]
            taken, gone, left = np.full((len(edge), k), -1), self.q[edge], self.choices[edge] - 1
            taken[:, i] = edge
            # where the region was opened, what earlier samples chose is gone too
            at = np.flatnonzero(place == opened[row])
            old = used[row[at], :i]
            taken[at, :i] = old
            gone[at] += np.where(old >= 0, self.q[old], 0.0).sum(axis=1)
            left[at] -= (old >= 0).sum(axis=1)
            other = (left > 0) & (gone < 1.0)
            place, row, taken = place[other], row[other], taken[other]
            noisy = before[other] + np.log1p(-gone[other]) + self.gumbel(row, place, 4 * i + 3)
            regions = {name: np.concatenate([regions[name], column]) for name, column in {
                "row": row, "value": -np.logaddexp(-value[i][row], -noisy), "place": place,
                "path": np.full(len(row), i), "used": taken}.items()}
            np.maximum.at(value[i + 1], regions["row"], regions["value"])
        with np.errstate(all="ignore"):
            over = np.minimum(log_p - value[k], 50.0)
            chance = np.where(over < -30, over, np.log(-np.expm1(-np.exp(over))))
        return paths, log_p, np.where(np.isfinite(value[k]), chance, np.where(np.isfinite(log_p), 0.0, -np.inf))


def sample_segmentations(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text", k: int = 2,
                         verify: bool = False) -> DataFrame:
    """Append ``segmentations`` (up to ``k`` different id lists), ``log_probs`` and ``log_inclusions``.

    ``verify`` decodes the first list again and appends ``restored``: whether it gives the text back.

    The draws depend only on the row's ``key`` and text.  Texts with fewer than
    ``k`` segmentations have them all, each with inclusion score 0 (certain).
    Null and empty texts have one empty segmentation.  Same-named input columns
    are replaced.
    """
    added = StructType([StructField("segmentations", ArrayType(ArrayType(IntegerType(), False), False)),
                        StructField("log_probs", ArrayType(DoubleType(), False)),
                        StructField("log_inclusions", ArrayType(DoubleType(), False))]
                       + [StructField("restored", BooleanType())] * verify)
    seed = free_name(docs, "seed")
    kept = [c for c in docs.columns if c not in added.names]
    schema = StructType([docs.schema[c] for c in kept] + list(added.fields))

    def run(batches):
        pieces = worker_pieces(model_file)
        for part in bounded_slices(batches, text, 1 << 18):
            seeds = part.column(seed).to_numpy().view(np.uint64)
            lattice = Lattice(pieces, part.column(text), seeds)
            paths, log_p, chance = lattice.sample(k)
            ids = [lattice.piece[p[p >= 0]] for p in paths]
            ends = np.array([np.searchsorted(np.flatnonzero(p >= 0), lattice.offsets) for p in paths])
            start = (ends[:, :-1] + np.cumsum([0] + [len(x) for x in ids[:-1]])[:, None]).T
            there = np.isfinite(log_p).T
            values, inner = gather_spans(np.concatenate(ids).astype(np.int32), start[there], np.diff(ends).T[there])
            outer = pa.array(np.concatenate([[0], np.cumsum(there.sum(axis=1))]).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(inner.astype(np.int32)), pa.array(values))
            new = [pa.ListArray.from_arrays(outer, x) for x in (lists, pa.array(log_p.T[there]), pa.array(chance.T[there]))]
            if verify:
                decoded = pieces.decode(ids[0], ends[0])
                new.append(pc.equal(decoded, part.column(text).cast(pa.string()).fill_null("")))
            yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + new, names=schema.names)

    seeded = docs.select(*[f"`{c}`" for c in kept], F.xxhash64(F.lit("segmentation"), F.col(key)).alias(seed))
    return seeded.mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, model_file: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Append the text that an id list spells; null lists give empty text."""
    kept = [c for c in tokens.columns if c != name]
    schema = StructType([tokens.schema[c] for c in kept] + [StructField(name, StringType())])

    def run(batches):
        pieces = worker_pieces(model_file)
        for batch in batches:
            lists = batch.column(ids)
            lists = lists.fill_null([]) if lists.null_count else lists
            offsets = lists.offsets.to_numpy().astype(np.int64)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pieces.decode(values, offsets - offsets[0])],
                                             names=schema.names)

    return tokens.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema)
