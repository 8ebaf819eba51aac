"""Language-model scores from a subword lattice: the probability of a text over all its segmentations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import lower_ascii, saved, text_or_empty

END = "\n"  # white space never occurs in a word, so this marks the end of a text
WORD_START = "▁"
BASE = np.uint64(0x100000001B3)


def vocabulary(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with their scores; a BPE model's scores are ranks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


def _text_hash(text: str) -> int:
    out = 0
    for c in text:
        out = (out * int(BASE) + ord(c) + 1) % (1 << 64)
    return out


@dataclass
class Lattice:
    """Unigram probabilities of pieces, in the order of the pieces' sorted hashes.

    ``other`` is the probability of a character spelt out in bytes, each of which is
    one of 256: it makes every text possible.
    """

    hashes: np.ndarray
    log_p: np.ndarray
    other: float
    longest: int

    @classmethod
    def from_scores(cls, scores: dict[str, float]) -> Lattice:
        """Start from a vocabulary's own scores: log-probabilities, or ranks, which by Zipf's law give some."""
        hashes = np.array([_text_hash(p) for p in scores], np.uint64)
        value = np.array(list(scores.values()), float)
        log_p = -np.log(10 - value) if (value == np.round(value)).all() else value
        order = np.argsort(hashes)
        log_p = log_p[order] - np.log(np.exp(log_p).sum()) + np.log(0.999)
        return cls(hashes[order], log_p, float(np.log(0.001)), max(map(len, scores), default=1))

    def pieces(self, chars: np.ndarray) -> list[np.ndarray]:
        """For each length, the piece that every substring of equally long words is, or -1."""
        quick = np.zeros(1 << 20, bool)
        quick[self.hashes >> np.uint64(44)] = True
        out, h = [], np.zeros(chars.shape, np.uint64)
        for size in range(1, min(self.longest, chars.shape[1]) + 1):
            h = h[:, :chars.shape[1] - size + 1] * BASE + chars[:, size - 1:] + np.uint64(1)
            piece = np.full(h.shape, -1)
            maybe = quick[h >> np.uint64(44)]
            at = np.minimum(np.searchsorted(self.hashes, h[maybe]), len(self.hashes) - 1)
            piece[maybe] = np.where(self.hashes[at] == h[maybe], at, -1)
            out.append(piece)
        return out

    def edges(self, chars: np.ndarray, pieces: list[np.ndarray]) -> list[np.ndarray]:
        """Log-probability of every substring as one unit."""
        own = np.append(self.log_p, -np.inf)  # the last stands for no piece
        out = [own[piece] for piece in pieces]
        width = 1 + (chars > 0x7F).astype(int) + (chars > 0x7FF) + (chars > 0xFFFF)
        out[0] = np.logaddexp(out[0], self.other - width * np.log(256))
        return out

    @staticmethod
    def forward(edges: list[np.ndarray]) -> list[np.ndarray]:
        """Log-probability of each prefix, summed over its segmentations."""
        prefix = [np.zeros(len(edges[0]))]
        for end in range(1, edges[0].shape[1] + 1):
            paths = [prefix[end - size] + edges[size - 1][:, end - size] for size in range(1, min(end, len(edges)) + 1)]
            prefix.append(np.logaddexp.reduce(paths, axis=0))
        return prefix

    def piece_counts(self, words: list[str]) -> np.ndarray:
        """How often each piece is expected in the words' segmentations; last, spelt-out characters."""
        counts = np.zeros(len(self.hashes) + 1)
        for _, chars in _by_length(words):
            pieces, length = self.pieces(chars), chars.shape[1]
            edges = self.edges(chars, pieces)
            prefix = self.forward(edges)
            suffix = [np.zeros(len(chars))]
            for start in range(length - 1, -1, -1):
                paths = [suffix[length - start - size] + edges[size - 1][:, start]
                         for size in range(1, min(length - start, len(edges)) + 1)]
                suffix.append(np.logaddexp.reduce(paths, axis=0))
            for size, (piece, log_p) in enumerate(zip(pieces, edges), 1):
                known = piece >= 0
                if size > 1 and not known.any():
                    continue
                before, after = np.stack(prefix[:length - size + 1], 1), np.stack(suffix[length - size::-1], 1)
                used = np.exp(before + log_p + after - prefix[-1][:, None])
                if size == 1:  # part of a single character's probability is that of its bytes
                    own = np.where(known, np.exp(np.append(self.log_p, -np.inf)[piece] - log_p), 0)
                    counts[-1] += (used * (1 - own)).sum()
                    used = used * own
                counts[:-1] += np.bincount(piece[known], used[known], len(self.hashes))
        return counts

    def refitted(self, counts: np.ndarray) -> Lattice:
        """The same pieces with probabilities in proportion to expected counts."""
        p = (counts + 0.01) / (counts + 0.01).sum()
        return Lattice(self.hashes, np.log(p[:-1]), float(np.log(p[-1])), self.longest)


def word_scores(models: list[Lattice], words: list[str]) -> np.ndarray:
    """Natural log-probability of each word (row) over all its segmentations, by model (column).

    The models share one vocabulary.
    """
    out = np.zeros((len(words), len(models)))
    for at, chars in _by_length(words):
        pieces = models[0].pieces(chars)
        for k, model in enumerate(models):
            out[at, k] = model.forward(model.edges(chars, pieces))[-1]
    return out


def _by_length(words: list[str], cells: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and characters (a row each) of words of one length, a bounded number at a time."""
    marked = [WORD_START + w for w in words]
    lengths = np.array([len(w) for w in marked])
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for part in np.array_split(same, -(-len(same) * int(length) // cells)):
            text = "".join(marked[i] for i in part).encode("utf-32-le", "replace")
            yield part, np.frombuffer(text, "<u4").reshape(len(part), length).astype(np.uint64)


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def fit_lattices(words: DataFrame, classes: int, scores: dict[str, float], rounds: int = 2) -> list[Lattice]:
    """Adapt a vocabulary's scores to the distinct words of each class by expectation-maximization.

    ``words`` has a ``word`` and, in the array ``by_class``, how often each class has it.
    """
    models = [Lattice.from_scores(scores)] * classes
    size = len(scores) + 1

    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], models: list[Lattice] = models) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((classes, size))
            for table in _gathered(batches):
                words = np.array(table.column("word").to_pylist(), object)
                by_class = _matrix(table.column("by_class"), classes)
                for k, model in enumerate(models):
                    counts[k] += model.piece_counts(words[by_class[:, k] > 0].tolist())
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts.ravel()[seen])], names=["piece", "n"])

        found = words.select("word", "by_class").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect()
        counts = np.zeros(classes * size)  # the vocabulary's size for each class
        for piece, n in found:
            counts[piece] = n
        models = [model.refitted(n) for model, n in zip(models, counts.reshape(classes, size))]
    return models


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks] or [np.zeros(0)]).reshape(-1, width)


def score_texts(docs: DataFrame, held_out: Column, scores: dict[str, float], class_column: str = "lang",
                max_classes: int = 8, frequent: int = 100_000) -> DataFrame:
    """Log10-probability of each whole text under a word model learnt from the rows not ``held_out``.

    Texts are lower-cased (A-Z) and split at ASCII white space; an end follows the last word.
    The model is a mixture of one word model for each value of ``class_column`` among the training
    rows (beyond the ``max_classes`` largest, the others form one class together); a text is scored
    under all of them, whatever its own class.  In a class with ``N`` tokens, a word seen ``c`` times
    has the probability ``(c - d) / (N + 1)`` plus its share of what the discount ``d`` has freed: the
    marginal probability of its spelling in a subword lattice, whose piece scores are adapted to the
    words of the class.  No segmentation crosses a word's border, so a text's probability in a class is
    the product of those of its words.

    Words that make up at least a ``1 / frequent`` part of all tokens, of which there are no more
    than ``frequent``, are looked up by broadcast; the others meet their scores in a shuffle,
    where none of them is common enough to burden a task.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-half smoothed word counts alone) and ``score``.  A NULL text
    is empty and has its end only.  Rows that share a ``doc_id``, NULL included, are scored together as
    one text.  Other columns are ignored; an empty table gives an empty result.
    """
    text = lower_ascii(text_or_empty("text"))
    words = F.array_append(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), END)
    of_class = F.coalesce(F.col(class_column).cast("string"), F.lit(""))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"), of_class.alias("class"))
    by_size = rows.where("not held_out").groupBy("class").count().orderBy(F.desc("count"), "class")
    found = by_size.limit(max_classes).collect()
    names, width = [r["class"] for r in found], len(found) + 1  # the last class holds all others

    number = F.coalesce(F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("class")), F.lit(0))
    tokens = rows.select("doc_id", "held_out", F.when(number > 0, number - 1).otherwise(width - 1).alias("class"),
                         F.explode(words).alias("word"))
    in_class = [F.count_if(~F.col("held_out") & (F.col("class") == k)).alias(f"c{k}") for k in range(width)]
    counts = saved(tokens.groupBy("word").agg(F.count("*").alias("n"), *in_class).select(
        "word", "n", F.array(*(f"c{k}" for k in range(width))).alias("by_class")), "word-counts")

    each = [F.col("by_class")[k] for k in range(width)]
    known = sum(each[1:], each[0])
    total = counts.agg(F.sum("n"), F.sum(known), F.count_if(known > 0)).first()
    every, train, distinct = (x or 0 for x in total)
    kinds = counts.agg(*(f(c) for c in each for f in (F.sum, lambda c: F.count_if(c > 0), lambda c: F.count_if(c == 1),
                                                      lambda c: F.count_if(c == 2)))).first()
    size, types, once, twice = np.array([x or 0 for x in kinds], float).reshape(width, 4).T
    discount = (once + 0.5) / (once + 2 * twice + 1)
    freed = np.log((discount * types + 1) / (size + 1))
    ends = counts.where(F.col("word") == END).select("by_class").first()
    shares = (np.array(ends.by_class if ends else [0] * width) + 0.01) / (sum(ends.by_class if ends else []) + 0.01 * width)

    lattices = fit_lattices(counts.where((known > 0) & (F.col("word") != END)), width, scores)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            found = np.array(table.column("word").to_pylist(), object)
            by_class = _matrix(table.column("by_class"), width)
            c = by_class.sum(axis=1)
            spelling = word_scores(lattices, found.tolist())
            spelling[found == END] = np.log(0.01)  # for a class that has no text to end
            seen = np.where(by_class > 0, np.log(np.maximum(by_class - discount, 1e-300) / (size + 1)), -np.inf)
            score = np.logaddexp(spelling + freed, seen) / np.log(10)
            base = np.log10((c + 0.5) / (train + 0.5 * (distinct + 1)))
            yield from pa.table({
                "word": table.column("word"), "n": table.column("n"), "known": (c > 0).astype(np.int64), "base": base,
                **{f"s{k}": score[:, k] for k in range(width)}}).to_batches()

    sums = ["known", "base", *(f"s{k}" for k in range(width))]
    scored = saved(counts.mapInArrow(score_words, "word string, n long, known long, base double, "
                                     + ", ".join(f"{s} double" for s in sums[2:])), "word-scores")
    common = (F.col("n") * frequent >= every) & (F.length("word") <= 100)
    often, by_doc = F.broadcast(scored.where(common)), ["doc_id", "held_out"]
    added = [F.count("*").alias("n_tokens"), *(F.sum(s).alias(s) for s in sums)]
    in_memory = tokens.join(often, "word").groupBy(by_doc).agg(*added)
    shuffled = tokens.select("doc_id", "held_out", "word").join(often.select("word"), "word", "left_anti").join(
        scored.where(~common), "word").groupBy(by_doc).agg(*added)
    texts = in_memory.unionByName(shuffled).groupBy(by_doc).agg(*(F.sum(c).alias(c) for c in ["n_tokens", *sums]))

    in_classes = F.array(*(F.col(f"s{k}") + float(np.log10(share)) for k, share in enumerate(shares)))
    best = F.array_max("scores")
    return texts.withColumn("scores", in_classes).select(
        "doc_id", "held_out", "n_tokens", F.col("known").alias("n_known"), F.lit(train).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        (best + F.log10(F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.pow(F.lit(10.0), s - best)))).alias("score"))
