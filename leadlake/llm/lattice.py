"""Likelihood of texts under a subword unigram model, summed over all segmentations.

The units are the pieces of an existing subword vocabulary, weighted by how often each occurs
in the distinct words of the training documents. A word's probability is the sum over all ways to
cut it into pieces, computed by a forward recursion over its characters. A word
seen in training is also a unit of its own, with the share of text that seen words make up
(one minus the share of words seen once, after Good and Turing). Pieces never span words,
so a text's probability is the product over its words and one end.

Training documents may be told apart by a group such as their language. Each group then has weights
of its own, and a text's probability is the sum over all groups, so a text's own group is not asked for.

Words are counted over the whole corpus and each distinct word is scored once. Blocks of documents
then get the counts and scores of the words that they hold.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.tables import saved
from leadlake.llm.texts import block_of, count_blocks, find_words, slices, string_bytes, word_column

PIECES = "piece_bpe_32k.model"
START = "▁"

_BASE = np.uint64(0x9E3779B97F4A7C15)


class PieceModel(NamedTuple):
    """Hashes of all pieces in ascending order, each piece's log probability, and those of the 256 bytes.

    Bytes spell characters that are no piece themselves. ``longest`` is the most characters of a piece.
    """

    hashes: np.ndarray
    scores: np.ndarray
    bytes: np.ndarray
    longest: int


def piece_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file, read on the driver; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return file.read()


def read_pieces(vocabulary: bytes) -> PieceModel:
    """The pieces of a vocabulary file, all equally likely; those that span words are left out."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    every = range(processor.get_piece_size())
    special = {i for i in every if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)}
    pieces = [piece for i in every if i not in special and START not in (piece := processor.id_to_piece(i))[1:]]
    hashes = np.zeros(len(pieces), np.uint64)
    for i, piece in enumerate(pieces):
        value = 0
        for character in piece:
            value = (value * int(_BASE) + ord(character)) % 2**64
        hashes[i] = value
    even = -math.log(len(pieces) + 256)
    return PieceModel(np.sort(hashes), np.full(len(pieces), even), np.full(256, even), max(map(len, pieces)))


def _equal_lengths(words: list[str], cells: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places, and a column of characters for each, START at the top."""
    lengths = np.array([len(word) for word in words], np.int64)
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        n = max(1, cells // (int(lengths[same[0]]) + 1)) if len(same) else 1
        for first in range(0, len(same), n):
            places = same[first : first + n]
            text = "".join(START + words[i] for i in places.tolist())
            characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            yield places, np.ascontiguousarray(characters.reshape(len(places), -1).T)


class Arcs(NamedTuple):
    """The pieces in words of one length. All places are those in the flattened characters.

    ``pieces`` has for each length the places where a piece starts, and which piece it is. ``odd`` are the places
    of characters that are no piece, ``letters`` the different ones among them, and ``letter`` tells which stands where.
    """

    pieces: list[tuple[np.ndarray, np.ndarray]]
    odd: np.ndarray
    letters: list[bytes]
    letter: np.ndarray


def _marks(model: PieceModel) -> np.ndarray:
    """Which values the highest 20 bits of a piece's mixed hash take; most other strings are told by them."""
    marks = np.zeros(1 << 20, bool)
    marks[(model.hashes * _BASE) >> np.uint64(44)] = True
    return marks


def _arcs(characters: np.ndarray, model: PieceModel, marks: np.ndarray) -> Arcs:
    """All pieces that the words hold."""
    width, hashes, pieces = len(characters), np.zeros(characters.shape, np.uint64), []
    for length in range(1, min(model.longest, width) + 1):
        hashes = hashes[: width - length + 1] * _BASE + characters[length - 1 :]
        places = np.flatnonzero(marks[(hashes * _BASE) >> np.uint64(44)])
        asked = hashes.ravel()[places]
        found = np.minimum(np.searchsorted(model.hashes, asked), len(model.hashes) - 1)
        same = model.hashes[found] == asked
        pieces.append((places[same], found[same]))
    odd = np.ones(characters.size, bool)
    odd[pieces[0][0]] = False
    odd = np.flatnonzero(odd)
    letters, letter = np.unique(characters.ravel()[odd], return_inverse=True)
    return Arcs(pieces, odd, [chr(x).encode("utf-8", "surrogatepass") for x in letters.tolist()], letter)


def _chances(shape: tuple[int, int], arcs: Arcs, model: PieceModel) -> tuple[list[np.ndarray], bool]:
    """For each length, the probability of the piece that starts at each character, and whether logarithms are given.

    They are given where a word may be too unlikely for a double. No word is less likely than its single characters.
    """
    width, n = shape
    single = np.zeros(width * n)
    single[arcs.pieces[0][0]] = model.scores[arcs.pieces[0][1]]
    single[arcs.odd] = np.array([model.bytes[list(letter)].sum() for letter in arcs.letters])[arcs.letter] if len(arcs.odd) else 0
    single = single.reshape(shape)
    logs = bool(single.sum(axis=0).min() < -600)
    scores = model.scores if logs else np.exp(model.scores)
    chances = [single if logs else np.exp(single)]
    for length, (places, found) in enumerate(arcs.pieces[1:], 2):
        chance = np.full((width - length + 1) * n, -np.inf if logs else 0.0)
        chance[places] = scores[found]
        chances.append(chance.reshape(-1, n))
    return chances, logs


def _forward(chances: list[np.ndarray], logs: bool) -> np.ndarray:
    """Probabilities of all beginnings of the words, summed over segmentations; logarithms if ``logs``."""
    width, n = chances[0].shape
    sums = np.full((width + 1, n), 0.0 if logs else 1.0)
    for end in range(1, width + 1):
        lengths = range(1, min(end, len(chances)) + 1)
        if logs:
            sums[end] = np.logaddexp.reduce([sums[end - k] + chances[k - 1][end - k] for k in lengths])
        else:
            sums[end] = sum(sums[end - k] * chances[k - 1][end - k] for k in lengths)
    return sums


def word_log_probabilities(words: list[str], models: list[PieceModel]) -> np.ndarray:
    """The natural logarithm of each word's probability over all its segmentations, a column for each model.

    The models differ in their weights only.
    """
    out, marks = np.zeros((len(words), len(models))), _marks(models[0])
    for places, characters in _equal_lengths(words):
        arcs = _arcs(characters, models[0], marks)
        for i, model in enumerate(models):
            chances, logs = _chances(characters.shape, arcs, model)
            whole = _forward(chances, logs)[-1]
            out[places, i] = whole if logs else np.log(whole)
    return out


def expected_pieces(words: list[str], model: PieceModel) -> np.ndarray:
    """How often each piece, and then each byte, is expected in the segmentations of the words."""
    pieces, letters, marks = np.zeros(len(model.scores)), np.zeros(256), _marks(model)
    for _, characters in _equal_lengths(words):
        arcs = _arcs(characters, model, marks)
        chances, logs = _chances(characters.shape, arcs, model)
        before = _forward(chances, logs)
        # Read from the end, the same recursion gives the sums of all endings.
        after = _forward([chance[::-1] for chance in chances], logs)[::-1]
        after = after - before[-1] if logs else after / before[-1]
        before, after, n = before.ravel(), after.ravel(), characters.shape[1]
        for k, (places, found) in enumerate(arcs.pieces, 1):
            parts = before[places], chances[k - 1].ravel()[places], after[places + k * n]
            pieces += np.bincount(found, np.exp(sum(parts)) if logs else math.prod(parts), len(pieces))
        parts = before[arcs.odd], chances[0].ravel()[arcs.odd], after[arcs.odd + n]
        weights = np.bincount(arcs.letter, np.exp(sum(parts)) if logs else math.prod(parts), len(arcs.letters))
        for letter, weight in zip(arcs.letters, weights, strict=True):
            for byte in letter:
                letters[byte] += weight
    return np.concatenate([pieces, letters])


def _block_words(rows: pa.Table) -> Iterator[tuple[int, pa.DictionaryArray, np.ndarray, int]]:
    """For each part of a block: its first document, its words, each word's document, and its number of documents."""
    data, offsets = string_bytes(rows["text"])
    for first, last in slices(offsets):
        places = offsets[first : last + 1]
        words = find_words(data[places[0] : places[-1]], places - places[0])
        yield first, word_column(words).dictionary_encode(), words.document, last - first


def count_words(blocks: DataFrame, n_groups: int) -> DataFrame:
    """The distinct lower-cased words of every block, and how often each occurs in each group's training documents."""
    names = [f"n_{i}" for i in range(n_groups)]

    def count(rows: pa.Table) -> pa.Table:
        learn, group = rows["learn"].to_numpy(), rows["group"].to_numpy()
        empty = {"word": pa.array([], pa.large_string())} | {name: pa.array([], pa.float64()) for name in names}
        parts = [pa.table(empty)]
        for first, words, document, _ in _block_words(rows):
            cells = words.indices.to_numpy().astype(np.int64) * n_groups + group[first + document]
            n = np.bincount(cells, learn[first + document], len(words.dictionary) * n_groups).reshape(-1, n_groups)
            columns = [pa.array(np.ascontiguousarray(column), pa.float64()) for column in n.T]
            parts.append(pa.table([words.dictionary, *columns], ["word", *names]))
        total = pa.concat_tables(parts).group_by("word").aggregate([(name, "sum") for name in names])
        block = pa.array(np.full(len(total), rows["block"][0].as_py(), np.int32))
        sums = [total[f"{name}_sum"].cast(pa.int64()) for name in names]
        return pa.table([block, total["word"].cast(pa.string()), *sums], ["block", "word", *names])

    columns = ", ".join(f"{name} long" for name in names)
    return blocks.groupBy("block").applyInArrow(count, f"block int, word string, {columns}")


def learn_pieces(
    vocabulary: DataFrame, model: PieceModel, n_groups: int, rounds: int = 4, smoothing: float = 0.01
) -> list[PieceModel]:
    """Weigh the pieces by how often they are expected in each group's distinct words.

    ``vocabulary`` has a count for each group, n_0 and so on. Every round expects with the weights of the one
    before. Only one total per group and piece reaches the driver, so the size of the vocabulary file bounds it.
    """

    def expect(models: list[PieceModel]):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((n_groups, len(model.scores) + 256))
            # Words of one length are summed together, so many words at once take less time each.
            waiting: list[list[str]] = [[] for _ in range(n_groups)]
            for batch in batches:
                for i, words in enumerate(waiting):
                    words += batch.column("word").filter(pc.greater(batch.column(f"n_{i}"), 0)).to_pylist()
                    if len(words) >= 50_000:
                        totals[i] += expected_pieces(words, models[i])
                        words.clear()
            for i, words in enumerate(waiting):
                totals[i] += expected_pieces(words, models[i])
            some = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals.ravel()[some])], ["piece", "n"])

        return count

    models = [model] * n_groups
    for _ in range(rounds):
        counts = vocabulary.mapInArrow(expect(models), "piece long, n double")
        counts = counts.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        weights = np.full((n_groups, len(model.scores) + 256), smoothing)
        weights.ravel()[counts["piece"].to_numpy()] += counts["n"].to_numpy()
        logs = np.log(weights / weights.sum(axis=1, keepdims=True))
        models = [model._replace(scores=row[:-256], bytes=row[-256:]) for row in logs]
    return models


def text_log_probabilities(
    docs: DataFrame, learn: Column, pieces: bytes, group: Column | None = None, most_groups: int = 8
) -> DataFrame:
    """Score the whole text of every document with a model of the documents for which ``learn`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (those seen in training), train_tokens,
    base_score (log10 probability under a word model with 0.1 added to every count) and score (log10
    probability under the subword model). Null and empty texts have the end alone. Words are lower-cased
    in A-Z. Rows that share a document id are scored one by one.

    ``group`` tells training documents apart. The ``most_groups`` most frequent groups have a model each, and all
    other documents, those with a null group included, have one together.
    """
    learn = F.coalesce(learn, F.lit(False))
    group = F.lit("") if group is None else F.coalesce(group.cast("string"), F.lit(""))
    sizes = docs.filter(learn).groupBy(group.alias("name")).agg(F.count("*").alias("n"))
    named = sizes.filter("name != ''").orderBy(F.desc("n"), "name").limit(most_groups).collect()
    ends = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    shares = np.array([ends - sum(row["n"] for row in named), *(row["n"] for row in named)], float)
    number = F.lit(0)
    for i, row in enumerate(named, 1):
        number = F.when(group == row["name"], i).otherwise(number)
    n_groups = len(shares)
    block = block_of(count_blocks(docs, block_bytes=16 << 20), "doc_id", F.xxhash64("text")).alias("block")
    blocks = docs.select("doc_id", "text", learn.cast("double").alias("learn"), number.alias("group"), block)

    names = [f"n_{i}" for i in range(n_groups)]
    words = saved(count_words(blocks, n_groups), "block-words")
    vocabulary = saved(words.groupBy("word").agg(*(F.sum(name).alias(name) for name in names)), "vocabulary")
    every = sum((F.col(name) for name in names), F.lit(0))
    seen = vocabulary.agg(
        F.count_if(every > 0).alias("distinct"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names),
        *(F.count_if(F.col(name) == 1).alias(f"once_{name}") for name in names),
    ).first()
    n_words = np.array([seen[name] for name in names], float)
    tokens = int(n_words.sum()) + ends
    distinct = seen["distinct"] + (ends > 0)
    models = learn_pieces(vocabulary, read_pieces(pieces), n_groups)
    # One is added on both sides, so that neither kind of word gets all or nothing.
    new_share = (np.array([seen[f"once_{name}"] for name in names]) + 1) / (n_words + 2)
    word_share = (n_words.sum() + 1) / (tokens + 2)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = word_log_probabilities(batch.column("word").to_pylist(), models)
            n = np.column_stack([batch.column(name).to_numpy() for name in names])
            with np.errstate(divide="ignore"):
                whole = np.log(n / np.maximum(n_words, 1)) + np.log1p(-new_share)
            logs = np.logaddexp(whole, spelled + np.log(new_share)) + math.log(word_share)
            ends = pa.array(np.arange(len(n) + 1, dtype=np.int32) * n_groups)
            logs = pa.ListArray.from_arrays(ends, pa.array(logs.astype(np.float32).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(n.sum(axis=1)), logs], ["word", "n", "logs"])

    scored = vocabulary.mapInArrow(score, "word string, n long, logs array<float>")
    answers = words.select("block", "word").join(scored, "word")

    def add_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known = answers["word"].combine_chunks().cast(pa.large_string())
        counts = answers["n"].to_numpy()
        logs = answers["logs"].combine_chunks().flatten().to_numpy().reshape(-1, n_groups).astype(float)
        base = np.log10((np.append(counts, ends) + 0.1) / (tokens + 0.1 * (distinct + 1)))
        sums, parts = [], list(_block_words(rows))
        # All parts' words are looked up at once, as each look-up first hashes the whole block's answers.
        asked = pa.concat_arrays([words.dictionary for _, words, _, _ in parts]) if parts else known[:0]
        places = np.split(pc.index_in(asked, value_set=known).to_numpy(), np.cumsum([len(words.dictionary) for _, words, _, _ in parts]))
        for (_, words, document, n), place in zip(parts, places, strict=False):
            which = place[words.indices.to_numpy()]
            columns = (np.ones(len(which)), counts[which] > 0, base[which], *logs[which].T)
            sums.append(np.column_stack([np.bincount(document, x, n) for x in columns]))
        sums = np.concatenate([*sums, np.zeros((0, 3 + n_groups))])
        with np.errstate(divide="ignore"):
            each = sums[:, 3:] + np.log(shares / shares.sum() if ends else np.full(n_groups, 1 / n_groups))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": pa.array(sums[:, 0].astype(np.int64) + 1),
                "n_known": pa.array(sums[:, 1].astype(np.int64) + int(ends > 0)),
                "train_tokens": pa.array(np.full(len(sums), tokens, np.int64)),
                "base_score": pa.array(sums[:, 2] + base[-1]),
                "score": pa.array((np.logaddexp.reduce(each, axis=1) + math.log1p(-word_share)) / math.log(10)),
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, schema)
