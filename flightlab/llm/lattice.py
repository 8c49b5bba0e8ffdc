"""Log probability of texts under a lattice of subword pieces.

A word can be spelled with the pieces of an existing vocabulary in many ways.  Its probability is
the sum over all of them, computed by a forward recursion in log space.  Words that the training
texts contain are also pieces of their own, with their discounted share of the training words; the
discount is what the spellings of all other words share.  The pieces' probabilities start from the
vocabulary's order and are fitted to the training words by expectation maximisation.
"""

from __future__ import annotations

from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.llm.storage import stored

#: Stands for the end of a text among its words; no word contains white space.
END = "\n"
WORD_START = "▁"
#: Log probability of each byte of a character that no piece covers.
BYTE_SCORE = -16.0
#: Words with at least this share of all tokens are broadcast, so there are at most as many as its inverse.
FREQUENT_SHARE = 1 / (1 << 18)
FITTING_ROUNDS = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@cache
def vocabulary(path: str) -> tuple[ahocorasick.Automaton, np.ndarray, np.ndarray]:
    """A matcher for the pieces of a SentencePiece file, their lengths and their first log probabilities."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    matcher, lengths, scores = ahocorasick.Automaton(), [], []
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            matcher.add_word(model.id_to_piece(i), len(lengths))
            lengths.append(len(model.id_to_piece(i)))
            scores.append(model.get_score(i))
    matcher.make_automaton()
    # Scores fall by one from piece to piece here: they are ranks, taken as ranks of a Zipf distribution.
    shares = 1 / (10 + max(scores) - np.array(scores))
    return matcher, np.array(lengths), np.log(shares / shares.sum())


def word_scores(words: list[str], path: str, scores: np.ndarray,
                weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each word over all its spellings.

    With ``weights``, also the expected number of uses of each piece in so many copies of the words.
    """
    matcher, lengths, _ = vocabulary(path)
    joined = END.join(WORD_START + w for w in words)
    found = np.array(list(matcher.iter(joined)), dtype=np.int64).reshape(-1, 2)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    firsts = np.cumsum(sizes + 1) - sizes - 1
    # Each character can also be spelled by its bytes.
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    single = np.flatnonzero(codes != ord(END))
    spelled = BYTE_SCORE * (1 + (codes[single] > 0x7F) + (codes[single] > 0x7FF) + (codes[single] > 0xFFFF))
    to = np.concatenate([found[:, 0] + 1, single + 1])
    start = np.concatenate([found[:, 0] + 1 - lengths[found[:, 1]], single])
    cost = np.concatenate([scores[found[:, 1]], spelled])
    piece = np.concatenate([found[:, 1], np.full(len(single), -1)])
    word = np.searchsorted(firsts, start, side="right") - 1

    def recursion(source: np.ndarray, target: np.ndarray, step: np.ndarray, known: np.ndarray) -> np.ndarray:
        order = np.lexsort((target, step))
        source, target, gain, step = source[order], target[order], cost[order], step[order]
        cuts = np.searchsorted(step, np.arange(1, step[-1] + 2)).tolist() if len(step) else [0]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                new = np.flatnonzero(np.append(True, target[a + 1:b] != target[a:b - 1]))
                known[target[a:b][new]] = np.logaddexp.reduceat(known[source[a:b]] + gain[a:b], new)
        return known

    forward = np.full(len(joined) + 2, -np.inf)
    forward[firsts] = 0
    forward = recursion(start, to, to - firsts[word], forward)
    totals = forward[firsts + sizes]
    if weights is None:
        return totals, None
    backward = np.full(len(joined) + 2, -np.inf)
    backward[firsts + sizes] = 0
    backward = recursion(to, start, firsts[word] + sizes[word] - start, backward)
    uses = np.exp(forward[start] + cost + backward[to] - totals[word]) * weights[word]
    return totals, np.bincount(piece[piece >= 0], weights=uses[piece >= 0], minlength=len(lengths))


def fit_pieces(words: DataFrame, path: str, rounds: int = FITTING_ROUNDS) -> np.ndarray:
    """Log probabilities of the vocabulary's pieces, fitted to words with their counts (word, count)."""
    scores = vocabulary(path)[2]
    shared = words.sparkSession.sparkContext.broadcast

    def expected(current):
        def count(batches):
            total = 0
            for batch in batches:
                if batch.num_rows:
                    total = total + word_scores(batch.column(0).to_pylist(), path, current.value, batch.column(1).to_numpy())[1]
            if isinstance(total, np.ndarray):
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["piece", "uses"])
        return count

    for _ in range(rounds):
        uses = words.mapInArrow(expected(shared(scores)), "piece int, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
        totals = np.full(len(scores), 0.01)
        for row in uses.toLocalIterator():
            totals[row["piece"]] += row["uses"]
        scores = np.log(totals / totals.sum())
    return scores


def tokens(text: Column) -> Column:
    """The words of a text, A-Z in lower case, and the end mark; a null text has only the end mark."""
    text = F.coalesce(text, F.lit(""))
    # Both branches give the same for ASCII, where lower() is several times faster.
    folded = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    words = F.split(folded, r"[\x20\x09-\x0D]+")
    return F.concat(F.filter(words, lambda w: w != ""), F.array(F.lit(END)))


def score_texts(docs: DataFrame, training: Column, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text under a model of the texts where ``training`` holds.

    Returns ``id_col``, n_tokens (words and the end), n_known (tokens that the training texts have),
    train_tokens, base_score (log10 probability under smoothed word frequencies alone) and score
    (log10 probability under the lattice).  Without any training text the pieces' first
    probabilities are used.  Ids must be unique.
    """
    spark = docs.sparkSession
    split = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                        F.explode(tokens(F.col(text_col))).alias("word"))
    counts = stored(split.groupBy("word").agg(F.count("*").alias("n"), F.count_if("training").alias("count")), "word-counts")
    ends = F.when(F.col("word") == END, F.col("count"))
    seen = counts.agg(F.sum("n").alias("all"), F.sum("count").alias("tokens"), F.count_if(F.col("count") > 0).alias("distinct"),
                      F.coalesce(F.max(ends), F.lit(0)).alias("ends"),
                      F.count_if((F.col("count") == 1) & (F.col("word") != END)).alias("once"),
                      F.count_if((F.col("count") == 2) & (F.col("word") != END)).alias("twice")).first()
    total, words_seen = seen["tokens"] or 0, (seen["tokens"] or 0) - seen["ends"]
    discount = max(0.1, seen["once"] / max(1, seen["once"] + 2 * seen["twice"]))
    spare = discount * (seen["distinct"] - (seen["ends"] > 0)) / words_seen if words_seen else 1.0
    end_chance = (seen["ends"] + 0.5) / (total + 1)

    pieces = fit_pieces(counts.where((F.col("count") > 0) & (F.col("word") != END)).select("word", "count"), pieces_path)
    shared = spark.sparkContext.broadcast(pieces)

    def score(batches):
        for batch in batches:
            words, own = batch.column(0).to_pylist(), batch.column(2).to_numpy()
            spelled = word_scores(words, pieces_path, shared.value)[0] / np.log(10) if words else np.zeros(0)
            with np.errstate(divide="ignore"):
                whole = np.log10(np.maximum(own - discount, 0) / max(1, words_seen))
            value = np.logaddexp(whole * np.log(10), (spelled + np.log10(spare)) * np.log(10)) / np.log(10) + np.log10(1 - end_chance)
            ended = np.array([w == END for w in words], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array((own > 0).astype(np.int64)),
                 pa.array(np.log10((own + 0.5) / (total + 0.5 * (seen["distinct"] + 1)))),
                 pa.array(np.where(ended, np.log10(end_chance), value))], names=["word", "n", "known", "base", "value"])

    scored = stored(counts.select("word", "n", "count").mapInArrow(
        score, "word string, n long, known long, base double, value double"), "word-scores")
    frequent = scored.where(F.col("n") >= (seen["all"] or 0) * FREQUENT_SHARE).drop("n")
    sums = [F.count("*").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("value").alias("score")]
    placed = split.select("id", "word")
    common = placed.join(F.broadcast(frequent), "word").groupBy("id").agg(*sums)
    rare = placed.join(F.broadcast(frequent.select("word")), "word", "left_anti").join(
        scored.where(F.col("n") < (seen["all"] or 0) * FREQUENT_SHARE).drop("n"), "word").groupBy("id").agg(*sums)
    names = ["n_tokens", "n_known", "base_score", "score"]
    return (common.union(rare).groupBy("id").agg(*(F.sum(n).alias(n) for n in names))
            .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))
