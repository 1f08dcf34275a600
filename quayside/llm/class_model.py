"""Language-model scoring with Brown class-based bigrams.

Exchange clustering puts the most frequent words into classes: each word in turn moves to the class that raises the
likelihood of the class bigrams most. From there Spark exchanges all words seen more than once: in each round every word
moves to the class that suits the classes of its neighbours best, until few words move or the likelihood no longer rises.
A word's probability is that of its class after the class before it, times its share of its class. Words seen once form
a class of their own, half of which is set aside for all unseen words, so the probabilities of all known words and
"unseen" sum to one.

Texts are tokenized once into chunks of word codes, each with a dictionary. Chunks and dictionaries are stored in
buckets and stay where they are. The vocabulary is cut into parts by word hash; in a round each chunk sends every part
the neighbour counts of its words in packed form, and gets one byte a word back, its class. Only counts between
frequent words and between classes, both of fixed size, reach the driver.

Defined results: a null or empty text has one token, its end; a very long text is scored whole, as a chunk of its own; repeated rows get equal scores; extra columns
are ignored; without training texts every word is unseen; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import id_remainder, stored, table
from quayside.workspace import new_lake

CLASSES = 40  # at most 126, so that a class before or after a word fits into a byte
FREQUENT_WORDS = 2_000
CHUNK_TOKENS = 1_000_000
PART_TOKENS = 2_000_000  # tokens for each part of the vocabulary
FEW_MOVES = 0.01  # share of the words that may still move when the exchange ends
END = 0  # code of the end of a text; no word hashes to it but by chance
CHUNKS = ("chunk long, words array<long>, counts array<int>, doc_ids array<string>, held_out array<boolean>, "
          "lengths array<int>, codes binary")
PIECE = "part int, chunk long, own binary, moved long"


def _packed(numbers) -> bytes:
    """32-bit integers with all lowest bytes first, then all second ones and so on, which compresses well."""
    return np.ascontiguousarray(numbers, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel().astype(np.int64)


def _by_chunk(df: DataFrame, buckets: int, name: str) -> str:
    """Store ``df`` in buckets by ``chunk``, so that joins by chunk leave its rows in place. Returns a table name."""
    path = new_lake(df.sparkSession, name)
    name = f"{name}_{uuid.uuid4().hex}"
    df.write.format("parquet").option("compression", "zstd").option("path", path).bucketBy(buckets, "chunk").saveAsTable(name)
    return name


def _chunks(batches):
    """Documents as codes into the chunk's sorted word hashes, and how often its training texts have each."""
    part, number, docs, tokens = TaskContext.get().partitionId(), 0, [], []

    def chunk() -> pd.DataFrame:
        places = dict.fromkeys(tokens)
        hashes = np.array([END if w is None else xxhash.xxh64_intdigest(w) for w in places], np.uint64).view(np.int64)
        words, place = np.unique(hashes, return_inverse=True)
        places = dict(zip(places, place.tolist()))
        codes = np.fromiter(map(places.__getitem__, tokens), "<i4", len(tokens))
        lengths = np.array([n for *_, n in docs])
        training = np.repeat([not held for _, held, _ in docs], lengths)
        return pd.DataFrame({"chunk": [part * (1 << 32) + number], "words": [words],
                             "counts": [np.bincount(codes[training], minlength=len(words))], "doc_ids": [[d for d, *_ in docs]],
                             "held_out": [[h for _, h, _ in docs]], "lengths": [lengths], "codes": [_packed(codes)]})

    for batch in batches:
        for doc_id, held, text in zip(batch["doc_id"], batch["held_out"], batch["text"]):
            words = (text or "").encode("utf-8", "replace").lower().split()
            tokens += words
            tokens.append(None)
            docs.append((doc_id, bool(held), len(words) + 1))
            if len(tokens) >= CHUNK_TOKENS:
                yield chunk()
                number, docs, tokens = number + 1, [], []
    if docs:
        yield chunk()


def _training_pairs(held_out, lengths, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Each training token's value and that of the token before it, ``end`` at the start of a text."""
    before = np.concatenate([[end], values[:-1]])
    before[np.cumsum(lengths)[:-1]] = end
    training = np.repeat(~np.asarray(held_out, bool), lengths)
    return before[training], values[training]


def _entropy(x):
    return x * np.log(np.maximum(x, 1e-300))


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """Class of each word, for ``pairs[v, w]`` occurrences of w after v. Stops when no word moves."""
    n = len(pairs)
    own = np.arange(n) % classes
    between = np.zeros((classes, classes))
    np.add.at(between, (own[:, None], own[None, :]), pairs)
    for _ in range(rounds):
        moved = 0
        for w in range(n):
            right = np.bincount(own, pairs[w], classes)
            left = np.bincount(own, pairs[:, w], classes)
            itself = pairs[w, w]
            was = own[w]
            right[was] -= itself
            left[was] -= itself
            between[was] -= right
            between[:, was] -= left
            between[was, was] -= itself
            with_row, with_column, same = between + right, between + left[:, None], np.diag(between)
            gain = (_entropy(with_row) - _entropy(between)).sum(1) + (_entropy(with_column) - _entropy(between)).sum(0)
            gain += (_entropy(same + right + left + itself) + _entropy(same)
                     - _entropy(np.diag(with_row)) - _entropy(np.diag(with_column)))
            out, into = between.sum(1) + left, between.sum(0) + right  # wherever the word goes, its neighbours' classes meet it
            gain -= _entropy(out + right.sum() + itself) - _entropy(out) + _entropy(into + left.sum() + itself) - _entropy(into)
            best = int(gain.argmax())
            between[best] += right
            between[:, best] += left
            between[best, best] += itself
            own[w] = best
            moved += best != was
        if not moved:
            break
    return own


def _frequent_classes(chunks: DataFrame, words: DataFrame, classes: int, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent of ``words`` (``word``, ``n``) that occur more than once, sorted, and their classes by the
    pairs that they form with each other."""
    top = words.where("n > 1").orderBy(F.desc("n"), "word").limit(frequent).collect()
    top = np.sort(np.array([r["word"] for r in top], np.int64))
    k = len(top)
    if not k:
        return top, top
    end = int(np.searchsorted(top, END)) if END in top else -1

    def count_pairs(batches):
        for batch in batches:
            for c in batch.itertuples():
                at = np.minimum(np.searchsorted(top, c.words), k - 1)
                places = np.where(top[at] == c.words, at, -1)[_unpacked(c.codes)]
                v, w = _training_pairs(c.held_out, c.lengths, places, end)
                pair, n = np.unique((v * k + w)[(v >= 0) & (w >= 0)], return_counts=True)
                yield pd.DataFrame({"pair": pair, "n": n})

    counted = (chunks.select("words", "held_out", "lengths", "codes").mapInPandas(count_pairs, "pair long, n long")
               .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros(k * k, np.float32)
    pairs[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return top, exchange_classes(pairs.reshape(k, k), classes)


def _numbered(chunks: DataFrame, parts: int) -> DataFrame:
    """The vocabulary, cut into ``parts`` by hash: a row with the sorted ``words`` of each part and how often (``n``)
    the training texts have them, its ``chunk`` -1, and for every chunk a row with the numbers of its words in the part."""

    def cut(batches):
        for batch in batches:
            for c in batch.itertuples():
                part = ((c.words >> 32) + (1 << 31)) * parts >> 32
                found, first = np.unique(part, return_index=True)
                yield pd.DataFrame({"part": found, "chunk": c.chunk, "words": np.split(c.words, first[1:]),
                                    "n": np.split(c.counts.astype(np.int64), first[1:])})

    def number(group: pd.DataFrame) -> pd.DataFrame:
        words, place = np.unique(np.concatenate(group["words"].tolist()), return_inverse=True)
        n = np.zeros(len(words), np.int64)
        np.add.at(n, place, np.concatenate(group["n"].tolist()))
        own = np.split(place, np.cumsum(group["words"].map(len))[:-1])
        return pd.DataFrame({"part": group["part"].iloc[0], "chunk": [-1, *group["chunk"]], "words": [words, *own],
                             "n": [n, *(n[p] for p in own)]})

    rows = "part int, chunk long, words array<long>, n array<long>"
    return stored(chunks.select("chunk", "words", "counts").mapInPandas(cut, rows).groupBy("part").applyInPandas(number, rows), "vocabulary")


def _likelihood(between: np.ndarray) -> float:
    """Log likelihood of class bigrams, but for a part that no exchange changes."""
    return _entropy(between).sum() - _entropy(between.sum(0)).sum() - _entropy(between.sum(1)).sum()


def best_classes(group: pd.DataFrame, between: np.ndarray) -> pd.DataFrame:
    """The class in which each word raises the likelihood most. ``group`` has a word's ``own`` class and how often (``n``)
    it has each class ``beside`` it: before it, or after it with the number of classes added. The last class is
    that of rare words, which no word moves to."""
    k = len(between)
    word, first, place = np.unique(group["word"], return_index=True, return_inverse=True)
    own = group["own"].to_numpy()[first].astype(int)
    cell, at = np.unique(place * 2 * k + group["beside"].to_numpy(), return_inverse=True)
    n, place, beside = np.bincount(at, group["n"]), cell // (2 * k), cell % (2 * k)
    sides = np.hstack([between.T, between])
    totals = [(np.bincount(place, n * m, len(word)), between.sum(axis)) for m, axis in ((beside < k, 0), (beside >= k, 1))]
    score = np.empty((len(word), k - 1))
    for c in range(k - 1):
        without = np.maximum(0, sides[c, beside] - n * (own[place] == c))
        score[:, c] = np.bincount(place, _entropy(without + n) - _entropy(without), len(word))
        for mine, total in totals:
            without = np.maximum(0, total[c] - mine * (own == c))
            score[:, c] -= _entropy(without + mine) - _entropy(without)
    best, known = score.argmax(1), own < k - 1
    stays = known & (score[np.arange(len(word)), np.where(known, own, 0)] >= score.max(1) - 1e-6)
    return pd.DataFrame({"word": word, "to": np.where(stays, own, best)})


def _class_bigrams(coded: DataFrame, k: int) -> np.ndarray:
    """How often the training texts of ``coded`` have a word of one class after one of another."""

    def count_classes(batches):
        for batch in batches:
            for c in batch.itertuples():
                own, codes = _classes(c), _unpacked(c.codes)
                v, w = _training_pairs(c.held_out, c.lengths, own[codes], own[codes[c.lengths[0] - 1]])
                yield pd.DataFrame({"pair": np.arange(k * k), "n": np.bincount(v * k + w, minlength=k * k)})

    counted = coded.select("held_out", "lengths", "codes", "own").mapInPandas(count_classes, "pair int, n long")
    follows = np.zeros(k * k)
    for row in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        follows[row["pair"]] = row["n"]
    return follows.reshape(k, k)


def _classes(chunk) -> np.ndarray:
    """The class of each word in the chunk's dictionary."""
    return np.frombuffer(b"".join(chunk.own), np.uint8).astype(np.int64)


def _moved(coded: DataFrame, between: np.ndarray) -> DataFrame:
    """One exchange round: for every part of every chunk's dictionary the classes (``own``) after it, and in one row
    of each part how many words ``moved``."""
    k = len(between)

    def neighbours(batches):
        for batch in batches:
            for c in batch.itertuples():
                codes, classes = _unpacked(c.codes), _classes(c)
                training = np.repeat(~np.asarray(c.held_out, bool), c.lengths)
                before, _ = _training_pairs(c.held_out, c.lengths, classes[codes], classes[codes[c.lengths[0] - 1]])
                after = np.append(classes[codes][1:], -1)
                after[np.cumsum(c.lengths) - 1] = -1  # nothing follows the end of a text
                after, codes = after[training], codes[training]
                repeated = np.asarray(c.n)[codes] > 1
                sides = [codes[m] * 2 * k + shift + x[m] for x, shift in ((before, 0), (after, k)) for m in [repeated & (x >= 0)]]
                beside, n = np.unique(np.concatenate(sides), return_counts=True)
                kinds = np.bincount(beside // (2 * k), minlength=len(classes))  # different neighbours of each word
                cuts = np.cumsum(c.sizes)[:-1]
                at = np.concatenate([[0], np.cumsum(kinds)])[cuts]
                yield pd.DataFrame({
                    "part": c.parts, "chunk": c.chunk, "own": [x.astype(np.uint8).tobytes() for x in np.split(classes, cuts)],
                    "steps": [_packed(np.diff(x, prepend=0)) for x in np.split(np.asarray(c.words), cuts)],
                    "kinds": [x.astype(np.uint8).tobytes() for x in np.split(kinds, cuts)],
                    "beside": [x.astype(np.uint8).tobytes() for x in np.split(beside % (2 * k), at)],
                    "n": [_packed(x) for x in np.split(n, at)]})

    def move(group: pd.DataFrame) -> pd.DataFrame:
        words = [np.cumsum(_unpacked(x)) for x in group["steps"]]
        every = np.concatenate(words)
        own = np.zeros(every.max() + 1, np.uint8)
        own[every] = np.frombuffer(b"".join(group["own"]), np.uint8)
        word = np.repeat(every, np.frombuffer(b"".join(group["kinds"]), np.uint8))
        n_moved = 0
        if len(word):
            best = best_classes(pd.DataFrame({"word": word, "own": own[word], "beside": np.frombuffer(b"".join(group["beside"]), np.uint8),
                                              "n": np.concatenate([_unpacked(x) for x in group["n"]])}), between)
            n_moved = int((own[best["word"]] != best["to"]).sum())
            own[best["word"]] = best["to"]
        return pd.DataFrame({"part": group["part"], "chunk": group["chunk"], "own": [own[w].tobytes() for w in words],
                             "moved": [n_moved] + [0] * (len(group) - 1)})

    sent = coded.mapInPandas(neighbours, "part int, chunk long, own binary, steps binary, kinds binary, beside binary, n binary")
    return stored(sent.groupBy("part").applyInPandas(move, PIECE), "word-classes")


def score_texts(docs: DataFrame, held_out: Column, classes: int = CLASSES, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Token counts and log10 probabilities of every text of ``docs`` (``doc_id``, ``text``), learnt from the
    rows where ``held_out`` is false: ``base_score`` by add-one word frequency, ``score`` by the class model."""
    spark, once, k = docs.sparkSession, classes, classes + 1  # the last class is that of words seen once and of unseen words
    # Ids travel as text: beside a null, pandas would turn them into floating-point numbers.
    texts = docs.select(F.col("doc_id").cast("string"), held_out.alias("held_out"), "text")
    # With fewer buckets than shuffle partitions, Spark would shuffle the stored side of a join as well.
    buckets = max(texts.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    tables = [_by_chunk(texts.mapInPandas(_chunks, CHUNKS), buckets, "word_codes")]
    chunks = spark.table(tables[0])
    n_all = chunks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n))).first()[0] or 0
    numbered = _numbered(chunks, n_all // PART_TOKENS + 1)
    pieces = numbered.where("chunk >= 0").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "words", "n"))).alias("p"))
    tables.append(_by_chunk(pieces.select("chunk", F.col("p.part").alias("parts"), F.transform("p.words", F.size).alias("sizes"),
                                          F.flatten("p.words").alias("words"), F.flatten("p.n").alias("n")), buckets, "dictionaries"))
    words = numbered.where("chunk < 0").select(F.explode(F.arrays_zip("words", "n")).alias("w")).select(
        F.col("w.words").alias("word"), "w.n").where("n > 0")
    n_words, n_tokens, n_repeated = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 1)).first()
    top, top_classes = _frequent_classes(chunks, words, classes, frequent)

    def first_classes(batches):
        for batch in batches:
            for c in batch.itertuples():
                own = np.full(len(c.words), once, np.uint8)
                _, here, there = np.intersect1d(c.words, top, assume_unique=True, return_indices=True)
                own[here] = top_classes[there]
                yield pd.DataFrame({"part": [0], "chunk": [c.chunk], "own": [own.tobytes()], "moved": [0]})

    def coded(own: DataFrame) -> DataFrame:
        """Chunks with their dictionaries and the classes of their words."""
        gathered = own.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "own"))).alias("p"))
        return (chunks.drop("words", "counts").join(spark.table(tables[1]), "chunk")
                .join(gathered.select("chunk", F.col("p.own").alias("own")), "chunk"))

    own = stored(chunks.select("chunk", "words").mapInPandas(first_classes, PIECE), "frequent-classes")
    follows = _class_bigrams(coded(own), k)
    n_moved = n_repeated
    while n_moved > FEW_MOVES * n_repeated:
        after = _moved(coded(own), follows)
        n_moved = after.agg(F.sum("moved")).first()[0]
        now = _class_bigrams(coded(after), k)
        if _likelihood(now) <= _likelihood(follows):
            break
        own, follows = after, now

    size = follows.sum(0)
    usual = (size + 1) / (follows.sum() + k)
    follows = np.log10((follows + 5 * usual) / (follows.sum(1, keepdims=True) + 5))

    def scores(batches):
        for batch in batches:
            for c in batch.itertuples():
                n, own, codes = np.asarray(c.n, float), _classes(c), _unpacked(c.codes)
                base = np.log10((n + 1) / (n_tokens + n_words + 1))
                share = np.maximum(n, 1e-300) / np.maximum(size[own], 1)
                share[own == once] /= 2
                share[n == 0] = 0.5 if size[once] else 1.0
                starts = np.cumsum(c.lengths) - c.lengths
                before = np.concatenate([[0], own[codes[:-1]]])
                before[starts] = own[codes[c.lengths[0] - 1]]  # a text starts after an end
                known, base, score = (np.add.reduceat(x, starts) for x in (
                    (n > 0).astype(int)[codes], base[codes], np.log10(share)[codes] + follows[before, own[codes]]))
                yield pd.DataFrame({"doc_id": c.doc_ids, "held_out": c.held_out, "n_tokens": c.lengths, "n_known": known,
                                    "train_tokens": n_tokens, "base_score": base, "score": score})

    scored = stored(coded(own).mapInPandas(scores, "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                                   "base_score double, score double"), "text-scores")
    for name in tables:
        spark.sql(f"DROP TABLE {name}")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; one id remainder in seven is held out from training."""
    return score_texts(table(spark, tables_dir, "documents"), id_remainder(F.col("doc_id"), 7) == 2)
