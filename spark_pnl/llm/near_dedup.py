"""Near-duplicate texts by order MinHash and banded alignment.

A text is read as words without case and punctuation. Its runs of five words, each
labelled with how often it has occurred before, are put in a random order; the first
three of that order, taken in the order of the text, form one key, and 20 random
orders give 20 keys. Unlike plain MinHash, such keys differ when the same passages
stand in another order, so equal keys point to a small edit distance. Texts that
share a key are candidates, and an alignment in a band around the diagonal decides:
they are linked when the edits between them are at most a fifth of the longer text's
words. Pairs with up to a twentieth of their words changed, or four fifths of their runs
in common, nearly always share a key; beyond that, ever fewer do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_pnl.llm.components import connected_components
from spark_pnl.llm.encoding import byte_batches
from spark_pnl.llm.rows import ROW, text_or_empty, with_row_key
from spark_pnl.session import staged

WORDS = 5
SIMILARITY = 0.8
SAMPLE = 3
KEYS = 20
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
BINS = 2048
TILE = 1024
BAND_CELLS = 400_000
LONG = 500
# Words are compared as one character each, out of this range
FIRST_CHAR, N_CHARS = 0x0800, 0xD000


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the bounds of each text among them.

    In scripts written without spaces, every character is a word.
    """
    cut = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, f"([{UNSPACED}])", r" \1 "))
    coded = cut.flatten().dictionary_encode()
    plain = [("".join(filter(str.isalnum, w)) or w[:0]).lower().encode() for w in coded.dictionary.to_pylist()]
    table = _mix(np.fromiter((zlib.crc32(w) << 32 | zlib.adler32(w) for w in plain), "u8", len(plain)))
    real = np.fromiter(map(bool, plain), bool, len(plain))
    codes = coded.indices.to_numpy()
    kept = np.append(0, np.cumsum(real[codes]))
    bounds = cut.offsets.to_numpy() - cut.offsets[0].as_py()
    return table[codes[real[codes]]], kept[bounds]


def labelled_runs(words: np.ndarray, size: int = WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words, each with its number among equal runs."""
    n = max(1, len(words) - size + 1)
    runs = np.zeros(n, "u8")
    for j in range(min(size, len(words))):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[j : j + n]
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    seen = np.arange(n) - np.maximum.accumulate(np.where(first, np.arange(n), 0))
    runs[order] = _mix(ranked + seen.astype("u8") * np.uint64(0xD1B54A32D192ED03))
    return runs


def order_keys(runs: np.ndarray, keys: int = KEYS, sample: int = SAMPLE) -> np.ndarray:
    """One key for each random order: its first runs, combined in text order."""
    factors = _mix(np.arange(1, keys + 1, dtype="u8")) | np.uint64(1)
    out = np.zeros(keys, "u8")
    step = max(1, 2_000_000 // len(runs))  # bounds memory for very long texts
    for at in range(0, keys, step):
        part = factors[at : at + step]
        ranks = runs[None, :] * part[:, None]
        if len(runs) > sample:
            places = np.sort(np.argpartition(ranks, sample - 1, axis=1)[:, :sample], axis=1)
        else:
            places = np.tile(np.arange(len(runs)), (len(part), 1))
        for j in range(places.shape[1]):
            out[at : at + step] = _mix(out[at : at + step] + runs[places[:, j]]) * part
    return out


SKETCH = "text_id long, n_words int, keys array<long>, words string, bins binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in byte_batches(batches, "text"):
        hashes, bounds = word_hashes(batch["text"])
        chars = (hashes % np.uint64(N_CHARS) + np.uint64(FIRST_CHAR)).astype("<u2")
        ids, keys, words, bins = [], [], [], []
        for a, b, text in zip(bounds, bounds[1:], batch["text"]):
            if a == b:  # no words: equal only to the same text
                raw = text.as_py().encode()
                ids.append(np.uint64(zlib.crc32(raw) << 32 | zlib.adler32(raw)).astype("i8"))
                keys.append([])
            else:
                runs = labelled_runs(hashes[a:b])
                whole = hashes[a:b] * (2 * np.arange(b - a, dtype="u8") + np.uint64(0x9E3779B97F4A7C15))
                ids.append(_mix(whole.sum(keepdims=True))[0].astype("i8"))
                keys.append(order_keys(runs).view("i8"))
            words.append(chars[a:b].tobytes().decode("utf-16-le"))
            held = np.zeros(BINS, bool)
            held[labelled_runs(hashes[a:b], 1)[: b - a] % np.uint64(BINS)] = True
            bins.append(np.packbits(held).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:-1], pa.array(ids, pa.int64()), pa.array(np.diff(bounds), pa.int32()),
                pa.array(keys, pa.list_(pa.int64())), pa.array(words, pa.string()), pa.array(bins, pa.binary()),
            ],
            [*batch.schema.names[:-1], "text_id", "n_words", "keys", "words", "bins"],
        )


def may_be_near(x: np.ndarray, y: np.ndarray, most: int) -> bool:
    """False for long texts that differ too much in their words or two-word runs.

    An edit takes at most one word and two such runs out of a text.
    """
    for size in (1, 2):
        counts = [
            np.bincount((t[: len(t) - size + 1].astype("u4") * size * 31 + t[size - 1 :]) % 65_521, minlength=65_521) for t in (x, y)
        ]
        if np.maximum(counts[0] - counts[1], 0).sum() > size * most:
            return False
    return True


def within_edits(one: list[np.ndarray], two: list[np.ndarray], most: np.ndarray) -> np.ndarray:
    """Which pairs of word lists are at most ``most`` edits apart, by alignment in a band.

    Pairs of about equal size advance together by one word at a time. A cell of the band
    holds the edits between the first words of both texts; a quarter of the band settles
    close copies.
    """
    n, m = np.array([len(x) for x in one]), np.array([len(y) for y in two])
    near, open_ = np.zeros(len(one), bool), np.abs(n - m) <= most
    for i in np.flatnonzero(open_ & (np.minimum(n, m) > LONG)):
        open_[i] = may_be_near(one[i], two[i], most[i])
    for width in (4, 1):
        left = np.flatnonzero(open_ & ~near & (np.abs(n - m) <= most // width))
        left = left[np.argsort(n[left], kind="stable")]
        while len(left):
            size = max(1, BAND_CELLS // int(2 * (most[left] // width).max() + 1))
            part, left = left[:size], left[size:]
            k = int((most[part] // width).max())
            x, y = np.zeros((len(part), n[part].max()), "<u2"), np.ones((len(part), max(n[part].max(), m[part].max()) + 2 * k + 1), "<u2")
            for row, i in enumerate(part):
                x[row, : n[i]], y[row, k : k + m[i]] = one[i], two[i]
            along = np.arange(2 * k + 1, dtype="i4")
            edits = np.tile(np.where(along >= k, along - k, 1 << 28).astype("i4"), (len(part), 1))
            done = 0
            for at in range(n[part].max() + 1):
                while done < len(part) and n[part[done]] == at:
                    near[part[done]] = edits[done, m[part[done]] - at + k] <= most[part[done]] // width
                    done += 1
                if done == len(part):
                    break
                last = edits[done:]
                stay = last + (x[done:, at, None] != y[done:, at : at + 2 * k + 1])
                np.minimum(stay[:, :-1], last[:, 1:] + 1, out=stay[:, :-1])
                edits[done:] = np.minimum.accumulate(stay - along, axis=1) + along
    return near


def _codes(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(w.as_py().encode("utf-16-le"), "<u2") for w in words]


def _bits(bins: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(bins.to_pylist()), "<u8").reshape(len(bins), -1)


def _near_rows(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, m, x, y = batch["n"].to_numpy(), batch["m"].to_numpy(), _bits(batch["p"]), _bits(batch["q"])
        most = np.floor(np.maximum(n, m) * share + 1e-9).astype("i8")
        missing = np.maximum(np.bitwise_count(x & ~y).sum(axis=1), np.bitwise_count(y & ~x).sum(axis=1))
        batch, most = batch.take(pa.array(np.flatnonzero(missing <= most))), most[missing <= most]
        near = within_edits(_codes(batch["x"]), _codes(batch["y"]), most)
        yield batch.select(["a", "b"]).filter(pa.array(near))


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those ``pairs`` (a, b) of text ids whose word alignment reaches ``similarity``.

    An edit takes at most one word out of a text. So when each word is labelled with how
    often it has occurred before, no more words of one text are missing in the other
    than there are edits between them. The words are first compared by the bins that
    they hash to, which can only hide missing ones: no similar pair is left out.
    """
    needed = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct(), "text_id")
    one = needed.select(F.col("text_id").alias("a"), F.col("n_words").alias("n"), F.col("words").alias("x"), F.col("bins").alias("p"))
    two = needed.select(F.col("text_id").alias("b"), F.col("n_words").alias("m"), F.col("words").alias("y"), F.col("bins").alias("q"))
    share = round(1 - similarity, 6)
    both = pairs.join(one, "a").join(two, "b").where(f"abs(n - m) <= floor(greatest(n, m) * {share} + 1e-9)")
    return both.mapInArrow(lambda b: _near_rows(b, share), "a long, b long")


def link_classes(texts: list[np.ndarray], pairs: np.ndarray, classes: np.ndarray, share: float) -> list[tuple[int, int]]:
    """Links between different classes among ``pairs`` of similar texts, enough to join them.

    A pair is left out once its texts are in one class. For each two classes a few pairs
    are compared at first and more when these differ.
    """
    names, member = np.unique(classes, return_inverse=True)
    joined, links, turn = np.arange(len(names)), [], 4
    sizes = np.array([len(t) for t in texts])
    while True:
        at = joined[member[pairs]]
        pairs, at = pairs[at[:, 0] != at[:, 1]], np.sort(at[at[:, 0] != at[:, 1]], axis=1)
        if not len(pairs):
            return links
        order = np.lexsort((at[:, 1], at[:, 0]))
        pairs, at = pairs[order], at[order]
        first = np.append(True, (at[1:] != at[:-1]).any(axis=1))
        place = np.arange(len(pairs)) - np.maximum.accumulate(np.where(first, np.arange(len(pairs)), 0))
        now = pairs[place < turn]
        most = np.floor(sizes[now].max(axis=1) * share + 1e-9).astype("i8")
        near = within_edits([texts[i] for i in now[:, 0]], [texts[i] for i in now[:, 1]], most)
        pairs, turn = pairs[place >= turn], turn * 8
        for i, j in now[near].tolist():
            a, b = joined[member[i]], joined[member[j]]
            if a != b:
                links.append((i, j))
                joined[joined == a] = b


def links_between_classes(members: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) that join all classes which hold similar texts with a common key.

    ``members`` has key, text_id and component. Groups with a common key are dealt to
    tiles, and each two tiles are compared by one task, so no pair leaves it but the
    links it finds. Pairs that pass the bins of :func:`similar_pairs` are aligned, each
    under its first common key only.
    """
    tiles = members.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = members.join(tiles, "key").withColumn("tile", F.pmod(F.xxhash64("text_id"), F.col("tiles")).cast("int"))
    facing = dealt.withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "key", F.least("tile", "facing").alias("low"), F.greatest("tile", "facing").alias("high"), "tile", "text_id", "component"
    )
    share = round(1 - similarity, 6)

    def compare(part: pa.Table) -> pa.Table:
        part = part.sort_by("text_id").combine_chunks()
        ids, n, classes, tile = (np.asarray(part[c]) for c in ("text_id", "n_words", "component", "tile"))
        packed = _bits(part["bins"]).view("u1")
        keys = np.array(part["keys"].to_pylist(), "i8")
        a, b = (np.flatnonzero(tile == part[side][0].as_py()) for side in ("low", "high"))
        held = [np.unpackbits(packed[side], axis=1).astype("f4") for side in (a, b)]
        most = np.floor(np.maximum(n[a][:, None], n[b]) * share + 1e-9)
        missing = np.maximum(held[0].sum(axis=1)[:, None], held[1].sum(axis=1)) - held[0] @ held[1].T
        hit = (missing <= most) & (np.abs(n[a][:, None] - n[b]) <= most) & (classes[a][:, None] != classes[b])
        if part["low"][0].as_py() == part["high"][0].as_py():
            hit = np.triu(hit)
        order = int(np.flatnonzero(keys[0] == part["key"][0].as_py())[0])
        for earlier in range(order):
            hit &= keys[a, earlier][:, None] != keys[b, earlier]
        row, column = np.nonzero(hit)
        links = np.array(link_classes(_codes(part["words"]), np.stack([a[row], b[column]], axis=1), classes, share), "i8").reshape(-1, 2)
        one, two = ids[links[:, 0]], ids[links[:, 1]]
        return pa.table({"a": np.minimum(one, two), "b": np.maximum(one, two)})

    return facing.join(texts, "text_id").groupBy("key", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The class of near copies of every document; one result row per input row.

    Columns: ``_row_key``, ``doc_id``, ``class_id`` (smallest id in its class), ``class_size``
    and ``kept``: one row of each class stays, the one with the most words, then the
    smallest id (NULL last), then the earliest row. Texts with the same words in the
    same order are always one class. Texts without words are alike only when
    identical, NULL counting as empty. An empty table gives an empty result; other
    columns of ``docs`` are ignored.

    Copies are one text from the start. In each group with a common key all texts are
    compared with two of them, the smallest and the largest id, which finds the links
    of a group of thousands without making all its pairs. Groups whose texts are then
    still in different classes are compared once more with other texts drawn for each
    key. Then every pair that has a common key, but is still in different classes, is
    compared.
    """
    rows = with_row_key(docs).select(ROW, F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sketches = staged(
        rows.mapInArrow(_sketch, f"{ROW} struct<file:bigint,at:bigint>, doc_id {id_type}, {SKETCH}"), "sketches"
    )
    texts = sketches.select("text_id", "n_words", "keys", "words", "bins").dropDuplicates(["text_id"])
    # keys that different texts share
    keyed = sketches.select(F.explode("keys").alias("key"), "text_id")
    shared = keyed.groupBy("key").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).where("low < high")
    members = staged(keyed.join(shared, "key").distinct(), "shared-keys")
    pairs = members.select("text_id", F.explode(F.array("low", "high")).alias("hub"))
    links, known, classes = None, None, None
    for _ in range(2):
        pairs = pairs.where("text_id != hub").select(
            F.least("text_id", "hub").alias("a"), F.greatest("text_id", "hub").alias("b")
        ).distinct()
        if known is not None:
            pairs = pairs.join(known, ["a", "b"], "left_anti")
        pairs = staged(pairs, "candidates")
        known = pairs if known is None else known.unionByName(pairs)
        found = staged(similar_pairs(pairs, texts, similarity), "similar")
        links = found if links is None else links.unionByName(found)
        classes = connected_components(links)
        placed = members.select("key", "text_id").join(classes, F.col("text_id") == F.col("node"), "left").select(
            "key", "text_id", F.coalesce("component", "text_id").alias("component")
        )
        turn = F.xxhash64("key", "component")
        hubs = placed.groupBy("key").agg(
            F.min_by("text_id", turn).alias("h1"), F.min_by("component", turn).alias("c1"),
            F.max_by("text_id", turn).alias("h2"), F.max_by("component", turn).alias("c2"),
        ).where("c1 != c2")
        pairs = placed.join(hubs, "key").select(
            "text_id", F.explode(F.expr("filter(array(if(component != c1, h1, NULL), if(component != c2, h2, NULL)), h -> h IS NOT NULL)")).alias("hub")
        )
    apart = staged(placed.join(hubs, "key", "left_semi"), "apart")
    found = staged(links_between_classes(apart, texts, similarity), "similar")
    if not found.isEmpty():
        classes = connected_components(links.unionByName(found))
    placed = sketches.select(ROW, "doc_id", "text_id", "n_words").join(
        classes, F.col("text_id") == F.col("node"), "left"
    ).withColumn("component", F.coalesce("component", "text_id"))
    best = F.struct((-F.col("n_words")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    groups = placed.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"), F.min(best)[ROW].alias("keep_row")
    )
    return placed.join(groups, "component").select(
        ROW, "doc_id", "class_id", "class_size", (F.col(ROW) == F.col("keep_row")).alias("kept")
    )
