"""Encode texts word by word with a public tokenizer, remembering words already seen.

Tokenizers cut a text into pieces before they merge anything, and no piece of the
supported vocabularies runs from a word into the white space after it. A text can
therefore be cut in front of white space without changing its tokens. Most words of
a corpus repeat, so each worker encodes a word once and then looks it up.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode's white space characters
SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WITH_SPACE = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
SINGLE_SPACE = re.compile(f"(?<=[^{SPACES}]) (?=[^{SPACES}])")

MAX_WORDS = 1_000_000
SEGMENT_CHARS = 2_000_000
BATCH_BYTES = 8_000_000


class RunEncoder:
    """Ids of single words, encoded many at a time.

    One call for a run of words costs half as much as a call for each. Where a word
    ends shows in the tokens: they carry a suffix at the end of a word, or a sign for
    the space in front of it. Words that could be cut otherwise are encoded alone.
    """

    RUN = 500

    def __init__(self, model):
        self.model = model
        suffix = getattr(model.model, "end_of_word_suffix", None)
        vocabulary = model.get_vocab(with_added_tokens=False)
        self.edge = np.zeros(model.get_vocab_size() + 1, bool)
        if suffix:
            self.plain, self.between = re.compile("[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+[.,]?"), " "
            self.edge[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True
        else:
            self.plain, self.between = re.compile(f" [^{SPACES}<\\[]+"), ""
            self.edge[[i for t, i in vocabulary.items() if t.startswith("\u0120")]] = True
        self.by_suffix = bool(suffix)

    def alone(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.model.encode_batch_fast(words, add_special_tokens=False)]

    def __call__(self, words: list[str]) -> list[bytes]:
        out = dict.fromkeys(words, b"")
        plain = [w for w in words if self.plain.fullmatch(w)]
        other = [w for w in words if not self.plain.fullmatch(w)]
        out.update(zip(other, self.alone(other)))
        runs = [plain[at : at + self.RUN] for at in range(0, len(plain), self.RUN)]
        texts = [self.between.join(r) for r in runs]
        for run, found in zip(runs, self.model.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            edges = np.flatnonzero(self.edge[ids])
            if self.by_suffix:  # a word has one end, and another one if a stop or comma follows
                ends = np.cumsum([1 + (w[-1] in ".,") for w in run])
                bounds = np.append(0, edges[ends - 1] + 1) if len(edges) == ends[-1] else []
            else:
                bounds = np.append(edges, len(ids))
            if len(bounds) != len(run) + 1:
                out.update(zip(run, self.alone(run)))
                continue
            data, bounds = ids.tobytes(), (4 * bounds).tolist()
            out.update((w, data[a:b]) for w, a, b in zip(run, bounds, bounds[1:]))
        return [out[w] for w in words]


class WordEncoder:
    """Token ids of whole texts, encoded a word at a time and each word once."""

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        self.at_single_space = path.endswith(".model")
        if self.at_single_space:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda words: [array("I", ids).tobytes() for ids in model.encode(words, num_threads=1)]
            self.cut = lambda texts: pa.array([SINGLE_SPACE.split(t) for t in texts], pa.list_(pa.string()))
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.encode = RunEncoder(model)
            ids = lambda text: model.encode(text, add_special_tokens=False).ids
            if ids(" a b") == ids("a\nb"):  # white space leaves no tokens
                self.cut = lambda texts: pc.ascii_split_whitespace(pa.array(texts, pa.string()))
            else:
                self.cut = lambda texts: pa.array([WITH_SPACE.findall(t) for t in texts], pa.list_(pa.string()))

    def segments(self, text: str) -> Iterator[str]:
        """Cut a long text at places that leave its tokens as they are."""
        at = 0
        breaks = SINGLE_SPACE if self.at_single_space else re.compile(f"(?<=[^{SPACES}])(?=[ \\t\\n\\r])")
        while len(text) - at > SEGMENT_CHARS and (found := breaks.search(text, at + SEGMENT_CHARS)):
            yield text[at : found.start()]
            at = found.end()
        yield text[at:]

    def words_ids(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.max_words:
            self.known.clear()
            new = words
        self.known.update(zip(new, self.encode(new)))
        return [self.known[w] for w in words]

    def _segment_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cut = self.cut(texts)
        coded = cut.flatten().dictionary_encode()
        ids = self.words_ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), "i8", len(ids)) // 4
        table, starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.append(0, np.cumsum(lengths))
        bounds = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        places = np.repeat(starts[codes] - ends[:-1], lengths) + np.arange(ends[-1])
        return table[places], np.diff(ends[bounds])

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after the other, and the number of each."""
        if not any(len(t) > SEGMENT_CHARS for t in texts):
            return self._segment_ids(texts)
        parts = [[self._segment_ids([s])[0] for s in self.segments(t)] for t in texts]
        return np.concatenate([i for p in parts for i in p]), np.array([sum(map(len, p)) for p in parts])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, kept from task to task."""
    return WordEncoder(path)


def byte_batches(batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each have about ``limit`` bytes at most."""
    for batch in batches:
        sizes = [n or 0 for n in pc.binary_length(batch[column]).to_pylist()]
        start = total = 0
        for at, n in enumerate(sizes):
            if total and total + n > limit:
                yield batch.slice(start, at - start)
                start, total = at, 0
            total += n
        if len(sizes) > start:
            yield batch.slice(start)
