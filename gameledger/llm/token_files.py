"""Documents as flat files of token ids.

A written corpus is a set of parts in ascending ``doc_id`` order.  A part is
three flat little-endian files: ``.tokens`` (unsigned 16- or 32-bit ids of all
its documents, each closed by the end id), ``.offsets`` (64-bit, one more than
it has documents, counted in ids from the start of the part) and ``.docs``
(64-bit document ids, the lowest number for a missing one).  The manifest has a row per part; where a part starts in
the whole corpus is the sum of the parts before it.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from collections.abc import Container, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gameledger.llm.common import filled_id, own_id, return_free_memory, whole_text, worker_memory
from gameledger.session import new_run_folder, staged

MANIFEST = "part int, stem string, n_docs long, n_tokens long, width int"
CACHED_WORDS = 350_000
"""Words whose ids a worker remembers; when it has more, it keeps those that came up again."""
PROBE = "It's a test, of 3.5 words. Two  spaces\n\tand a line; caf\u00e9s, \u4f60\u597d... done ,"

# Starts a piece that no space precedes (other pieces never start with one); closes a text.
_FIRST, _END = " ", "  end"
# Byte-level vocabularies write a byte as the character of its number where that is
# visible, and the others, in order, as the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_ALPHABET = {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_SPACE = _ALPHABET[32]
_BEYOND_LATIN = "\u0250"
_MARKS = {".", ","}
_BEFORE_WORD = re.compile(r" (?=\S)")
_LOOSE_SPACE = re.compile(r" (?!\S)")


class _Codes(dict):
    """Numbers pieces as they are first looked up."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        self.new.append(piece)
        return code


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The tokenizer never joins characters across a space that a visible character
    follows, nor a letter with a full stop or comma after it, so a text's ids are
    those of its pieces between such places.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        largest = max(self.tokenizer.get_vocab_size() - 1, end_id)
        self.dtype = np.dtype(np.uint16 if largest < 1 << 16 else np.uint32)
        self.merges = Tokenizer(self.tokenizer.model)  # for words spelled in the vocabulary's characters
        self.together = 1 if getattr(self.tokenizer.model, "ignore_merges", True) else 16  # words of a text
        self.opens = np.zeros(largest + 1, bool)  # whether a token starts with a space
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token[:1] == _SPACE]] = True
        self.forget()

    def forget(self) -> None:
        self.codes = _Codes()
        self.ids = np.empty(0, self.dtype)
        self.starts = np.empty(0, np.uint32)
        self.lengths = np.empty(0, np.uint32)
        self.again = np.empty(0, bool)  # whether later texts used a word again

    def forget_rare(self) -> None:
        """Keep the words that came up again, the oldest if they are over half of the limit."""
        kept = np.flatnonzero(self.again)[: CACHED_WORDS // 2]
        words, ids, lengths = list(self.codes), self.spell(kept), self.lengths[kept]
        self.forget()
        for code in kept.tolist():
            self.codes[words[code]] = len(self.codes)
        self.starts, self.lengths, self.again = np.zeros(len(kept), np.uint32), lengths, np.zeros(len(kept), bool)
        self.put(np.arange(len(kept)), lengths.astype(np.int64), ids)

    def learn(self) -> None:
        """Find the ids of the pieces that were numbered since the last call."""
        codes, new = self.codes, self.codes.new
        at = len(codes) - len(new)
        words, spelled, spaced, other, marked, pairs = [], [], [], [], [], []
        for k, piece in enumerate(new):  # grows by words known only with a mark so far
            if piece.isalpha() and (piece.isascii() or max(piece) < _BEYOND_LATIN):  # one word for the merges alone
                words.append(k)
                spelled.append(piece if piece.isascii() else piece.encode().decode("latin-1").translate(_ALPHABET))
            elif piece[-1:] in _MARKS and (bare := piece.rstrip(".,"))[-1:].isalpha():
                marked.append(at + k)
                pairs += codes[bare], codes[_FIRST + piece[len(bare) :]]
            elif " " in piece:
                other.append(k)
            else:
                spaced.append(k)
        more = np.zeros(len(new), np.uint32)
        self.starts, self.lengths = (np.concatenate([x, more]) for x in (self.starts, self.lengths))
        for own, texts, tokenizer, space in (
            (words, spelled, self.merges, _SPACE),
            (spaced, [new[k] for k in spaced], self.tokenizer, " "),
        ):
            ids, lengths = self.encode_spaced(texts, tokenizer, space)
            self.put(np.array(own, np.int64) + at, lengths, ids)
        texts = [new[k][1:] if new[k][:1] == _FIRST else " " + new[k] for k in other]
        ids, lengths = self.encode_each(texts, self.tokenizer, {i for i, k in enumerate(other) if new[k] == _END})
        self.put(np.array(other, np.int64) + at, lengths, ids)
        if marked:
            pairs = np.array(pairs)
            self.put(np.array(marked), self.lengths[pairs].reshape(-1, 2).sum(1), self.spell(pairs))
        new.clear()

    def encode_spaced(self, words: list[str], tokenizer, space: str) -> tuple[np.ndarray, np.ndarray]:
        """All ids of words that a space precedes and none is in, and how many each word has.

        Several words are encoded as one text: the ids that start with a space tell them apart.
        """
        texts = [space + space.join(words[k : k + self.together]) for k in range(0, len(words), self.together)]
        ids, _ = self.encode_each(texts, tokenizer)
        first = np.flatnonzero(self.opens[ids])
        if len(first) != len(words) or first[:1].any():  # a vocabulary with other tokens for spaces
            return self.encode_each([space + w for w in words], tokenizer)
        return ids, np.diff(first, append=len(ids))

    def encode_each(self, texts: list[str], tokenizer, ends: Container[int] = ()) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts, just the end id for those numbered in ``ends``, and how many each text has."""
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [[self.end_id] if k in ends else x.ids for k, x in enumerate(found)]
        return np.fromiter(chain.from_iterable(ids), self.dtype), np.fromiter(map(len, ids), np.int64, len(ids))

    def put(self, codes: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.starts[codes] = len(self.ids) + np.cumsum(lengths) - lengths
        self.lengths[codes] = lengths
        self.ids = np.concatenate([self.ids, ids])

    def spell(self, codes: np.ndarray) -> np.ndarray:
        """The ids of a sequence of pieces."""
        lengths = self.lengths[codes].astype(np.int64)
        at = np.repeat(self.starts[codes] - np.cumsum(lengths) + lengths, lengths)
        at += np.arange(len(at))
        return self.ids[at]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has with its end id."""
        if len(self.codes) > CACHED_WORDS:
            self.forget_rare()
        known = len(self.codes)
        pieces: list[str] = []
        ends = []
        for text in texts:
            own = _BEFORE_WORD.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
            own[0] = _FIRST + own[0]
            pieces += own
            pieces.append(_END)
            ends.append(len(pieces))
        codes = np.fromiter(map(self.codes.__getitem__, pieces), np.int64, len(pieces))
        self.learn()
        self.again = np.concatenate([self.again, np.zeros(len(self.codes) - known, bool)])
        self.again[codes[codes < known]] = True
        total = np.cumsum(self.lengths[codes], dtype=np.int64)
        return self.spell(codes), np.diff(total[np.array(ends, np.int64) - 1], prepend=0)


def _encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """The worker's encoder, which keeps the words of earlier tasks.

    It works in the task's own thread: each further thread of the tokenizer would hold memory
    of its own for as long as the worker lives, and Spark fills the cores with tasks already.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key, memory = (zlib.crc32(tokenizer_json.encode()), end_id), worker_memory()
    if memory.get("encoder", (None, None))[0] != key:
        memory["encoder"] = key, WordEncoder(tokenizer_json, end_id)
    return memory["encoder"][1]


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None
) -> DataFrame:
    """Write the ids of every text under ``folder`` and return the manifest.

    ``tokenizer_file`` is a byte-level BPE vocabulary of the ``tokenizers``
    library on the driver, others are refused; ``end_id`` closes each document.  A missing text
    counts as empty and gives just the end id.  Repeated ``doc_id`` values each
    keep their row, ordered by text; NULL ids come first.  A retried task writes
    files of its own, and only the manifest says which count.  ``folder`` (by
    default a new one in the shared folder) may be any address that Arrow opens.
    """
    spark = docs.sparkSession
    folder = folder or new_run_folder(spark, "tokens")
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    probe = WordEncoder(tokenizer_json, end_id)
    if probe.encode([PROBE])[0].tolist() != [*probe.tokenizer.encode(PROBE, add_special_tokens=False).ids, end_id]:
        raise ValueError(f"{tokenizer_file} doesn't encode a text word by word, as a byte-level BPE vocabulary does")
    size = probe.tokenizer.get_vocab_size()
    width = 2 if max(size - 1, end_id) < 1 << 16 else 4
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        encoder = _encoder(shared.value, end_id)
        fs, path = pafs.FileSystem.from_uri(folder)
        fs.create_dir(path, recursive=True)
        gc.disable()  # millions of small objects, none in cycles
        stem = f"part-{context.partitionId():06d}-{context.taskAttemptId()}"
        n, offsets, ids = 0, [np.zeros(1, np.int64)], []
        with fs.open_output_stream(f"{path}/{stem}.tokens") as out:
            for batch in batches:
                texts = batch["text"].tolist()
                for k in range(0, len(texts), 200):
                    tokens, counts = encoder.encode(texts[k : k + 200])
                    out.write(tokens.astype(f"<u{width}").tobytes())
                    offsets.append(n + np.cumsum(counts))
                    n += len(tokens)
                ids.append(batch["doc_id"].to_numpy(np.int64))
        gc.enable()
        return_free_memory()
        if ids:
            for end, parts in ((".offsets", offsets), (".docs", ids)):
                with fs.open_output_stream(f"{path}/{stem}{end}") as out:
                    out.write(np.concatenate(parts).astype("<i8").tobytes())
            yield pd.DataFrame(
                {
                    "part": [context.partitionId()],
                    "stem": [f"{folder}/{stem}"],
                    "n_docs": [sum(map(len, ids))],
                    "n_tokens": [n],
                    "width": [width],
                }
            )

    ordered = (
        docs.select(filled_id(), whole_text().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return staged(ordered.mapInPandas(write, MANIFEST), "token_manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Read written files back: each document's place and a checksum of its ids.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                offsets = _flat(part.stem + ".offsets", "<i8")
                ids = _flat(part.stem + ".docs", "<i8")
                tokens = _flat(part.stem + ".tokens", f"<u{part.width}")
                for k in range(0, len(ids), 10_000):
                    own = offsets[k : k + 10_001]
                    sums = [
                        zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(own, own[1:])
                    ]
                    yield pd.DataFrame(
                        {
                            "doc_id": ids[k : k + 10_000].astype(np.int64),
                            "start": part.base + own[:-1],
                            "n_tokens": np.diff(own),
                            "ids_crc32": np.array(sums, np.int64),
                        }
                    )

    spread = parts.repartitionByRange(max(1, manifest.count()), "part")
    found = spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", own_id())


def _flat(address: str, kind: str) -> np.ndarray:
    """A flat file as an array, mapped into memory where it is on a local path."""
    fs, path = pafs.FileSystem.from_uri(address)
    if fs.get_file_info(path).size == 0:
        return np.empty(0, kind)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with fs.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)
