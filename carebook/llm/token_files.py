"""Token ids in grammar-compressed files with random access.

The ids of consecutive documents form shards of about ``SHARD`` ids.  Each shard is compressed
with Re-Pair: frequent pairs of neighbouring symbols are replaced by new symbols, again and again.
A shard keeps the rules, the number of ids that each rule expands to, and the remaining symbols,
so that any range of ids can be read without expanding the rest.

The files are Parquet with one row per shard, written and committed by Spark.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from carebook.llm.columns import pick, text_slices
from carebook.llm.word_ids import TEXT_BYTES, WordIds

SHARD = 1 << 20
#: A pair becomes a rule if it occurs this often in its shard.
FREQUENT = 24
#: Words that the tokenizer gets as one text.
_TOGETHER = 4096
#: The tokenizer takes these for one another, so that fewer words are distinct.
_SAME = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
_MIX, _BUCKET_SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(44)

_SHARDS = ("part int, shard int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<int>, "
           "base int, left array<int>, right array<int>, expansion array<int>, symbols array<int>")


def compress(ids: np.ndarray, base: int, frequent: int = FREQUENT) -> tuple[np.ndarray, ...]:
    """Re-Pair grammar of a sequence: left and right side and length of each rule, and the symbols.

    Rule k defines the symbol ``base + k``; ids are below ``base``.  Each round replaces all pairs
    that occur ``frequent`` times; the rounds end when they no longer shorten the sequence by 1%.
    """
    symbols = ids.astype(np.int64)
    left, right = np.empty(0, np.int64), np.empty(0, np.int64)
    length = np.ones(base, np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        # pairs in rare hash buckets are rare themselves and need no sorting
        buckets = (pairs.view(np.uint64) * _MIX >> _BUCKET_SHIFT).view(np.int64)
        places = np.flatnonzero((np.bincount(buckets) >= frequent)[buckets])
        pairs = pairs[places]
        ordered = np.sort(pairs)
        heads = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        chosen = ordered[heads[np.diff(np.r_[heads, len(ordered)]) >= frequent]] if len(ordered) else ordered
        if not len(chosen):
            break
        rule = np.searchsorted(chosen, pairs)
        hits = chosen[np.minimum(rule, len(chosen) - 1)] == pairs
        rule, hits = rule[hits], places[hits]
        # of pairs that overlap in a run, every other one is replaced
        firsts = np.r_[True, np.diff(hits) > 1]
        begins = np.flatnonzero(firsts)
        other = (np.arange(len(hits)) - begins[np.cumsum(firsts) - 1]) % 2 == 0
        hits = hits[other]
        used = np.bincount(rule[other], minlength=len(chosen)) > 0
        symbols[hits] = base + len(left) + (np.cumsum(used) - 1)[rule[other]]
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        symbols = symbols[keep]
        new = chosen[used]
        left, right = np.r_[left, new >> 32], np.r_[right, new & 0xFFFFFFFF]
        length = np.r_[length, length[new >> 32] + length[new & 0xFFFFFFFF]]
        if len(hits) < len(symbols) // 100:
            break
    return left, right, length[base:], symbols


def expand(base: int, left: np.ndarray, right: np.ndarray, expansion: np.ndarray, symbols: np.ndarray,
           start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a shard, as unsigned 32-bit integers.

    Only the symbols that cover the range are expanded.
    """
    sizes = np.ones(len(symbols), np.int64)
    composed = symbols >= base
    sizes[composed] = expansion[symbols[composed] - base]
    ends = np.cumsum(sizes)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    if stop <= start:
        return np.empty(0, np.uint32)
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left")
    wanted = symbols[first : last + 1]
    skipped = start - int(ends[first] - sizes[first])
    while len(composed := np.flatnonzero(wanted >= base)):
        rules = wanted[composed] - base
        places = composed + np.arange(len(composed))
        longer = np.empty(len(wanted) + len(composed), wanted.dtype)
        plain = np.ones(len(longer), bool)
        plain[places] = plain[places + 1] = False
        longer[plain] = wanted[wanted < base]
        longer[places], longer[places + 1] = left[rules], right[rules]
        wanted = longer
    return wanted[skipped : skipped + stop - start].astype(np.uint32)


class _Encoder:
    """Encodes distinct words; those of the letters a-z only go to the tokenizer many at a time.

    The tokenizer lower-cases, drops white space and never joins characters across it or a letter and a comma or
    full stop, so a text's ids are those of its words in a row.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.ends = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True), bool)
        self.ends[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        #: The same merges for words that need no normalising and no splitting.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [word.decode("utf-8", "surrogatepass") for word in words]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64)

    def _encode_letters(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of a-z, encoded as one text; the last piece of each word is marked as such."""
        found = self.merges.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
        ids = np.array(found[0].ids, np.int32)
        return ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and their number for each."""
        letters = np.fromiter((word.strip().isalpha() for word in words), bool, len(words))
        order, n = np.argsort(~letters, kind="stable"), int(letters.sum())
        ordered = [words[i] for i in order.tolist()]
        parts = [self._encode_letters(ordered[i : min(i + _TOGETHER, n)]) for i in range(0, n, _TOGETHER)]
        ids, counts = (np.concatenate(x) for x in zip(*parts, self._encode(ordered[n:])))
        bounds, places = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), np.argsort(order)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)).take(pa.array(places)).flatten().to_numpy(), counts[places]


@lru_cache(1)
def _encoder(definition: str) -> WordIds:
    """The encoder of a Python worker, which keeps what it remembers from task to task."""
    return WordIds(_Encoder(definition))


def _shards(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encode = _encoder(definition)
    base = max(len(encode.encode.ends), end_id + 1)
    end = array("I", [end_id]).tobytes()
    docs: list[int | None] = []
    held: list[bytes] = []
    part, shard, start, size = 0, 0, 0, 0

    def row() -> pa.RecordBatch:
        left, right, expansion, symbols = compress(np.frombuffer(b"".join(held), np.uint32), base)
        values = (part, shard, start, size, docs, [len(x) // 4 for x in held], base, left, right, expansion, symbols)
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                 pa.int32(), *[pa.list_(pa.int32())] * 4]
        columns = [pa.array([x.astype(np.int32) if isinstance(x, np.ndarray) else x], kind)
                   for x, kind in zip(values, kinds)]
        return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _SHARDS.split(", ")])

    for batch in batches:
        part = batch.column(0)[0].as_py() if len(batch) else part
        ids = batch.column(1).to_pylist()
        for at, texts in text_slices(batch.column(2), TEXT_BYTES):
            found, bounds = encode([x.translate(_SAME) for x in texts])
            for doc, begin, stop in zip(ids[at : at + len(texts)], bounds[:-1].tolist(), bounds[1:].tolist()):
                docs.append(doc)
                held.append(found[begin:stop].tobytes() + end)
                size += len(held[-1]) // 4
                if size >= SHARD:
                    yield row()
                    shard, start, size, docs, held = shard + 1, start + size, 0, [], []
    if docs:
        yield row()


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and write the ids in ascending order of the ids.

    ``tokenizer`` is the file of a tokenizer that drops white space.  Null and empty texts have only
    the end id.  Rows with a null id come first; rows that share an id are in no set order.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    ordered = (pick(docs, id_col, text_col).toDF("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    ordered.mapInArrow(lambda batches: _shards(batches, definition, end_id), _SHARDS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            before, first = batch.column("before")[i].as_py(), batch.column("start")[i].as_py()
            base = batch.column("base")[i].as_py()
            parts = [batch.column(c)[i].values.to_numpy(zero_copy_only=False)
                     for c in ("doc_tokens", "left", "right", "expansion", "symbols")]
            sizes = parts[0].astype(np.int64)
            ids = expand(base, *parts[1:]).tobytes()
            ends = np.cumsum(sizes)
            cuts = [0, *(ends * 4).tolist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_ids")[i].values, pa.array(before + first + ends - sizes), pa.array(sizes),
                pa.array([ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
            ], ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    shards = spark.read.schema(_SHARDS).parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", (F.sum("size").over(W.orderBy("part")) - F.col("size")).alias("before"))
    # one row of two numbers for each partition that was written
    placed = shards.join(F.broadcast(before), "part")
    return placed.select("before", "start", "base", "doc_ids", "doc_tokens", "left", "right", "expansion",
                         "symbols").mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")
