"""Removing long strings that occur earlier in the corpus.

Every string of 100 bytes is judged, but few are compared. Among the 24-byte
grams inside it, the one with the smallest hash is its anchor, and equal
strings have equal anchors at equal places. Strings with one anchor form a
context; a context that occurs again as a whole is settled by its hash. Only
where contexts around one gram differ, at the ends of repeated passages, are
their strings sorted as suffixes, to find those that are equal.

The suffixes are merge-sorted. Hashes of all prefixes of the text give the
hash of any span, a binary search over them gives the common extension of two
suffixes, so one comparison takes a logarithmic number of steps. Equal
neighbours are verified byte by byte.

A passage that many documents quote in different surroundings gives one gram
very many contexts. These are dealt to tasks by their own hash, and then cut
into their strings, which are dealt by their text, so that no task gets all of
them. Strings that are equal within a task are reduced to one before that.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molecula.llm.spans import SpanHasher, mixed, text_windows
from molecula.operators.reuse import materialize

LENGTH, GRAM = 100, 24
WINDOW = 1 << 21
_PLACES = np.uint64((1 << 26) - 1)  # bits that hold a place in the text
# Contexts that a task compares at a time.
CONTEXTS = 20_000
# A gram with so many contexts in one batch is dealt by context. Marks in place of a span's end
# say that a context is dealt so, or that a gram has such contexts elsewhere.
CROWD, DEALT, ELSEWHERE = 64, -1, -2
_LAST = (1 << 63) - 1
SPANS = "gram long, context long, doc long, copy long, place long, end long"


@functools.cache
def _hasher() -> SpanHasher:
    return SpanHasher()


def anchored(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Contexts of all texts in `data`: text, first string, number of strings, anchor, gram and context hash."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),) * 2
    sums = _hasher().prefixes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = _hasher().between(sums, at, at + GRAM)
    least = (mixed(grams) & ~_PLACES) | at.astype(np.uint64)
    width, span = 1, LENGTH - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    anchor = (least & _PLACES).astype(np.int64)
    start = np.arange(len(anchor))
    text = np.searchsorted(edges, start, side="right") - 1
    inside = start + LENGTH <= edges[text + 1]
    start, text, anchor = start[inside], text[inside], anchor[inside]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])) if len(start) else start
    n = np.diff(np.append(new, len(start)))
    start, text, anchor = start[new], text[new], anchor[new]
    return text, start, n, anchor, grams[anchor], _hasher().between(sums, start, start + n - 1 + LENGTH)


def _firsts(new: np.ndarray, occurrence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and repeated occurrences in sorted rows, where `new` marks the first row of each kind.

    A row that repeats the first occurrence itself, since its document's row is repeated, is neither.
    """
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return new, (occurrence != occurrence[first]).any(axis=1)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first of each batch's equal contexts, and runs of text that repeat an earlier one."""
    for batch in batches:
        doc, copy = batch["doc"].to_numpy(), batch["copy"].to_numpy()
        parts = []
        for row, data, edges in text_windows(batch["text"], WINDOW):
            for lower in range(0, max(1, len(data)), 1 << 25):  # only a single long text has several parts
                upper = min(len(data), lower + (1 << 25) + LENGTH - 1)
                own = edges if len(edges) > 2 else np.array([0, upper - lower])
                text, start, n, anchor, gram, context = anchored(data[lower:upper], own)
                first = (edges if len(edges) > 2 else np.array([-lower]))[text]
                parts.append((text + row, start - first, n, anchor - start, gram, context))
        row, start, n, shift, gram, context = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((start, copy[row], doc[row], context, shift, gram))
        same = np.ones(len(order), bool)
        same[:1] = False
        for values in (gram, context, shift, n):
            same[1:] &= values[order][1:] == values[order][:-1]
        place = (start << 14) | ((n - 1) << 7) | shift
        first, repeats = np.zeros((2, len(order)), bool)
        first[order], repeats[order] = _firsts(~same, np.stack([doc[row], copy[row], place], axis=1)[order])
        _, kind, n_contexts = np.unique(gram[first], return_inverse=True, return_counts=True)
        crowded = n_contexts[kind] >= CROWD
        open_ = _rows(gram[first], context[first], doc[row[first]], copy[row[first]], place[first], np.full(len(kind), DEALT))
        yield open_.set_column(5, "end", pc.if_else(pa.array(crowded), open_["end"], pa.scalar(None, pa.int64())))
        elsewhere = np.unique(gram[first][crowded])
        nothing = np.zeros(len(elsewhere), np.int64)
        yield _rows(elsewhere, nothing, nothing, nothing, nothing, nothing + ELSEWHERE)
        start, end, row = start[repeats], (start + n - 1 + LENGTH)[repeats], row[repeats]
        yield _removed(doc, copy, row, start, end)


def _rows(gram: np.ndarray, context: np.ndarray, doc: np.ndarray, copy: np.ndarray, place: np.ndarray,
          end: np.ndarray | None = None) -> pa.RecordBatch:
    end = pa.nulls(len(gram), pa.int64()) if end is None else pa.array(end, pa.int64())
    return pa.record_batch([*(pa.array(x.view(np.int64)) for x in (gram, context, doc, copy, place)), end],
                           [x.split()[0] for x in SPANS.split(", ")])


def _removed(doc: np.ndarray, copy: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Spans to remove, joined where they touch; they come by row and start."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1 if len(row) else first
    row = row[first]
    spread = mixed(doc[row].view(np.uint64) + start[first].astype(np.uint64))
    return _rows(spread, spread, doc[row], copy[row], start[first], end[last])


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of contexts sorted by gram, context and place: removes repeats, drops single ones, passes on the rest."""
    last = np.zeros((0, 6), np.int64)  # the latest first occurrence of a context
    alone = True  # whether no other context of its gram came before it
    for batch in batches:
        end = batch["end"].fill_null(0).to_numpy()
        done = end > 0
        if done.any():
            yield batch.filter(pa.array(done))
        rows = np.stack([*(batch[c].to_numpy() for c in ("gram", "context", "doc", "copy", "place")), end], axis=1)[~done]
        rows = np.concatenate([last, rows])
        if not len(rows):
            continue
        kind = np.stack([rows[:, 0], rows[:, 1], rows[:, 4] & 16383], axis=1)
        first = np.ones(len(rows), bool)
        first[1:] = (kind[1:] != kind[:-1]).any(axis=1)
        first, repeated = _firsts(first, rows[:, 2:5])
        again = rows[repeated]
        if len(again):
            start, n = again[:, 4] >> 14, ((again[:, 4] >> 7) & 127) + 1
            yield _rows(again[:, 0], again[:, 1], again[:, 2], again[:, 3], start, start + n - 1 + LENGTH)
        rows = rows[first]
        shared = rows[:, 5] == DEALT
        same = rows[1:, 0] == rows[:-1, 0]
        shared[1:] |= same
        shared[:-1] |= same
        shared[0] |= not alone
        alone = not shared[-1]
        last, rows, shared = rows[-1:], rows[:-1], shared[:-1]
        yield _rows(*rows[shared & (rows[:, 5] != ELSEWHERE), :5].T.copy())
    if len(last) and not alone:
        yield _rows(*last[last[:, 5] != ELSEWHERE, :5].T.copy())


class Suffixes:
    """Suffixes of `data`, cut after `length` bytes, in groups that are sorted apart."""

    def __init__(self, data: np.ndarray, length: int):
        self._data, self._length = data, length
        self._sums = _hasher().prefixes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the longest common prefix of suffixes `a` and `b`, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self._length)
        for _ in range(self._length.bit_length()):
            middle = (low + high + 1) >> 1
            equal = _hasher().between(self._sums, a, a + middle) == _hasher().between(self._sums, b, b + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether `a` sorts before `b`; `ties` says so for equal ones."""
        common = self.common(a, b)
        at = np.minimum(common, self._length - 1)
        return np.where(common == self._length, ties, self._data[a + at] < self._data[b + at])

    def sort(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """A stable merge sort: the order of `suffixes` within each group. Groups must be contiguous."""
        order = np.arange(len(suffixes))
        first = np.searchsorted(group, group)
        end = np.searchsorted(group, group, side="right")
        width = 1
        while (active := np.flatnonzero(end - first > width)).size:
            rank = active - first[active]
            block = first[active] + rank // (2 * width) * (2 * width)
            middle = np.minimum(block + width, end[active])
            left = active < middle
            low = np.where(left, middle, block)
            high = np.where(left, np.minimum(block + 2 * width, end[active]), middle)
            start, own = low.copy(), suffixes[order[active]]
            while (open_ := np.flatnonzero(low < high)).size:  # how many of the other run come first
                probe = (low[open_] + high[open_]) >> 1
                less = self.before(suffixes[order[probe]], own[open_], ~left[open_])
                low[open_] = np.where(less, probe + 1, low[open_])
                high[open_] = np.where(less, high[open_], probe)
            to = block + (active - np.where(left, block, middle)) + (low - start)
            moved = order[active]
            order[to] = moved
            width *= 2
        return order

    def repeats(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Whether each suffix equals one that comes earlier in its group."""
        order = self.sort(suffixes, group)
        a, b = suffixes[order[:-1]], suffixes[order[1:]]
        equal = np.flatnonzero((group[1:] == group[:-1]) & (self.common(a, b) == self._length))
        for k in range(0, len(equal), 1 << 14):
            part = equal[k:k + (1 << 14)]
            spans = np.arange(self._length)
            same = (self._data[a[part][:, None] + spans] == self._data[b[part][:, None] + spans]).all(axis=1)
            if not same.all():
                raise ValueError("different strings with equal hashes")
        found = np.zeros(len(suffixes), bool)
        found[order[1:][equal]] = True
        return found


def _compared(table: pa.Table) -> pa.Table:
    """Spans of the contexts in `table` whose strings occur in an earlier context of their gram, and those found before."""
    names = [x.split()[0] for x in SPANS.split(", ")]
    done = table.filter(table["end"].is_valid())
    out = [done.append_column("context", done["gram"]).select(names)]
    table = table.filter(table["end"].is_null())
    if not table.num_rows:
        return out[0]
    table = table.combine_chunks().sort_by([("gram", "ascending"), ("doc", "ascending"), ("copy", "ascending"), ("place", "ascending")])
    key = np.stack([table[c].to_numpy() for c in ("gram", "doc", "copy", "place")], axis=1)
    table = table.filter(pa.array(np.append(True, (key[1:] != key[:-1]).any(axis=1))))  # repeated rows of a document
    gram, doc, copy, place = (table[c].to_numpy() for c in ("gram", "doc", "copy", "place"))
    cuts = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1], [True]]))
    start = 0
    while start < len(cuts) - 1:
        end = max(start + 1, int(np.searchsorted(cuts, cuts[start] + CONTEXTS, side="right")) - 1)
        rows = np.arange(cuts[start], cuts[end])
        start = end
        texts = table["text"].slice(rows[0], len(rows)).to_pylist()
        first = np.cumsum([0, *map(len, texts)])[:-1]
        n, shift = ((place[rows] >> 7) & 127) + 1, place[rows] & 127
        row = np.repeat(np.arange(len(rows)), n)
        index = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        # Equal strings have their anchor at the same place.
        kind = np.searchsorted(cuts, rows[row], side="right") * 128 + shift[row] - index
        order = np.argsort(kind, kind="stable")
        suffixes = Suffixes(np.frombuffer(b"".join(texts), np.uint8), LENGTH)
        found = np.zeros(len(row), bool)
        found[order] = suffixes.repeats((first[row] + index)[order], kind[order])
        at = (place[rows[row]] >> 14) + index
        out.append(pa.Table.from_batches([_removed(doc, copy, rows[row[found]], at[found], at[found] + LENGTH)]))
    return pa.concat_tables(out)


def _context_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each context; contexts of crowded grams are cut into their strings."""
    for batch in batches:
        for k in range(batch.num_rows):
            text = batch["text"][k].as_py().encode()
            found = batch["found"][k].values
            for part in (found.slice(i, CONTEXTS) for i in range(0, len(found), CONTEXTS)):
                gram, place, crowded = (part.field(c).to_numpy(zero_copy_only=False) for c in ("gram", "place", "crowded"))
                n = ((place >> 7) & 127) + 1
                times = np.where(crowded, n, 1)
                of = np.repeat(np.arange(len(n)), times)
                index = np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
                start, n = (place >> 14)[of] + index, np.where(crowded, 1, n)[of]
                texts = [text[a:b] for a, b in zip(start.tolist(), (start + n - 1 + LENGTH).tolist())]
                one = np.ones(len(of), np.int64)
                yield pa.record_batch({
                    "gram": gram[of], "doc": one * batch["doc"][k].as_py(), "copy": one * batch["copy"][k].as_py(),
                    "place": (start << 14) | ((n - 1) << 7) | ((place & 127)[of] - index), "end": pa.nulls(len(of), pa.int64()),
                    "text": pa.array(texts, pa.binary()), "crowded": crowded[of]})


def _first_strings(strings: pa.Table) -> Iterator[pa.RecordBatch]:
    """The first of each kind of equal strings, and the spans of the others."""
    text = np.frombuffer(b"".join(strings["text"].to_pylist()), f"S{LENGTH}")
    gram, doc, copy, place = (strings[c].to_numpy() for c in ("gram", "doc", "copy", "place"))
    _, kind = np.unique(text, return_inverse=True)
    order = np.lexsort((place, copy, doc, place & 127, gram, kind))
    key = np.stack([kind, gram, place & 127], axis=1)[order]
    new = np.append(True, (key[1:] != key[:-1]).any(axis=1))
    first, repeats = _firsts(new, np.stack([doc, copy, place], axis=1)[order])
    yield from strings.take(pa.array(order[first])).to_batches()
    again = order[repeats]
    owners, row = np.unique(np.stack([doc[again], copy[again]], axis=1), axis=0, return_inverse=True)
    start = place[again] >> 14
    by_row = np.lexsort((start, row))
    spans = _removed(owners[:, 0], owners[:, 1], row[by_row], start[by_row], start[by_row] + LENGTH)
    yield pa.record_batch([*(spans[c] for c in ("gram", "doc", "copy", "place", "end")), pa.nulls(len(spans), pa.binary()),
                           pa.array(np.zeros(len(spans), bool))], strings.schema.names)


def _compared_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What has to be compared between tasks, and spans that need no more comparison."""
    waiting, size = [], 0
    for part in _context_texts(batches):
        yield part.filter(pc.invert(part["crowded"]))
        strings = part.filter(part["crowded"])
        if strings.num_rows:
            waiting.append(strings)
            size += strings.num_rows
        if size >= 10 * CONTEXTS:
            yield from _first_strings(pa.Table.from_batches(waiting).combine_chunks())
            waiting, size = [], 0
    if waiting:
        yield from _first_strings(pa.Table.from_batches(waiting).combine_chunks())


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the spans of every document out of its text."""
    for batch in batches:
        kept, sizes = [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            text, parts, runs, reached = text.as_py().encode(), [], 0, -1
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                if span[0] > reached:
                    parts.append(text[max(reached, 0):span[0]])
                    runs += 1
                reached = max(reached, span[1])
            parts.append(text[max(reached, 0):])
            kept.append(b"".join(parts))
            sizes.append((len(text), len(text) - len(kept[-1]), runs))
        n_bytes, n_removed, n_spans = (pa.array(x, pa.int64()) for x in (zip(*sizes) if sizes else [[]] * 3))
        yield pa.record_batch([batch["doc_id"], pa.array(kept, pa.binary()), n_bytes, n_removed, n_spans],
                              ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_text(docs: DataFrame, contexts: int = CONTEXTS) -> DataFrame:
    """Removes every byte covered by a string of 100 bytes that also starts earlier.

    Earlier means in a smaller doc_id, or before in the same document; the
    strings may overlap and are judged on the texts as they are. Texts are
    taken as UTF-8, nulls as empty. A null doc_id counts as the largest. Rows
    that share a doc_id and a text are one document and get the same result;
    different texts of one doc_id are ordered by their hash. Tasks compare about
    `contexts` contexts at a time; the result does not depend on it.

    Returns one row per input row: doc_id, kept (the remaining bytes),
    n_bytes, n_removed, n_spans (runs removed).
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"))
    # Written first, so that Spark knows how few there are and need not move the texts to join them.
    several = materialize(docs.groupBy("doc").agg(F.count("*").alias("n")).where("n > 1").select("doc", F.lit(True).alias("several")))
    docs = docs.join(several, "doc", "left").select(
        "doc_id", "text", "doc", F.when(F.col("several"), F.xxhash64("text")).otherwise(F.lit(0)).alias("copy"))
    found = materialize(docs.select("doc", "copy", "text").mapInArrow(_contexts, SPANS)
                        .repartition(F.when(F.col("end") == DEALT, F.xxhash64("gram", "context")).otherwise(F.col("gram")))
                        .sortWithinPartitions("gram", "context", F.expr("place & 16383"), "doc", "copy", "place")
                        .mapInArrow(_settled, SPANS))
    open_ = found.where("end is null")
    # At most one gram for every so many contexts.
    crowded = materialize(open_.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > contexts).select("gram", F.lit(True).alias("crowded")))
    open_ = open_.join(crowded, "gram", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    parts = open_.agg(F.sum(F.expr("if(crowded, (shiftright(place, 7) & 127) + 1, 1)"))).first()[0] or 0
    texts = (open_.groupBy("doc", "copy").agg(F.collect_list(F.struct("gram", "place", "crowded")).alias("found"))
             .join(docs, ["doc", "copy"])
             .select("doc", "copy", "text", "found")
             .mapInArrow(_compared_texts, "gram long, doc long, copy long, place long, end long, text binary, crowded boolean"))
    dealt = F.when(F.col("crowded"), F.xxhash64("text")).otherwise(F.col("gram"))
    compared = (texts.withColumn("bucket", F.pmod(dealt, F.lit(max(1, parts // contexts)))).drop("crowded")
                .groupBy("bucket").applyInArrow(_compared, SPANS))
    spans = (found.where("end is not null").unionByName(compared)
             .groupBy("doc", "copy").agg(F.collect_list(F.struct(F.col("place").alias("start"), "end")).alias("spans")))
    return (docs.join(spans, ["doc", "copy"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_without, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))
