"""Find benchmark passages in documents by a Wu-Manber search over words.

A benchmark item is searched for as its windows of ten consecutive words (a shorter item
as one window). The search looks at the last two words of the current position: a shift
table tells how many positions no window can end at, so most of a clean text is skipped.
Where the shift is zero, a hash of the last words selects a bucket of windows, and direct
comparison confirms them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscore.llm.common import ensure_checkpoints, measure_rows

WINDOW = 10
SUFFIX = 3
# Words are runs of digits, letters a-z and non-ASCII characters; all else separates.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
TO_SPACE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("stop", T.LongType()),
        ]
    )
)
RESULTS = {"n_words": T.LongType(), "n_hit": T.LongType(), "spans": SPANS}


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(TO_SPACE).split()


class WindowSearch:
    """Shift table and buckets for windows of one length."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.suffix = min(SUFFIX, length)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str | None]]] = defaultdict(dict)

    def add(self, window: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block, shift = window[end - self.block : end], self.length - end
            if self.shifts.get(block, self.length) > shift:
                self.shifts[block] = shift
        self.buckets[window[-self.suffix :]].setdefault(window, set()).add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str | None]]]:
        """(start, items) of every occurring window, in order of position."""
        farthest, block, length, shifts = self.length - self.block + 1, self.block, self.length, self.shifts
        end = length
        while end <= len(words):
            shift = shifts.get(tuple(words[end - block : end]), farthest)
            if shift:
                end += shift
                continue
            bucket = self.buckets.get(tuple(words[end - self.suffix : end]))
            if bucket:
                here = words[end - length : end]
                for window, items in bucket.items():
                    if here == list(window):
                        yield end - length, items
            end += 1


def compile_windows(items: list[tuple[str | None, list[bytes]]]) -> list[WindowSearch]:
    searches: dict[int, WindowSearch] = {}
    for item, words in items:
        length = min(WINDOW, len(words))
        search = searches.setdefault(length, WindowSearch(length))
        for start in range(len(words) - length + 1):
            search.add(tuple(words[start : start + length]), item)
    return list(searches.values())


def item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items with words, streamed to the driver in blocks of about ``block_words``."""
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if words := words_of(row["text"].encode() if row["text"] else None):
            block.append((row["item_id"], words))
            held += len(words)
        if held >= block_words:
            yield block
            block, held = [], 0
    if block:
        yield block


def covered(spans: list[tuple[str | None, int, int]]) -> int:
    """Positions inside any of the spans."""
    total = reached = 0
    for start, stop in sorted((start, stop) for _, start, stop in spans):
        total += max(0, stop - max(start, reached))
        reached = max(reached, stop)
    return total


def find_items(searches: list[WindowSearch]) -> Callable[[bytes | None, list[dict] | None], tuple]:
    def find(text: bytes | None, earlier: list[dict] | None) -> tuple:
        words = words_of(text)
        spans = [(s["item_id"], s["start"], s["stop"]) for s in earlier or []]
        for search in searches:
            running: dict[str | None, list[int]] = {}
            for start, items in search.search(words):
                for item in items:
                    span = running.get(item)
                    if span and start <= span[1]:
                        span[1] = start + search.length
                    else:
                        if span:
                            spans.append((item, *span))
                        running[item] = [start, start + search.length]
            spans += [(item, *span) for item, span in running.items()]
        return len(words), covered(spans), spans

    return find


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    carry: list[str] | None = None,
    block_words: int = 200_000,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside an occurring window) and ``spans``.

    ``benchmark`` has ``item_id`` and ``text``. A span is a stretch of words, ``start`` to
    before ``stop``, covered by one item's windows. Null and empty texts have no words and
    no spans; an item without words is never found; one without an id counts in ``n_hit``
    and has null spans. Documents are searched where they lie, without a shuffle. Tasks hold the
    windows of at most ``block_words`` benchmark words (one item more at most); a larger
    benchmark takes one pass per block, with the documents checkpointed in between.
    """
    ensure_checkpoints(docs.sparkSession)
    kept = [c for c in carry or docs.columns if c not in RESULTS]
    found = docs.select(*dict.fromkeys([*kept, text])).withColumn("spans", F.array().cast(SPANS))
    context = docs.sparkSession.sparkContext
    passes = 0
    for block in item_blocks(benchmark, block_words):
        if passes:
            found = found.checkpoint()
        items = context.broadcast(block)
        found = measure_rows(found, [text, "spans"], RESULTS, lambda items=items: find_items(compile_windows(items.value)))
        passes += 1
    if not passes:
        found = measure_rows(found, [text, "spans"], RESULTS, lambda: find_items([]))
    return found.select(*kept, *RESULTS)
