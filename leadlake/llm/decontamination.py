"""Benchmark items in documents, found even if their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders, and other
words into lower case. Every window of a few words is hashed, and the windows of documents and
benchmark items meet in a hash join. Where a window has placeholders, the values behind them must
correspond one to one: what is equal in the item is equal in the document, and the other way round.

A capital that opens a sentence or line does not tell a name from a plain word. Windows with such words are
therefore read twice, once with all of them as names and once with all as plain words, and meet in either reading.

Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.tables import saved

#: Marks a word as a name; no text keeps this character otherwise.
_NAME = "\x02"
#: Marks a capitalised word that opens a sentence or line, and so may be a name.
_OPENER = "\x03"

#: Words that often open sentences and are no names.
NO_NAMES = (
    "After All Also An And Another Any Are As At Because Before Both But By Can Could Did Do Does During Each Either Every "
    "Find For From Given Has Have He Her Here Hers His How However If In Into Is It Its Let Many More Most Much My Neither "
    "No Nor Not Now Of On Once One Only Or Our Out Over She Should Since So Some Such Than That The Their Them Then There "
    "These They This Those Though To Two Under Until Up Was We Were What When Where Whether Which While Who Whose Why With "
    "Would Yes Yet You Your"
).split()

#: Units of measure and money, lower-cased. A unit must follow a number.
UNITS = (
    "mm cm m km kilometers kilometres meters metres inch inches feet foot yards miles mile g kg mg grams kilograms "
    "pounds lb lbs ounces oz tons l ml liters litres gallons s sec seconds minutes min hours hour h days day weeks "
    "months years percent dollars dollar usd eur euros euro cents mph kmh"
).split()

#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese. Each is a word.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"

#: A short item with fewer plain words than this says too little to be known with other values.
LEAST_PLAIN = 3

#: Benchmark windows up to this number are sent to all tasks; more are joined by shuffling.
MOST_BROADCAST = 1_000_000


def template_words(text: str | Column) -> Column:
    """A text's words in lower case, without punctuation; names and possible names carry a mark in front.

    A name is a capitalised word after a word or comma. One that opens a sentence or line may be a name.
    Separators within numbers are dropped. In scripts without spaces, every character is a word.
    """
    text = F.translate(F.coalesce(text, F.lit("")), _NAME + _OPENER, "  ")
    # One range is quick to rule out, and most texts have nothing in it.
    spaced = F.regexp_replace(text, f"({_UNSPACED})", " $1 ")
    text = F.when(text.rlike(r"[\u0E00-\x{3FFFF}]"), spaced).otherwise(text)
    text = F.regexp_replace(text, r"(?<=\p{N})[.,:/](?=\p{N})", "")
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", _NAME)
    plain = rf"(?:{'|'.join(NO_NAMES)})(?!\p{{L}})"
    text = F.regexp_replace(text, rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}{_NAME}])(?!{plain})", _OPENER)
    return F.filter(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}{_NAME}{_OPENER}]+"), lambda w: w != "")


def _read(words: Column, as_names: Column) -> Column:
    """The words with possible names read as names or as plain words."""
    return F.transform(words, lambda w: F.when(as_names, F.translate(w, _OPENER, _NAME)).otherwise(F.translate(w, _OPENER, "")))


def _is_slot(word: Column) -> Column:
    return (word < ":") | word.isin(UNITS)


def _template_hash(word: Column) -> Column:
    kind = F.when(word < "\x04", _NAME).when(word < ":", "0").when(word.isin(UNITS), "1").otherwise(word)
    return F.xxhash64(kind)


def template_hashes(words: Column) -> Column:
    """A hash per word, the same for all names and possible names, all numbers and all units."""
    return F.transform(words, _template_hash)


def _plain_hashes(words: Column, hashes: Column) -> Column:
    """The hashes with those of possible names replaced by those of plain words."""

    def one(word: Column, hashed: Column) -> Column:
        return F.when(word.startswith(_OPENER), _template_hash(F.translate(word, _OPENER, ""))).otherwise(hashed)

    return F.zip_with(words, hashes, one)


def _each_window(hashes: Column, n: int, one: Callable[[Column], Column]) -> Column:
    """``one`` of every place, from 1, at which n words in a row begin; empty for shorter texts."""
    starts = F.sequence(F.lit(1), F.size(hashes) - n + 1)
    return F.when(F.size(hashes) >= n, F.transform(starts, one)).otherwise(F.array().cast("array<bigint>"))


def window_hashes(hashes: Column, n: int) -> Column:
    """A hash of every n words in a row."""
    return _each_window(hashes, n, lambda i: F.xxhash64(F.slice(hashes, i, F.lit(n))))


def _short_hashes(hashes: Column, words: Column, n: int) -> Column:
    """Like window_hashes, but windows with few plain words are hashed with the values of their placeholders."""
    slots = [F.xxhash64(F.lit(x)) for x in (_NAME, "0", "1")]

    def one(i: Column) -> Column:
        kinds = F.slice(hashes, i, F.lit(n))
        values = F.transform(F.slice(words, i, F.lit(n)), lambda w: F.translate(w, _NAME + _OPENER, ""))
        return F.when(F.size(F.filter(kinds, lambda h: ~h.isin(slots))) >= LEAST_PLAIN, F.xxhash64(kinds)).otherwise(F.xxhash64(values))

    return _each_window(hashes, n, one)


def _slot_pattern(words: Column) -> Column:
    """For each placeholder among a window's words, the place of the first one with the same value."""
    values = F.filter(words, _is_slot)
    return F.transform(values, lambda v: F.array_position(values, v))


def _windows(texts: DataFrame, n: int, short: list[int]) -> DataFrame:
    """One row per window and reading of the column ``words``, with the other columns.

    Windows have n words and each of the lengths in ``short``. Adds as_names, the reading; length; start, the
    window's place from 0; and window, its hash. A window that both
    readings share has one row with a hash, and a null in the other reading.
    """
    others = [c for c in texts.columns if c != "words"]
    texts = texts.select(*others, "words", template_hashes(F.col("words")).alias("names"))
    texts = texts.select(*others, *["words"][: len(short)], "names", _plain_hashes(F.col("words"), F.col("names")).alias("plain"))
    columns, readings = [], []
    for length in (n, *short):
        for kind in ("names", "plain"):
            hashes = F.col(kind)
            windows = window_hashes(hashes, n) if length == n else _short_hashes(hashes, F.col("words"), length)
            columns.append(windows.alias(f"{kind}_{length}"))
        plain = F.zip_with(f"plain_{length}", f"names_{length}", lambda p, q: F.when(p != q, p))
        for as_names, windows in ((True, F.col(f"names_{length}")), (False, plain)):
            readings.append(F.struct(F.lit(as_names).alias("as_names"), F.lit(length).alias("length"), windows.alias("windows")))
    texts = texts.select(*others, *columns).select(*others, F.inline(F.array(*readings)))
    return texts.select(*others, "as_names", "length", F.posexplode("windows").alias("start", "window"))


def _same_pattern(words: Column, start: Column, length: Column, as_names: Column, pattern: Column) -> Column:
    return _slot_pattern(_read(F.slice(words, start, length), as_names)) == pattern


def _found_with_words(docs: DataFrame, items: DataFrame, n: int, short: list[int]) -> DataFrame:
    """The items' windows found in documents, for items that are sent to all tasks.

    No window is shuffled, so the few that match take their words along and the documents are read once.
    """
    texts = docs.select("doc_id", "doc_key", template_words("text").alias("words")).withColumn("text_words", F.col("words"))
    found = _windows(texts, n, short).drop("length").join(F.broadcast(items), "window")
    words = F.when(F.col("pattern").isNotNull(), F.slice("text_words", F.col("start") + 1, F.col("length")))
    found = found.select("doc_id", "doc_key", "item_id", "n_item_windows", "item_window", "as_names", "length", "pattern", words.alias("words"))
    found = saved(found, "matching-windows")
    same = _same_pattern(F.col("words"), F.lit(1), F.col("length"), F.col("as_names"), F.col("pattern"))
    return found.filter(F.col("pattern").isNull() | same)


def _found_then_asked(docs: DataFrame, items: DataFrame, n: int, short: list[int]) -> DataFrame:
    """The same for items of any number: windows are shuffled without words, which are then asked of their documents."""
    # Few windows match, and they are read twice; written, they spare the documents a third reading.
    texts = docs.select("doc_id", "doc_key", template_words("text").alias("words"))
    found = saved(_windows(texts, n, short).drop("length").join(items, "window"), "matching-windows")
    sure = found.filter("pattern is null").select("doc_id", "doc_key", "item_id", "n_item_windows", "item_window")
    open_ = found.filter("pattern is not null").groupBy("doc_key").agg(
        F.collect_set(F.struct("item_id", "n_item_windows", "item_window", "as_names", "start", "length", "pattern")).alias("open")
    )

    def same(o: Column) -> Column:
        return _same_pattern(F.col("words"), o["start"] + 1, o["length"], o["as_names"], o["pattern"])

    asked = docs.join(open_, "doc_key").select("doc_id", "doc_key", "open", template_words("text").alias("words"))
    checked = asked.select("doc_id", "doc_key", F.explode(F.filter("open", same)).alias("o"))
    return sure.union(checked.select("doc_id", "doc_key", "o.item_id", "o.n_item_windows", "o.item_window"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, n: int = 8, least: int = 1) -> DataFrame:
    """One row for each document and benchmark item that share at least ``least`` windows of ``n`` words.

    An item with fewer windows than ``least`` matches when all of them are found.

    Columns: doc_id, item_id, n_windows (the item's distinct windows found), n_item_windows, and doc_key, a hash
    of id and text that tells documents apart. An item with fewer than ``n`` words is one window of its own length,
    which is enough to match. Null and empty texts match nothing. Repeated rows of either table count once.
    """
    items = benchmark.select("item_id", "text").distinct().select("item_id", template_words("text").alias("words"))
    items = items.withColumn("own", window_hashes(template_hashes(_read(F.col("words"), F.lit(False))), n))
    sizes = items.select(F.size("words").alias("size")).filter(F.col("size").between(1, n - 1)).distinct()
    short = sorted(row["size"] for row in sizes.collect())
    items = _windows(items.withColumn("item_words", F.col("words")), n, short)
    items = items.filter((F.col("length") == F.least(F.size("item_words"), F.lit(n))) & F.col("window").isNotNull())
    words = _read(F.col("item_words"), F.col("as_names"))
    items = items.select(
        "item_id",
        F.greatest(F.size(F.array_distinct("own")), F.lit(1)).alias("n_item_windows"),
        F.coalesce(F.get("own", F.col("start")), F.lit(0)).alias("item_window"),
        "window",
        "start",
        "length",
        words.alias("item_words"),
    )
    words = F.slice("item_words", F.col("start") + 1, F.col("length"))
    pattern = F.when(F.exists(words, _is_slot), _slot_pattern(words))
    items = items.select("item_id", "n_item_windows", "item_window", "window", "length", pattern.alias("pattern")).distinct()
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    if items.count() <= MOST_BROADCAST:
        found = _found_with_words(docs, items, n, short)
    else:
        found = _found_then_asked(docs, items, n, short)
    matches = found.groupBy("doc_id", "doc_key", "item_id", "n_item_windows")
    matches = matches.agg(F.count_distinct("item_window").alias("n_windows"))
    matches = matches.filter(F.col("n_windows") >= F.least(F.lit(least), "n_item_windows"))
    return matches.select("doc_id", "item_id", "n_windows", "n_item_windows", "doc_key")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, n: int = 8, least: int = 1) -> DataFrame:
    """The documents that match no benchmark item, with all their columns."""
    leaks = benchmark_matches(docs, benchmark, n, least).select("doc_key").distinct()
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), F.struct("*").alias("document"))
    return rows.join(leaks, "doc_key", "left_anti").select("document.*")
