"""Find documents that hold benchmark items, also with other numbers, names or units.

Texts become templates: a number, a capitalised word or a unit is replaced by
a placeholder for its type. Windows of template words are hashed and joined
with those of the benchmark. A re-parameterised item matches its template, and
what fills its slots must then be consistent: one value of the item always
stands for one value in the document. Added or missing words shift what follows
them, so the parts of an item that lie close together in a document count together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 8
LONG_RUN = 13  # so many words of an item in a row are a leak, however long the item is
LEAST_WORDS = 3  # shorter items, such as "yes", stand in documents that have never seen the benchmark
LITERALS = 4  # ordinary words that a benchmark window needs to say anything
BROADCAST_WINDOWS = 1_000_000  # 16 MB of hashes; more benchmark windows are joined by a shuffle
MARKS = r"[^\p{L}\p{N}\s]*"  # punctuation and currency signs, which do not belong to a value
UNITS = "mm cm m km mg g kg ml l s min h days weeks months years percent dollars euros miles feet inches pounds"


def raw_words(text: Column) -> Column:
    """Words between spaces, tabs and line ends; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0b\f\r]+"), "")


def template(text: Column) -> Column:
    """The text with a placeholder in place of each number, capitalised word and unit, word for word."""
    text = F.regexp_replace(text, rf"(?<!\S){MARKS}[0-9]\S*", "<number>")
    text = F.regexp_replace(text, rf"(?<!\S){MARKS}\p{{Lu}}\S*", "<name>")
    return F.regexp_replace(text, rf"(?<!\S){MARKS}(?:{UNITS.replace(' ', '|')}){MARKS}(?!\S)", "<unit>")


def _hashes(words: Column, width: Column) -> Column:
    """Hash of every ``width`` words in a row."""
    each = F.transform(words, lambda _, i: F.xxhash64(F.slice(words, i + 1, width)))
    return F.slice(each, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))


def _values(words: Column, raw: Column) -> Column:
    """Each original word, followed by up to two on either side that continue it, as in "Mary Ann"."""

    def value(word: Column, i: Column) -> Column:
        found = [F.get(raw, i)]
        for step in (-1, 1):
            once, twice = F.get(words, i + step) == word, F.get(words, i + 2 * step) == word
            found += [F.when(once, F.get(raw, i + step)), F.when(once & twice, F.get(raw, i + 2 * step))]
        return F.array_compact(F.array(*found))

    return F.transform(words, value)


def _consistent(slots: Column) -> Column:
    """Whether each value of the item always stands for the same value, or for parts of the same longer one."""

    def clash(a: Column, b: Column) -> Column:
        same = F.array_contains(a["doc"], b["doc"][0]) & F.array_contains(b["doc"], a["doc"][0])
        return (a["item"] == b["item"]) & ~same

    return ~F.exists(slots, lambda a: F.exists(slots, lambda b: clash(a, b)))


def _longest_run(places: Column) -> Column:
    """Most words in a row that windows at these places cover."""
    start = F.struct(F.lit(0).alias("first"), F.lit(-WINDOW - 1).alias("last"), F.lit(0).alias("most"))

    def extend(run: Column, at: Column) -> Column:
        first = F.when(at - run["last"] <= WINDOW, run["first"]).otherwise(at)
        return F.struct(first.alias("first"), at.alias("last"), F.greatest(run["most"], at + WINDOW - first).alias("most"))

    return F.aggregate(F.array_sort(places), start, extend, lambda run: run["most"])


def _covered(places: Column) -> Column:
    """How many words windows at these places cover."""
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda at: F.sequence(at, at + WINDOW - 1)))))


def _texts(table: DataFrame, key: str) -> DataFrame:
    """The words of each text as they are (``plain``) and as a template (``words``)."""
    return table.select(key, raw_words(F.col("text")).alias("plain"), raw_words(template(F.col("text"))).alias("words"))


def _windows(texts: DataFrame, key: str, kinds: list[tuple[Column, bool]]) -> DataFrame:
    """Every window of each text with its place, its hash and its original words, for each width and for plain words or templates."""
    bare = F.transform("plain", lambda w: F.regexp_replace(w, f"^{MARKS}|{MARKS}$", ""))
    texts = texts.select("*", bare.alias("bare")).select("*", _values(F.col("words"), F.col("bare")).alias("raw"))

    def windows(width: Column, plain: bool) -> Column:
        words = F.col("plain" if plain else "words")
        return F.transform(
            _hashes(words, width),
            lambda hashed, i: F.struct(
                i.alias("at"),
                hashed.alias("hash"),
                F.slice(words, i + 1, width).alias("words"),
                F.slice("raw", i + 1, width).alias("raw"),
                width.alias("width"),
                F.lit(plain).alias("plain"),
            ),
        )

    return texts.select(key, F.inline(F.concat(*(windows(*kind) for kind in kinds))))


def _item_windows(items: DataFrame) -> DataFrame:
    """Windows that tell an item: templates with enough ordinary words, or plain words if it has none of these."""
    width = F.least(F.size("words"), F.lit(WINDOW))
    windows = _windows(_texts(items, "item_id"), "item_id", [(width, False), (width, True)])
    literals = F.size(F.filter("words", lambda w: ~w.startswith("<")))
    windows = windows.withColumn("telling", ~F.col("plain") & (literals >= LITERALS))
    windows = windows.withColumn("any_telling", F.max("telling").over(Window.partitionBy("item_id")))
    return windows.where("telling or (plain and not any_telling)").drop("telling", "any_telling")


def short_items(benchmark: DataFrame) -> DataFrame:
    """Benchmark items too short to tell a leak. They need context, such as question and answer in one text."""
    return benchmark.where(F.size(raw_words(F.col("text").cast("string"))) < LEAST_WORDS)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """Documents that hold at least ``share`` of a benchmark item close together, or LONG_RUN of its words in a row.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns one row per document and item:
    ``doc_id``, ``item_id``, ``matched`` and ``windows``, the number of the
    item's windows found and had. The share is that of the windows or that of the
    words in them: a word added to a short item breaks most of its windows. Parts of an item are close together if they are
    shifted against each other by no more words than the item has.

    Items shorter than WINDOW words are one window of their own length. Items with
    fewer than LITERALS ordinary words in every window are found only with their own
    values. Those with fewer than LEAST_WORDS words, null texts and null ids match nothing;
    ``short_items`` lists them. Rows that share an id count as one. Empty tables
    give no rows.
    """
    docs = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("item_id is not null").distinct()
    items = items.where(F.size(raw_words(F.col("text"))) >= LEAST_WORDS)
    known = _item_windows(items)
    sizes = known.groupBy("width", "plain").count().collect()
    small = F.broadcast if sum(r["count"] for r in sizes) <= BROADCAST_WINDOWS else lambda table: table
    kinds = [(F.lit(r["width"]), r["plain"]) for r in sizes] or [(F.lit(WINDOW), False)]

    hashes = F.concat(*(_hashes(F.col("plain" if plain else "words"), width) for width, plain in kinds))
    hits = _texts(docs, "doc_id").select("doc_id", F.explode(hashes).alias("hash")).join(small(known.select("hash").distinct()), "hash", "left_semi")
    suspects = hits.select("doc_id").distinct()

    found = _windows(_texts(docs.join(suspects, "doc_id", "left_semi"), "doc_id"), "doc_id", kinds)
    found = found.select("doc_id", "hash", F.col("at").alias("doc_at"), F.col("raw").alias("doc_raw"))
    place = F.col("doc_at") - F.col("at")
    matches = found.join(small(known), "hash").select("doc_id", "item_id", place.alias("place"), "at", "words", "raw", "doc_raw")
    slots = F.transform(
        F.filter(F.arrays_zip("words", "raw", "doc_raw"), lambda s: s["words"].startswith("<")),
        lambda s: F.struct(s["raw"][0].alias("item"), s["doc_raw"].alias("doc")),
    )
    aligned = matches.select("doc_id", "item_id", "place", "at", slots.alias("slots")).groupBy("doc_id", "item_id", "place").agg(
        F.collect_set("at").alias("found"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")
    )
    aligned = aligned.where(_consistent(F.col("slots"))).select("doc_id", "item_id", "place", "found", _longest_run(F.col("found")).alias("run"))

    totals = known.groupBy("item_id").agg(F.countDistinct("at").alias("windows"), (F.max("at") + WINDOW).alias("length"), _covered(F.collect_set("at")).alias("words"))
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("place")
    apart = F.col("place") - F.lag("place").over(in_order) > F.col("length")
    passages = aligned.join(small(totals), "item_id").withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
    found = F.array_distinct(F.flatten(F.collect_list("found")))
    passages = passages.withColumn("passage", F.sum("apart").over(in_order)).groupBy("doc_id", "item_id", "windows", "words", "passage").agg(
        F.size(found).cast("long").alias("matched"), _covered(found).alias("covered"), F.max("run").alias("run")
    )
    enough = (F.col("matched") >= share * F.col("windows")) | (F.col("covered") >= share * F.col("words"))
    return (
        passages.where(enough | (F.col("run") >= LONG_RUN))
        .groupBy("doc_id", "item_id", "windows").agg(F.max("matched").alias("matched"))
        .select("doc_id", "item_id", "matched", "windows")
    )
