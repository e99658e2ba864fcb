"""Finding benchmark items in a corpus, also when their numbers, names or units were changed.

Texts become templates, in which typed placeholders stand for such values. Windows of the templates
are hashed and joined, and a match counts if the document fills the slots the way the item does.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickcast.llm.frames import unpack_docs, variant, join_doc_results
from clickcast.operators.joins import salted_join
from clickcast.runtime import get_broadcast_limit, materialize

TOKEN = r"[\p{L}\p{M}]+|\d+(?:[.,:/]\d+)*+|[\p{Sc}%°]"
NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"
PRONOUN = "<pronoun>"
# Blocks of 64 bits in the Bloom filter, which as a table takes 16 MiB at most.
BLOOM_FILTER_BLOCKS = 1 << 20

# English words that fill a slot, and words that are capitalised only because they open a sentence.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_NOUNS = """
    second minute hour day week month year millimeter centimeter meter kilometer millimetre
    centimetre metre kilometre yard mile milligram gram kilogram ton ounce pound milliliter liter
    millilitre litre cup pint quart gallon cent dollar euro rupee degree
""".split()
UNIT_FORMS = """
    ms sec min hr hrs mm cm km ft inch inches foot feet mg kg oz lb lbs ml mph kph usd eur yen
    percent $ € £ ¥ ₹ % °
""".split()
PRONOUNS = "he she him her his hers himself herself".split()
SENTENCE_OPENERS = """
    a after all an and are as at because before but by calculate can compute did do does each every
    find for from given how i if in is it let no of on or since so some suppose that the then there
    these they this to was we what when where which while who why with you
""".split()


def _placeholder(token: Column, word: Column) -> Column:
    units = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *UNIT_FORMS]
    is_plain = (
        (token == word) & (word >= "a") & ~word.isin(*NUMBER_WORDS, *units, *PRONOUNS)
    )
    return (
        when(is_plain, word)
        .when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS), NUMBER
        )
        .when(word.isin(units), UNIT)
        .when(word.isin(PRONOUNS), PRONOUN)
        .when((token != word) & ~word.isin(SENTENCE_OPENERS), NAME)
        .otherwise(word)
    )


def canonical_forms(texts: DataFrame) -> DataFrame:
    """Replace the column `text` by its lower-cased `words` and its `template`."""
    tokens = regexp_extract_all(coalesce("text", lit("")), lit(TOKEN), 0)
    return (
        texts.withColumn("tokens", tokens)
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", _placeholder))
        .drop("text", "tokens")
    )


def _sliding_windows(texts: DataFrame) -> DataFrame:
    """Two rows per window of `width` tokens, keyed by its template and by its words.

    The second finds copies whose case was changed, which hides what their names are. Each token
    is hashed once, so that a window only has to hash numbers.
    """
    form = when(col("verbatim"), col("words")).otherwise(col("template"))
    return (
        texts.filter(size("words") >= col("width"))
        .withColumn("verbatim", explode(array(lit(True), lit(False))))
        .withColumn("hashes", transform(form, lambda token: xxhash64(token)))
        .withColumn(
            "start", explode(sequence(lit(1), size("words") - col("width") + 1))
        )
        .withColumn("key", xxhash64("verbatim", F.slice("hashes", "start", "width")))
    )


def _item_windows(benchmark: DataFrame, window: int, min_item_tokens: int) -> DataFrame:
    """The benchmark's distinct windows, each under the smallest item that has it.

    A window that many items share therefore joins a document once, not once per item.
    """
    items = canonical_forms(benchmark.select("item_id", "text"))
    items = items.filter(size("words") >= min_item_tokens).withColumns(
        {"width": least(size("words"), lit(window)), "item": xxhash64("words")}
    )
    # A generator cuts the windows out before any later step copies a whole item for each.
    own = struct(
        *(F.slice(form, "start", "width").alias(form) for form in ("words", "template"))
    )
    windows = _sliding_windows(items).select(
        "item_id", "item", "width", "start", "verbatim", "key", inline(array(own))
    )
    kinds = col("template").alias("kind")
    places = sequence(lit(1), "width").alias("place")
    tokens = arrays_zip(kinds, col("words").alias("value"), places)
    slots = F.filter(
        tokens, lambda t: ~col("verbatim") & t["kind"].isin(NUMBER, UNIT, NAME)
    )
    windows = windows.withColumn("slots", slots)
    values = col("slots.value")
    pattern = transform(values, lambda value: array_position(values, value)).alias(
        "pattern"
    )
    return (
        # A window that is mostly slots would match any table of names or numbers.
        windows.filter(2 * size("slots") <= col("width"))
        .groupBy("key", "width", pattern)
        .agg(
            F.min(struct("item_id", col("start").alias("item_start"), "slots")).alias(
                "owner"
            ),
            (F.min("item") != F.max("item")).alias("shared"),
        )
        .select("key", col("width").alias("item_width"), "shared", "owner.*")
    )


def _apply_bloom_filter(windows: DataFrame, items: DataFrame) -> DataFrame:
    """All windows whose key an item has, and a few others, by a Bloom filter of a fixed size."""
    block = pmod("key", lit(BLOOM_FILTER_BLOCKS)).alias("block")
    marks = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {k}) & 63))" for k in (40, 46, 52)
    )
    sieve = items.groupBy(block).agg(expr(f"bit_or({marks})").alias("bits"))
    marked = windows.withColumn("block", block).join(broadcast(sieve), "block")
    return marked.filter(f"(~bits & ({marks})) = 0").drop("block", "bits")


def _count_slot_conflicts(bindings: Column) -> Column:
    """How often one value of the item stands for several, or several names for one."""
    names = F.filter(bindings, lambda binding: binding["kind"] == NAME)
    splits = size(bindings) - size(array_distinct(bindings["old"]))
    return splits + size(names) - size(array_distinct(names["new"]))


def find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_item_tokens: int = 5
) -> DataFrame:
    """Every alignment of a document with an item of `benchmark` (item_id, text).

    Returns (doc_id, variant, item_id, verbatim, first_token, n_windows, bindings, n_conflicts).
    `bindings` pairs the item's slot values with the document's, over all windows that match at
    the same shift. A window that different items share is an alignment of its own.

    The benchmark's windows are broadcast if they fit the limit, and then only matches are
    shuffled. Otherwise the windows that pass a Bloom filter go to a salted shuffle join.
    """
    items = materialize(_item_windows(benchmark, window, min_item_tokens))
    row_bytes = 128 + 2 * octet_length(to_json("slots"))
    widths, n_bytes = items.agg(collect_set("item_width"), F.sum(row_bytes)).first()

    texts = canonical_forms(docs.select("doc_id", variant(), "text"))
    windows = _sliding_windows(
        texts.withColumn("width", explode(lit(widths or [window])))
    )
    found = F.slice("words", "start", "width").alias("found")
    windows = windows.select("doc_id", "variant", "verbatim", "start", "key", found)
    if (n_bytes or 0) <= get_broadcast_limit(docs.sparkSession):
        hits = windows.join(broadcast(items), "key")
    else:
        hits = salted_join(_apply_bloom_filter(windows, items), items, ["key"])

    def binding(slot: Column) -> Column:
        def stem(value: Column) -> Column:
            return when(slot["kind"] == UNIT, rtrim(value, lit("s"))).otherwise(value)

        old = stem(slot["value"])
        new = stem(element_at("found", slot["place"]))
        return struct(slot["kind"].alias("kind"), old.alias("old"), new.alias("new"))

    shift = (col("start") - col("item_start")).alias("shift")
    alone = when(col("shared"), col("start")).alias("alone")
    return (
        hits.withColumn("bindings", transform("slots", binding))
        .groupBy("doc_id", "variant", "item_id", "verbatim", shift, alone)
        .agg(
            F.min("start").alias("first_token"),
            size(collect_set("start")).alias("n_windows"),
            array_distinct(flatten(collect_set("bindings"))).alias("bindings"),
        )
        .drop("shift", "alone")
        .withColumn("n_conflicts", _count_slot_conflicts(col("bindings")))
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_item_tokens: int = 5,
    max_conflicts: int = 0,
) -> DataFrame:
    """Mark the documents that hold `window` tokens of a benchmark item, as they are or refilled.

    Case, punctuation and line breaks do not matter. A refilled passage counts only if its slots
    are consistent: a value that the item repeats is replaced alike everywhere, and different
    names stay different, up to `max_conflicts`. An item shorter than the window must match whole.
    One with fewer than `min_item_tokens` tokens is too common a phrase to be evidence.

    Returns the input's columns plus `contaminated`, `reparameterised` (some slot was changed) and
    the sorted `item_ids`, which replace any columns of these names.

    Every input row gives one output row and is judged by its own text, also if it is repeated or
    its id is null. Null and empty texts match nothing on either side, nor does an empty benchmark.
    An item with a null id contaminates without being listed.
    """
    matches = find_matches(docs, benchmark, window, min_item_tokens)
    refilled = exists("bindings", lambda binding: binding["old"] != binding["new"])
    items = sort_array(collect_set("item_id"))
    leaks = (
        matches.filter(col("n_conflicts") <= max_conflicts)
        .groupBy("doc_id", "variant")
        .agg(items.alias("items"), F.max(refilled).alias("refilled"))
    )
    return unpack_docs(
        join_doc_results(docs, leaks),
        contaminated=col("items").isNotNull(),
        reparameterised=coalesce("refilled", lit(False)),
        item_ids=coalesce("items", array()),
    )
