"""Find benchmark questions in documents, also with other numbers, names and units.

Numbers, capitalised words and units after a number become typed placeholders,
so that a question and its re-parameterised copy have the same template.
Capitalised words may also be ordinary ones that open a sentence, so windows are
compared with and without names. Five-word template windows are joined by hash;
where enough of a question's windows occur in a document, the values in the
placeholders must map consistently from the question to one of its occurrences
there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, small_side
from tillroll.session import ensure_checkpoint_dir

WINDOW = 5
# Private-use characters mark a placeholder's type; its value follows. An opener is
# a capitalised word that opens a sentence or line, be it a name or not.
NUMBER, UNIT, NAME, OPENER, END = map(chr, range(0xE001, 0xE006))
# A text's windows are hashed three times: no capitalised word is a name, all but openers are, or all are.
FORMS = [NAME, OPENER, END]
UNITS = (
    "kg g mg lb lbs oz km m cm mm mi ft in yd l ml gal s sec min h hr hrs "
    "kilograms grams pounds ounces kilometers kilometres meters metres centimeters miles feet inches yards "
    "liters litres gallons seconds minutes hours days weeks months years percent dollars cents euros"
).split()


def template_words(text: Column) -> Column:
    """Words of a text; one that fills a placeholder, or may do so, starts with its type's mark."""
    opened = F.regexp_replace(text, r"((?:^|[.!?:;\n])[^\p{L}\p{N}.!?:;\n]*+)(\p{Lu})", f"$1{OPENER}$2")
    named = F.regexp_replace(opened, rf"(\p{{Lu}})(?<![\p{{L}}{OPENER}]\p{{Lu}})", f"{NAME}$1")
    units = F.regexp_replace(named, rf"([0-9])\s*+{NAME}?((?i:{'|'.join(UNITS)}))(?![\p{{L}}0-9])", f"$1 {UNIT}$2")
    numbers = F.regexp_replace(units, r"[0-9]+(?:[.,][0-9]+)*", f" {NUMBER}$0 ")
    marked = F.when(text.rlike("[0-9]"), numbers).otherwise(named)
    words = F.regexp_extract_all(marked, F.lit(rf"{NUMBER}[0-9.,]+|[{UNIT}{NAME}{OPENER}]?\p{{L}}+"), F.lit(0))
    return F.coalesce(words, F.array().cast("array<string>"))


def _is_slot(word: Column) -> Column:
    return (word >= NUMBER) & (word < END)


def _value(word: Column) -> Column:
    """The word in lower case, without its mark."""
    return F.lower(F.when(_is_slot(word), F.substring(word, 2, 1 << 30)).otherwise(word))


def _codes(words: str, form: str) -> Column:
    """Hash of each word's template: its type's mark if that comes before ``form``, else the word in lower case."""
    mark = lambda w: F.when(w >= NAME, NAME).otherwise(F.substring(w, 1, 1))
    return F.transform(words, lambda w: F.xxhash64(F.when((w >= NUMBER) & (w < form), mark(w)).otherwise(_value(w))))


def _with_codes(texts: DataFrame) -> DataFrame:
    """Add the codes of ``words`` in each form."""
    return texts.select("*", *[_codes("words", form).alias(f"codes{n}") for n, form in enumerate(FORMS)])


def _starts(words: str) -> Column:
    last = F.size(words) - WINDOW
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _window_hashes(at: Column) -> list[Column]:
    return [F.xxhash64(*[F.get(f"codes{n}", at + k) for k in range(WINDOW)]) for n in range(len(FORMS))]


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Template windows of every item: ``item_id``, ``at``, ``hash``, ``item_words`` and the item's ``windows``.

    Each capitalised word may stand in a document as a name or as itself, so a
    window counts in every mixture of the two.
    """
    split = _with_codes(items.select("item_id", template_words(F.col("text")).alias("words"))).withColumn("starts", _starts("words"))
    rows = split.select("*", F.size("starts").alias("windows"), F.explode_outer("starts").alias("at"))
    code = lambda mixture, k: F.when(mixture.bitwiseAND(F.lit(1 << k)) > 0, F.get("codes2", F.col("at") + k)).otherwise(F.get("codes0", F.col("at") + k))
    hashes = F.transform(F.sequence(F.lit(0), F.lit((1 << WINDOW) - 1)), lambda m: F.xxhash64(*[code(m, k) for k in range(WINDOW)]))
    return (
        rows.where("at is not null")
        .select("item_id", "at", "windows", F.slice("words", F.col("at") + 1, WINDOW).alias("item_words"), F.explode(F.array_distinct(hashes)).alias("hash"))
        .distinct()
    )


def contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8, agreement: float = 0.8) -> DataFrame:
    """Return the pairs ``doc_id``, ``item_id`` where the document holds the item.

    ``containment`` is the least share of the item's template windows that the
    document must have, ``agreement`` the least share of placeholder values that
    must map to one value each within one occurrence. Items of fewer than five words are never found;
    null texts hold nothing; rows that repeat an id count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(items).checkpoint()
    n_windows = windows.count()
    words = _with_codes(docs.select("doc_id", template_words(F.col("text")).alias("words")))
    # Outer, as an inner explode would evaluate the hashes a second time to filter on their number.
    hashed = words.select("doc_id", F.flatten(F.transform(_starts("words"), lambda at: F.array(*_window_hashes(at)))).alias("hashes"))
    found = (
        hashed.select("doc_id", F.explode_outer("hashes").alias("hash"))
        .join(small_side(windows.select("hash", "item_id", "at", "windows"), n_windows), "hash")
        .groupBy("doc_id", "item_id", "windows")
        .agg(F.countDistinct("at").alias("matched"))
        .where(F.col("matched") >= F.col("windows") * containment)
        .checkpoint()
    )
    judged = occurrence_agreement(docs, found, windows, n_windows, containment)
    return (
        found.join(judged, ["doc_id", "item_id"])
        .where(F.coalesce("agreement", F.lit(1.0)) >= agreement)
        .select("doc_id", "item_id", "matched", "windows", (F.col("matched") / F.col("windows")).alias("containment"), "agreement")
    )


def occurrence_agreement(docs: DataFrame, found: DataFrame, windows: DataFrame, n_windows: int, containment: float) -> DataFrame:
    """Best ``agreement`` of any occurrence of each pair's item in its document.

    An occurrence's agreement is the share of its placeholder places whose value
    is the usual one there for the item's value; the result is null if an occurrence has no placeholders.
    Windows at one shift (document place minus item place) are an exact copy.
    Added or missing words change the shift within a copy, so windows are also
    judged together over shifts that differ by less than the item's length, and
    over the whole document. There, each of the item's windows is taken from the
    shift that has most of them, as parallel clauses also match one another.
    """
    pair = ["doc_id", "item_id"]
    wanted = found.select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(small_side(wanted, found.count()), "doc_id", "left_semi")
    words = texts.select("doc_id", F.xxhash64("text").alias("copy"), template_words(F.col("text")).alias("words"))
    placed = _with_codes(words).select("*", F.explode_outer(_starts("words")).alias("start")).select(
        "doc_id", "copy", "start", F.slice("words", F.col("start") + 1, WINDOW).alias("doc_words"), F.explode(F.array(*_window_hashes(F.col("start")))).alias("hash")
    )
    aligned = placed.join(small_side(windows, n_windows), "hash").join(found.select(*pair), pair, "left_semi")
    shifts = (
        aligned.repartition(*pair)
        .groupBy(*pair, "windows", "copy", (F.col("start") - F.col("at")).cast("long").alias("shift"))
        .agg(F.collect_set(F.struct("at", "item_words", "doc_words")).alias("places"))
        .withColumn("support", F.size("places"))
    )
    # Two bands of half an item's length each: close shifts share one, two whole copies never do.
    band = F.floor(F.col("shift") / F.floor((F.col("windows") + WINDOW - 1) / 2))
    key = lambda kind, copy, at: F.struct(F.lit(kind).alias("kind"), copy.alias("copy"), at.alias("at"))
    whole = F.when(F.col("support") >= F.col("windows") * containment, key(0, F.col("copy"), F.col("shift")))
    keys = F.array(whole, key(1, F.col("copy"), band), key(1, F.col("copy"), band - 1), key(2, F.lit(0).cast("long"), F.lit(0).cast("long")))
    group = [*pair, "occurrence"]
    best = (
        shifts.select("*", F.explode(keys).alias("occurrence")).where("occurrence is not null")
        .select(*group, "windows", "support", "shift", F.explode("places").alias("place"))
        .groupBy(*group, "windows", "place.at")
        .agg(F.max(F.struct("support", -F.col("shift"), "place")).alias("best"))
    )
    held = (
        best.groupBy(*group, "windows").agg(F.collect_list("best.place").alias("places"))
        .where(F.size("places") >= F.col("windows") * containment)
        .select(*group, F.explode("places").alias("place"))
        .select(*group, F.explode(F.arrays_zip("place.item_words", "place.doc_words")).alias("slot"))
        .select(*group, F.col("slot.item_words").alias("word"), _value(F.col("slot.item_words")).alias("asked"), _value(F.col("slot.doc_words")).alias("told"))
    )
    # An opener that is always itself may be no name, and says nothing about the values.
    says = _is_slot(F.col("word")) & ((F.col("word") < OPENER) | (F.col("asked") != F.col("told")))
    counted = held.groupBy(*group, "asked", "told").agg(F.count("*").alias("count"), F.max(says).alias("says"))
    usual = counted.groupBy(*group, "asked").agg(F.max("count").alias("most"), F.sum("count").alias("all"), F.max("says").alias("says"))
    slots = lambda n: F.sum(F.when(F.col("says"), F.col(n)))
    shares = usual.groupBy(*group).agg((slots("most") / slots("all")).alias("share"))
    return shares.groupBy(*pair).agg(F.when(F.count("share") == F.count("*"), F.max("share")).alias("agreement"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    leaked = contaminated(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct().checkpoint()
    return docs.join(small_side(leaked, leaked.count()), "doc_id", "left_anti").select(*docs.columns)
