"""Find and replace personal data, and the words that would give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Co-occurrence over the whole corpus then tells which words reveal one of these:
a word discloses an entity if most documents that use it hold that entity, too. Entities are replaced by their kind, revealing words by a general term.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, small_side
from tillroll.session import ensure_checkpoint_dir

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "term"]
SPANS = "array<struct<kind:string,start:int,end:int>>"

MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match cannot start inside a run of digits that failed from its start.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]+")
# Words of a shingle by which near copies are told.
SHINGLE = 5

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        before = text[done:at]
        start = done + len(before.rstrip(MAILBOX))
        done = at + 1
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", done)


def _parts(match: re.Match) -> list[str]:
    return [part.lstrip("0") for part in match.group().split(".")]


def _digits(match: re.Match) -> list[int]:
    return [int(c) for c in match.group() if "0" <= c <= "9"]


def _is_card(match: re.Match) -> bool:
    digits = _digits(match)[::-1]
    doubled = sum(d * 2 - 9 * (d > 4) for d in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Personal data that its form alone gives away, by kind, then place."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in _parts(m))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if _is_card(m)]
    return spans + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m)) <= 15]


def plain_words(text: str) -> list[str]:
    """Words of a text outside its entities, in lower case."""
    taken = bytearray(len(text))
    for _, start, end in base_spans(text):
        taken[start:end] = b"\x01" * (end - start)
    return [m.group().lower() for m in WORD.finditer(text) if not taken[m.start()]]


def least_shingle(words: list[str]) -> int:
    """Least hash of the text's shingles. Near copies mostly have the same, other texts do not."""
    return min(zlib.crc32(" ".join(words[at : at + SHINGLE]).encode()) for at in range(max(1, len(words) - SHINGLE + 1)))


def _suspects(texts: pa.Array) -> list[bool]:
    return pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_pylist()


def revealing_terms(docs: DataFrame, contexts: int = 3, share: float = 0.5, bits: float = 4.0) -> DataFrame:
    """Words whose use gives an entity away: ``term``, with the ``bits`` it discloses.

    A word counts, wherever it stands, if at least ``contexts`` documents that
    are no near copies hold both it and the entity, if at least ``share`` of the
    documents that use the word do, and if knowing it makes the entity at least
    2 ** ``bits`` times as likely. Where most of the documents that hold both are
    near copies, their common words say nothing about the entity.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def list_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suspects = batch.filter(pa.array(_suspects(batch.column(1)), pa.bool_()))
            texts = zip(suspects.column(0).to_pylist(), suspects.column(1).to_pylist())
            rows = [(doc_id, entity) for doc_id, text in texts for entity in {f"{kind}:{text[start:end]}" for kind, start, end in base_spans(text)}]
            columns = zip(*rows) if rows else [[]] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.string()])], names=["doc_id", "entity"])

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [plain_words(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array(map(least_shingle, words), pa.int64()), pa.array(map(list, map(set, words)), pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "context", "terms"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seen = texts.mapInArrow(list_mentions, "doc_id long, entity string").checkpoint()
    # Others cannot meet the conditions, whatever the word.
    entities = (
        seen.groupBy("entity").agg(F.countDistinct("doc_id").alias("entity_docs"))
        .where((F.col("entity_docs") >= contexts) & (F.col("entity_docs") <= F.lit(docs.count() / 2**bits)))
        .checkpoint()
    )
    n_entities = entities.count()
    if not n_entities:
        return entities.select(F.col("entity").alias("term"), F.lit(0.0).alias("bits"))
    shared = seen.join(small_side(entities, n_entities), "entity", "left_semi").checkpoint()
    holders = shared.select("doc_id").distinct()
    words = texts.where("text is not null").join(small_side(holders, shared.count()), "doc_id", "left_semi").mapInArrow(list_words, "doc_id long, context long, terms array<string>")
    pairs = (
        words.select("doc_id", "context", F.explode("terms").alias("term")).join(shared, "doc_id")
        .groupBy("entity", "term")
        .agg(F.countDistinct("context").alias("contexts"), F.countDistinct("doc_id").alias("together"))
        .where((F.col("contexts") >= contexts) & (F.col("contexts") * 2 > F.col("together")))
        .checkpoint()
    )
    # Counted before they are matched: frequent words of many entities would match nearly every use there is.
    uses = document_words(docs).groupBy("term").agg(F.count("*").alias("term_docs"))
    odds = F.col("together") / F.col("term_docs")
    gained = F.log2(odds * F.lit(docs.count()) / F.col("entity_docs"))
    return (
        pairs.join(uses, "term").join(entities, "entity").where((odds >= share) & (gained >= bits))
        .groupBy("term").agg(F.max(gained).alias("bits"))
    )


def document_words(docs: DataFrame) -> DataFrame:
    """One row ``doc_id``, ``term`` for each word that a document uses."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    return docs.select("doc_id", F.explode(words).alias("term"))


def document_terms(docs: DataFrame, terms: DataFrame, n_terms: int) -> DataFrame:
    """One row ``doc_id``, ``term`` for each of ``terms`` that a document uses."""
    return document_words(docs).join(small_side(terms, n_terms), "term", "left_semi")


def find_personal(docs: DataFrame, terms: DataFrame, redact: bool = False) -> DataFrame:
    """Add ``spans`` to every row of ``docs``, or with ``redact`` replace them in ``text``.

    ``spans`` lists (kind, start, end) in characters, end exclusive, by kind and
    place; revealing ``terms`` have kind ``term``. A null text counts as empty
    for its spans and stays null when redacted. A column ``spans`` of ``docs``
    is replaced.
    """
    kept = docs if redact else docs.drop("spans")
    names, text_at = kept.columns, kept.columns.index("text")
    terms = terms.select("term").checkpoint()
    n_terms = terms.count()
    if n_terms:
        used = document_terms(docs, terms, n_terms).groupBy("doc_id").agg(F.collect_set("term").alias("_terms")).checkpoint()
        given = kept.join(small_side(used, used.count()), "doc_id", "left").select(*[kept[c] for c in names], "_terms")
    else:
        given = kept.withColumn("_terms", F.lit(None).cast("array<string>"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, listed = batch.column(text_at), batch.column(len(names))
            found = []
            for text, suspect, own in zip(texts, _suspects(texts), listed.to_pylist()):
                spans = base_spans(text.as_py()) if suspect else []
                found.append(spans + (term_spans(text.as_py(), set(own), spans) if own else []))
            columns = batch.columns[: len(names)]
            if redact:
                columns[text_at] = pa.array([redacted(t.as_py(), s) if s else t.as_py() for t, s in zip(texts, found)], texts.type)
            else:
                kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
                columns.append(pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], pa.list_(kind)))
            yield pa.RecordBatch.from_arrays(columns, names=names if redact else [*names, "spans"])

    schema = kept.schema if redact else kept.withColumn("spans", F.lit(None).cast(SPANS)).schema
    return given.mapInArrow(scan, schema)


def term_spans(text: str, terms: set[str], spans: list[Span]) -> list[Span]:
    """Places of revealing words outside the spans found already."""
    inside = lambda at: any(start <= at < end for _, start, end in spans)
    return [("term", *m.span()) for m in WORD.finditer(text) if m.group().lower() in terms and not inside(m.start())]


def redacted(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind, and a revealing word by what sort of word it was."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            word = text[start:end]
            label = kind if kind != "term" else "number" if word[0].isdigit() else "name" if word[0].isupper() else "word"
            out += [text[done:start], f"[{label.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal(docs, revealing_terms(docs))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(of_kind, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def redact_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and revealing words in every text; ``n_chars`` follows the new text.

    Every row is kept, repeated ones too; a null text stays null.
    """
    clean = find_personal(docs, revealing_terms(docs), redact=True)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
