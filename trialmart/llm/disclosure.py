"""Personal data, and terms that give it away, by corpus co-occurrence.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Removing them is
not enough where a neighbouring term still points to the same person or account: an entity that
occurs in several contexts may always stand beside one name or handle. For each entity and term
the corpus tells how much of the entity's information the term reveals,

    log(p(entity, term) / (p(entity) p(term))) / -log p(entity),

that is 0 for independent and 1 for interchangeable ones. Terms are related to an entity both by the
words around it and by the whole documents that hold it. Those above a threshold are personal data
too, wherever they stand in a document with the entity.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmart.llm.words import split_words, text_buffer, text_slices
from trialmart.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

# Words on either side of an entity that may give it away.
CONTEXT_WORDS = 8
# Different contexts, or documents, in which an entity and a term must meet before they count as related.
MIN_CONTEXTS = 3
# Share of an entity's information that a term may reveal.
MAX_DISCLOSURE = 0.75
# Share of an entity's contexts, or documents, that have the term.
MIN_SHARE = 0.6

_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")
# Bits that mark texts with copies by their hash; others that share a bit are only checked in vain.
_MARKS = 1 << 23
# Words of the longest context, with their spaces, in characters; farther text is not looked at.
_REACH = 400


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from the @ on: the name before it is walked back once, so that time stays linear."""
    free = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in _MAIL_NAME:
            start -= 1
        if start < domain.start():
            free = domain.end()
            yield start, free


def _luhn(digits: list[str]) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_personal(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of personal data in code points, by start, then by the order of ``KINDS``."""
    found = [(start, end, 0) for start, end in _emails(text)]
    found += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _DIGITS.findall(m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda span: (span[0], span[2]))


def contexts(text: str, found: list[tuple[int, int, int]]) -> list[dict]:
    """The terms near each entity, and a hash that is alike for copies of a context."""
    out = []
    for start, end, _ in found:
        near = list(_WORD.finditer(text, max(0, start - _REACH), start))[-CONTEXT_WORDS:]
        near += [m for m, _ in zip(_WORD.finditer(text, end, min(len(text), end + _REACH)), range(CONTEXT_WORDS))]
        terms = [m[0].lower() for m in near if not any(a < m.end() and m.start() < b for a, b, _ in found)]
        # Without words around it, only copies of the whole text are alike.
        out.append({"entity": text[start:end].lower(), "place": xxhash.xxh64_intdigest(" ".join(terms) or text) >> 1, "terms": terms})
    return out


def terms_outside(text: str, found: list[dict]) -> Iterator[tuple[int, int, str]]:
    """(start, end, term) for every term of the text that no span of ``found``, sorted by start, touches."""
    at, reach = 0, 0
    for m in _WORD.finditer(text):
        while at < len(found) and found[at]["start"] < m.end():
            reach, at = max(reach, found[at]["end"]), at + 1
        if m.start() >= reach:
            yield m.start(), m.end(), m[0].lower()


_BASE = "array<struct<start:int,end:int,kind:int>>"
_PLACES = "array<struct<start:int,end:int>>"
_CONTEXTS = "array<struct<entity:string,place:long,terms:array<string>>>"
_CONTEXT_TYPE = pa.list_(pa.struct([("entity", pa.string()), ("place", pa.int64()), ("terms", pa.list_(pa.string()))]))
_PLACES_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_BASE_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, base, near, text) per row: the patterns' spans and the terms around them.

    ``copy`` hashes the text, which is null where the patterns find nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text")
            hit = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False))
            base, near, held = [[]] * len(texts), [[]] * len(texts), [None] * len(texts)
            for i, text in zip(hit.to_pylist(), texts.take(hit).to_pylist()):
                if found := find_personal(text):
                    base[i] = [{"start": a, "end": b, "kind": k} for a, b, k in found]
                    near[i], held[i] = contexts(text, found), text
            yield pa.record_batch([batch.column("doc_id"), batch.column("copy"), pa.array(base, _BASE_TYPE), pa.array(near, _CONTEXT_TYPE), pa.array(held, pa.string())], ["doc_id", "copy", "base", "near", "text"])
    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"), F.col("text").cast("string"))
            .mapInArrow(run, f"doc_id long, copy long, base {_BASE}, near {_CONTEXTS}, text string"))


def _distinct_counts(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """(term, n) as of ``_document_counts``, with every text counted once however many copies it has.

    Only texts that may have copies are brought together to drop these; the others are counted where they are.
    """
    slot = F.pmod("copy", F.lit(_MARKS)) + 1
    copied = scanned.groupBy("copy").count().where("count > 1").select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
    marked = np.zeros(_MARKS // 8, np.uint8)
    parts = copied.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    for row in parts:
        marked[(row.part - 1) * 4096:row.part * 4096] = np.frombuffer(row.bits, np.uint8)

    def shared(batch: pa.RecordBatch) -> pa.Array:
        at = batch.column("copy").to_numpy() & (_MARKS - 1)
        return pa.array((marked[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    def only_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.filter(shared(batch)) for batch in batches)
    texts = docs.select(F.xxhash64("text").alias("copy"), F.col("text").cast("string"))
    if not parts:
        return _document_counts(texts)
    # Others are left out where terms are counted, so that a task has one Python worker with texts.
    alone = _document_counts(texts, lambda batch: pc.invert(shared(batch)))
    return alone.unionAll(_document_counts(texts.mapInArrow(only_shared, "copy long, text string").dropDuplicates(["copy"])))


def _document_counts(docs: DataFrame, counted: Callable[[pa.RecordBatch], pa.Array] | None = None) -> DataFrame:
    """(term, n): for every term of the corpus, cut as in ``contexts``, the number of documents that have it.

    ``counted`` tells which rows of a batch of (copy, text) take part; all if it is left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batch.filter(counted(batch)) if counted else batch for batch in batches):
            words = split_words(*text_buffer(batch.column("text")))
            parts = [[part.lower() for part in _WORD.findall(word)] for word in words.distinct.to_pylist()]
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            terms = pa.array([part for word in parts for part in word], pa.string()).dictionary_encode()
            width, count = max(len(terms.dictionary), 1), sizes[words.codes]
            # The parts of each word of the texts, one after the other.
            part = np.arange(count.sum()) + np.repeat((np.cumsum(sizes) - sizes)[words.codes] - (np.cumsum(count) - count), count)
            pairs = np.unique(np.repeat(words.owners(), count) * width + terms.indices.to_numpy()[part])
            yield pa.record_batch([terms.dictionary, pa.array(np.bincount(pairs % width, minlength=len(terms.dictionary)))], ["term", "n"])
    return docs.mapInArrow(run, "term string, n long")


def _related(joint: DataFrame, alone: DataFrame) -> DataFrame:
    """(holder, term, together, n_holder) for pairs that meet often enough, from (holder, term) and (holder) of each meeting."""
    pairs = joint.groupBy("holder", "term").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= MIN_CONTEXTS)
    counts = alone.groupBy("holder").agg(F.count(F.lit(1)).alias("n_holder")).where(F.col("n_holder") >= MIN_CONTEXTS)
    return pairs.join(counts, "holder").where(F.col("together") >= MIN_SHARE * F.col("n_holder")).select("holder", "term", "together", "n_holder")


def _entity_groups(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entity, holder) and (holder, copy): entities of exactly the same documents form one group, the holder.

    Each entity counts once in the documents that repeat one of its contexts, and only if enough are left. A list of
    thousands of addresses in several versions is one group, so that its terms are related to it once, not to each address.
    """
    places = scanned.select("copy", F.explode("near").alias("c")).groupBy("c.entity", "c.place").agg(F.min("copy").alias("copy"))
    held = cut_lineage(places.select("entity", "copy").distinct())
    same = [F.bit_xor(F.xxhash64(F.lit(seed), "copy")) for seed in (1, 2)]
    groups = (held.groupBy("entity").agg(F.count(F.lit(1)).alias("n"), same[0].alias("a"), same[1].alias("b")).where(F.col("n") >= MIN_CONTEXTS)
              .select("entity", F.concat_ws(" ", F.lit("group"), "n", "a", "b").alias("holder")))
    groups = cut_lineage(groups)
    return groups, held.join(groups, "entity").select("holder", "copy").distinct()


def _in_documents(scanned: DataFrame, held: DataFrame) -> DataFrame:
    """(holder, term) for each document of (holder, copy)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            terms = [sorted({term for _, _, term in terms_outside(text, base)}) for text, base in zip(batch.column("text").to_pylist(), batch.column("base").to_pylist())]
            yield pa.record_batch([batch.column("holders"), pa.array(terms, pa.list_(pa.string()))], ["holders", "terms"])
    holders = held.groupBy("copy").agg(F.collect_list("holder").alias("holders"))
    texts = scanned.where("text IS NOT NULL").select("copy", "text", "base").dropDuplicates(["copy"])
    return (texts.join(holders, "copy").select("text", "base", "holders").mapInArrow(run, "holders array<string>, terms array<string>")
            .select(F.explode("holders").alias("holder"), "terms").select("holder", F.explode("terms").alias("term")))


def revealing_terms(docs: DataFrame, scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entity, holder) and (holder, terms): the terms that give away an entity or its group, from all documents of the corpus.

    Copies of a context and of a text count once, so that copied documents neither relate terms nor hide them.
    """
    seen = scanned.select(F.explode("near").alias("c")).select(F.col("c.entity").alias("holder"), "c.place", "c.terms")
    near = _related(seen.select("holder", "place", F.explode("terms").alias("term")).distinct(), seen.select("holder", "place").distinct())
    groups, held = _entity_groups(scanned)
    held = cut_lineage(held)
    related = cut_lineage(near.unionAll(_related(_in_documents(scanned, held), held)))
    if related.isEmpty():
        return groups, related.select("holder", F.array("term").alias("terms"))
    total = scanned.select("copy").distinct().count()
    # Counts are summed before the join, so that it makes a row for each related term, not for each batch of texts that has it.
    spread = _distinct_counts(docs, scanned).groupBy("term").agg(F.sum("n").alias("n_term"))
    shared = F.log(F.col("together") * total / (F.col("n_holder") * F.greatest("n_term", "together")))
    revealing = (related.join(spread, "term").withColumn("disclosure", shared / F.log(F.lit(total + 1) / F.col("n_holder")))
                 .where(F.col("disclosure") > MAX_DISCLOSURE).groupBy("holder").agg(F.collect_set("term").alias("terms")))
    return groups, revealing


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, base, terms) per row of ``docs``, in code points of the whole text.

    ``base`` has the spans that the patterns find, with their place in ``KINDS``; ``terms`` those of
    revealing terms, without repeats. ``copy`` is the hash of the text. Null texts have no spans,
    rows that repeat get the same ones, and other columns are ignored.
    """
    scanned = cut_lineage(scan(docs))
    groups, revealing = revealing_terms(docs, scanned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            places = []
            for text, base, wanted in zip(*(batch.column(name).to_pylist() for name in ("text", "base", "wanted"))):
                wanted = set(wanted)
                places.append([{"start": start, "end": end} for start, end, term in terms_outside(text, base) if term in wanted])
            yield pa.record_batch([batch.column("copy"), pa.array(places, _PLACES_TYPE)], ["copy", "terms"])
    held = scanned.where("text IS NOT NULL")
    entities = held.select("copy", F.explode("near.entity").alias("entity")).distinct()
    holders = entities.select("copy", F.col("entity").alias("holder")).unionAll(entities.join(groups, "entity").select("copy", "holder").distinct())
    wanted = holders.join(revealing, "holder").groupBy("copy").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("wanted"))
    marked = (held.select("copy", "text", "base").dropDuplicates(["copy"]).join(wanted, "copy")
              .mapInArrow(run, f"copy long, terms {_PLACES}"))
    added = held.select(F.col("doc_id").alias("in_doc"), F.col("copy").alias("in_copy")).distinct().join(marked, F.col("in_copy") == marked["copy"]).drop("copy")
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("copy") == F.col("in_copy"))
    return scanned.join(added, same, "left").select("doc_id", "copy", "base", F.coalesce("terms", F.array().cast(_PLACES)).alias("terms"))


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every span generalised to its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with personal data and revealing terms generalised in ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, place = batch.column(batch.num_columns - 1).to_pylist(), batch.schema.get_field_index("text")
            texts = batch.column(place)
            hit = [i for i, found in enumerate(spans) if found]
            clean = [redact(text, [(s["start"], s["end"], s["kind"]) for s in spans[i]])
                     for i, text in zip(hit, texts.take(pa.array(hit, pa.int64())).to_pylist())]
            mask = np.zeros(len(spans), bool)
            mask[hit] = True
            columns = batch.columns[:-1]
            columns[place] = pc.replace_with_mask(texts, pa.array(mask), pa.array(clean, texts.type))
            yield pa.record_batch(columns, batch.schema.names[:-1])
    found = personal_spans(docs).select(F.col("doc_id").alias("_in_doc"), F.col("copy").alias("_in_copy"), all_spans().alias("_spans")).where(F.size("_spans") > 0).distinct()
    joined = docs.join(found, docs["doc_id"].cast("long").eqNullSafe(found["_in_doc"]) & (F.xxhash64(docs["text"]) == found["_in_copy"]), "left")
    return joined.select(*[docs[c] for c in docs.columns], found["_spans"]).mapInArrow(run, docs.schema)


def count_kind(kind: str) -> F.Column:
    """How many spans of a kind ``base`` has."""
    return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def all_spans() -> F.Column:
    """One array of (start, order, kind, end) from the columns of ``personal_spans``, in order."""
    kinds = F.array(*map(F.lit, KINDS))
    base = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("order"), F.get(kinds, s["kind"]).alias("kind"), s["end"].alias("end")))
    terms = F.transform("terms", lambda s: F.struct(s["start"].alias("start"), F.lit(len(KINDS)).alias("order"), F.lit(TERM).alias("kind"), s["end"].alias("end")))
    return F.array_sort(F.concat(base, terms))


def spans_text(spans: F.Column) -> F.Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
