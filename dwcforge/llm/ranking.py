"""Ranked lexical search: the best documents for each of a set of questions.

Documents are indexed in blocks: one row for each block and term that some question
asks for, with the documents that hold it. The terms are dealt out to a few owner
stages by how rare they are. A bundle of questions passes through the stages one
after another, for each block by itself; it carries its documents' scores so far,
and every stage adds what its own terms contribute. Rare terms come first, so most
documents are known to be out of the race before the frequent terms are added.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import arrow_schema, quoted, slices, written

TOP = 10
STAGES = 4
BUNDLE_ITEMS = 256
BLOCK_BYTES = 8 << 20
BLOCK_DOCUMENTS = 1 << 15
#: Places of the table of asked-for terms that every task gets, whatever their number.
SLOTS = 1 << 22

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: As _TERM: ASCII letters, in lower case, digits and all else beyond ASCII stay; the rest is a space.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_INDEX = "block long, term binary, documents binary, counts binary, held long, most long, sparsest double"
_STATE = "bundle int, block long, documents binary, scores binary"


def terms_of(text: Column) -> Column:
    """Distinct terms of a text, only A-Z lower-cased; null has none."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, _CAPITALS, _CAPITALS.lower()), F.lit(_TERM), 0))


def index_blocks(docs: DataFrame, asked: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Blocks of documents: for each term its documents and counts, and one row with ids and lengths.

    A term's row has its places in the block and its counts there (32 bits each), in
    how many documents it is, its largest count, and the least length a document has
    for each occurrence. The row without a term has ids and lengths (64 bits each),
    the number of documents with a term, and that of all terms. Terms that share a
    slot with one that is asked for are there too.
    """
    slots = asked.select(F.pmod(F.crc32("term"), F.lit(SLOTS)).alias("slot")).distinct()
    table = bytearray(SLOTS)
    for row in slots.toLocalIterator():
        table[row.slot] = 1
    shared = docs.sparkSession.sparkContext.broadcast(bytes(table))
    work = docs.select(F.col(quoted(doc_id)).cast("long").alias("id"), F.col(quoted(text)).cast("binary").alias("text"))

    schema = arrow_schema(_INDEX)

    def run(batches):
        from pyspark import TaskContext

        wanted = shared.value
        block = TaskContext.get().partitionId() << 33
        ids, lengths, terms, size = [], [], {}, 0

        def rows():
            n = np.array(lengths, dtype=np.int64)
            yield block, None, np.array(ids, dtype=np.int64).tobytes(), n.tobytes(), int((n > 0).sum()), int(n.sum()), None
            for term, (places, counts) in terms.items():
                at, tf = np.array(places, dtype=np.int32), np.array(counts, dtype=np.int32)
                yield block, term, at.tobytes(), tf.tobytes(), len(at), int(tf.max()), float((n[at] / tf).min())

        def batch_of_rows():
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows()), schema.types)], schema=schema)

        for batch in batches:
            for part in slices(batch, pc.binary_length(batch.column(1))):
                for doc, content in zip(*(c.to_pylist() for c in part.columns)):
                    words = (content or b"").translate(_WORDS).split()
                    counts: dict[bytes, int] = {}
                    for word in words:
                        counts[word] = counts.get(word, 0) + 1
                    for word, count in counts.items():
                        if wanted[crc32(word) % SLOTS]:
                            places = terms.setdefault(word, ([], []))
                            places[0].append(len(ids))
                            places[1].append(count)
                    ids.append(doc)
                    lengths.append(len(words))
                    size += len(content or b"")
                    if size >= BLOCK_BYTES or len(ids) >= BLOCK_DOCUMENTS:
                        yield batch_of_rows()
                        block, ids, lengths, terms, size = block + 1, [], [], {}, 0
        if ids:
            yield batch_of_rows()

    return work.filter("id is not null").mapInArrow(run, _INDEX)


def _add_stage(postings: DataFrame, state: DataFrame, held: int, total: int, top: int, item_type: str, last: bool) -> DataFrame:
    """Add the contributions of one stage's terms to the scores that bundles carry.

    After the last stage only the best documents of each block are left, as rows.
    """
    schema = f"item {item_type}, doc_id long, score long" if last else f"{_STATE}, item {item_type}"

    def contribute(left: pa.Table, right: pa.Table) -> tuple[bytes, bytes, dict]:
        carried: dict = {}
        ids = lengths = b""
        for row in left.to_pylist():
            if row["item"] is None:
                ids, lengths = row["documents"], row["scores"]
            else:
                carried[row["item"]["id"]] = (np.frombuffer(row["documents"], np.int32), np.frombuffer(row["scores"], np.int64))
        size = np.frombuffer(lengths, np.int64)
        length_part = 10 + 90 * size * held // total
        gains: dict = {}
        for row in right.to_pylist():
            at, tf = np.frombuffer(row["documents"], np.int32), np.frombuffer(row["counts"], np.int32).astype(np.int64)
            gain = row["weight"] * (1_000_000_000 * tf // (1000 * tf + 8 * length_part[at]))
            for item in row["items"]:
                gains.setdefault(item["id"], (item["now"], item["later"], []))[2].append((at, gain))
        for item, (now, later, parts) in gains.items():
            scores = np.zeros(len(size), dtype=np.int64)
            known, before = carried.get(item, (np.empty(0, np.int32), np.empty(0, np.int64)))
            scores[known] = before
            # Once the last of the best is beyond all that is still to come, no document can join.
            closed = len(before) >= top and np.partition(before, -top)[-top] > now
            for at, gain in parts:
                scores[at] += gain
            found = known if closed else np.flatnonzero(scores).astype(np.int32)
            reached = scores[found]
            if len(found) > top:
                keep = reached + later >= np.partition(reached, -top)[-top]
                found, reached = found[keep], reached[keep]
            carried[item] = (found, reached)
        return ids, lengths, carried

    def carry(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        ids, lengths, carried = contribute(left, right)
        bundle, block = (k.as_py() for k in key)
        rows = [(bundle, block, ids, lengths, None)]
        rows += [(bundle, block, at.tobytes(), scores.tobytes(), {"id": item}) for item, (at, scores) in carried.items()]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), left.schema)], schema=left.schema)

    def select(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        ids, _, carried = contribute(left, right)
        names, rows = np.frombuffer(ids, np.int64), []
        for item, (at, scores) in carried.items():
            best = np.lexsort((names[at], -scores))[:top]
            rows += [({"id": item}, int(names[at[i]]), int(scores[i])) for i in best]
        types = [left.schema.field("item").type, pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 3, types)], ["item", "doc_id", "score"])

    groups = (df.groupBy("bundle", "block") for df in (state, postings))
    return next(groups).cogroup(next(groups)).applyInArrow(select if last else carry, schema)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP,
    text: str = "text",
    doc_id: str = "doc_id",
    item_text: str = "text",
    item_id: str = "item_id",
) -> DataFrame:
    """The ``top`` best documents for each item: item id, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters, digits and all characters beyond ASCII; only A-Z are
    lower-cased. With N documents that have terms, L terms in all, n in a document,
    a term in df documents weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and adds
    ``weight * (10**9 * tf div (1000 * tf + 8 * m))`` to a document that holds it tf
    times, m being ``10 + 90nN div L``. Only scores above 0 count; equal ones rank by
    document id. All arithmetic but the logarithm is in whole numbers.

    Null and empty texts have no terms. Texts of one item id, null included, are one
    item. A repeated document id is several documents; rows without one, or with one
    that is no whole number, are not searched.
    """
    item = F.col(quoted(item_id))
    asked = items.select(F.struct(item.alias("id")).alias("item"), F.explode(terms_of(F.col(quoted(item_text)))).alias("term"))
    asked = asked.select("item", F.col("term").cast("binary").alias("term")).distinct()
    index = written(index_blocks(docs, asked, text, doc_id), "search-index")
    heads = index.filter("term is null")
    held, total = (int(n or 1) for n in heads.agg(F.sum("held"), F.sum("most")).first())
    bundles = max(1, -(-asked.select("item").distinct().count() // BUNDLE_ITEMS))

    rarity = F.ln(F.lit(2 * held + 2) / (2 * F.col("df") + 1))
    terms = (
        index.filter("term is not null").groupBy("term")
        .agg(F.sum("held").alias("df"), F.max("most").alias("most"), F.min("sparsest").alias("sparsest"))
        .withColumn("weight", F.floor(1000 * rarity)).filter("weight > 0")
        .withColumn("stage", F.least(F.lit(STAGES - 1), F.floor(STAGES * (1 - rarity / float(np.log((2 * held + 2) / 3))))))
        # No document gets more from the term than one of its largest count and least length would.
        .withColumn("peak", F.floor(F.col("weight") * 1e9 / (1000 + 8 * (9 / F.col("most") + 90 * F.col("sparsest") * held / total))) + 1)
    )
    onward = Window.partitionBy("item").orderBy(F.desc("stage"))
    wanted = asked.join(terms, "term").withColumn("now", F.sum("peak").over(onward)).withColumn(
        "later", F.col("now") - F.sum("peak").over(Window.partitionBy("item", "stage"))
    )
    owned = wanted.groupBy(F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int").alias("bundle"), "stage", "term", "weight").agg(
        F.collect_list(F.struct("item.id", "now", "later")).alias("items")
    )
    postings = written(index.join(owned, "term").select("bundle", "block", "stage", "documents", "counts", "weight", "items"), "search-postings")

    item_type = asked.schema["item"].dataType.simpleString()
    state = heads.select(
        F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"), "block", "documents",
        F.col("counts").alias("scores"), F.lit(None).cast(item_type).alias("item"),
    )
    for stage in range(STAGES):
        owner = postings.filter(F.col("stage") == stage).drop("stage")
        state = _add_stage(owner, state, held, total, top, item_type, stage == STAGES - 1)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return state.filter("score > 0").withColumn("rank", rank).filter(F.col("rank") <= top).select(
        F.col("item.id").alias(item_id), "rank", "doc_id", "score"
    )
