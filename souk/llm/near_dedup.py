"""Near-duplicate documents by MinHash signatures, banding and exact verification.

Signatures follow the Poisson-process form of probability MinHash: every shingle arrives
again and again at random times, each time in a random register, and a register keeps its
earliest arrival. A shingle whose next arrival comes after all registers are settled can
change nothing more and drops out early. All shingles weigh the same, however often a text
repeats them, so two texts agree in a register with the probability of the Jaccard similarity
of their sets of shingles, by which near-duplicates are defined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.staging import Stages
from souk.llm.words import mix, shingle_hashes, words_of

CHUNK_SHINGLES = 300_000
GROUP_SPLIT = 500
BAND_SPLIT = 1000
BAND_SHINGLES = 1_000_000
COMPARED_AT_ONCE = 4096
SKETCH_BITS = 128
_ODD = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class NearSettings:
    """With 28 bands of 5 registers a pair at 0.8 shares none of them once in 70,000 times."""

    bands: int = 28
    rows: int = 5
    similarity: float = 0.8


def signatures(shingles: list[np.ndarray], registers: int) -> np.ndarray:
    """One row of ``registers`` per text: the shingle that arrived first in each.

    Shingles repeated in a text count once. Texts must not be empty.
    """
    parts = [np.unique(s) for s in shingles]
    element = np.concatenate(parts)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    earliest = np.full(len(parts) * registers, np.inf)
    first = np.zeros(len(parts) * registers, np.uint64)
    time = np.zeros(len(element))
    step = np.zeros(1, np.uint64)
    while len(element):
        step += _ODD
        random = mix(element + step)
        # The upper bits give the waiting time, the lower ones the register.
        time = time - np.log(((random >> np.uint64(12)).astype(np.float64) + 1.0) * 2.0**-52)
        place = owner * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        better = time < earliest[place]
        np.minimum.at(earliest, place[better], time[better])
        won = time == earliest[place]
        first[place[won]] = element[won]
        settled = earliest.reshape(-1, registers).max(axis=1)
        going = time < settled[owner]
        element, owner, time = element[going], owner[going], time[going]
    return first.reshape(-1, registers)


def band_keys(signature: np.ndarray, settings: NearSettings) -> np.ndarray:
    """One 64-bit key per band and text; equal where all registers of the band agree."""
    grouped = signature.reshape(len(signature), settings.bands, settings.rows)
    keys = np.tile(np.arange(1, settings.bands + 1, dtype=np.uint64), (len(signature), 1))
    for row in range(settings.rows):
        keys = mix(keys * _ODD + grouped[:, :, row])
    return keys.view(np.int64)


def sketches(signature: np.ndarray) -> np.ndarray:
    """One bit of each of the first registers, as two 64-bit numbers per text.

    Bits of a register that agrees are equal, those of any other one in half of all cases.
    """
    bits = np.zeros((len(signature), SKETCH_BITS), np.uint8)
    used = signature[:, :SKETCH_BITS]
    bits[:, : used.shape[1]] = mix(used) & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.int64)


def most_unequal_bits(similarity: float) -> int:
    """Sketches of texts that are just similar differ in more bits once in about 10,000 times."""
    unequal = (1 - similarity) / 2
    return int(SKETCH_BITS * unequal + 4 * (SKETCH_BITS * unequal * (1 - unequal)) ** 0.5)


def _signature_rows(settings: NearSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(ids, contents, shingles):
            sizes = [len(s) for s in shingles]
            signature = signatures(shingles, settings.bands * settings.rows)
            lists = [pa.array(list(x), pa.list_(pa.int64())) for x in (band_keys(signature, settings), sketches(signature))]
            return pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(contents, pa.binary()), *lists, pa.array(sizes, pa.int64())],
                names=["doc_id", "content", "bands", "sketch", "size"],
            )

        for batch in batches:
            ids, contents, shingles, held = [], [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                if words:
                    ids.append(doc_id)
                    contents.append(xxhash.xxh3_128_digest(" ".join(words)))
                    shingles.append(np.unique(shingle_hashes(words)))
                    held += len(words)
                if held > CHUNK_SHINGLES:
                    yield flush(ids, contents, shingles)
                    ids, contents, shingles, held = [], [], [], 0
            if ids:
                yield flush(ids, contents, shingles)

    return run


class _Leads:
    """Texts held by their shingles, so that another text is compared with all of them at once."""

    def __init__(self, ids: list[int], shingles: list[np.ndarray]):
        self.ids = ids
        self.sizes = np.array([len(s) for s in shingles])
        elements = np.concatenate(shingles)
        order = np.argsort(elements)
        self.owners = np.repeat(np.arange(len(ids)), self.sizes)[order]
        self.elements, self.start, self.count = np.unique(elements[order], return_index=True, return_counts=True)
        self.joined = np.arange(len(ids))

    def common(self, shingles: np.ndarray) -> np.ndarray:
        """How many of the distinct ``shingles`` each lead has."""
        place = np.minimum(np.searchsorted(self.elements, shingles), len(self.elements) - 1)
        place = place[self.elements[place] == shingles]
        start, count = self.start[place], self.count[place]
        owners = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(self.owners[owners], minlength=len(self.ids))

    def links(self, doc_id: int, shingles: np.ndarray, similarity: float) -> list[tuple[int, int]]:
        """Links that connect the text with all similar leads, without those earlier texts made."""
        common = self.common(shingles)
        similar = common >= similarity * (self.sizes + len(shingles) - common)
        if not similar.any():
            return []
        first, *others = np.unique(self.joined[similar]).tolist()
        if others:
            self.joined[np.isin(self.joined, others)] = first
        return [(doc_id, self.ids[first]), *((self.ids[other], self.ids[first]) for other in others)]


def _similar_to_leads(settings: NearSettings):
    """Rows come sorted by group with the leads' texts first; yields links of members with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, held, leads = None, [], [], None
        for batch in batches:
            found = []
            names = ("group", "part", "is_lead", "doc_id", "text")
            groups, parts, is_lead, doc_ids, texts = (batch.column(batch.schema.get_field_index(n)) for n in names)
            for key, flag, doc_id, text in zip(
                zip(groups.to_pylist(), parts.to_pylist()), is_lead.to_pylist(), doc_ids.to_pylist(), texts
            ):
                if key != group:
                    group, ids, held, leads = key, [], [], None
                shingles = np.unique(shingle_hashes(words_of(text.as_py())))
                if flag and len(shingles):
                    ids.append(doc_id)
                    held.append(shingles)
                elif ids and len(shingles):
                    leads = leads or _Leads(ids, held)
                    found += leads.links(doc_id, shingles, settings.similarity)
            columns = list(zip(*found)) or [(), ()]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    return run


def verified_links(documents: DataFrame, members: DataFrame, leads: DataFrame, settings: NearSettings) -> DataFrame:
    """Links of members with those leads of their group that share ``similarity`` of the shingles.

    ``members`` and ``leads`` are distinct ``doc_id, group`` rows. Each text travels to the groups
    it is compared in, where the leads' texts are held and all others stream by. A group with
    many members is split into parts that each get a copy of the leads.
    """
    sizes = members.groupBy("group").agg((F.count(F.lit(1)) / GROUP_SPLIT + 1).cast("long").alias("parts"))
    streamed = members.join(sizes.hint("merge"), "group").select(
        "doc_id", "group", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), F.lit(0).alias("is_lead")
    )
    held = leads.join(sizes.hint("merge"), "group").select(
        "doc_id", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(1).alias("is_lead")
    )
    texts = documents.select("doc_id", "text").join(streamed.unionByName(held).hint("merge"), "doc_id")
    return (
        texts.repartition("group", "part")
        .sortWithinPartitions("group", "part", F.desc("is_lead"), "doc_id")
        .mapInArrow(_similar_to_leads(settings), "a long, b long")
    )


def links_with_lead(documents: DataFrame, pairs: DataFrame, settings: NearSettings) -> DataFrame:
    """Of distinct ``doc_id, lead`` pairs the similar ones, as links."""
    leads = pairs.select(F.col("lead").alias("doc_id"), F.col("lead").alias("group")).distinct()
    return verified_links(documents, pairs.select("doc_id", F.col("lead").alias("group")), leads, settings)


def likeliest_leads(in_band: DataFrame) -> DataFrame:
    """For every document the smaller id that leads most of its bands: ``doc_id, lead``."""
    votes = in_band.where("doc_id <> low").groupBy("doc_id", "low").agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy("doc_id").agg(F.max(F.struct("n", (-F.col("low")).alias("minus"))).alias("best"))
    return best.select("doc_id", (-F.col("best.minus")).alias("lead"))


def other_leads(in_band: DataFrame, open_documents: DataFrame, compared: DataFrame, marks: DataFrame) -> DataFrame:
    """For documents still without a link all other leads that share two or more of their bands.

    Similar texts share nine of 28 bands on average, texts with a mere passage in common rarely two.
    """
    mine = in_band.join(open_documents.hint("merge"), "doc_id", "left_semi")
    pairs = (
        mine.select("doc_id", F.explode(F.array("low", "high", "any.doc_id")).alias("lead"))
        .where("doc_id <> lead").distinct()
        .join(compared.hint("merge"), ["doc_id", "lead"], "left_anti")
    )
    bands = marks.select("doc_id", "bands")
    of_lead = marks.select(F.col("doc_id").alias("lead"), F.col("bands").alias("lead_bands"))
    both = pairs.join(bands.hint("merge"), "doc_id").join(of_lead.hint("merge"), "lead")
    return both.where(F.size(F.array_intersect("bands", "lead_bands")) > 1).select("doc_id", "lead").distinct()


def with_similar_sketches(rows: dict[str, np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc_id, class_id, group`` of documents that may be similar to one of another class in their block.

    Rows are sorted by block and ``doc_id``. A block's documents form one group, named by a hash of
    their ids, so that the same documents found in several bands are one group.
    """
    doc_id, class_id, size = rows["doc_id"], rows["class_id"], rows["size"]
    if not len(doc_id):
        return doc_id, class_id, doc_id
    limit = most_unequal_bits(similarity)
    # Of signed numbers numpy would count the bits of the absolute value.
    low, high = rows["sketch_low"].view(np.uint64), rows["sketch_high"].view(np.uint64)
    new = np.ones(len(doc_id), bool)
    new[1:] = np.any([rows[n][1:] != rows[n][:-1] for n in ("band", "one", "other")], axis=0)
    start, block = np.flatnonzero(new), np.cumsum(new) - 1
    end = np.append(start[1:], len(doc_id))[block]
    found = np.zeros(len(doc_id), bool)
    earlier, step = np.arange(len(doc_id)), 1
    while len(earlier := earlier[earlier + step < end[earlier]]):
        later = earlier + step
        unequal = np.bitwise_count(low[earlier] ^ low[later]) + np.bitwise_count(high[earlier] ^ high[later])
        sizes = np.minimum(size[earlier], size[later]) >= similarity * np.maximum(size[earlier], size[later])
        similar = (class_id[earlier] != class_id[later]) & (unequal <= limit) & sizes
        found[earlier[similar]] = found[later[similar]] = True
        step += 1
    group = np.add.reduceat(np.where(found, mix(doc_id.view(np.uint64) + _ODD), np.uint64(0)), start)
    return doc_id[found], class_id[found], group.view(np.int64)[block[found]]


def _similar_in_blocks(settings: NearSettings):
    """Rows come sorted by block; the last block of a batch waits for the rest of its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(rows):
            found = with_similar_sketches(rows, settings.similarity)
            return pa.record_batch([pa.array(c, pa.int64()) for c in found], names=["doc_id", "class_id", "group"])

        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {n: batch.column(i).to_numpy() for i, n in enumerate(batch.schema.names)}
            if waiting:
                rows = {n: np.append(waiting[n], rows[n]) for n in rows}
            last = np.all([rows[n] == rows[n][-1] for n in ("band", "one", "other")], axis=0).argmax()
            yield compare({n: c[:last] for n, c in rows.items()})
            waiting = {n: c[last:] for n, c in rows.items()}
        if waiting:
            yield compare(waiting)

    return run


def open_groups(in_band: DataFrame, classes: DataFrame, settings: NearSettings) -> DataFrame:
    """Groups that hold all pairs of different classes with a common band and similar sketches.

    They come as ``doc_id, class_id, group``, at most one row per document and block. A band is one
    block; a crowded one is cut into parts, and each two of them are a block, so that a block's
    texts fit into a task.
    """
    named = (
        in_band.select("doc_id", "band", "sketch", "size")
        .join(classes.select(F.col("a").alias("doc_id"), F.col("b").alias("first_id")).hint("merge"), "doc_id", "left")
        .withColumn("class_id", F.coalesce("first_id", "doc_id"))
    )
    parts = F.greatest(F.count(F.lit(1)) / BAND_SPLIT, F.sum("size") / BAND_SHINGLES) + 1
    mixed = (
        named.groupBy("band")
        .agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"), parts.cast("long").alias("parts"))
        .where("low < high").select("band", "parts")
    )
    blocks = (
        named.join(mixed.hint("merge"), "band")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .where("part <> with OR parts = 1")
        .select(
            "band", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"), "doc_id", "class_id", "size",
            F.col("sketch")[0].alias("sketch_low"), F.col("sketch")[1].alias("sketch_high"),
        )
    )
    return (
        blocks.repartition("band", "one", "other").sortWithinPartitions("band", "one", "other", "doc_id")
        .mapInArrow(_similar_in_blocks(settings), "doc_id long, class_id long, group long").distinct()
    )


def common_shingles(shingles: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the texts have in common; a text's own must be distinct."""
    owner = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    _, element, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    shared = count[element] > 1
    column = (np.cumsum(count > 1) - 1)[element[shared]]
    order = np.argsort(column)
    owner, column = owner[shared][order], column[order]
    common = np.zeros((len(shingles), len(shingles)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COMPARED_AT_ONCE):
        start, end = np.searchsorted(column, (first, first + COMPARED_AT_ONCE))
        has = np.zeros((len(shingles), min(COMPARED_AT_ONCE, int(column[-1]) + 1 - first)), np.float32)
        has[owner[start:end], column[start:end] - first] = 1
        common += has @ has.T
    return common


def links_between_classes(ids: list[int], class_ids: list[int], shingles: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all similar texts of different classes, fewer than there are texts."""
    common, classes, sizes = common_shingles(shingles), np.array(class_ids), np.array([len(s) for s in shingles])
    joined, links = np.arange(len(ids)), []
    for text, with_text in enumerate(common):
        similar = (with_text >= similarity * (sizes + sizes[text] - with_text.astype(np.int64))) & (classes != classes[text])
        others = np.setdiff1d(joined[similar], joined[text])
        if len(others):
            links += [(ids[other], ids[joined[text]]) for other in others]
            joined[np.isin(joined, others)] = joined[text]
    return links


def _links_in_groups(settings: NearSettings):
    """Rows come sorted by group, whose texts are held as shingles until it is complete."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(held):
            found = links_between_classes(*zip(*held), settings.similarity) if held else []
            columns = list(zip(*found)) or [(), ()]
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

        group, held = None, []
        for batch in batches:
            groups, doc_ids, class_ids, texts = (batch.column(batch.schema.get_field_index(n)) for n in ("group", "doc_id", "class_id", "text"))
            for key, doc_id, class_id, text in zip(groups.to_pylist(), doc_ids.to_pylist(), class_ids.to_pylist(), texts):
                if key != group:
                    yield links(held)
                    group, held = key, []
                words = words_of(text.as_py())
                if words:
                    held.append((doc_id, class_id, np.unique(shingle_hashes(words))))
        yield links(held)

    return run


def links_in_groups(documents: DataFrame, groups: DataFrame, settings: NearSettings) -> DataFrame:
    """Links between similar texts of different classes in each group of ``doc_id, class_id, group``."""
    texts = documents.select("doc_id", "text").join(groups.hint("merge"), "doc_id")
    return (
        texts.repartition("group").sortWithinPartitions("group", "doc_id")
        .mapInArrow(_links_in_groups(settings), "a long, b long")
    )


def near_duplicate_classes(documents: DataFrame, settings: NearSettings = NearSettings()) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, class_id``.

    Texts are linked when at least ``similarity`` of their five-word shingles are common, case
    and punctuation aside; a class holds all that links connect and is named by its smallest
    ``doc_id``. Texts of the same words enter the search once. A document is first compared
    with the smallest id of most of its bands; one that is not similar to it is compared with
    up to three documents of each band. That joins most classes cheaply; then all documents of
    different classes that share a band and have similar sketches are compared. Texts without a
    word (NULL and empty ones too) have no duplicates; rows without an id get a NULL class.
    Repeated ids count as one document.
    """
    stages = Stages(documents.sparkSession, "near")
    narrow = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    marks = stages.write(narrow.mapInArrow(_signature_rows(settings), "doc_id long, content binary, bands array<long>, sketch array<long>, size long"))
    first = marks.groupBy("content").agg(F.min("doc_id").alias("b"))
    links = [stages.write(
        marks.select("doc_id", "content").join(first.hint("merge"), "content")
        .where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")
    )]
    distinct_texts = marks.join(first.select(F.col("b").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
    members = stages.write(distinct_texts.select("doc_id", "sketch", "size", F.explode("bands").alias("band")))
    ends = (
        members.groupBy("band")
        .agg(
            F.min("doc_id").alias("low"),
            F.max("doc_id").alias("high"),
            F.min(F.struct(F.xxhash64("doc_id", "band").alias("order"), "doc_id")).alias("any"),
        )
        .where("low < high")
    )
    in_band = stages.write(members.join(ends.hint("merge"), "band"))
    stages.drop(members)
    likely = stages.write(likeliest_leads(in_band))
    links.append(stages.write(links_with_lead(narrow, likely, settings)))
    still_open = likely.select("doc_id").join(links[-1].select(F.col("a").alias("doc_id")).hint("merge"), "doc_id", "left_anti")
    others = stages.write(other_leads(in_band, still_open, likely, marks))
    links.append(stages.write(links_with_lead(narrow, others, settings)))
    classes = connected_components(reduce(DataFrame.unionByName, links), stages)
    meeting = stages.write(open_groups(in_band, classes, settings))
    classes = connected_components(classes.unionByName(links_in_groups(narrow, meeting, settings)), stages)
    return (
        documents.select("doc_id")
        .join(classes.select(F.col("a").alias("doc_id"), F.col("b").alias("first_id")).hint("merge"), "doc_id", "left")
        .select("doc_id", F.coalesce("first_id", "doc_id").alias("class_id"))
    )
