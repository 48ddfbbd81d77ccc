"""Exact similarity join on word shingles with partition-and-enumerate signatures.

Sets of shingles link when the Jaccard similarity reaches a threshold. Sets in one band of
sizes that link differ in at most k elements. The domain of elements is split into groups of
two parts; with more than k / 2 groups, some group holds at most one difference, and so one
of its parts is equal in both sets. The contents of each part are hashed to a signature, and
sets that link share at least one. Sets near the top of a band also take part in the next.
Some spare groups allow a set to leave out its smallest parts, which many unlike sets share.

Copies of a set first collapse to the one with the smallest id. Sets that share signatures of
one band form a family, directly or through others; families of different bands stay apart,
since every linked pair shares a signature within some band. Passages that many documents
share can tie unlike sets into large families. These are first taken apart by sketches: a bit
for each hash value that occurs in a set. Bits that only one of two sets has are elements that
the other lacks, so sketches rule out pairs that cannot link and never one that does.

A family's sets are then compared exactly, in blocks of bounded size and each with every
other, searching outwards from linked sets, so a pair that others connect is not compared
again and pairs are never written out.

Words are lower-cased in A-Z and separated by ASCII white space. A text with fewer words than
a shingle is one shingle; a text without words has an empty set and links with nothing.
Documents without an id take no part and are their own component (null). Rows that repeat an
id count as linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.components import components
from cellscope.llm.exact_dedup import smallest_ids
from cellscope.llm.storage import shuffle_partitions, stored
from cellscope.llm.words import mixed, shingle_set, word_hashes
from cellscope.session import ensure_importable

#: Shingles of a family that one block holds; larger families are compared block by block.
BLOCK_ELEMENTS = 1_000_000
#: Shingles of a family whose sketches one block holds.
SKETCHED_ELEMENTS = 64_000_000
#: Hash values of ids by which texts outside all families are left out early.
HASHED_IDS = 2**20
#: Documents whose signatures are gathered before they are handed on.
CHUNK = 2000
PARTS = 16
#: The lowest bits of a signature name its band.
BAND_BITS = 6
_ODD = np.uint64(0xD6E8FEB86659FD93)


@lru_cache
def _bands(percent: int) -> list[tuple[int, int, int]]:
    """Upper size, number of groups and spare groups of each band."""
    out, upper = [], 9
    while upper < 2**31:
        most = 2 * upper * (100 - percent) // (100 + percent)
        spare = 2 + most // 8
        out.append((upper, most // 2 + 1 + spare if most else 0, spare))
        upper = max(upper + 3, upper * 3 // 2)
    return out


def _labelled(signs: np.ndarray, band: np.ndarray | int) -> np.ndarray:
    """Signatures with their band in the lowest bits."""
    return (signs >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS)) | np.asarray(band, np.uint64)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set of 64-bit hashes, each with its band in the lowest bits."""
    bands = _bands(percent)
    band = next(k for k, (upper, _, _) in enumerate(bands) if elements.size <= upper)
    own = [band] + [band + 1] * (100 * elements.size >= percent * (bands[band][0] + 1))
    out = []
    for number in own:
        _, groups, spare = bands[number]
        if not groups:
            # Sets this small link only when equal, and equal sets have collapsed.
            continue
        values = mixed(elements + mixed(np.array([number + 1], np.uint64)))
        part = ((values >> np.uint64(33)) % np.uint64(2 * groups)).astype(np.int64)
        counts = np.bincount(part, minlength=2 * groups)
        sums = np.zeros(2 * groups, np.uint64)
        filled = np.flatnonzero(counts)
        if filled.size:
            starts = np.cumsum(counts[filled]) - counts[filled]
            sums[filled] = np.add.reduceat(mixed(values * _ODD)[np.argsort(part, kind="stable")], starts)
        # The spare groups make up for the parts left out, also if the other set leaves out fewer.
        least = next((n for n in (3, 2, 1) if (counts < n).sum() <= spare), 0)
        every = np.arange(2 * groups, dtype=np.uint64) + (np.uint64(number) << np.uint64(32))
        signs = mixed(sums + mixed(every * _ODD))
        out.append(_labelled(signs[counts >= least], number))
    return np.concatenate(out).view(np.int64) if out else np.empty(0, np.int64)


def _digest(elements: np.ndarray) -> tuple[int, int]:
    return tuple(int(mixed(elements * factor).sum().view(np.int64)) for factor in (np.uint64(1), _ODD))


def _nominees(ids: np.ndarray, texts: pd.Series, shingle: int, percent: int) -> pd.DataFrame:
    """Each signature of some documents once, with the smallest id; the others get a private tie to that id."""
    seen: dict[tuple[int, int], int] = {}
    owners, signs = [], [np.empty(0, np.int64)]
    for own, text in sorted(zip(ids.tolist(), texts, strict=True), key=lambda row: row[0]):
        elements = shingle_set(word_hashes(text, fold=True), shingle)
        first = seen.setdefault(_digest(elements), own)
        if elements.size and first == own:
            signs.append(signatures(elements, percent))
            owners.append((own, signs[-1].size))
    of = np.repeat(np.array([o for o, _ in owners], np.int64), [n for _, n in owners])
    names, first, back = np.unique(np.concatenate(signs), return_index=True, return_inverse=True)
    hubs = of[first]
    tied = of != hubs[back]
    band = names[back[tied]] & (2**BAND_BITS - 1)
    ties = np.unique(np.stack([of[tied], hubs[back[tied]], band], axis=1), axis=0)
    private = _labelled(mixed(ties[:, 0].astype(np.uint64) * _ODD + mixed(ties[:, 1].astype(np.uint64))), ties[:, 2]).view(np.int64)
    return pd.DataFrame({"sign": np.concatenate([names, private, private]), "doc_id": np.concatenate([hubs, ties[:, 0], ties[:, 1]])})


def sketch(elements: np.ndarray) -> bytes:
    """A bit for each value that hashes of a set take, with two to four bits for each element."""
    bits = max(64, 1 << (2 * elements.size - 1).bit_length()) if elements.size else 64
    found = np.zeros(bits, bool)
    found[(mixed(elements * _ODD) % np.uint64(bits)).astype(np.int64)] = True
    return np.packbits(found, bitorder="little").tobytes()


def _aligned(sketches: list[bytes]) -> np.ndarray:
    """Sketches of one length: the halves of a longer one are laid over each other."""
    least = min(map(len, sketches))
    return np.stack([np.bitwise_or.reduce(np.frombuffer(own, np.uint64).reshape(-1, least // 8), axis=0) for own in sketches])


def plausible(ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """(node, hub) for every set that sketches cannot part, directly or through others, from one with a smaller id."""
    bits = _aligned(sketches)
    free = np.argsort(ids, kind="stable")
    out = []
    while free.size:
        root, free = free[0], free[1:]
        queue = [root]
        while queue and free.size:
            one = queue.pop()
            # Sets that link share at least so many elements.
            least = -(-percent * (sizes[free] + sizes[one]) // (100 + percent))
            near = np.flatnonzero(least <= np.minimum(sizes[free], sizes[one]))
            own, least = free[near], least[near]
            only_one = np.bitwise_count(bits[one] & ~bits[own]).sum(axis=1)
            only_other = np.bitwise_count(bits[own] & ~bits[one]).sum(axis=1)
            met = near[(only_one <= sizes[one] - least) & (only_other <= sizes[own] - least)]
            new = free[met]
            free = np.delete(free, met)
            queue.extend(new.tolist())
            out.extend((int(ids[k]), int(ids[root])) for k in new if ids[k] != ids[root])
    return out


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(node, hub) for every set that links, through others or directly, to one with a smaller id."""
    sizes = np.array([s.size for s in sets])
    _, names = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    free = np.ones(sizes.size, bool)
    packed, out = 0, []
    for root in np.argsort(ids, kind="stable"):
        queue = [root] * int(free[root])
        free[root] = False
        while queue and (count := np.count_nonzero(free)):
            if not packed or count < packed // 2:
                # For each element, the sets that hold it and are not linked yet.
                packed, holds = count, np.repeat(free, sizes)
                holders = np.repeat(np.arange(sizes.size), sizes)[holds][np.argsort(names[holds], kind="stable")]
                held = np.bincount(names[holds], minlength=int(names.max()) + 1)
                starts = np.cumsum(held) - held
            one = queue.pop()
            own = names[ends[one] - sizes[one] : ends[one]]
            many = held[own]
            places = np.repeat(starts[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
            shared = np.bincount(holders[places], minlength=sizes.size)
            new = np.flatnonzero(free & (100 * shared >= percent * (sizes + sizes[one] - shared)))
            free[new] = False
            queue.extend(new)
            out.extend((int(ids[k]), int(ids[root])) for k in new if ids[k] != ids[root])
    return out


def _with_totals(members: DataFrame) -> DataFrame:
    """Members of families beside the number of elements in their family."""
    return members.join(members.groupBy("family").agg(F.sum("size").alias("total")), "family")


def _in_blocks(members: DataFrame, elements: int, runs: int) -> DataFrame:
    """Members of families in blocks of about so many elements, once for each block that theirs is compared with."""
    cuts = F.ceil(F.col("total") / elements).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("cuts")).cast("int")
    return (
        members.withColumn("cuts", cuts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .where((F.col("cuts") == 1) | (F.col("low") < F.col("high")))
        # Small families share a task; a cut family has one for every two of its cuts.
        .withColumn("task", F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("family"), F.lit(runs))).otherwise(F.col("family")))
        .drop("own", "other", "total")
    )


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, size of its set, and the smallest id reachable by links (itself included).

    Documents link when their sets share at least ``percent`` of a hundred of their union.
    ``percent`` must be 67 or more, since sets that link must lie in neighbouring size bands.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must be from 67 to 100")
    ensure_importable(docs.sparkSession)
    runs = 4 * shuffle_partitions(docs)

    @F.pandas_udf("size long, one long, two long, sketch binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = (shingle_set(word_hashes(own, fold=True), shingle) for own in texts)
            yield pd.DataFrame([(s.size, *_digest(s), sketch(s)) for s in sets], columns=["size", "one", "two", "sketch"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = stored(
        source.withColumn("set", described("text"))
        .select("doc_id", "set.*")
        .withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int"))
    )
    key = ["size", "one", "two"]
    classes = sets.join(smallest_ids(sets, key, runs), [*key, "run"])

    def nominated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), CHUNK):
                part = rows.iloc[at : at + CHUNK]
                yield _nominees(part["doc_id"].to_numpy(), part["text"], shingle, percent)

    hub = F.min("doc_id").over(Window.partitionBy("sign"))
    shared = source.where("doc_id is not null").mapInPandas(nominated, "sign long, doc_id long").withColumn("hub", hub).where("doc_id > hub")
    band = F.col("sign").bitwiseAND(F.lit(2**BAND_BITS - 1)).alias("band")
    families = components(shared.select(F.struct("doc_id", band).alias("node"), F.struct(F.col("hub").alias("doc_id"), band).alias("hub")))
    family = F.xxhash64("hub").alias("family")
    members = families.select("node.doc_id", family).unionByName(families.select("hub.doc_id", family).distinct())

    # Of equal sets, one is compared.
    kept = classes.where("doc_id = keep_id").groupBy("doc_id").agg(F.max("size").alias("size"), F.max_by("sketch", "size").alias("sketch"))
    members = _with_totals(stored(members.join(kept, "doc_id")))

    def parted(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows.drop_duplicates("doc_id")
        out = plausible(own["doc_id"].to_numpy(), own["size"].to_numpy(), own["sketch"].tolist(), percent)
        return pd.DataFrame(out, columns=["node", "hub"], dtype="int64").assign(family=rows["family"].iloc[0])

    large = F.col("total") > BLOCK_ELEMENTS
    sketched = _in_blocks(members.where(large), SKETCHED_ELEMENTS, runs)
    ties = sketched.groupBy("family", "low", "high").applyInPandas(parted, "node long, hub long, family long")
    closer = components(ties.select(F.struct(F.col("node").alias("doc_id"), "family").alias("node"), F.struct(F.col("hub").alias("doc_id"), "family").alias("hub")))
    family = F.xxhash64("hub").alias("family")
    closer = closer.select("node.doc_id", family).unionByName(closer.select("hub.doc_id", family).distinct())
    members = members.where(~large).select("doc_id", "family").unionByName(closer).join(kept.select("doc_id", "size"), "doc_id")
    members = stored(members)
    # Most documents are in no family; few of their texts pass this and are shuffled. At most ``HASHED_IDS`` rows go to every task.
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(HASHED_IDS)).alias("hashed")
    texts = source.withColumn("hashed", hashed).join(F.broadcast(members.select(hashed).distinct()), "hashed", "left_semi").drop("hashed")
    blocks = _in_blocks(_with_totals(members), BLOCK_ELEMENTS, runs).join(texts, "doc_id")

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int]] = []
        for _, family in rows.groupby(["family", "cuts"]):
            sets_ = [shingle_set(word_hashes(t, fold=True), shingle) for t in family["text"]]
            out += linked(family["doc_id"].to_numpy(), sets_, percent)
        return pd.DataFrame(out, columns=["node", "hub"], dtype="int64")

    links = blocks.groupBy("task", "cuts", "low", "high").applyInPandas(compared, "node long, hub long")
    found = components(links).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    rows = classes.select("doc_id", "size", "keep_id", F.pmod("run", F.lit(PARTS)).alias("part"))
    return rows.join(found.withColumnRenamed("node", "keep_id"), ["keep_id", "part"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.coalesce("hub", "keep_id")).alias("component_id"),
    )
