"""Near-duplicate documents by weighted MinHash with darts.

A document is the multiset of its 5-word shingles. Darts fall on each shingle's
weight at random places and times that its hash alone decides; of the darts inside
the weight, the earliest on each coordinate makes the signature. Two documents
agree on a coordinate as often as their weighted Jaccard similarity. Documents that
agree on a whole band of coordinates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlink.llm.components import components
from docketlink.llm.hashing import mix, shingles, word_hashes
from docketlink.sources.sinks import shared_work_dir, write_and_reload

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 5
#: Letters that a task hashes at once, each of which takes about 50 bytes meanwhile, and
#: how many letters the signature of one text costs besides.
HASHED_LETTERS = 600_000
LETTERS_PER_TEXT = 1000
#: Documents of a bucket that ask together, and members that they ask at once.
BLOCK_ASKERS = 500
BLOCK_MEMBERS = 4000
#: Ids of which the texts are fetched by sending the ids to all tasks; for more, both sides are shuffled.
MOST_SENT = 1_000_000


def weighted_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts: text number, hash, weight."""
    hashes, bounds = shingles(*word_hashes(texts), SHINGLE_WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][: len(text)])
    return text[first], hashes[first], np.diff(np.r_[first, len(text)])


def _runs(sizes: list[int]) -> Iterator[slice]:
    """Neighbouring texts with about ``HASHED_LETTERS`` together, or one more text than that."""
    run = np.cumsum(np.array(sizes, dtype=np.int64) + LETTERS_PER_TEXT) // HASHED_LETTERS
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
    return (slice(a, b) for a, b in zip(edges, edges[1:], strict=False) if a < b)


def _letters(texts: pd.Series) -> list[int]:
    return [len(x or "") for x in texts]


def _weighted_by_runs(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`weighted_shingles` of many texts, of which only a run is hashed at once."""
    parts = []
    for run in _runs(_letters(texts)):
        text, element, weight = weighted_shingles(texts.iloc[run].tolist())
        parts.append((text + run.start, element, weight))
    text, element, weight = map(np.concatenate, zip(*parts, strict=True))
    return text, element, weight


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def dart_signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """A row of ``size`` dart names per text; texts without elements keep zeros.

    Weight is cut into regions [0, 1), [1, 2), [2, 4) and so on. In each region darts
    arrive at a rate equal to its width, so a text needs about ``size * log(size)`` of
    them whatever its length; who is still missing a coordinate waits four times longer.
    """
    out = np.zeros((texts, size), dtype=np.uint64)
    total = np.bincount(text, weights=weight, minlength=texts)
    levels = int(weight.max(initial=0)).bit_length()
    edges = [0, *(1 << i for i in range(levels))]
    regions = [(i, low, max(low, 1)) for i, low in enumerate(edges)]
    parts = [(np.flatnonzero(weight > low), i, low, width) for i, low, width in regions]
    owner = np.concatenate([text[at] for at, *_ in parts]) if len(text) else text
    seed = np.concatenate([mix(element[at], 10 + i) for at, i, *_ in parts]) if len(text) else element
    low = np.concatenate([np.full(len(at), a, dtype=np.float64) for at, _, a, _ in parts]) if len(text) else weight
    width = np.concatenate([np.full(len(at), b, dtype=np.float64) for at, _, _, b in parts]) if len(text) else weight
    top = np.concatenate([weight[at] for at, *_ in parts]) if len(text) else weight
    limit = size * (np.log(size) + 3) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        at = np.flatnonzero(todo[owner])
        time = np.zeros(len(at))
        names, times, slots = [], [], []
        arrival = 0
        while len(at):
            dart = mix(seed[at], 100 + arrival)
            time = time - np.log(_uniform(mix(dart, 1))) / width[at]
            early = time <= limit[owner[at]]
            at, time, dart = at[early], time[early], dart[early]
            inside = low[at] + _uniform(mix(dart, 2)) * width[at] < top[at]
            names.append(dart[inside])
            times.append(time[inside])
            slots.append(owner[at[inside]] * size + (mix(dart[inside], 3) % np.uint64(size)).astype(np.int64))
            arrival += 1
        name, when, slot = map(np.concatenate, (names, times, slots))
        last_wins = np.argsort(-when, kind="stable")
        filled = np.zeros(texts * size, dtype=bool)
        filled[slot] = True
        full = filled.reshape(texts, size).all(axis=1) & todo
        flat = np.zeros(texts * size, dtype=np.uint64)
        flat[slot[last_wins]] = name[last_wins]
        out[full] = flat.reshape(texts, size)[full]
        todo &= ~full
        limit = np.where(todo, limit * 4, limit)
    return out


def sketch(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, words (a hash of the text's words in order; null without a text), one hash per band and a byte per coordinate."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in _runs(_letters(batch["text"])):
                part = batch.iloc[run]
                texts = part["text"].tolist()
                words, bounds = word_hashes(texts)
                place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
                chained = np.r_[np.uint64(0), np.cumsum(mix(words ^ mix(place.astype(np.uint64), 5)), dtype=np.uint64)]
                text, element, weight = weighted_shingles(texts)
                names = dart_signatures(text, element, weight, len(texts), bands * rows)
                band = np.zeros((len(texts), bands), dtype=np.uint64)
                for row in range(rows):
                    band = mix(band ^ names.reshape(len(texts), bands, rows)[:, :, row], row)
                held = np.diff(bounds) > 0
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "words": pd.array([None if x is None else int(h) for x, h in zip(texts, (chained[bounds[1:]] - chained[bounds[:-1]]).view(np.int64), strict=True)], dtype="Int64"),
                        "bands": [row if ok else row[:0] for row, ok in zip(band.view(np.int64), held, strict=True)],
                        "signature": [x.tobytes() for x in (mix(names, 7) >> np.uint64(56)).astype(np.uint8)],
                    }
                )

    return docs.select("doc_id", "text").mapInPandas(of, "doc_id long, words long, bands array<long>, signature binary")


def agreement(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of signatures of one byte per coordinate, where chance makes one in 256 agree."""
    return ((one == others).mean(axis=-1) * 256 - 1) / 255


def _margin(least: float, size: int) -> float:
    """An estimate from ``size`` coordinates is further off than this once in 15,000 times."""
    return 4 * (least * (1 - least) / size) ** 0.5


def _estimated(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs (a, b) with the similarity that their signatures suggest."""

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            side = lambda c: np.frombuffer(b"".join(batch[c]), np.uint8).reshape(len(batch), -1)
            yield batch[["a", "b"]].assign(near=agreement(side("of_a"), side("of_b")) if len(batch) else 0.0)

    of = lambda c: signatures.select(F.col("doc_id").alias(c), F.col("signature").alias(f"of_{c}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b").mapInPandas(estimate, "a long, b long, near double")


def _similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose exact weighted Jaccard similarity is at least ``least``."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in _runs([a + b for a, b in zip(_letters(batch["text_a"]), _letters(batch["text_b"]), strict=True)]):
                part = batch.iloc[run]
                n = len(part)
                text, element, weight = weighted_shingles([*part["text_a"], *part["text_b"]])
                order = np.lexsort((element, text % n))
                pair, element, weight = (text % n)[order], element[order], weight[order]
                same = np.flatnonzero((pair[1:] == pair[:-1]) & (element[1:] == element[:-1]))
                shared = np.bincount(pair[same], weights=np.minimum(weight[same], weight[same + 1]), minlength=n)
                total = np.bincount(pair, weights=weight, minlength=n)
                yield part.loc[shared >= least * (total - shared), ["a", "b"]]

    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInPandas(keep, "a long, b long")


def _texts(docs: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """doc_id and text of the documents in ``rows``."""
    asked = write_and_reload(rows.select("doc_id").distinct(), path)
    few = asked.count() <= MOST_SENT
    return docs.select("doc_id", "text").join(F.broadcast(asked) if few else asked, "doc_id", "left_semi")


_BLOCK = ["band", "value", "asks", "answers"]


def _blocks(known: DataFrame, hubs: DataFrame) -> DataFrame:
    """The buckets that still hold several classes, cut into blocks of askers and of all members.

    Askers are the documents outside the class of the bucket's hub. A row tells with
    ``asker`` which side of its block it is on.
    """
    heads = hubs.join(known.select("band", "value", F.col("doc_id").alias("hub"), F.col("class_id").alias("head")), ["band", "value", "hub"])
    member = known.join(heads.select("band", "value", "head"), ["band", "value"]).withColumn("asker", F.col("class_id") != F.col("head"))
    sizes = member.groupBy("band", "value").agg(F.count_if("asker").alias("n_asks"), F.count(F.lit(1)).alias("n")).where("n_asks > 0 and n > 2")
    dealt = member.join(sizes, ["band", "value"]).withColumn("deal", F.xxhash64("doc_id"))
    asks, answers = f"n_asks div {BLOCK_ASKERS} + 1", f"n div {BLOCK_MEMBERS} + 1"
    columns = ["band", "value", "doc_id", "class_id"]
    one = dealt.where("asker").selectExpr(*columns, "true AS asker", f"pmod(deal, {asks}) AS asks", f"explode(sequence(0L, {answers} - 1)) AS answers")
    other = dealt.selectExpr(*columns, "false AS asker", f"explode(sequence(0L, {asks} - 1)) AS asks", f"pmod(deal, {answers}) AS answers")
    return one.unionByName(other)


def _candidates(block: pd.DataFrame, low: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each asker's row and the rows of other classes that may be similar, the likeliest first."""
    signature = np.frombuffer(b"".join(block["signature"]), np.uint8).reshape(len(block), -1)
    classes, asker = block["class_id"].to_numpy(), block["asker"].to_numpy(bool)
    others = np.flatnonzero(~asker)
    for row in np.flatnonzero(asker):
        near = agreement(signature[row], signature[others])
        likely = np.flatnonzero((near >= low) & (classes[others] != classes[row]))
        if len(likely):
            yield row, others[likely[np.argsort(-near[likely], kind="stable")]]


def _screen(low: float):
    """The rows of a block that take part in a possible link."""

    def screen(block: pd.DataFrame) -> pd.DataFrame:
        needed = np.zeros(len(block), bool)
        for row, found in _candidates(block, low):
            needed[row] = needed[found] = True
        return block[needed]

    return screen


def _link(low: float, least: float):
    """One exact link from each asker of a block to each other class that it has a similar text in."""

    def link(block: pd.DataFrame) -> pd.DataFrame:
        text, element, weight = _weighted_by_runs(block["text"])
        edge = np.searchsorted(text, np.arange(len(block) + 1))
        total = np.bincount(text, weights=weight, minlength=len(block))
        classes, ids = block["class_id"].to_numpy(), block["doc_id"].to_numpy()
        links = []
        for row, found in _candidates(block, low):
            own, own_weight = (x[edge[row] : edge[row + 1]] for x in (element, weight))
            joined = set()
            for other in found:
                if classes[other] in joined:
                    continue
                span = slice(edge[other], edge[other + 1])
                at = np.minimum(np.searchsorted(own, element[span]), len(own) - 1)
                shared = np.minimum(own_weight[at], weight[span])[own[at] == element[span]].sum()
                if shared >= least * (total[row] + total[other] - shared):
                    joined.add(classes[other])
                    links.append((min(ids[row], ids[other]), max(ids[row], ids[other])))
        return pd.DataFrame(links, columns=["a", "b"])

    return link


def near_duplicates(docs: DataFrame, least: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id and class_id: the smallest doc_id joined to it by links of similarity ``least`` or more.

    Texts with the same words in the same order are one class; they are set aside first.
    In each bucket of a band all documents are compared with the one that meets most
    others. Whatever is not in its class then asks the rest of the bucket, in blocks, for
    one link to each other class. Signatures decide where they leave no doubt; the texts
    decide the rest. So a group of copies costs one comparison each, and no pair of
    different texts that share a bucket is left out.

    A null text, or one that is like no other, is its own class; texts of any length are
    read whole; an empty table gives no rows; columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    folder = shared_work_dir(spark, "near-duplicates")
    sketches = write_and_reload(sketch(docs, bands, rows), f"{folder}/sketches")
    first = sketches.where("words is not null").groupBy("words").agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature"))
    first = write_and_reload(first, f"{folder}/first")

    bucket = first.select("doc_id", F.posexplode("bands").alias("band", "value"))
    shared = bucket.groupBy("band", "value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    bucket = write_and_reload(bucket.join(shared, ["band", "value"]), f"{folder}/buckets")
    met = bucket.groupBy("doc_id").agg(F.sum("members").alias("met"))
    signatures = first.join(met, "doc_id", "left_semi").select("doc_id", "signature")
    hubs = bucket.join(met, "doc_id").groupBy("band", "value").agg(F.max(F.struct("met", -F.col("doc_id"))).alias("top"))
    hubs = write_and_reload(hubs.select("band", "value", (-F.col("top.col2")).alias("hub")), f"{folder}/hubs")

    margin = _margin(least, bands * rows)
    stars = bucket.join(hubs, ["band", "value"]).where("doc_id != hub").select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    stars = write_and_reload(_estimated(stars, signatures).where(F.col("near") >= least - margin), f"{folder}/stars")
    unsure = stars.where(F.col("near") < least + margin).select("a", "b")
    texts = _texts(docs, unsure.select(F.explode(F.array("a", "b")).alias("doc_id")), f"{folder}/asked1")
    links = stars.where(F.col("near") >= least + margin).select("a", "b").union(_similar(unsure, texts, least))
    links = write_and_reload(links, f"{folder}/links1")

    classes = components(links, f"{folder}/classes1")
    known = bucket.join(classes, F.col("doc_id") == F.col("node"), "left").select("band", "value", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    blocks = _blocks(write_and_reload(known, f"{folder}/known"), hubs).join(signatures, "doc_id")
    columns = "doc_id long, band int, value long, class_id long, asker boolean, asks long, answers long, signature binary"
    needed = write_and_reload(blocks.groupBy(*_BLOCK).applyInPandas(_screen(least - margin), columns), f"{folder}/needed")
    texts = _texts(docs, needed, f"{folder}/asked2")
    more = needed.join(texts, "doc_id").groupBy(*_BLOCK).applyInPandas(_link(least - margin, least), "a long, b long").distinct()
    links = links.union(write_and_reload(more, f"{folder}/links2"))

    classes = components(links, f"{folder}/classes2")
    copies = sketches.select("doc_id", "words").join(first.select("words", F.col("doc_id").alias("first_id")), "words", "left")
    found = copies.join(classes, F.col("first_id") == F.col("node"), "left")
    return found.select("doc_id", F.coalesce("class_id", "first_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each class, with its columns as they are, whatever their names.

    Rows are told apart by doc_id and text together, so a null or repeated doc_id
    costs no document. Rows equal in both are one document.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.struct("*").alias("row"))
    found = near_duplicates(rows.select("doc_id", "text"), **options)
    keep = found.where("doc_id = class_id").select("doc_id").distinct()
    return rows.join(keep, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")
