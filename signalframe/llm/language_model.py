"""Quality classifier from interpolated modified Kneser-Ney models.

Two character n-gram models of running text are fitted on labelled documents:
one on trusted text, one on rejected text (low quality or toxic).  Repeats
count, and n-grams cross the edges of words.  A document's ``perplexity`` is that
of the trusted model per character.  Its ``contrast`` is the largest amount, in
nats, by which the rejected model expects any one passage better than the
trusted one: one insult in a long clean text shows, and so do repeated words,
which add up.  The logarithm of the text's length is taken off, as chance alone raises
the best of that many passages by as much.  A document is kept if both lie within
limits set, for each language, from quantiles of trusted documents held out of the fit.

Documents are packed into parts of a few megabytes, and each part is reduced to
its distinct n-grams with their counts, in one compressed row for each shard of the
model.  All labelled text is counted: the rows of a shard are summed and smoothed, so
the model can grow with the corpus.  The same rows then meet their shard of the
model, and each part gets its log probabilities back.

Defined cases: a null or blank text has perplexity 1 and contrast 0 and is kept;
languages without trusted documents, null included, use the limits over all
languages; without labelled documents of both kinds every document is kept; repeated rows
repeat their scores; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from signalframe.llm import shards
from signalframe.llm.hashing import window_hashes
from signalframe.llm.joins import sent_if_small
from signalframe.session import materialize, scratch_path

START, END = "\x02", "\x03"
PART_CHARS = 4_000_000
#: N-grams hashed at a time, to hold little beside the result.
HASHED = 250_000
#: Text whose n-grams meet in one shard of the model; a part has about one distinct n-gram for every 16 characters.
SHARD_CHARS = 10_000_000
#: Characters that choose an n-gram's shard.
PREFIX = 3
#: Log probabilities travel in steps of this part of a nat.
STEPS = 32
KINDS = ("trusted", "rejected")


def windows(texts: list[str | None], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts, and of each n-gram its start and number; last the n-grams in each text.

    Every character and the end of a text close one n-gram; a blank text has none.
    Numbers follow first appearance, so equal texts always give equal numbers.
    """
    lines = [" ".join((t or "").split()) for t in texts]
    marked = [START * (order - 1) + line + END if line else "" for line in lines]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4")
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    counts = np.maximum(0, sizes - order + 1)
    starts = np.arange(counts.sum(), dtype=np.int32)
    starts += np.repeat((np.cumsum(sizes) - sizes - np.cumsum(counts) + counts).astype(np.int32), counts)
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), HASHED):
        own = starts[at:at + HASHED]
        hashes[at:at + HASHED] = window_hashes(codes[own[0]:own[-1] + order].astype(np.uint64), order)[own - own[0]]
    return codes, starts, pd.factorize(hashes)[0].astype(np.int32), counts


def distinct(codes: np.ndarray, starts: np.ndarray, numbers: np.ndarray, order: int) -> list[str]:
    """The distinct n-grams in order of their numbers."""
    first = np.zeros(numbers.max(initial=-1) + 1, np.int64)
    first[numbers[::-1]] = starts[::-1]
    line = codes[first[:, None] + np.arange(order)].tobytes().decode("utf-32-le")
    return [line[i:i + order] for i in range(0, len(line), order)]


def by_shard(grams: list[str], shard_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the n-grams by shard and text, and where each shard begins in that order.

    N-grams that begin alike share a shard, where they compress well.
    """
    of = {head: xxh64_intdigest(head, 42) & (shard_count - 1) for head in {g[:PREFIX] for g in grams}}
    shard = np.fromiter((of[g[:PREFIX]] for g in grams), np.int64, len(grams))
    return np.lexsort((np.array(grams, str), shard)), np.concatenate(([0], np.cumsum(np.bincount(shard, minlength=shard_count))))


def packed(docs: DataFrame, order: int, shard_count: int) -> DataFrame:
    """Parts of the documents in files: a row (part, path) for each, with shard -1, and a row
    (part, shard, grams, trusted, rejected) for its distinct n-grams of each shard, with their counts by kind."""
    folder = shards.shared(docs.sparkSession, scratch_path(docs.sparkSession, "text-parts"))
    schema = pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("path", pa.string()), *((c, pa.binary()) for c in ("grams", *KINDS))])

    def pack(rows: pa.RecordBatch) -> pa.RecordBatch:
        codes, starts, numbers, counts = windows(rows.column("text").to_pylist(), order)
        grams = distinct(codes, starts, numbers, order)
        kind = np.repeat(rows.column("fitted").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int8), counts)
        found = [np.bincount(numbers[kind == k], minlength=len(grams)).astype("<i8") for k in range(len(KINDS))]
        path, file = shards.create(folder, ".arrow")
        with file, pa.ipc.new_stream(file, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))) as out:
            out.write_batch(rows)
        part, press = xxh64_intdigest(path) >> 1, zstandard.ZstdCompressor(level=12).compress
        at, cuts = by_shard(grams, shard_count)
        out = [(part, -1, path, None, None, None)]
        for s in np.flatnonzero(np.diff(cuts)).tolist():
            own = at[cuts[s]:cuts[s + 1]]
            out.append((part, s, None, press(by_place([grams[i] for i in own.tolist()]).encode()), *(press(f[own].tobytes()) for f in found)))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    def run(batches):
        for batch in batches:
            part = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // PART_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    yield pack(batch.slice(a, b - a))

    return materialize(docs.mapInArrow(run, "part bigint, shard bigint, path string, grams binary, trusted binary, rejected binary"), "parts")


def by_place(grams: list[str]) -> str:
    """All first characters, then all second ones and so on."""
    return "".join(map("".join, zip(*grams)))


def unpacked(line: bytes, order: int) -> list[str]:
    text = zstandard.decompress(line).decode()
    size = len(text) // order
    return list(map("".join, zip(*(text[i:i + size] for i in range(0, len(text), size)))))


def summed(asked: DataFrame, order: int) -> DataFrame:
    """(gram, trusted, rejected): counts over all parts, zeros included."""
    def run(group: pa.Table) -> pa.Table:
        grams = [g for line in group.column("grams").to_pylist() for g in unpacked(line, order)]
        counts = {k: np.concatenate([np.frombuffer(zstandard.decompress(c), "<i8") for c in group.column(k).to_pylist()]) for k in KINDS}
        return pa.Table.from_pandas(pd.DataFrame({"gram": grams, **counts}).groupby("gram", as_index=False, sort=False).sum(), preserve_index=False)

    return asked.groupBy("shard").applyInArrow(run, "gram string, trusted bigint, rejected bigint")


def smoothed(grams: DataFrame, order: int) -> DataFrame:
    """(gram, trusted, rejected) with the counts of each n-gram, 0 included, replaced by its log probabilities."""
    levels = {order: materialize(grams, "grams")}
    for size in range(order - 1, 0, -1):  # shorter grams count the characters seen before them
        levels[size] = materialize(levels[size + 1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(
            *[F.sum((F.col(k) > 0).cast("bigint")).alias(k) for k in KINDS]), "grams")
    letters = levels[1].agg(*[F.sum((F.col(k) > 0).cast("bigint")).alias(k) for k in KINDS]).first()
    shorter = None
    for size in range(1, order + 1):
        often = levels[size].agg(*[F.sum((F.col(k) == i).cast("bigint")).alias(f"{k}{i}") for k in KINDS for i in (1, 2, 3, 4)]).first()
        rows = levels[size].withColumn("before", F.substring("gram", 1, size - 1))
        for k in KINDS:
            n = [often[f"{k}{i}"] or 0 for i in (1, 2, 3, 4)]
            y = n[0] / max(1, n[0] + 2 * n[1])
            off = [min(float(i), max(0.1, i - (i + 1) * y * n[i] / max(1, n[i - 1]))) for i in (1, 2, 3)]
            cut = F.when(F.col(k) == 0, 0.0).when(F.col(k) == 1, off[0]).when(F.col(k) == 2, off[1]).otherwise(off[2])
            rows = rows.withColumn(f"{k}_cut", cut)
        context = rows.groupBy("before").agg(*[F.sum(c).alias(f"{c}_all") for k in KINDS for c in (k, f"{k}_cut")])
        rows = rows.join(context, "before")
        if shorter is None:  # one more letter stands for all unseen ones
            rows = rows.select("*", *[F.lit(1.0 / ((letters[k] or 0) + 1)).alias(f"{k}_p") for k in KINDS])
        else:
            inner = shorter.select(F.col("gram").alias("inner"), *[F.col(k).alias(f"{k}_p") for k in KINDS])
            rows = rows.withColumn("inner", F.substring("gram", 2, size - 1)).join(inner, "inner")
        p = [F.when(F.col(f"{k}_all") == 0, F.col(f"{k}_p")).otherwise(
            (F.col(k) - F.col(f"{k}_cut") + F.col(f"{k}_cut_all") * F.col(f"{k}_p")) / F.col(f"{k}_all")).alias(k) for k in KINDS]
        shorter = materialize(rows.select("gram", *p), "smoothed")
    return shorter.select("gram", *[F.log(k).alias(k) for k in KINDS])


def largest_rise(steps: np.ndarray) -> float:
    """The largest sum of neighbouring steps, 0 if none is positive."""
    height = np.concatenate(([0.0], np.cumsum(steps, dtype=np.float64)))
    return float((height - np.minimum.accumulate(height)).max())


def looked_up(asked: DataFrame, log_p: DataFrame, order: int, shard_count: int) -> DataFrame:
    """(part, shard, nats): negative log probabilities of each part's n-grams of one shard under both models."""
    def answer(group: pa.Table, model: pa.Table) -> pa.Table:
        known = {g: i for i, g in enumerate(model.column("gram").to_pylist())}
        steps = np.rint(np.stack([-model.column(k).to_numpy() for k in KINDS]) * STEPS).astype("<u2")
        rows = [zstandard.compress(steps[:, [known[g] for g in unpacked(line, order)]].tobytes()) for line in group.column("grams").to_pylist()]
        return pa.table({"part": group.column("part"), "shard": group.column("shard"), "nats": pa.array(rows, pa.binary())})

    shard = F.pmod(F.xxhash64(F.substring("gram", 1, PREFIX)), F.lit(shard_count)).alias("shard")  # the low bits, as in by_shard
    return (asked.select("part", "shard", "grams").groupBy("shard").cogroup(log_p.select("gram", *KINDS, shard).groupBy("shard"))
            .applyInArrow(answer, "part bigint, shard bigint, nats binary"))


def score(parts: DataFrame, log_p: DataFrame, order: int, shard_count: int, own: dict[str, str]) -> DataFrame:
    """The columns ``own`` (name to type), perplexity and contrast of every row in the parts."""
    known = looked_up(parts.where("shard >= 0"), log_p, order, shard_count).groupBy("part").agg(F.collect_list(F.struct("shard", "nats")).alias("known"))

    def run(batches):
        for batch in batches:
            for path, values in zip(batch.column("path").to_pylist(), batch.column("known").to_pylist()):
                with shards.opened(path) as file:
                    rows = pa.ipc.open_stream(file).read_all().combine_chunks().to_batches()[0]
                codes, starts, numbers, counts = windows(rows.column("text").to_pylist(), order)
                nats = np.zeros((len(KINDS), numbers.max(initial=-1) + 1), np.float32)
                at, cuts = by_shard(distinct(codes, starts, numbers, order), shard_count)
                for found in values or ():
                    s = found["shard"]
                    nats[:, at[cuts[s]:cuts[s + 1]]] = np.frombuffer(zstandard.decompress(found["nats"]), "<u2").reshape(len(KINDS), -1) / STEPS
                ends = np.cumsum(counts)
                surprise, gain = nats[0][numbers], (nats[0] - nats[1])[numbers]
                spans = list(zip((ends - counts).tolist(), ends.tolist()))
                perplexity = [float(np.exp(surprise[a:b].mean(dtype=np.float64))) if b > a else 1.0 for a, b in spans]
                contrast = [max(0.0, largest_rise(gain[a:b]) - log(b - a)) if b > a else 0.0 for a, b in spans]
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in own], pa.array(perplexity), pa.array(contrast)],
                                                 [*own, "perplexity", "contrast"])

    return parts.where("shard < 0").select("part", "path").join(known, "part", "left").select("path", "known").mapInArrow(
        run, ", ".join([*[f"{c} {kind}" for c, kind in own.items()], "perplexity double, contrast double"]))


def classify(docs: DataFrame, labels: DataFrame, held_out: float = 0.2, order: int = 5, quantile: float = 0.99,
             perplexity_room: float = 2.0, contrast_room: float = 4.0, also: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, lang, the columns ``also``, perplexity, contrast and kept of every row.

    ``labels`` has doc_id, quality (1 good) and toxic (1 toxic).  The share
    ``held_out`` of trusted documents sets the limits, all others are fitted.  The limits are the
    language's ``quantile`` of held-out documents, times the room given for perplexity
    and plus the room given for contrast.
    """
    kind = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 0).otherwise(1)
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", kind.alias("kind")).groupBy("doc_id").agg(F.max("kind").alias("kind"))
    held = (F.col("kind") == 0) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(held_out * (1 << 30)))
    split = materialize(known.select("doc_id", held.alias("held_out"), F.when(~held, F.col("kind")).alias("fitted")), "labels")
    if split.agg(F.count_distinct("fitted")).first()[0] < 2:
        return docs.select("doc_id", "lang", *also, F.lit(1.0).alias("perplexity"), F.lit(0.0).alias("contrast"), F.lit(True).alias("kept"))
    texts = docs.select("doc_id", "lang", "text", *also).join(sent_if_small(split, 16), "doc_id", "left")
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shard_count = 1 << max(3, (size // SHARD_CHARS).bit_length())
    parts = packed(texts, order, shard_count)
    grams = summed(parts.where("shard >= 0"), order)
    own = {c: texts.schema[c].dataType.simpleString() for c in ("doc_id", "lang", *also, "held_out")}
    scored = materialize(score(parts, smoothed(grams, order), order, shard_count, own), "scores")
    trusted = scored.where("held_out")
    at = [F.percentile_approx(c, quantile, 10_000).alias(c) for c in ("perplexity", "contrast")]
    limits = [r.asDict() for r in trusted.groupBy("lang").agg(*at).union(trusted.agg(F.lit("").alias("lang"), *at)).collect()]  # a row per language
    rest = limits.pop() if limits and limits[-1]["lang"] == "" else {}

    def within(column: str, room):
        limit = reduce(lambda c, r: c.when(F.col("lang") == r["lang"], room(r[column])), limits, F.when(F.lit(False), 0.0))
        return F.col(column) <= limit.otherwise(float("inf") if rest.get(column) is None else room(rest[column]))

    kept = within("perplexity", lambda q: q * perplexity_room) & within("contrast", lambda q: q + contrast_room)
    return scored.select("doc_id", "lang", *also, "perplexity", "contrast", kept.alias("kept"))
