"""Grouping documents with similar texts: DartMinHash signatures, banded joins, an exact check.

Two texts are linked when the sets of their five-word runs have a Jaccard similarity of at least
0.8.  Signatures are cut into bands; texts that agree in a whole band meet in a bucket.  In each bucket
every text is first compared with one leader, which joins most copies at a cost that grows with the bucket
and not with its square.  Each band picks its leaders in an order of its own.

A leader that only shares a common passage with two similar texts does not show their link.  So buckets that
still hold several classes are searched again.  Small ones compare all their texts.  In large ones, such as pages on
one template, texts are compared when they share one of their rarest runs.  That leaves pairs which share common runs
only; texts that can form such a pair are compared block by block.  No similar pair of a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.llm.components import connected_components
from sparkprep.llm.dart_minhash import STEP, U64, mix, signature
from sparkprep.llm.encoding import small_batches
from sparkprep.session import run_folder

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 5
BLOCK = 256
PARTS = 16
SLACK = 1e-6  # for rounding, in numbers of runs


def near_duplicate_classes(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    *,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id`` (its smallest id), ``class_size``.

    Words are runs of characters other than ASCII white space, in lower case.  A text of fewer than five
    words is one run.  Equal texts always share a class, so all empty texts do; null counts as
    empty.  With the default bands, a pair at exactly 0.8 misses all buckets with a probability of three in
    a million.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-dedup")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[bytes, np.ndarray] = {}
        for batch in small_batches(batches):
            rows = []
            for key, value in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                if key not in last:
                    if len(last) >= 5_000:
                        last.clear()
                    last[key] = band_hashes(value, bands, band_rows)
                rows.append(last[key])
            found = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, rows)]).astype(np.int32), np.concatenate(rows).astype(np.int64)
            )
            yield pa.record_batch([batch.column("doc_id"), batch.column("key"), found], ["doc_id", "key", "bands"])

    signed = saved(texts.mapInArrow(sign, f"doc_id {id_type}, key binary, bands array<long>"), "signed")
    singles = signed.select(F.explode("bands").alias("bucket"), "key").distinct()
    members = _shared(singles, folder, "singles").withColumn("root", F.col("key"))
    links = saved(_similar(texts, _leader_pairs(members, f"{folder}/first"), signed, similarity), "first-links")
    roots = saved(connected_components(links), "first-roots")

    leaders = spark.read.parquet(f"{folder}/first-leaders").select("bucket", "leader")
    members = _with_roots(members.drop("root"), roots).join(leaders, "bucket").where("key <> leader").drop("leader")
    more = saved(links_between_classes(texts, members, signed, similarity, f"{folder}/rest"), "more-links")
    if not more.isEmpty():
        roots = saved(connected_components(links.unionByName(more)), "roots")

    classed = saved(_with_roots(signed.select("doc_id", "key"), roots).select("doc_id", "root"), "classed")
    classes = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return classed.join(saved(classes, "classes"), "root").select("doc_id", "class_id", "class_size")


def _shared(members: DataFrame, folder: str, name: str) -> DataFrame:
    """The members of buckets that hold more than one text."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    sizes.where("n > 1").select("bucket").write.parquet(f"{folder}/{name}-shared")
    shared = members.sparkSession.read.parquet(f"{folder}/{name}-shared")
    members.join(shared, "bucket").write.parquet(f"{folder}/{name}")
    return members.sparkSession.read.parquet(f"{folder}/{name}")


def _with_roots(keyed: DataFrame, roots: DataFrame) -> DataFrame:
    """``keyed`` with the root of each key's class so far, the key itself for texts without links."""
    found = keyed.join(roots, F.col("key") == F.col("node"), "left")
    return found.withColumn("root", F.coalesce("root", "key")).drop("node")


def _leader_pairs(members: DataFrame, path: str) -> DataFrame:
    """Each bucket's leader with all members of other classes, every pair once: ``a``, ``b``."""
    spark = members.sparkSession
    order = F.struct(F.xxhash64("key", "bucket"), F.col("key"), F.col("root"))
    leaders = members.groupBy("bucket").agg(F.min(order).alias("first"), F.min("root").alias("low"), F.max("root").alias("high"))
    leaders.where("low <> high").select(
        "bucket", F.col("first.key").alias("leader"), F.col("first.root").alias("leader_root")
    ).write.parquet(f"{path}-leaders")
    met = members.join(spark.read.parquet(f"{path}-leaders"), "bucket").where("root <> leader_root")
    met.select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct().write.parquet(f"{path}-pairs")
    return spark.read.parquet(f"{path}-pairs")


def _similar(texts: DataFrame, pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """The pairs of text keys whose texts reach the similarity."""
    needed = _texts_of(pairs.select(F.col("a").alias("key")).unionByName(pairs.select(F.col("b").alias("key"))), texts, signed)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text_a", 1_000_000):  # word runs take 50 times a text's bytes
            known: dict[str, set] = {}
            runs = lambda t: known.get(t) or known.setdefault(t, word_runs(t))
            alike = [
                len(x & y) >= similarity * len(x | y)
                for x, y in (
                    (runs(a), runs(b))
                    for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist())
                )
            ]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    with_a = pairs.join(needed.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(needed.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def _texts_of(keys: DataFrame, texts: DataFrame, signed: DataFrame) -> DataFrame:
    """Each key once, with its text."""
    keys = keys.distinct()
    one = signed.select("doc_id", "key").join(keys, "key").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    same = texts["doc_id"].eqNullSafe(one["doc_id"]) & (texts["key"] == one["key"])
    needed = texts.join(one, same).select(texts["key"], texts["text"]).dropDuplicates(["key"])
    spark, path = texts.sparkSession, f"{run_folder(texts.sparkSession, 'near-dedup')}/texts"
    needed.write.parquet(path)
    return spark.read.parquet(path)


def links_between_classes(texts: DataFrame, members: DataFrame, signed: DataFrame, similarity: float, path: str) -> DataFrame:
    """Links that join different classes of a bucket: ``a``, ``b``.

    Small buckets compare all their texts.  In large ones similar texts meet at a run that few texts hold.  Pairs
    without such a run consist of common runs to a large part, so only texts of that kind are compared with each other.
    """
    spark = members.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}-{name}")
        return spark.read.parquet(f"{path}-{name}")

    classes = members.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    sizes = classes.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("classes"))
    still_open = sizes.where("classes > 1").select("bucket", F.col("main.root").alias("main"), (F.col("n") > BLOCK).alias("large"))
    members = saved(members.join(saved(still_open, "open"), "bucket"), "members")

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            runs = [run_hashes(text).view(np.int64) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("key"), pa.array(runs, pa.list_(pa.int64()))], ["key", "runs"])

    runs = saved(_texts_of(members.select("key"), texts, signed).mapInArrow(hash_runs, "key binary, runs array<long>"), "runs")
    ranked = saved(rank_runs(members.where("large").select("key", "root").distinct().join(runs, "key"), similarity), "ranked")
    rare = _similar(texts, saved(pairs_on_rare_runs(ranked, similarity), "rare-pairs"), signed, similarity)

    # Of a pair with common runs only, at least the shorter text is "plain" and the longer one "plain enough".
    shares = ranked.where("place = 1").select(
        "key", (F.col("common") * (1 + similarity) >= 2 * similarity * F.col("size") - SLACK).alias("plain"),
        (F.col("common") >= similarity * F.col("size") - SLACK).alias("enough"),
    )
    judged = members.join(shares, "key", "left").withColumns(
        {"plain": F.expr("NOT large OR plain"), "enough": F.expr("NOT large OR enough"), "other": F.expr("root <> main")}
    )
    role = lambda when, part, across: F.when(F.expr(when), F.struct(F.lit(part).alias("part"), F.lit(across).alias("across")))
    roles = F.array_compact(F.array(
        role("plain AND other", 0, True), role("enough", 0, False),
        role("enough AND NOT plain AND other", 1, True), role("plain AND NOT other", 1, False),
    ))
    placed = saved(judged.select("bucket", "key", "root", F.inline(roles)), "placed")

    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    grid = placed.groupBy("bucket", "part").agg(blocks(F.count_if("across")).alias("rows"), blocks(F.count_if(~F.col("across"))).alias("columns"))
    placed = placed.join(saved(grid.where("rows > 0 AND columns > 0"), "grid"), ["bucket", "part"])
    block = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    same = ["bucket", "part", "key", "root", "across"]
    across = placed.where("across").select(*same, block("rows").alias("row"), every("columns").alias("column"))
    down = placed.where("NOT across").select(*same, every("rows").alias("row"), block("columns").alias("column"))
    met = across.unionByName(down).join(runs, "key")
    compare = lambda table: _joining_links(table, similarity)
    return met.groupBy("bucket", "part", "row", "column").applyInArrow(compare, "a binary, b binary").unionByName(rare).distinct()


def rank_runs(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each text's rarest runs, from its ``key``, ``root`` and ``runs``.

    ``held`` counts the texts that hold a run, ``place`` numbers a text's runs from the rarest on, ``size`` counts
    them and ``common`` those that more than ``BLOCK`` texts hold.  Two similar texts share one of their rarest runs, or
    only common ones.  Runs that cannot bring texts together are left out, but for each text's first.
    """
    part = F.pmod(F.xxhash64("key"), F.lit(PARTS)).alias("part")  # spreads the runs that most texts hold
    single = texts.select("key", "root", F.size("runs").alias("size"), part, F.explode("runs").alias("run"))
    counts = single.groupBy("run", "part").agg(F.count(F.lit(1)).alias("n"))
    held = counts.select("run", "part", F.sum("n").over(Window.partitionBy("run")).alias("held"))
    text = Window.partitionBy("key")
    ranked = single.join(held, ["run", "part"]).select(
        "key", "root", "size", "run", "held",
        F.row_number().over(text.orderBy("held", "run")).alias("place"),
        F.sum((F.col("held") > BLOCK).cast("long")).over(text).alias("common"),
    )
    first = F.col("place") - 1 <= (1 - similarity) * F.col("size") + SLACK
    return ranked.where((F.col("place") == 1) | (F.col("held").between(2, BLOCK) & first))


def pairs_on_rare_runs(ranked: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Texts of different classes that share a rare run early enough to be similar, each pair once: ``a``, ``b``."""
    rare = ranked.where(F.col("held").between(2, BLOCK)).withColumn("left", F.col("size") - F.col("place") + 1)
    a, b = (rare.select("run", *(F.col(c).alias(f"{c}_{side}") for c in ("key", "root", "size", "left"))) for side in "ab")
    enough = F.least("left_a", "left_b") * (1 + similarity) >= similarity * (F.col("size_a") + F.col("size_b")) - SLACK
    met = a.join(b, "run").where((F.col("key_a") < F.col("key_b")) & (F.col("root_a") != F.col("root_b")) & enough)
    return met.select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()


def _joining_links(table: pa.Table, similarity: float) -> pa.Table:
    """Links between the texts of two blocks, as few as join the same classes."""
    keys, roots, across = (table.column(name).to_pylist() for name in ("key", "root", "across"))
    runs = [value.values.to_numpy() for value in table.column("runs")]
    left, found, above = [k for k, one in enumerate(across) if one], [], {}

    def top(root: bytes) -> bytes:
        while root in above:
            root = above[root]
        return root

    if left:
        sizes = np.array([len(runs[k]) for k in left])
        values, owners = np.concatenate([runs[k] for k in left]), np.repeat(np.arange(len(left)), sizes)
        order = np.argsort(values)
        values, owners = values[order], owners[order]
        for k in (k for k, one in enumerate(across) if not one):
            start, end = np.searchsorted(values, runs[k]), np.searchsorted(values, runs[k], "right")
            n = end - start
            at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(owners[at], minlength=len(left))
            for other in np.flatnonzero(shared >= similarity * (sizes + len(runs[k]) - shared)):
                a, b = top(roots[left[other]]), top(roots[k])
                if a != b:
                    above[a] = b
                    found.append((keys[left[other]], keys[k]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})


def word_runs(text: str) -> set[tuple[bytes, ...]]:
    """The distinct runs of five words; a shorter text is one run."""
    words = text.lower().encode().split()
    if len(words) < RUN_WORDS:
        return {tuple(words)}
    return set(zip(*(words[k:] for k in range(RUN_WORDS))))


def band_hashes(text: str, bands: int = BANDS, band_rows: int = BAND_ROWS) -> np.ndarray:
    """One hash per band of the text's signature."""
    runs = run_hashes(text)
    darts = signature(runs, np.ones(len(runs)), bands * band_rows).reshape(bands, band_rows)
    out = mix(np.arange(bands, dtype=U64) + STEP)
    for k in range(band_rows):
        out = mix(out + darts[:, k])
    return out


def run_hashes(text: str) -> np.ndarray:
    """Distinct 64-bit hashes of the text's five-word runs."""
    words = word_hashes(text.lower().encode())
    if len(words) < RUN_WORDS:
        words = np.append(words, np.zeros(RUN_WORDS - len(words), U64))
    n = len(words) - RUN_WORDS + 1
    runs = words[:n]
    for k in range(1, RUN_WORDS):
        runs = mix(runs * STEP + words[k : k + n])
    return np.unique(runs)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, taken from running sums over the text."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    power, inverse = _powers(len(data))
    sums = np.cumsum(mix(data.astype(U64) + STEP) * power[: len(data)], dtype=U64)
    return mix((sums[ends - 1] - sums[starts - 1]) * inverse[starts])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse, at least ``n`` of each."""
    if len(_known[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        base = int(STEP)
        for k, number in enumerate((base, pow(base, -1, 1 << 64))):
            steps = np.full(size, number, U64)
            steps[0] = 1
            _known[k] = np.cumprod(steps, dtype=U64)
    return _known[0], _known[1]


_known = [np.ones(1, U64), np.ones(1, U64)]
