"""Near-duplicate documents by min-max hashing, confirmed on their full sets of word runs.

Each text becomes the set of its distinct five-word runs. Every hash function gives two signature
values, the least and the greatest hash of the set, so half the functions suffice. Bands of three
values put similar sets into common buckets: of two sets with similarity 0.75, all 24 bands miss
with a chance of 2 in a million. Links are confirmed on the full sets.

Equal sets are one class from the start. Two rounds link each class to the one whose signature
agrees best, which connects most groups. The last round compares what shares a bucket but is not
connected yet. So a large group of copies costs little more than its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teachload.llm.columns import fresh_name, stored
from teachload.llm.components import connected_components
from teachload.llm.word_hashes import mix, shingles, text_buffers, words_hashed

HASHES, BANDED, ROWS = 48, 36, 3
FACTORS = np.random.default_rng(7).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CELL = 512  # members of a bucket that are compared with each other at once
# Sets of similarity 0.75 agree in fewer than this share of signature values once in 100,000 pairs.
LEAST_AGREEMENT = 0.56
SURE_AGREEMENT = 0.5  # the same for once in ten million pairs
SKETCH = "struct<n:long,set_id:long,bands:array<long>,signature:binary>"


def sketch(runs: np.ndarray) -> tuple[int | None, np.ndarray, bytes]:
    """Identity, band keys and one-byte signature values of a sorted set of run hashes."""
    if not len(runs):
        return None, np.zeros(0, np.int64), b""
    least = np.full(HASHES, (1 << 64) - 1, np.uint64)
    greatest = np.zeros(HASHES, np.uint64)
    for i in range(0, len(runs), 2048):
        hashes = runs[i : i + 2048] * FACTORS[:, None]
        np.minimum(least, hashes.min(axis=1), out=least)
        np.maximum(greatest, hashes.max(axis=1), out=greatest)
    banded = np.concatenate([least[:BANDED], greatest[:BANDED]]).reshape(-1, ROWS)
    keys = np.arange(len(banded), dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys + banded[:, k])
    signature = (mix(np.concatenate([least, greatest])) >> np.uint64(56)).astype(np.uint8).tobytes()
    set_id = int.from_bytes(hashlib.blake2b(runs.tobytes(), digest_size=8).digest(), "little", signed=True)
    return set_id, keys.view(np.int64), signature


def _sketches(texts: pa.Array) -> pa.Array:
    data, at = text_buffers(texts)
    n, ids, bands, signatures = [], [], [], []
    for a, b in zip(at, at[1:]):
        runs = shingles(words_hashed(data[a:b]))
        set_id, keys, signature = sketch(runs)
        n.append(len(runs))
        ids.append(set_id)
        bands.append(keys)
        signatures.append(signature)
    columns = [pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
    return pa.StructArray.from_arrays(columns, names=["n", "set_id", "bands", "signature"])


def _by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell as one table, from batches sorted by their first column."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        cells = table.column(0).to_numpy()
        cuts = np.flatnonzero(cells[1:] != cells[:-1]) + 1
        start = 0
        for cut in cuts:
            yield table.slice(start, cut - start)
            start = cut
        held = table.slice(start)
    if held is not None:
        yield held


def _signatures(table: pa.Table) -> np.ndarray:
    """One row for each place of the signatures, one column for each set."""
    joined = b"".join(table.column("signature").to_pylist())
    return np.ascontiguousarray(np.frombuffer(joined, np.uint8).reshape(table.num_rows, -1).T)


def _agreement(signatures: np.ndarray, rows: slice) -> np.ndarray:
    """In how many places the signatures of ``rows`` agree with each signature."""
    if signatures.shape[1] <= 64:
        return (signatures[:, rows, None] == signatures[:, None]).sum(axis=0, dtype=np.uint8)
    agree = np.zeros((signatures[0, rows].size, signatures.shape[1]), np.uint8)
    for values in signatures:
        agree += values[rows, None] == values
    return agree


def _likely_partners(batches):
    """For each set of a cell the most similar set of another component, if signatures agree enough."""
    for t in _by_cell(batches):
        ids, comps = t.column("set_id").to_numpy(), t.column("component").to_numpy()
        if (comps == comps[0]).all():
            continue
        s = _signatures(t)
        for i in range(0, len(ids), 64):
            rows = slice(i, i + 64)
            agree = _agreement(s, rows)
            agree[comps[rows, None] == comps[None]] = 0
            partner = agree.argmax(axis=1)
            x = np.flatnonzero(agree[np.arange(len(partner)), partner] >= LEAST_AGREEMENT * len(s))
            if len(x):
                yield pa.RecordBatch.from_pydict({
                    "cell": np.full(len(x), t.column(0)[0].as_py()), "a": ids[x + i], "b": ids[partner[x]],
                    "agree": agree[x, partner[x]].astype(np.int32), "of_a": comps[x + i], "of_b": comps[partner[x]],
                })


class Forest:
    """Joins components and tells whether two are still apart."""

    def __init__(self, components: Iterable[int]):
        self.parent = {c: c for c in components}

    def top(self, c: int) -> int:
        while self.parent[c] != c:
            self.parent[c] = c = self.parent[self.parent[c]]
        return c

    def join(self, a: int, b: int) -> bool:
        a, b = self.top(a), self.top(b)
        self.parent[a] = b
        return a != b


def _runs(text: pa.Scalar) -> np.ndarray:
    return shingles(words_hashed(np.frombuffer(text.as_py().encode(), np.uint8)))


def _as_links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])


def _confirmed(batches):
    """A spanning forest of the true links among the listed partners of each cell."""
    for t in _by_cell(batches):
        ids, comps = t.column("set_id").to_pylist(), t.column("component").to_pylist()
        place = {s: i for i, s in enumerate(ids)}
        forest, runs, links = Forest(comps), {}, []
        for i, partners in enumerate(t.column("partners").to_pylist()):
            for j in map(place.get, partners):
                if forest.top(comps[i]) == forest.top(comps[j]):
                    continue
                x, y = (runs[k] if k in runs else runs.setdefault(k, _runs(t.column("text")[k])) for k in (i, j))
                common = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * common >= 75 * (len(x) + len(y) - common) and forest.join(comps[i], comps[j]):
                    links.append((ids[i], ids[j]))
        if links:
            yield _as_links(links)


def _common_runs(runs: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of sets i and sets j.

    Runs that several sets share become columns of a bit matrix, taken in blocks of bounded size.
    """
    owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    _, column, count = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    common = np.zeros(len(i), np.int64)
    width = max(512, (1 << 24) // len(runs) // 64 * 64)
    n_columns = int(column.max(initial=-1)) + 1
    for at in range(0, n_columns, width):
        inside = (column >= at) & (column < at + width)
        has = np.zeros((len(runs), min(width, -(-(n_columns - at) // 64) * 64)), bool)
        has[owner[inside], column[inside] - at] = True
        bits = np.packbits(has, axis=1).view(np.uint64)
        step = max(1, (1 << 17) // bits.shape[1])
        for k in range(0, len(i), step):
            part = slice(k, k + step)
            common[part] += np.bitwise_count(bits[i[part]] & bits[j[part]]).sum(axis=1, dtype=np.int64)
    return common


def _all_links(batches):
    """A spanning forest of all true links between different components of each cell.

    Pairs whose signatures agree too little for a link are left out before their sets are compared.
    """
    for t in _by_cell(batches):
        ids, comps, blocks = (t.column(c).to_numpy() for c in ("set_id", "component", "block"))
        if (comps == comps[0]).all():
            continue
        s, two_blocks = _signatures(t), (blocks != blocks[0]).any()
        pairs = []
        for at in range(0, len(ids), 64):
            rows = slice(at, at + 64)
            likely = (_agreement(s, rows) >= SURE_AGREEMENT * len(s)) & (comps[rows, None] < comps)
            if two_blocks:  # pairs within a block meet in the block's own cell
                likely &= blocks[rows, None] != blocks
            i, j = np.nonzero(likely)
            pairs.append((i + at, j))
        i, j = (np.concatenate(p) for p in zip(*pairs))
        if not len(i):
            continue
        used, place = np.unique(np.concatenate([i, j]), return_inverse=True)
        runs = [_runs(t.column("text")[int(k)]) for k in used]
        common = _common_runs(runs, place[: len(i)], place[len(i) :])
        sizes = np.array([len(r) for r in runs])
        alike = 100 * common >= 75 * (sizes[place[: len(i)]] + sizes[place[len(i) :]] - common)
        forest = Forest(comps.tolist())
        links = [(int(ids[a]), int(ids[b])) for a, b in zip(i[alike], j[alike]) if forest.join(int(comps[a]), int(comps[b]))]
        if links:
            yield _as_links(links)


def _cells(members: DataFrame, *columns: str) -> DataFrame:
    """Members of buckets that hold several components, by cell.

    Buckets over ``CELL`` members are split into blocks, and every two blocks meet in one cell.
    """
    crowd = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    open_buckets = crowd.where("lo <> hi").select("bucket", F.ceil(F.col("size") / CELL).cast("int").alias("blocks"))
    split = members.join(open_buckets, "bucket").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell")
    return split.select(cell, "set_id", "component", *columns)


def _sorted_cells(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def _best_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """True links of sets to the most similar other set, which connect most of each group."""
    cells = _sorted_cells(_cells(members, "signature"))
    pairs = cells.mapInArrow(_likely_partners, "cell long, a long, b long, agree int, of_a long, of_b long")
    pairs = pairs.groupBy("a").agg(F.max(F.struct("agree", "b", "cell", "of_a", "of_b")).alias("p")).select("a", "p.*")
    side = lambda set_id, component, partner: F.struct(
        F.col(set_id).alias("set_id"), F.col(component).alias("component"), partner.cast("long").alias("partner")
    )
    both = F.array(side("a", "of_a", F.col("b")), side("b", "of_b", F.lit(None)))
    sides = pairs.select("cell", F.explode(both).alias("side")).select("cell", "side.*")
    sides = sides.groupBy("cell", "set_id").agg(F.first("component").alias("component"), F.collect_list("partner").alias("partners"))
    sides = sides.join(texts, "set_id")
    return _sorted_cells(sides.select("cell", "set_id", "component", "partners", "text")).mapInArrow(_confirmed, "a long, b long")


def _other_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Every true link that still connects two components."""
    cells = _cells(members, "block", "signature").join(texts, "set_id")
    cells = cells.select("cell", "set_id", "component", "block", "signature", "text")
    return _sorted_cells(cells).mapInArrow(_all_links, "a long, b long")


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", size_into: str = "n_shingles", into: str = "component_id",
    first_into: str | None = None,
) -> DataFrame:
    """``df`` with the number of distinct word runs and the smallest id among all near duplicates.

    Texts are near duplicates if their sets of five-word runs have a similarity of 0.75 or more, or
    if a chain of such texts connects them. A to Z count as lower case; a text of fewer than five
    words is one run. Texts without words, nulls included, have no runs and are linked with
    nothing. Every row comes back once; rows with equal texts always share a component, whose id is
    null only if all its ids are. Columns with the new names are replaced.

    ``first_into`` names a column that is true for exactly one row of each component: one with the
    smallest id, null counting as larger than any other. Rows without words are components of their own.
    """
    spark = df.sparkSession
    doc_id, text = df[id_col].cast("long"), df[text_col]
    found = df.select(doc_id.alias("doc_id"), F.xxhash64(doc_id, text).alias("row"), F.arrow_udf(_sketches, SKETCH).asNondeterministic()(text).alias("s"))
    rows = stored(spark, found.select("doc_id", "row", "s.*"), "sketches")
    sets = stored(
        spark,
        rows.where("n > 0").groupBy("set_id").agg(
            F.min("doc_id").alias("least_id"), F.min("row").alias("row"), F.first("n").alias("n"),
            F.first("bands").alias("bands"), F.first("signature").alias("signature"),
        ),
        "sketch-sets",
    )
    entries = sets.select("set_id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("c")).where("c > 1").select("bucket")
    entries = stored(spark, entries.join(shared, "bucket"), "sketch-buckets")
    candidates = sets.join(entries.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "row")
    texts = df.select(F.xxhash64(doc_id, text).alias("row"), text.alias("text")).join(candidates, "row")
    texts = stored(spark, texts.select("set_id", "text").dropDuplicates(["set_id"]), "candidate-texts")

    links, labels = None, None
    for find in (_best_links, _best_links, _other_links):
        members = entries.join(sets.select("set_id", "signature"), "set_id")
        if labels is None:
            members = members.withColumn("component", F.col("set_id"))
        else:
            members = members.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
                "component", F.coalesce("component", "set_id")
            )
        new = stored(spark, find(members, texts), "links")
        links = new if links is None else links.union(new)
        labels = connected_components(links)

    classes = sets.select("set_id", "least_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    classes = classes.withColumn("component", F.coalesce("component", "set_id"))
    least = classes.groupBy("component").agg(F.min("least_id").alias("id"))
    ids = classes.join(least, "component").select("set_id", "id", "component")
    labelled = rows.select("doc_id", "row", "n", "set_id").join(ids, "set_id", "left")
    result = labelled.groupBy("row").agg(
        F.first("n").alias(size_into), F.first(F.when(F.col("n") > 0, F.col("id")).otherwise(F.col("doc_id"))).alias(into)
    )
    if first_into:
        order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
        firsts = labelled.where("n > 0").groupBy("component").agg(F.min(order)["row"].alias("row"))
        result = result.join(firsts.select("row", F.lit(True).alias(first_into)), "row", "left")
    key = fresh_name(df, "row_key")
    out = df.drop(size_into, into, *filter(None, [first_into])).withColumn(key, F.xxhash64(F.col(id_col).cast("long"), F.col(text_col)))
    out = out.join(result.withColumnRenamed("row", key), key)
    if first_into:  # rows with equal ids and texts share a key, by which the join has already dealt them
        copy = F.row_number().over(Window.partitionBy(key).orderBy(key))
        out = out.withColumn(first_into, (F.col(size_into) == 0) | (F.col(first_into).isNotNull() & (copy == 1)))
    return out.drop(key)
