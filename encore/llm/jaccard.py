"""Documents whose sets of word n-grams overlap strongly, as connected groups.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Shingles
are 64-bit hashes, so their order is random with respect to the texts. That order gives the tiles:
two linked sets share one of the `SKETCH` smallest hashes of each, unless the first `SKETCH` hashes of
their union all lie outside the intersection, which at similarity 0.8 happens once in 0.2 ** -24 links
(6e16). Inside a tile a pair is first held against what bounds its overlap from above: the sizes, then
a signature of parity bits, in which each differing bit proves one shingle that only one side has.
Pairs that pass are held against signatures that grow with the set, and only what is left meets in an exact
intersection of sorted arrays.

Large groups of near copies would give a number of pairs that grows with their square. So a first pass
takes one partner for each set, the closest of those before it, and verifies that; a second pass takes all
remaining pairs whose sides are not yet connected, each in the tile of the least key that both share. No link can be lost: a pair is left out only when it is already
connected or its bound rules it out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.ragged import mixed, shingles_of, slices, words_of
from encore.operators.components import connected_components
from encore.session import stored

#: Smallest shingle hashes under which a set is filed.
SKETCH = 24
#: Parity bits of a set's signature.
BITS = 512
#: Words of 64 bits in the filter that spares texts nobody asks for the shuffle. It bounds what is broadcast: 3 MB.
FILTER_WORDS = 1 << 18
#: Sets of one key in a block; a key with more is compared block by block.
BLOCK = 4096


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    hashes, bounds = shingles_of(words_of(texts, fold_case=True), size)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _set_keys(sets: list[np.ndarray]) -> list[bytes]:
    """128 bits that two equal sets share."""
    return [
        np.array([mixed(s).sum(dtype=np.uint64), mixed(~s).sum(dtype=np.uint64)]).tobytes() for s in sets
    ]


def _parity_bits(s: np.ndarray, bits: int = BITS) -> bytes:
    counts = np.bincount((s >> np.uint64(32)).astype(np.int64) & (bits - 1), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _fine_bits(s: np.ndarray) -> bytes:
    """A signature of at least two bits for each shingle."""
    return _parity_bits(s, max(BITS, 1 << (2 * len(s)).bit_length()))


def _bits_apart(x: bytes, y: bytes) -> int:
    """Bits in which two signatures differ. The longer one is folded to the length of the other."""
    a, b = sorted((np.frombuffer(x, dtype=np.uint8), np.frombuffer(y, dtype=np.uint8)), key=len)
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def _may_link(both: np.ndarray, apart: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``both`` shingles together, ``apart`` of them on one side only at least, can reach the threshold.

    The overlap is at most (both - apart) / 2, and the threshold asks for both * percent / (100 + percent)."""
    return (both - apart) * (100 + percent) >= 2 * percent * both


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _signer(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("text_key"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(_set_keys(sets), pa.binary()),
                        _lists([s[:SKETCH] for s in sets]),
                        pa.array([_parity_bits(s) for s in sets], pa.binary()),
                        pa.array([_fine_bits(s) for s in sets], pa.binary()),
                    ],
                    names=["id", "text_key", "n_shingles", "set_key", "sketch", "bits", "fine"],
                )

    return sign


def _reader(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Whole shingle arrays of the texts of known sets."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _shingle_sets(part.column("text"), size)
                same = np.array(part.column("set_key").to_pylist(), dtype=object) == np.array(_set_keys(sets), dtype=object)
                yield pa.RecordBatch.from_arrays([part.column("node"), _lists(sets)], names=["node", "shingles"]).filter(
                    pa.array(same, pa.bool_())
                )

    return read


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches that are sorted by `tile` so that no tile is cut."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch.column("tile").to_numpy()
        if not len(tiles):
            continue
        cut = int(np.searchsorted(tiles == tiles[-1], True)) if tiles[0] != tiles[-1] else 0
        if kept and (cut or kept[-1].column("tile")[-1].as_py() != tiles[0]):
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def _padded(sketches: pa.ListArray) -> np.ndarray:
    """Sketches as rows of `SKETCH` keys; a short one repeats its first."""
    sizes = sketches.value_lengths().to_numpy()
    first = np.cumsum(sizes) - sizes
    place = np.arange(SKETCH)
    return sketches.flatten().to_numpy()[first[:, None] + np.where(place < sizes[:, None], place, 0)]


def _least_shared(sketch: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least key that the sketches of rows a and b share."""
    out = np.zeros(len(a), dtype=np.int64)
    for at in range(0, len(a), 1 << 14):
        x, y = sketch[a[at : at + (1 << 14)]], sketch[b[at : at + (1 << 14)]]
        shared = (x[:, :, None] == y[:, None, :]).any(axis=2)
        out[at : at + len(x)] = np.where(shared, x, np.iinfo(np.int64).max).min(axis=1)
    return out


def _comparer(percent: int, closest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of a tile that may reach the threshold.

    With `closest`, each set's closest partner among lower nodes and among higher ones, as `node`, `partner`, `apart`
    and `higher`; otherwise all pairs `a`, `b` whose labels differ and whose least shared key made this tile.

    Rows come sorted by tile and size, so row i meets row i + 1, then i + 2, and so on, for all rows
    at once; a row leaves when its tile ends or the next size is out of its reach."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tiles(batches):
            tile, node, size, label, block = (
                table.column(c).to_numpy() for c in ("tile", "node", "n_shingles", "label", "block")
            )
            home, within = (table.column(c).to_numpy(zero_copy_only=False) for c in ("home", "within"))
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), dtype=np.uint64).reshape(len(tile), -1)
            nearest, partner = np.full((2, len(tile)), BITS + 1), np.full((2, len(tile)), -1)
            found: list[np.ndarray] = []
            if not closest:
                key = table.column("key").to_numpy()
                sketch = _padded(table.column("sketch").combine_chunks())
            i, lag = np.arange(len(tile)), 0
            while len(i):
                lag += 1
                i = i[i + lag < len(tile)]
                j = i + lag
                near = (tile[i] == tile[j]) & (100 * size[i] >= percent * size[j])
                i, j = i[near], j[near]
                meet = home[j] & (within[j] | (block[i] != block[j])) & (node[i] != node[j])
                if not closest:
                    meet &= label[i] != label[j]
                a, b = i[meet], j[meet]
                apart = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
                both = size[a] + size[b]
                may = _may_link(both, apart, percent)
                a, b, apart = a[may], b[may], apart[may]
                if closest:
                    for x, y in ((a, b), (b, a)):
                        side = (node[y] > node[x]).astype(int)
                        better = apart < nearest[side, x]
                        side, x, y = side[better], x[better], y[better]
                        nearest[side, x], partner[side, x] = apart[better], y
                elif len(a):
                    first = _least_shared(sketch, a, b) == key[a]
                    found.append(np.sort([node[a[first]], node[b[first]]], axis=0))
            if closest:
                side, x = np.nonzero(partner >= 0)
                columns = [node[x], node[partner[side, x]], nearest[side, x], side]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "partner", "apart", "higher"])
            elif found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names=["a", "b"])

    return compare


def _sifter(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs whose fine signatures leave a link possible."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fine_a, fine_b = (batch.column(c).to_pylist() for c in ("fine_a", "fine_b"))
            apart = np.array([_bits_apart(x, y) for x, y in zip(fine_a, fine_b)], dtype=np.int64)
            both = batch.column("n_shingles_a").to_numpy() + batch.column("n_shingles_b").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(_may_link(both, apart, percent), pa.bool_()))

    return sift


def _verifier(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64)
                at = np.searchsorted(x, y)
                shared = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return verify


def _asked_for(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose `text_key` may be in ``wanted``: all that are, and a share of the rest.

    Each wanted key sets one bit in a table of fixed size. With very many keys the filter lets all rows through."""
    word = F.pmod("text_key", F.lit(FILTER_WORDS)).alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("text_key"), F.lit(64)).cast("int"))
    asked = wanted.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return texts.join(F.broadcast(asked), word == F.col("word")).where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")


def _tiled(filed: DataFrame, *more: str) -> DataFrame:
    """Deal the sets of a key into tiles by size band and, for a key with many sets, by block pair.

    A band's sets differ in size by at most the threshold's ratio, so a set meets its own band and the one
    above, where it is a guest: two guests have met at home. Guests are sent only to bands that have sets."""
    blocks = filed.withColumn("blocks", F.ceil(F.col("sets") / BLOCK).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    )
    dealt = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "guest", F.explode(F.when(F.col("visits"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    )
    tile = F.xxhash64("key", F.col("band") + F.col("guest"), F.least("block", "other"), F.greatest("block", "other"))
    home, within = F.col("guest") == 0, F.col("block") == F.col("other")
    return (
        dealt.select(tile.alias("tile"), "node", "n_shingles", "label", "block", "bits", home.alias("home"), within.alias("within"), *more)
        .repartition("tile")
        .sortWithinPartitions("tile", "n_shingles", "node")
    )


def similar_components(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents by links of Jaccard similarity >= ``percent`` / 100 over ``size``-word shingles.

    Returns `id`, `text_key` (xxhash64 of the text), `n_shingles` and `component`, the least id that links
    reach, for every input row. Words are split at space and control white space, with A-Z read as a-z; a text
    of fewer than ``size`` words is one shingle. NULL and wordless texts have no shingles, link with nothing
    and are their own component. Equal texts share a component, whatever their ids; a NULL id gets the least
    id of its group. Other columns are ignored.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text")
    )
    id_type = documents.schema[id_column].dataType.simpleString()
    signed = stored(
        texts.mapInArrow(
            _signer(size),
            f"id {id_type}, text_key long, n_shingles long, set_key binary, sketch array<long>, bits binary, fine binary",
        ),
        "signatures",
    )
    sets = stored(
        signed.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("id").alias("least"),
            F.min(F.struct("id", "text_key")).alias("row"),
            *(F.first(c).alias(c) for c in ("n_shingles", "sketch", "bits", "fine")),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "sets",
    )
    band = F.least(F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100.0 / percent)) + 1e-9), F.lit(62)).cast("int")
    keys = sets.select(F.explode("sketch").alias("key"), "node", band.alias("band"))
    bands = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("band")))
    shared = keys.groupBy("key").agg(F.count("*").alias("sets"), bands.alias("bands")).where("sets > 1")
    visits = F.call_function("shiftright", F.col("bands"), F.col("band") + 1).bitwiseAND(F.lit(1)) == 1
    filed = stored(keys.join(shared, "key").select("key", "node", "band", "sets", visits.alias("visits")), "shared-keys")

    signed_keys = filed.join(sets.select("node", F.col("node").alias("label"), "n_shingles", "bits"), "node")
    closest = _tiled(signed_keys).mapInArrow(_comparer(percent, closest=True), "node long, partner long, apart long, higher long")
    near = stored(
        closest.groupBy("node")
        .agg(F.min(F.struct("higher", "apart", "partner")).alias("best"))
        .select(F.least("node", "best.partner").alias("a"), F.greatest("node", "best.partner").alias("b"))
        .distinct(),
        "closest-pairs",
    )

    def verified(pairs: DataFrame) -> DataFrame:
        fine = [sets.select(F.col("node").alias(c), *(F.col(x).alias(f"{x}_{c}") for x in ("n_shingles", "fine"))) for c in ("a", "b")]
        likely = stored(pairs.join(fine[0], "a").join(fine[1], "b").mapInArrow(_sifter(percent), "a long, b long"), "likely-pairs")
        wanted = stored(
            sets.join(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("node", "set_key", "row.*"), "wanted-texts"
        )
        asked = _asked_for(texts, wanted)
        same_row = asked["text_key"].eqNullSafe(wanted["text_key"]) & asked["id"].eqNullSafe(wanted["id"])
        arrays = stored(
            asked.join(wanted, same_row)
            .select("node", "set_key", asked["text"])
            .mapInArrow(_reader(size), "node long, shingles array<long>")
            .dropDuplicates(["node"]),
            "shingle-arrays",
        )
        sides = [arrays.select(F.col("node").alias(c), F.col("shingles").alias(f"shingles_{c}")) for c in ("a", "b")]
        return likely.join(sides[0], "a").join(sides[1], "b").mapInArrow(_verifier(percent), "a long, b long")

    links = stored(verified(near), "links")
    labels = connected_components(links)
    met = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labelled = stored(filed.join(met, "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "labelled-keys")
    open_keys = labelled.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("greatest")).where("least <> greatest")
    apart = labelled.join(open_keys.select("key"), "key").join(sets.select("node", "n_shingles", "bits", "sketch"), "node")
    rest = _tiled(apart, "key", "sketch").mapInArrow(_comparer(percent, closest=False), "a long, b long").distinct()
    # The groups found so far are stars already, so only the late links take further steps.
    stars = labels.select(F.col("node").alias("a"), F.col("label").alias("b"))
    labels = connected_components(stars.unionByName(stored(verified(rest), "late-links")))

    grouped = sets.select("set_key", "node", F.col("least").alias("id")).join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    least = grouped.groupBy("label").agg(F.min("id").alias("component"))
    named = grouped.join(least, "label").select("set_key", "component")
    return (
        signed.select("id", "text_key", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select("id", "text_key", "n_shingles", F.coalesce("component", "id").alias("component"))
    )


def one_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **rules) -> DataFrame:
    """Keep one row of each group that `similar_components` finds: the one with the least id.

    Texts without words are in no group and all stay. All columns are kept as they are.
    """
    found = similar_components(documents, id_column, text_column, **rules)
    kept = found.where("n_shingles = 0 or id <=> component").select("id", "text_key", "n_shingles").distinct()
    rows = documents.select(
        F.struct(*(documents[c] for c in documents.columns)).alias("row"),
        documents[id_column].alias("row_id"),
        F.xxhash64(documents[text_column]).alias("row_key"),
    )
    chosen = rows.join(kept, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("text_key")))
    order = Window.partitionBy("row_id", "row_key").orderBy(F.lit(0))
    return chosen.withColumn("nth", F.row_number().over(order)).where("nth = 1 or n_shingles = 0").select("row.*")
