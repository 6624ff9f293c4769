"""Line de-duplication: an exact set-similarity join of all lines by prefix, length and position filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.words import combine, text_bytes, word_hashes
from orderflow.operators.joins import filter_near, semi_join_filtered
from orderflow.session import scratch_path
from orderflow.sources.tables import read_table

# Words are ordered by how often their slot occurs; a fixed number of slots keeps the table of counts small.
COUNT_SLOTS = 1 << 20
BLOCK_TEXTS = 200
# Steps looked at together.
GROUP_STEPS = 1 << 18
# Lines of one batch under one step that are not looked at one by one.
MANY = 1000
# Lines under one step that a task compares with each other; more are cut into slices.
TILE = 1 << 12
# Candidates held at once.
CANDIDATES = 1 << 20
PARITY = ["parity0", "parity1"]


def word_sets(text: bytes, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different words of each line as hashes, and their lines' numbers; by ``counts`` in each line, if given."""
    values, starts = word_hashes(text)
    line = np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), starts).astype(np.int64)
    place = line if counts is None else line << 32 | np.minimum(counts[_slots(values)], (1 << 32) - 1)
    order = np.lexsort((values, place))
    values, line = values[order], line[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (line[1:] != line[:-1])
    return values[new], line[new]


def _slots(values: np.ndarray) -> np.ndarray:
    return (values & np.uint64(COUNT_SLOTS - 1)).astype(np.int64)


class Lines:
    """The lines of some texts that have words, as sets of word hashes in one array sorted by line."""

    def __init__(self, ids: list, texts: list[bytes], counts: np.ndarray | None = None):
        lengths = np.fromiter((text.count(b"\n") + 1 for text in texts), np.int64, len(texts))
        self.values, line = word_sets(b"\n".join(texts), counts)
        self.sizes = np.bincount(line, minlength=lengths.sum())
        used = np.flatnonzero(self.sizes)
        self.starts, self.sizes = (np.cumsum(self.sizes) - self.sizes)[used], self.sizes[used]
        self.doc_ids = pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), lengths)[used]))
        self.line_nos = used - np.repeat(np.cumsum(lengths) - lengths, lengths)[used]

    def keys(self) -> np.ndarray:
        """A hash of each line's set of words."""
        return self._reduced(np.add, combine([self.values], 1)) ^ self.sizes

    def parities(self) -> list[np.ndarray]:
        """Each set as 128 bits in two arrays, each bit the parity of the words that fall on it."""
        part, bit = self.values >> np.uint64(63), np.uint64(1) << (self.values >> np.uint64(57) & np.uint64(63))
        return [self._reduced(np.bitwise_xor, np.where(part == i, bit, np.uint64(0))) for i in range(len(PARITY))]

    def _reduced(self, function: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One value for each line from those of its words."""
        if not len(self.starts):
            return np.empty(0, np.int64)
        ends = self.starts + self.sizes
        return function.reduceat(np.append(values, values[:1]), np.column_stack([self.starts, ends]).ravel())[::2].view(np.int64)

    def first_steps(self, lengths: np.ndarray) -> pa.ListArray:
        """The first steps of each line's order, as many as given: a word and the next one, or none after the last."""
        ends = np.cumsum([0, *lengths])
        at = np.arange(ends[-1]) - np.repeat(ends[:-1] - self.starts, lengths)
        following = np.append(self.values[1:], np.zeros(1, np.uint64))
        following[self.starts + self.sizes - 1] = 0
        steps = combine([self.values[at], following[at]], 2)
        return pa.ListArray.from_arrays(ends.astype(np.int32), (steps >> np.uint64(32)).astype(np.uint32).view(np.int32))


def _blocks(batches: Iterator[pa.RecordBatch], counts: np.ndarray | None = None) -> Iterator[Lines]:
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK_TEXTS):
            part = batch.slice(i, BLOCK_TEXTS)
            yield Lines(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), counts)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet and read again: later steps know their size and can share their shuffles."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def word_counts(texts: DataFrame) -> np.ndarray:
    """How often the words of each slot occur in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i in range(0, len(texts), BLOCK_TEXTS):
                total += np.bincount(_slots(word_hashes(b" ".join(texts[i : i + BLOCK_TEXTS]))[0]), minlength=COUNT_SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["slot", "n"])

    table = texts.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_SLOTS, np.int64)
    counts[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    return counts


def prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first steps a line needs to meet all similar ones; none if only an equal set is similar.

    The most similar other set has one word more, which is too much for short lines.
    """
    return np.where(100 * sizes >= percent * (sizes + 1), sizes + ((100 - 2 * percent) * sizes) // 100 + 1, 0)


def distinct_lines(texts: DataFrame, counts: Broadcast, percent: int) -> DataFrame:
    """The first line of each set of words, and how many have it: its place, size, parity maps and the steps between its rarest words."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _blocks(batches, counts.value):
            prefix = prefix_lengths(lines.sizes, percent)
            yield pa.RecordBatch.from_arrays(
                [lines.doc_ids, pa.array(lines.line_nos, pa.int32()), pa.array(lines.keys()),
                 pa.array(lines.sizes, pa.int32()), *map(pa.array, lines.parities()), lines.first_steps(prefix)],
                ["doc_id", "line_no", "key", "size", *PARITY, "rarest"])

    lines = texts.mapInArrow(
        sketch, f"doc_id long, line_no int, key long, size int, {' long, '.join(PARITY)} long, rarest array<int>")
    first = F.min(F.struct("doc_id", "line_no", "size", *PARITY, "rarest"))
    return lines.groupBy("key").agg(first.alias("x"), F.count("*").alias("n")).select("key", "n", "x.*")


def most_apart(one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """In how many words two different sets of these sizes may differ and still be similar; -1 if they never are.

    Different sets differ in one word at least, and in two if they are equally large.
    """
    both = one + other
    most = both - 2 * -(-percent * both // (100 + percent))
    return np.where((most > (one == other)) & (100 * np.minimum(one, other) >= percent * np.maximum(one, other)), most, -1)


def possible(step: np.ndarray, size: np.ndarray, parity: np.ndarray, percent: int) -> np.ndarray:
    """Which lines may be similar to another one under their step, by sizes and parity maps; in the order of step and size.

    All lines of a step with more than TILE of them pass.
    """
    first = np.searchsorted(step, step)
    found = np.searchsorted(step, step, "right") - first > TILE
    one = np.flatnonzero(~found)
    for distance in range(1, TILE):
        one = one[one + distance < len(step)]
        # Sizes rise, so a line that is too large for this one is followed by larger ones only.
        one = one[(step[one] == step[one + distance]) & (100 * size[one] >= percent * size[one + distance])]
        if not len(one):
            break
        x = one[~(found[one] & found[one + distance])]
        y = x + distance
        fits = np.bitwise_count(parity[x] ^ parity[y]) <= most_apart(size[x], size[y], percent)
        found[x[fits]] = found[y[fits]] = True
    return found


def meetings(lines: DataFrame, percent: int) -> DataFrame:
    """(step, parity): the steps under which a line may have a similar one, and the line's short parity map.

    Most lines meet others by chance only, and go no further than this. Steps travel in lists, one for
    each group of them, with no more of a line than it takes to rule the others out. A step
    that many lines of a batch have comes back with no parity map: it stands for all its lines.
    """
    total = lines.agg(F.coalesce(F.sum(F.size("rarest")), F.lit(0)).alias("n")).first().n
    shift = 32 - min(max(total // GROUP_STEPS, 1).bit_length(), 20)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch.column("rarest").flatten().to_numpy().view(np.uint32)
            row = np.repeat(np.arange(batch.num_rows), batch.column("rarest").value_lengths().to_numpy())
            order = np.argsort(steps)
            steps, row = steps[order], row[order]
            sizes = batch.column("size").to_numpy()[row]
            parity = np.bitwise_xor(*(batch.column(name).to_numpy() for name in PARITY))[row]
            new = np.flatnonzero(np.append(True, steps[1:] != steps[:-1])[: len(steps)])
            lengths = np.diff(np.append(new, len(steps)))
            sizes[new[lengths > MANY]] = 0
            kept = np.repeat(lengths <= MANY, lengths)
            kept[new] = True
            steps, sizes, parity = steps[kept], sizes[kept], parity[kept]
            groups, starts = np.unique((steps >> np.uint32(shift)).astype(np.int32), return_index=True)
            ends = pa.array(np.append(starts, len(steps)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (steps.view(np.int32), sizes, parity)]
            yield pa.RecordBatch.from_arrays([pa.array(groups), *lists], ["group", "steps", "sizes", "parities"])

    def meet(group: pa.Table) -> pa.Table:
        step, size, parity = (
            group.column(name).combine_chunks().flatten().to_numpy() for name in ("steps", "sizes", "parities"))
        parity = parity.view(np.uint64)
        order = np.argsort(step.astype(np.int64) << 32 | size)
        step, size, parity = step[order], size[order].astype(np.int64), parity[order]
        many = step[size == 0]
        rest = ~np.isin(step, many)
        step, size, parity = step[rest], size[rest], parity[rest]
        found = possible(step, size, parity, percent)
        many = np.unique(many)
        return pa.table({"step": np.append(step[found], many), "parity": pa.concat_arrays(
            [pa.array(parity[found].view(np.int64)), pa.nulls(len(many), pa.int64())])})

    return lines.select("rarest", "size", *PARITY).mapInArrow(
        split, "group int, steps array<int>, sizes array<int>, parities array<long>"
    ).groupBy("group").applyInArrow(meet, "step int, parity long")


def postings(lines: DataFrame, percent: int) -> DataFrame:
    """Each line under those of its first steps where it may have a similar one, and the step's place among them."""
    met = _stored(meetings(lines, percent), "line-meetings")
    columns = ["doc_id", "line_no", "size", *PARITY]
    short = lines.withColumn("parity", F.col(PARITY[0]).bitwiseXOR(F.col(PARITY[1])))
    one = met.where("parity is not null").distinct()
    under = filter_near(short, one, ["parity"]).join(one, "parity").withColumn(
        "place", F.array_position("rarest", F.col("step")).cast("int") - 1).where("place >= 0").select("step", "place", *columns)
    many = met.where("parity is null").select("step").distinct()
    if not many.isEmpty():
        steps = lines.select(*columns, F.posexplode("rarest").alias("place", "step"))
        under = under.union(steps.join(F.broadcast(many), "step", "left_semi").select(under.columns))
    return _stored(under, "line-postings")


def _first(found: np.ndarray, most: int) -> np.ndarray:
    """Of (later, difference, earlier) in columns, the first ``most`` of each later one."""
    found = found[:, np.lexsort(found[::-1])]
    return found[:, np.arange(len(found[0])) - np.searchsorted(found[0], found[0]) < most]


def candidates(rows: dict[str, np.ndarray], percent: int, most: int) -> np.ndarray:
    """(later, difference, earlier) in columns: for each line sought for, the ``most`` likeliest earlier ones.

    ``rows`` are whole groups of lines that share a step, each in the order of places. A pair is
    left out only if sizes, the steps left from this one on, or parity maps rule the
    similarity out, or if it does not come after the last one compared (``after``). All lines
    are different sets, so two differ in one word at least, and in two if they are equally large.
    """
    new = np.append(True, (np.diff(rows["step"]) != 0) | (np.diff(rows["cell"]) != 0))
    ends = np.append(np.flatnonzero(new)[1:], len(new))[np.cumsum(new) - 1]
    size, place, doc, line = (rows[name].astype(np.int64) for name in ("size", "place", "doc_id", "line_no"))
    maps = [rows[name].view(np.uint64) for name in PARITY]
    parts, n = [np.empty((3, 0), np.int64)], 0
    one = np.arange(len(new))
    for distance in range(1, len(new)):
        one = one[one + distance < ends[one]]
        if not len(one):
            break
        x, y = one[rows["sought"][one + distance]] + distance, one[rows["sought"][one + distance]]
        both, limit = size[x] + size[y], most_apart(size[x], size[y], percent)
        # Half of what is not apart is shared, and each word apart breaks one step at most.
        fits = (2 * np.minimum(size[x] - place[x], size[y] - place[y]) >= both - 3 * limit) & (limit >= 0) & (
            (doc[x] != doc[y]) | (line[x] != line[y]))
        x, y, limit = x[fits], y[fits], limit[fits]
        apart = sum(np.bitwise_count(part[x] ^ part[y]).astype(np.int64) for part in maps)
        last, last_doc, last_line = (rows[name][x] for name in ("after", "after_doc", "after_line"))
        later = (apart > last) | ((apart == last) & ((doc[y] > last_doc) | ((doc[y] == last_doc) & (line[y] > last_line))))
        fits = (apart <= limit) & later
        parts.append(np.stack([x[fits], apart[fits], y[fits]]))
        n += len(parts[-1][0])
        if n > CANDIDATES:
            parts = [_first(np.concatenate(parts, axis=1), most)]
            n = 0
    return _first(np.concatenate(parts, axis=1), most)


def _compared(percent: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def found(table: pa.Table) -> pa.RecordBatch:
        rows = {name: table.column(name).to_numpy() for name in table.column_names}
        later, apart, earlier = candidates(rows, percent, most)
        places = [rows[name][at] for at in (later, earlier) for name in ("doc_id", "line_no")]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, places[:2]), pa.array(apart, pa.int32()), *map(pa.array, places[2:])],
            ["doc_id", "line_no", "apart", "doc", "line"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            step, cell = (table.column(name).to_numpy() for name in ("step", "cell"))
            last = np.flatnonzero((step != step[-1:]) | (cell != cell[-1:]))  # the last group may go on
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield found(table.slice(0, cut))
            held = table.slice(cut)
        if held:
            yield found(held)

    return compare


def likeliest(lines: DataFrame, percent: int, most: int) -> DataFrame:
    """(doc_id, line_no, best): for each line sought for, the ``most`` earlier lines that differ least by their maps.

    The lines under a step are compared in one task, or in one for each two slices if there are many.
    """
    # Stored, so that Spark knows how few they are and need not shuffle the lines for them.
    slices = _stored(lines.groupBy("step").count().where(F.col("count") > TILE).select(
        "step", F.ceil(F.col("count") / TILE).cast("int").alias("n")), "large-steps")
    n = F.coalesce("n", F.lit(1))
    own = F.pmod(F.xxhash64("doc_id", "line_no"), n).cast("int")
    cells = F.when(n == 1, F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.least(i, own) * n + F.greatest(i, own)))
    dealt = lines.join(slices, "step", "left").withColumn("cell", F.explode(cells)).drop("n")
    ordered = dealt.repartition("step", "cell").sortWithinPartitions("step", "cell", "doc_id", "line_no")
    found = ordered.mapInArrow(_compared(percent, most), "doc_id long, line_no int, apart int, doc long, line int")
    best = F.slice(F.array_sort(F.collect_set(F.struct("apart", "doc", "line"))), 1, most)
    return found.groupBy("doc_id", "line_no").agg(best.alias("best"))


def similar_to_earlier(lines: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(doc_id, line_no) of the distinct lines that are similar to an earlier one of them.

    One similar line is enough, so each line is compared with its likeliest candidate first. Lines not
    settled by that go on with the next 8, then 64 and so on, until one is similar or none is left.
    """
    under = postings(lines, percent)
    found, most = [], 1
    sought = under.select("*", F.lit(True).alias("sought"), F.lit(-1).alias("after"), F.lit(0).cast("long").alias("after_doc"),
                          F.lit(0).alias("after_line"))
    while True:
        best = _stored(likeliest(sought, percent, most), "line-candidates")
        later = F.struct("doc_id", "line_no").alias("later")
        pairs = best.select(later, F.explode("best").alias("x")).select("later", F.struct(
            F.col("x.doc").alias("doc_id"), F.col("x.line").alias("line_no")).alias("earlier"))
        found.append(_confirmed(pairs, texts, percent))
        last = F.element_at("best", -1)
        rest = _stored(best.where(F.size("best") == most).join(found[-1], ["doc_id", "line_no"], "left_anti").select(
            "doc_id", "line_no", last["apart"].alias("after"), last["doc"].alias("after_doc"), last["line"].alias("after_line")), "open-lines")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, found)
        most *= 8
        steps = semi_join_filtered(under, rest, ["doc_id", "line_no"]).select("step").distinct()
        marked = semi_join_filtered(under, steps, ["step"]).join(rest, ["doc_id", "line_no"], "left")
        sought = _stored(marked.withColumn("sought", F.col("after").isNotNull()).fillna(0, ["after", "after_doc", "after_line"]), "open-steps")


def similar_lines(percent: int) -> Callable[..., Column]:
    """A column function: do two lines reach the similarity on their full sets of words?"""
    @F.arrow_udf("boolean")
    def similar(ones: pa.Array, others: pa.Array) -> pa.Array:
        (values, line), (more, other) = (word_sets(b"\n".join(x.to_pylist())) for x in (ones, others))
        values, line = np.append(values, more), np.append(line, other)
        order = np.lexsort((values, line))
        values, line = values[order], line[order]
        twice = (values[1:] == values[:-1]) & (line[1:] == line[:-1])
        shared = np.bincount(line[1:][twice], minlength=len(ones))
        return pa.array(100 * shared >= percent * (np.bincount(line, minlength=len(ones)) - shared))

    return similar


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of pairs (later, earlier) of line places, the later lines that are similar to the earlier ones."""
    places = pairs.select("later.*").union(pairs.select("earlier.*")).distinct()
    lines = filter_near(texts, places, ["doc_id"]).select(
        "doc_id", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line_no", "line"))
    lines = semi_join_filtered(lines, places, ["doc_id", "line_no"]).select(
        F.struct("doc_id", "line_no").alias("place"), F.col("line").cast("binary").alias("line"))
    ones, others = (lines.withColumnsRenamed({"place": side, "line": f"{side}_line"}) for side in ("later", "earlier"))
    both = pairs.join(ones, "later").join(others, "earlier")
    found = both.where(similar_lines(percent)("later_line", "earlier_line"))
    return _stored(found.select("later.*").distinct(), "similar-lines")


def repeated_lines(texts: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, line_no) of every line that repeats an earlier one, in the order of doc_id and line number.

    Lines are compared as sets of lower-cased words, ordered from rare to common. A
    step is a word with the next one of its line. Between two sets of sizes a and b that
    share s words, each of the a + b - 2s others breaks one step at most, so 3s - a - b
    steps are shared: for a Jaccard similarity of ``percent`` / 100 (over 50) at least
    2 * ``percent`` - 100 hundredths of either line's steps. Hence one is among the first
    steps of both, and lines meet under those only. Single words would bring together
    far more lines that are not similar, and more of them the larger the input.

    Equal sets need no steps: they have the same key, and lines too short to be similar to
    any other set are compared by it alone.
    """
    if not 50 < percent <= 100:
        raise ValueError("the similarity must be over 50 percent, and 100 at most")
    counts = texts.sparkSession.sparkContext.broadcast(word_counts(texts))
    lines = _stored(distinct_lines(texts, counts, percent), "distinct-lines")

    similar = similar_to_earlier(lines, texts, percent)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [found.doc_ids, pa.array(found.line_nos, pa.int32()), pa.array(found.keys())], ["doc_id", "line_no", "key"])

    removed = _stored(lines.select("key", "n", "doc_id", "line_no").join(
        similar.withColumn("similar", F.lit(True)), ["doc_id", "line_no"], "left"
    ).where("n > 1 or similar").select(
        "key", F.struct("doc_id", "line_no").alias("first"), F.coalesce("similar", F.lit(False)).alias("similar")), "repeated-sets")
    places = texts.mapInArrow(keys, "doc_id long, line_no int, key long")
    repeats = F.col("similar") | (F.struct("doc_id", "line_no") > F.col("first"))
    return filter_near(places, removed, ["key"]).join(removed, "key").where(repeats).select("doc_id", "line_no")


def deduplicate_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without lines that repeat an earlier line, and ``n_removed``, the number of lines taken out.

    The first of all similar lines stays, in the order of doc_id and line number; a
    line goes if any earlier line, removed or not, is similar, however short it is.
    Lines without words stay. A document left without any word is dropped if
    lines were taken out of it; empty and null texts are returned as they are, and
    so are rows without a doc_id. Rows that share a doc_id lose the same line numbers.
    ``n_chars`` is counted anew where the documents have it; other columns pass through.
    """
    texts = documents.where("doc_id is not null").select("doc_id", text_bytes())
    gone = _stored(repeated_lines(texts, percent).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")), "gone-lines")
    names = documents.columns
    held = documents.select(F.col("doc_id").alias("id"), F.struct(*names).alias("row"))
    joined = held.join(gone.withColumnRenamed("doc_id", "id"), "id", "left")
    old = F.col("row")["text"]
    rest = F.filter(F.split(old, "\n"), lambda line, i: ~F.array_contains("gone", i))
    new = joined.select("row", F.when(F.col("gone").isNull(), old).otherwise(F.array_join(rest, "\n")).alias("new"),
                        F.coalesce(F.size("gone"), F.lit(0)).alias("n_gone"))
    kept = new.where((F.col("n_gone") <= 0) | F.col("new").rlike(r"[^\x20\x09-\x0D]"))
    fresh = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    columns = [fresh.get(name, F.col("row")[name]).alias(name) for name in names]
    return kept.select(*columns, F.greatest("n_gone", F.lit(0)).alias("n_removed"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` without repeated lines."""
    return deduplicate_lines(read_table(spark, folder, "documents"))
