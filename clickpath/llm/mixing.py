"""Mixes sources to target weights by a low-discrepancy schedule of equal-token blocks.

Each source's documents are shuffled by hash into one stream of words and cut into equal blocks.
Slots of the mix get evenly spread points, which the cumulative targets map to sources; the n-th
slot of a source takes its n-th block, starting over when the source is used up. Read by slot, the
blocks are the mix.

Null and empty texts give the mix nothing; an empty table gives an empty mix. Equal rows count as one
long text. Ties in the shuffle are settled by a hash of the row, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.joins import join_counted
from clickpath.runtime import materialize
from clickpath.sources.tables import read_table

BLOCK_WORDS = 1024
MOST_REPEATS = 3
# 2^31 divided by the golden ratio, made odd: its multiples modulo 2^31 spread evenly.
GOLDEN_STEP, PERIOD = 1327217885, 1 << 31
SPACE, WORD = r"[\x20\x09-\x0D]*", r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)``: words that each source gives to the mix.

    Sources, named by ``source_key`` and in its order, weigh 1, 2, 3, 1, ... and share all words. A target
    stops at ``most_repeats`` times its source's size; what is over goes to the others by weight.
    Takes one row per source, which is all that a single task ever holds.
    """
    everything = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("weight", (F.row_number().over(Window.orderBy("source")) - 1) % 3 + 1)
    limit = most_repeats * F.col("source_size")
    before = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    # With the k lowest limits reached, the rest share what is left; the true level is the highest such.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _running(rows: DataFrame, keys: list[str], chunk: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over earlier rows of the same ``keys``; no task holds more than a chunk."""
    over = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy(*keys, chunk).agg(F.sum(value).alias("chunk_sum"))
            .withColumn("chunk_start", F.coalesce(F.sum("chunk_sum").over(over), F.lit(0))).drop("chunk_sum"))
    inside = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(sums, [*keys, chunk])
            .withColumn(name, F.col("chunk_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("chunk_start"))


def _block_of(place: str) -> Column:
    """The block that holds a word of a source, by whole numbers that stay below the source's size."""
    return F.expr(f"CASE WHEN {place} < longer * (block_size + 1) THEN ({place}) div (block_size + 1) "
                  f"ELSE longer + ({place} - longer * (block_size + 1)) div block_size END")


def mix_schedule(sizes: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """``(targets, pieces)`` for rows ``(row, source, size)``.

    ``pieces`` has a row per slot and document part: ``(slot, source, row, place, skip, words)``. The part
    holds ``words`` words after the row's first ``skip``; ``place`` orders the parts of a slot. Each
    source's words add up to its target to within one word.
    """
    session = sizes.sparkSession
    targets = materialize(
        source_targets(sizes)
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("words", F.round("target").cast("long"))
        # Blocks differ by one word at most: the first ``longer`` ones have one more than the others.
        .withColumn("block_size", F.expr("source_size div nullif(blocks, 0)")).withColumn("longer", F.expr("source_size % nullif(blocks, 0)"))
        .withColumn("rest", F.expr("words % nullif(source_size, 0)"))
        .withColumn("slots", F.coalesce(F.expr("words div nullif(source_size, 0)") * F.col("blocks")
                                        + F.when(F.col("rest") > 0, _block_of("rest - 1") + 1).otherwise(0), F.lit(0))))
    n_rows, n_slots = sizes.count(), targets.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]

    # The shuffled stream of each source; a chunk is a range of hashes with about a thousand documents.
    shuffled = (sizes.where("size > 0").withColumn("place", F.pmod(F.xxhash64("row", F.lit(5)), F.lit(PERIOD)))
                .withColumn("chunk", F.floor(F.col("place") * (n_rows // 1024 + 1) / PERIOD)))
    streamed = _running(shuffled, ["source"], "chunk", [F.col("place"), F.col("row")], F.col("size"), "start")

    # Even points over the slots; cells of the unit interval join them to their source's stretch.
    every = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, 0)
    cells = n_slots // 1024 + 1
    stretch = (targets.where("slots > 0").withColumn("upper", F.sum("slots").over(every) / max(n_slots, 1))
               .withColumn("lower", F.col("upper") - F.col("slots") / max(n_slots, 1))
               .select("source", "lower", "upper", F.explode(F.sequence(
                   F.greatest(F.floor(F.col("lower") * cells) - 1, F.lit(0)), F.floor(F.col("upper") * cells) + 1)).alias("cell")))
    slots = (session.range(n_slots).withColumnRenamed("id", "slot")
             .withColumn("point", (F.col("slot") % PERIOD) * GOLDEN_STEP % PERIOD / PERIOD)
             .withColumn("cell", F.floor(F.col("point") * cells)))
    drawn = (slots.join(stretch, "cell").where("point >= lower and point < upper")
             .select("slot", "source", F.floor(F.col("slot") / 1024).alias("chunk")))
    ranked = materialize(_running(drawn, ["source"], "chunk", [F.col("slot")], F.lit(1), "nth").select("slot", "source", "nth"))
    # Rounding leaves a source a few slots short or over: missing ones are appended, others dropped.
    drawn_slots = ranked.groupBy("source").agg(F.count("*").alias("drawn"))
    missing = (targets.join(drawn_slots, "source", "left")
               .select("source", "slots", F.coalesce("drawn", F.lit(0)).alias("drawn")).where("slots > drawn")
               .select("source", F.explode(F.sequence(F.col("drawn"), F.col("slots") - 1)).alias("nth"))
               .select((F.lit(n_slots) + F.col("nth")).alias("slot"), "source", "nth"))
    chosen = ranked.unionByName(missing).join(targets, "source")
    start_of = lambda block: block * F.col("block_size") + F.least(block, F.col("longer"))
    taken = (chosen.where("nth < slots")
             .select("slot", "source", "source_size", "block_size", "longer", "words", (F.col("nth") % F.col("blocks")).alias("block"),
                     F.expr("nth div blocks").alias("pass"))
             .withColumn("from", start_of(F.col("block"))).withColumn("left", F.col("words") - F.col("pass") * F.col("source_size"))
             .withColumn("to", F.least(start_of(F.col("block") + 1), "left")).where("to > from")
             .select("slot", "source", "block", "from", "to"))

    parts = (streamed.join(targets.select("source", "block_size", "longer"), "source")
             .select("row", "source", "start", (F.col("start") + F.col("size")).alias("end"),
                     F.explode(F.sequence(_block_of("start"), _block_of("start + size - 1"))).alias("block")))
    pieces = (parts.join(taken, ["source", "block"])
              .withColumn("place", F.greatest("start", "from"))
              .withColumn("words", F.least("end", "to") - F.col("place")).where("words > 0")
              .select("slot", "source", "row", "place", (F.col("place") - F.col("start")).alias("skip"), "words"))
    return targets.select("source", "source_size", "target"), pieces


def source_key(source: Column) -> Column:
    """A key that keeps code point order, with null as a source of its own at the end."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("~"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, source, size)``: one entry per row, sized in words (null text: 0), with the source's key."""
    return docs.select(
        F.xxhash64("doc_id", "text", "source").alias("row"), F.col("doc_id"), source_key(F.col("source")).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def distinct_rows(sizes: DataFrame) -> DataFrame:
    """``(row, source, size, copies)``: equal rows as one, with the words of all of them."""
    return sizes.groupBy("row").agg(F.any_value("source").alias("source"), F.sum("size").alias("size"), F.count("*").alias("copies"))


def split_words(text: Column) -> Column:
    """The words of ``text``, each with the white space before it."""
    return F.regexp_extract_all(text, F.lit(SPACE + WORD), F.lit(0))


def mixed_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(slot, source, text)``: the mix itself, a block of about ``block_words`` words for each slot.

    A block joins parts of its source's shuffled documents, with an empty line between documents.
    """
    once = materialize(distinct_rows(document_sizes(docs)))
    _, pieces = mix_schedule(once, block_words)
    # Texts are cut into sections first, so that a very long one is not split again for every block.
    width = F.lit(block_words)
    sections = F.transform(F.array(split_words(F.col("text"))), lambda words: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(words) - 1) / width).cast("int")),
        lambda n: F.slice(words, n * width + 1, width)))[0]
    held = (docs.select(F.xxhash64("doc_id", "text", "source").alias("row"), "text").where(F.col("text").rlike(WORD))
            .dropDuplicates(["row"]).select("row", F.posexplode(sections).alias("section", "held")))
    # A part of a row that has copies may run over several of them.
    parts = materialize(pieces.join(once.select("row", F.expr("size div copies").alias("length")), "row")
             .withColumn("copy", F.explode(F.sequence(F.expr("skip div length"), F.expr("(skip + words - 1) div length"))))
             .withColumn("from", F.greatest(F.expr("skip - copy * length"), F.lit(0)))
             .withColumn("to", F.least(F.expr("skip + words - copy * length"), "length"))
             .withColumn("section", F.explode(F.sequence(F.floor(F.col("from") / width).cast("int"),
                                                         F.floor((F.col("to") - 1) / width).cast("int")))))
    begin = F.greatest(F.col("from") - F.col("section") * width, F.lit(0)).cast("int")
    end = F.least(F.col("to") - F.col("section") * width, width).cast("int")
    text = F.concat(F.when(F.col("section") == F.floor(F.col("from") / width), "\n\n").otherwise(""),
                    F.array_join(F.slice("held", begin + 1, end - begin), ""))
    held = materialize(held.join(parts.groupBy("row", "section").agg(F.count("*").alias("n")), ["row", "section"]))
    return (join_counted(parts, held, ["row", "section"])
            .groupBy("slot", "source").agg(F.array_sort(F.collect_list(F.struct("place", "copy", "section", text.alias("text")))).alias("parts"))
            .select("slot", F.when(F.col("source") != "~", F.substring("source", 2, 1 << 30)).alias("source"),
                    F.substring(F.array_join("parts.text", ""), 3, (1 << 31) - 1).alias("text")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how many of each document's words the mix takes.

    Equal rows are mixed as one text and share its words evenly.
    """
    sizes = materialize(document_sizes(docs))
    once = distinct_rows(sizes)
    targets, pieces = mix_schedule(once)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("row_taken"))
    copies = once.where("copies > 1").select("row", "copies")
    return (sizes.join(taken, "row", "left").join(copies, "row", "left").join(targets, "source")
            .select("row", "doc_id", "size", "source_size", "target",
                    F.floor(F.coalesce("row_taken", F.lit(0)) / F.coalesce("copies", F.lit(1))).cast("long").alias("taken")))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all documents takes from each."""
    return mixed_documents(read_table(spark, root, "documents")).drop("row")


def draw_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each document as often as it was taken whole, then the part taken besides.

    Only documents at which a source's target ends have such a part, cut to its words. Rows keep all
    their columns, whatever their names.
    """
    drawn = (mixed_documents(docs).where("taken > 0").groupBy(F.col("row").alias("drawn_row"))
             .agg(F.any_value("size").alias("size"), F.any_value("taken").alias("taken"))
             .select("drawn_row", F.expr("explode(sequence(0, (taken - 1) div size))").alias("nth"), "size", "taken")
             .select("drawn_row", F.least("size", F.expr("taken - nth * size")).cast("int").alias("words"), "size"))
    keyed = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text", "source").alias("drawn_row"))
    text = F.col("document.text")
    part = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(split_words(text), 1, F.col("words")), "")).otherwise(text)
    return keyed.join(drawn, "drawn_row").select(F.col("document").withField("text", part).alias("document")).select("document.*")
