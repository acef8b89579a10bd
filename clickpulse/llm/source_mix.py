"""Mix document sources to target weights, in fixed-length blocks drawn into output shards.

The words of each source lie one after another and are packed into blocks of fixed length. Every
output shard draws, slot by slot, which source fills it, so its source counts are multinomial. The
slots a source gets are numbered through all shards, and a pseudorandom permutation of the source's
blocks, a new one for each pass over them, maps the number to a block. Joining blocks by index gives
the mixed text. What chance leaves over or short of a source's target is settled at the end, so every
source gives exactly its target, and no block is used more often than one pass above any other.

Only column expressions, joins and aggregates are used. Nothing is held per source: slots, blocks
and running totals are spread over tasks whatever share of the words one source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import text_keys
from clickpulse.llm.prefix_sums import running_total

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
SEED = 11
# Steps of the permutation, and cells that the drawing range is cut into to find a slot's source.
_STEPS = 24
_CELLS = 16_384


def _div(a, b) -> Column:
    return F.call_function("div", a, b)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``(source_no, source, source_size, target)`` of ``(source, size)`` rows.

    Sources take the weights in turn, ordered by code point with null last, and share all words by
    them. A target stops at ``most_repeats`` times its source's size; the excess is shared again by
    weight among the others until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = running_total(sources, order, F.lit(1), "source_no").withColumn("weight", turn).checkpoint()
    cap = F.col("source_size") * most_repeats
    share = 0.0
    while True:
        # Sources whose share by weight reaches their cap stay there; the rest share what remains.
        capped = cap <= F.col("weight") * share
        full, total, weight = sources.agg(
            F.sum(F.when(capped, cap)), F.sum("source_size"), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        now = ((total or 0) - (full or 0)) / weight if weight else share
        if now <= share:
            break
        share = now
    return sources.select("source_no", "source", "source_size", F.least(cap.cast("double"), F.col("weight") * share).alias("target"))


def _shuffled(index: Column, count: Column, salt: Column) -> Column:
    """A pseudorandom permutation of ``0 .. count-1``.

    Each step pairs every index with its mirror around a pseudorandom centre and swaps the pair or
    not by one hashed bit that both share, which is a permutation for any ``count``.
    """

    def step(x, i):
        mirror = F.pmod(F.pmod(F.xxhash64(i, salt), count) - x, count)
        return F.when(F.xxhash64(i, salt, F.greatest(x, mirror)).bitwiseAND(F.lit(1)) == 1, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), index, step)


def draw_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> DataFrame:
    """``(shard, source_no, pass, block, words)``: what fills each slot of the output shards.

    ``words`` is the block's length, less where the source's target ends inside its last block.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = F.round("target").cast("long")
    sources = (
        sources.where("source_size > 0")
        .withColumns({"blocks": blocks, "wanted": wanted})
        .withColumn("slots", _div("wanted", F.col("source_size")) * F.col("blocks") + F.ceil(F.col("wanted") % F.col("source_size") / block_words))
        .where("slots > 0")
    )
    sources = running_total(sources, [F.col("source_no")], F.col("slots"), "from").checkpoint()
    total = sources.agg(F.sum("slots")).first()[0] or 0
    shards, cell = max(1, -(-total // shard_slots)), max(1, -(-total // _CELLS))

    # Every slot draws a number below the total; the source whose range holds it fills the slot.
    spark = sources.sparkSession
    drawn = spark.range(total).select(
        _div("id", F.lit(shard_slots)).alias("shard"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, total))).alias("draw")
    )
    until = F.col("from") + F.col("slots")
    ranges = sources.select(
        "source_no", "from", until.alias("until"), F.explode(F.sequence(_div("from", F.lit(cell)), _div(until - 1, F.lit(cell)))).alias("cell")
    )
    hit = (F.col("draw") >= F.col("from")) & (F.col("draw") < F.col("until"))
    counts = drawn.withColumn("cell", _div("draw", F.lit(cell))).join(ranges, "cell").where(hit).groupBy("shard", "source_no").count()

    # Number the slots of each source through all shards.
    numbered = running_total(counts, [F.col("source_no"), F.col("shard")], F.col("count"), "before").checkpoint()
    of_source = numbered.groupBy("source_no").agg(F.min("before").alias("first"), F.sum("count").alias("drawn"))
    sources = sources.join(of_source, "source_no", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
    about = sources.select("source_no", "source_size", "blocks", "wanted", "slots", "first", "drawn")
    within = numbered.join(about, "source_no").withColumn("start", F.col("before") - F.col("first"))
    within = within.withColumn("stop", F.least(F.col("start") + F.col("count"), F.col("slots"))).where("start < stop")
    fields = ["source_no", "source_size", "blocks", "wanted"]
    # Few rows that become many: spread them first.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    within = within.repartition(tasks, "shard", "source_no")
    filled = within.select("shard", *fields, F.explode(F.sequence("start", F.col("stop") - 1)).alias("slot"))
    # Slots that a source still lacks go to shards by hash; they are as many as others drew too many.
    lacking = about.where("drawn < slots").select(*fields, F.explode(F.sequence("drawn", F.col("slots") - 1)).alias("slot"))
    lacking = lacking.select(F.pmod(F.xxhash64("source_no", "slot", F.lit(seed)), F.lit(shards)).alias("shard"), *fields, "slot")

    turn, place = _div("slot", F.col("blocks")), F.col("slot") % F.col("blocks")
    slots = filled.unionByName(lacking).withColumns({"pass": turn, "place": place})
    # The short last block closes each pass, so what a pass has taken so far follows from the place.
    whole = F.col("blocks") - 1
    block = F.when(F.col("place") == whole, whole).otherwise(_shuffled(F.col("place"), whole, F.xxhash64("source_no", "pass", F.lit(seed))))
    taken = F.col("pass") * F.col("source_size") + F.col("place") * block_words
    left_in_pass = F.col("source_size") - F.col("place") * block_words
    words = F.least(F.lit(block_words), left_in_pass, F.col("wanted") - taken)
    return slots.select("shard", "source_no", "pass", block.alias("block"), words.alias("words"))


def mix_ranges(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_words: int = BLOCK_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Where every document lies in its source, and the word ranges the mix takes of it.

    The first table has ``_id, _content, size, source_no, source_size, target, start`` per row of
    ``docs``; the second adds ``shard, pass, word_from, word_to`` per range. A null text has no words.
    Rows that repeat an id and text are separate documents.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = docs.select(
        *(column.alias(name) for name, column in text_keys.key_columns(id_col, text_col).items()),
        F.col(source_col).cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
    ).checkpoint()
    sources = source_targets(sized).checkpoint()
    numbered = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop("source")
    order = [F.col(c) for c in ("source_no", "_id", "_content", "size")]
    laid = running_total(numbered, order, F.col("size"), "before")
    # All words of the sources before this one.
    starts = running_total(sources, [F.col("source_no")], F.col("source_size"), "source_start").select("source_no", "source_start")
    laid = laid.join(starts, "source_no").withColumn("start", F.col("before") - F.col("source_start")).drop("before", "source_start").checkpoint()

    last = F.col("start") + F.col("size") - 1
    pieces = laid.where("size > 0").withColumn("block", F.explode(F.sequence(_div("start", F.lit(block_words)), _div(last, F.lit(block_words)))))
    offset = F.col("block") * block_words
    ranges = (
        pieces.join(draw_slots(sources, block_words), ["source_no", "block"])
        .withColumn("word_from", F.greatest(offset - F.col("start"), F.lit(0)))
        .withColumn("word_to", F.least(offset + F.col("words") - F.col("start"), F.col("size")))
        .where("word_from < word_to")
        .drop("block", "words")
    )
    return laid, ranges


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: one row for each pass over a source that takes words of the document.

    A document taken whole keeps its text as it is; of one taken in part, the words taken are joined
    by single spaces. All other columns are kept. Documents without words give no row.
    """
    _, ranges = mix_ranges(docs, id_col, text_col, source_col)
    passes = ranges.groupBy(*text_keys.KEYS, "size", "start", "pass").agg(
        F.sort_array(F.collect_list(F.struct("word_from", "word_to"))).alias("_ranges"),
        F.sum(F.col("word_to") - F.col("word_from")).alias("_taken"),
    )
    text = F.col("row")[text_col].cast("string")
    rows = text_keys.keyed_rows(docs, id_col, text_col)
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    part = F.transform(
        F.array(F.struct(words.alias("words"), F.col("_ranges").alias("ranges"))),
        lambda v: F.array_join(
            F.transform(v["ranges"], lambda r: F.array_join(F.slice(v["words"], (r["word_from"] + 1).cast("int"), (r["word_to"] - r["word_from"]).cast("int")), " ")),
            " ",
        ),
    )[0]
    taken = F.when(F.col("_taken") == F.col("size"), text).otherwise(part)
    # Repeated rows have a place each in their source, and one of them stands for the text of all.
    joined = rows.dropDuplicates(text_keys.KEYS).join(passes.drop("start", "pass"), text_keys.KEYS)
    return joined.select(F.col("row").withField(text_col, taken).alias("row")).select("row.*")
