"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Jaccard similarity cannot find a short item in a long document, so the search asks how much of the
item's shingles the document contains.  Items are partitioned by their number of shingles, in
powers of two.  An item's sketch is its k smallest shingle hashes, and k follows from its
partition's size bound: a document that contains `percent` of the item misses fewer than k shingles,
so it holds at least one of the sketch.  The search therefore misses nothing, and its candidates
are verified on the full shingle sets.

Only the sketches are sent to all executors, in blocks of a fixed number of entries.  Documents are
never shuffled for the search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.llm.common import run_hash, saved, with_value
from lakehold.runtime import new_workspace

BLOCK = 1_000_000  # sketch entries that are broadcast at once, 16 bytes each


def _words(text: Column) -> Column:
    """Runs of letters, marks and digits in lower case, so punctuation and layout don't matter."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")), " ")


def _shingled(table: DataFrame, id_col: str, text_col: str, name: str, size: int) -> DataFrame:
    """(name, shingles): hashes of the distinct runs of `size` words; of all words if there are fewer."""
    texts = table.select(F.col(id_col).cast("long").alias(name), F.col(text_col).alias("text"))
    split = with_value(texts, "words", _words(F.coalesce("text", F.lit(""))))
    runs = F.expr(f"transform(sequence(1, greatest(size(words) - {size - 1}, 1)), i -> {run_hash(size)})")
    return with_value(split.where("words[0] != ''"), "shingles", F.array_distinct(runs)).select(name, "shingles")


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                 percent: int = 80) -> DataFrame:
    """Pairs of documents and the items they contain to at least `percent` / 100.

    Returns the document's id, the item's id, `n_shared` and `n_item` (shingles).  An item or document with
    fewer than `shingle_words` words has one shingle, all its words.  Texts that are null or without
    words match nothing.  Repeated rows give their pairs once; of items that repeat an id, each
    text is matched.  Rows without an id take no part.
    """
    work = new_workspace(docs.sparkSession, "contamination")
    sets = _shingled(items, item_id_col, item_text_col, "item", shingle_words).where("item IS NOT NULL").distinct()
    bound = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))
    sets = saved(sets.withColumn("sketch_size", F.floor(bound * (100 - percent) / 100).cast("int") + 1), f"{work}/items")
    sketches = saved(sets.select("item", F.explode(F.expr("slice(sort_array(shingles), 1, sketch_size)")).alias("shingle")),
                     f"{work}/sketches")

    found = _shingled(docs, id_col, text_col, "doc", shingle_words).where("doc IS NOT NULL")
    entries = found.select("doc", F.explode("shingles").alias("shingle"))
    blocks = 1 + sketches.count() // BLOCK
    one_block = [sketches.where(F.pmod(F.xxhash64("item", "shingle"), F.lit(blocks)) == k) for k in range(blocks)]
    candidates = saved(reduce(DataFrame.union, [
        entries.join(F.broadcast(b), "shingle").select("doc", "item").distinct() for b in one_block]).distinct(),
        f"{work}/candidates")

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    suspects = texts.join(candidates.select("doc").distinct(), "doc", "left_semi")
    both = (_shingled(suspects, "doc", "text", "doc", shingle_words).join(candidates, "doc")
            .join(sets.select("item", F.col("shingles").alias("of_item")), "item"))
    return (both.select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col),
                        F.size(F.array_intersect("shingles", "of_item")).alias("n_shared"),
                        F.size("of_item").alias("n_item"))
            .where(F.expr(f"100 * n_shared >= {percent} * n_item")).distinct())
