"""Lines whose template recurs across documents, found by a parse tree of fixed depth.

A line's words lead it down the tree: first their number, then the leading ones.  A word with a digit counts as a variable
field if at least half of the line's words have none; other lines, such as rows of figures, only recur as they are.
A leaf so holds lines of one shape.  The rest of the line is kept as a few segment hashes.  Lines
of a leaf that agree in most of the segments that hold words differ only in further variable fields and share a
template.  Every choice of so many segments is a key, so lines with a common template meet without being compared.

A template with lines in more than one document is recurring.  A line stays where no document with a smaller doc_id
has a line of one of its templates, and is dropped elsewhere.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.llm.shared import small, stored

SPACES = r"[ \t\x0B\f\r]+"
LAST = (1 << 63) - 1


def _parsed(docs: DataFrame, depth: int, segments: int, least_words: int) -> DataFrame:
    """A row for each line with ``least_words`` words: document, line number, leaf, segment hashes, how many hold words, and a hash of the line."""
    lines = docs.select("doc", "copy", F.posexplode(F.split("text", "\n")).alias("line", "s"))
    words = F.array_remove(F.split("s", SPACES), "")
    lines = lines.select("doc", "copy", "line", words.alias("w"), F.col("s").rlike("[0-9]").alias("digits")).where(F.size("w") >= least_words)
    plain = F.transform("w", lambda x: F.xxhash64(x))
    fields = F.transform("w", lambda x: F.when(x.rlike("[0-9]"), F.lit(0).cast("long")).otherwise(F.xxhash64(x)))
    constant = F.size(F.array_remove("fields", F.lit(0).cast("long")))
    lines = lines.select("doc", "copy", "line", plain.alias("w"), F.when(F.col("digits"), fields).alias("fields"))
    lines = lines.select("doc", "copy", "line", F.when(2 * constant >= F.size("w"), F.col("fields")).otherwise(F.col("w")).alias("w"))
    rest = F.greatest(F.size("w") - depth, F.lit(0))

    def segment(k: int) -> Column:
        begin, end = F.floor(rest * k / segments).cast("int"), F.floor(rest * (k + 1) / segments).cast("int")
        return F.xxhash64(F.slice("w", begin + depth + 1, end - begin))

    lines = lines.select("doc", "copy", "line", F.xxhash64(F.size("w"), F.slice("w", 1, depth)).alias("leaf"),
                         F.array(*(segment(k) for k in range(segments))).alias("rest"), F.least(rest, F.lit(segments)).cast("byte").alias("held"))
    return lines.withColumn("own", F.xxhash64("leaf", "rest"))


def _templates(segments: int, agree: int) -> Column:
    """The keys of a line's templates: one for each choice of segments that are enough for agreement."""
    keys = F.array().cast("array<bigint>")
    for held in range(1, segments + 1):
        there = [k for k in range(segments) if held * (k + 1) // segments > held * k // segments]  # the others are empty
        enough = -(-agree * held // segments)
        if enough < held:  # else only equal lines agree
            chosen = [F.xxhash64("leaf", F.lit(i), *(F.col("rest")[k] for k in c)) for i, c in enumerate(combinations(there, enough))]
            keys = F.when(F.col("held") == held, F.array(*chosen)).otherwise(keys)
    return keys


def drop_recurring_lines(docs: DataFrame, *, depth: int = 4, segments: int = 8, agree: int = 6, least_words: int = 3) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines whose template an earlier document has, plus n_dropped_lines.

    ``depth`` leading words lead to a leaf, and ``agree`` of ``segments`` equal segments make one template; of a line
    with fewer words behind the leading ones, the same share of those.  Lines with fewer than ``least_words`` words are never dropped, nor are lines that recur only inside one document.  A null text
    stays null; a null doc_id counts as the largest; repeated rows are one document and get equal results.  A text of
    which nothing is left becomes empty.  All other columns stay as they are, but an earlier n_dropped_lines is replaced.
    """
    keyed = docs.withColumns({"__doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)), "__copy": F.xxhash64(F.col("text").cast("string"))})
    texts = keyed.select(F.col("__doc").alias("doc"), F.col("__copy").alias("copy"), F.col("text").cast("string").alias("text"))
    lines = stored(_parsed(texts, depth, segments, least_words), "lines")
    own = stored(lines.groupBy("leaf", "own").agg(F.first("rest").alias("rest"), F.first("held").alias("held"), F.min("doc").alias("lo"), F.max("doc").alias("hi")), "templates")
    # only leaves with several kinds of lines have anything to join
    several = own.groupBy("leaf").agg(F.count("*").alias("kinds")).where("kinds > 1").select("leaf")
    keys = stored(own.join(several, "leaf").select("own", "lo", "hi", F.explode(_templates(segments, agree)).alias("key")), "keys")
    shared = stored(keys.groupBy("key").agg(F.min("lo").alias("first"), F.max("hi").alias("last"), F.count("*").alias("kinds")).where("kinds > 1 and first <> last").select("key", "first"), "shared")
    joined = keys.join(small(shared), "key").select("own", "first", "hi")
    recurring = joined.unionByName(own.select("own", F.col("lo").alias("first"), "hi")).where("first <> hi").groupBy("own").agg(F.min("first").alias("first"))
    later = lines.join(recurring, "own").where("doc <> first")
    # one flag a line up to the last dropped one, so that a long text is filtered in one pass
    dropped = later.groupBy("doc", "copy").agg(F.array_sort(F.collect_set("line")).alias("__gone"))
    dropped = dropped.select(F.col("doc").alias("__doc"), F.col("copy").alias("__copy"), "__gone")
    out = keyed.join(dropped, ["__doc", "__copy"], "left")
    gone = F.col("__gone")
    out = out.withColumn("text", F.when(gone.isNull(), F.col("text")).otherwise(_without(F.col("text"), gone)))
    return out.withColumn("n_dropped_lines", F.coalesce(F.size(gone), F.lit(0)).cast("long")).select(
        *(f"`{c}`" for c in docs.columns if c != "n_dropped_lines"), "n_dropped_lines")


def _without(text: Column, gone: Column) -> Column:
    """The text without the lines whose numbers are in ``gone``, which is sorted: the runs of lines between them."""
    lines = F.split(text, "\n")
    after = F.transform(gone, lambda x, k: F.slice(lines, x + 2, F.coalesce(F.get(gone, k + 1), F.size(lines)) - x - 1))
    return F.array_join(F.concat(F.slice(lines, 1, gone[0]), F.flatten(after)), "\n")
