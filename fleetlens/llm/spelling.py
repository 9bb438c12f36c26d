"""Group the spelling variants of words that differ by one letter.

Words that can be near share the first or the second half of their letters, so
they meet in groups by such halves.  A group that holds too many words is
divided again by half of the letters that may still differ, until it is small;
no word or pair is left out.  Within a group every position and letter has a
bitset of the words that hold it there.  One pass over a word's letters then
compares it with all others at once: one set follows the words without an
error so far, and one for each kind of edit those with a single error.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved

LEAST_LETTERS = 7
GROUP_WORDS = 16_384
_FLUSH_WORDS = 500_000
_GROUP = ["shorter", "skip", "tail", "unlike", "head_text", "tail_text"]


def letter_runs(least_letters: int = LEAST_LETTERS) -> re.Pattern[str]:
    """Runs of ASCII and Latin-1 letters that are at least this long."""
    return re.compile(rf"[A-Za-zÀ-ÿ]{{{least_letters},}}")


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = 2) -> DataFrame:
    """``(word, n)``: how often the runs of at least ``least_letters`` letters occur, with A-Z lower-cased.

    Words that occur fewer than ``least_count`` times are left out.  A null text has no words.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, seen = letter_runs(least_letters), Counter()

        def flushed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(runs.findall((text or b"").lower().decode(errors="replace")))
                if len(seen) > _FLUSH_WORDS:
                    yield flushed()
        yield flushed()

    found = docs.select(F.col(text_col).cast("binary")).mapInArrow(counts, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _halved(rows: DataFrame) -> DataFrame:
    """Divide groups: a pair that differs by one letter agrees before or after the middle of what may differ.

    All words of a group agree in ``skip`` letters at the start and ``tail`` at
    the end.  Pairs that agree in ``unlike`` letters at the start belong to
    another group, so none is found twice.
    """
    open_letters = F.col("shorter") - F.col("skip") - F.col("tail")
    half = F.floor(open_letters / 2).cast("int")
    before = F.struct((F.col("skip") + half).alias("skip"), F.col("tail").alias("tail"), F.col("unlike").alias("unlike"))
    after = F.struct(F.col("skip").alias("skip"), (F.col("tail") + open_letters - half).alias("tail"), (F.col("skip") + half).alias("unlike"))
    rows = rows.select("word", "n", "shorter", F.explode(F.array(before, after)).alias("g")).select("word", "n", "shorter", "g.*")
    return rows.withColumns({
        "head_text": F.substring("word", F.lit(1), F.col("skip")),
        "tail_text": F.substring("word", F.char_length("word") - F.col("tail") + 1, F.col("tail")),
    })


def near_in_group(words: list[tuple[str, int]], shorter: int, skip: int, tail: int, unlike: int) -> Iterator[tuple[str, int, int, str]]:
    """``(word, near words, n of the best of them, the best)`` for each word of a group with near ones in it.

    ``words`` are different, have ``shorter`` letters or one more, and agree in the
    first ``skip`` and the last ``tail``.  The best is the most frequent, then the first in code-point order.
    """
    words = sorted(words, key=lambda w: (-w[1], w[0]))
    at: list[dict[str, int]] = [{} for _ in range(shorter + 2)]
    short = 0
    for k, (word, _) in enumerate(words):
        short |= (len(word) == shorter) << k
        for p in range(skip, len(word)):
            at[p][word[p]] = at[p].get(word[p], 0) | 1 << k
    everyone = (1 << len(words)) - 1
    long = everyone ^ short
    for word, _ in words:
        same, changed, longer, less, elsewhere = everyone, 0, 0, 0, 0
        for p in range(skip, len(word) - tail):
            letter = word[p]
            here = at[p].get(letter, 0)
            if len(word) == shorter:
                longer = (longer | same) & at[p + 1].get(letter, 0)
                changed = changed & here | same & ~here
            else:
                less = less & at[p - 1].get(letter, 0) | same
            same &= here
            if p + 1 == unlike:
                elsewhere = same
        near = (changed & short | (longer | same) & long if len(word) == shorter else less & short) & ~elsewhere
        if near:
            best, n = words[(near & -near).bit_length() - 1]
            yield word, near.bit_count(), n, best


def _near_words(groups: DataFrame) -> DataFrame:
    """Compare the words of each group; groups follow each other in sorted partitions."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out: list[tuple] = []

        def written() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [[]] * 4
            types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "near", "best_n", "best"])
            out.clear()
            return batch

        for (shorter, skip, tail, unlike, *_), members in groupby(rows, itemgetter(*range(len(_GROUP)))):
            words = [row[-2:] for row in members]
            if len(words) > 1:
                out.extend(near_in_group(words, shorter, skip, tail, unlike))
            if len(out) > 10_000:
                yield written()
        yield written()

    dealt = groups.select(*_GROUP, "word", "n").repartition(*_GROUP).sortWithinPartitions(*_GROUP)
    return dealt.mapInArrow(compare, "word string, near bigint, best_n bigint, best string")


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``(word, n_near, near_n, near)``: how many words differ by one letter, and the most frequent of them.

    ``words`` holds distinct (word, n).  One letter is inserted, deleted or
    replaced.  Words without near ones are left out.  Of equal counts, the word
    first in code-point order is taken.  ``group_words`` bounds what is compared in memory at once.
    """
    length = F.char_length("word")
    both = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
    ready, rest = [], both.withColumns({"skip": F.lit(0), "tail": F.lit(0), "unlike": F.lit(0)})
    while True:
        rest = _halved(rest)
        crowded = rest.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("_words"))
        # where one letter may differ, a group has no more words than there are letters and pairs of them
        crowded = saved(crowded.where((F.col("_words") > group_words) & (F.col("shorter") - F.col("skip") - F.col("tail") > 1)).drop("_words"), "crowded-groups")
        if crowded.isEmpty():
            ready.append(rest)
            break
        ready.append(rest.join(crowded, _GROUP, "left_anti").select(*rest.columns))
        rest = saved(rest.join(crowded, _GROUP, "left_semi").select(*rest.columns), "crowded-words")
    found = _near_words(ready[0])
    for groups in ready[1:]:
        found = found.unionByName(_near_words(groups))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), "best"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("b")).select("word", "n_near", (-F.col("b.n")).alias("near_n"), F.col("b.best").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each word's chain of forms, doubling the distance in every pass."""
    tops = saved(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        above = tops.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = saved(tops.join(above, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "word-roots")
        tops = longer.select("word", "root")
        if longer.where("_moved").isEmpty():
            return tops


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = 2,
                      times: int = 10, group_words: int = GROUP_WORDS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word in ``docs`` with enough letters and occurrences.

    ``form`` is the most frequent word that differs by one letter, if it is at
    least ``times`` as frequent; else it is null.  ``root`` ends the chain of forms
    and is the word itself where it has none.  Null and empty texts have no
    words, repeated rows count again, and other columns are ignored.
    """
    words = saved(word_counts(docs, text_col, least_letters, least_count), "words")
    near = near_words(words, group_words)
    usual = F.col("near_n") >= times * F.col("n")
    judged = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")), "judged-words")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
