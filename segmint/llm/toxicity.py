"""Score documents for abusive language, misspelled terms included.

A lexicon of abusive words and word beginnings is learned from labelled
documents.  Its entries form a trie; every word of a text is matched by walking
the trie with a Levenshtein automaton, so a term is found with a letter changed,
left out or added.  Each find then counts by its surroundings: inside quotation
marks or next to a word of reporting it weighs less than plain abuse.
"""

from __future__ import annotations

import bisect
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.sources.workspace import written_copy

#: Different labelled texts that the lexicon is learned from, at most.
SAMPLE_DOCUMENTS = 10_000
#: Entries of the lexicon at most.
LEXICON_ENTRIES = 5_000
#: Lengths of word beginnings that can become entries.
STEM_LETTERS = (4, 5, 6, 7)
#: Shorter words and all word beginnings must match letter by letter.
FUZZY_LETTERS = 5
#: Documents that score as much or more count as toxic.
TOXIC_FROM = 0.7
#: Evidence at which a document is as likely toxic as not, where labelled texts do not tell.
EVEN_EVIDENCE = 7.0
#: One labelled text in this many is left out of the lexicon and tells how much evidence a toxic document needs.
FIT_EVERY = 5
#: Words before and after a find that its weight depends on.
WINDOW = 6
#: Uses of terms that a task collects before it hands them on, apart from those of its last text.
USES_AT_ONCE = 100_000
#: Words whose weight a task remembers before it starts anew, apart from those of its last text.
WORDS_REMEMBERED = 100_000

WORD = re.compile(r"\w+")
#: Opening and closing marks that belong together.  As most marks can be either, or an apostrophe, they open at the
#: beginning of a word and close at an end.
_MARKS = ('""', "''", "‘’", "‚‘", "“”", "„“", "„”", "«»", "»«", "‹›", "›‹")
#: Short forms that begin with an apostrophe, which then opens no quotation.
_ELIDED = r"(?!(?:em|im|er|tis|twas|til|till|cause|cuz|cos|bout|round|n|\d\ds?)\b)"


def _quotation(opening: str, closing: str) -> str:
    if opening in "«‹":  # French sets spaces inside these marks
        return rf"(?<![\w.!?]){opening}[^{opening}{closing}]*{closing}"
    elided = _ELIDED if opening == "'" else ""
    return rf"(?<!\w){opening}(?=\S){elided}(?:[^{opening}{closing}]|(?<=\w){closing}(?=\w))*(?<=\S){closing}(?!\w)"


QUOTATIONS = [re.compile(_quotation(*marks)) for marks in _MARKS]
#: Words of reporting: near them a term is more likely cited than meant.
REPORTING = frozenset("said says called calling quote quoted quotes wrote word term insult slur dit mot sagte wort dijo palabra".split())


def _shortened(word: str) -> list[str]:
    """``word`` and every word that leaving out one of its letters gives."""
    return [word, *(word[:i] + word[i + 1 :] for i in range(len(word)))]


class LexiconTrie:
    """Abusive terms as a trie that a Levenshtein automaton walks."""

    END = ""

    def __init__(self, terms: list[tuple[str, bool, float]], known: frozenset[str] = frozenset(), even: float = EVEN_EVIDENCE):
        """``terms`` are (letters, is a word beginning, weight); ``known`` are harmless words that look like terms.

        ``even`` is the evidence at which a document is as likely toxic as not.
        """
        self.root: dict = {}
        self.known = known
        self.even = even
        self.stems = {t: weight for t, stem, weight in terms if stem}
        self.words = {t: weight for t, stem, weight in terms if not stem}
        self.stem_lengths = sorted({len(t) for t in self.stems})
        fuzzy = [w for w in self.words if len(w) >= FUZZY_LETTERS]
        for word in fuzzy:
            node = self.root
            for letter in word:
                node = node.setdefault(letter, {})
            node[self.END] = word
        # One edit leaves the first or the last two letters as they are.
        self.openings = {w[:2] for w in fuzzy}
        self.closings = {w[-2:] for w in fuzzy}
        # Words one edit apart are equal once each lacks a letter or none, so only such words walk the trie.
        self.shortened = {near for w in fuzzy for near in _shortened(w)}
        self.lengths = range(min(map(len, fuzzy), default=0) - 1, max(map(len, fuzzy), default=-2) + 2)

    def weight(self, word: str) -> float:
        """The weight of a term as written, 0.8 of it for a misspelled one, 0 for any other word."""
        exact = max(self.words.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in self.stem_lengths), 0.0)
        if exact:
            return exact
        if len(word) in self.lengths and (word[:2] in self.openings or word[-2:] in self.closings) and word not in self.known:
            if not self.shortened.isdisjoint(_shortened(word)):
                return 0.8 * self.words.get(self.within_one_edit(word), 0.0)
        return 0.0

    def within_one_edit(self, word: str) -> str | None:
        """A term at most one edit from ``word``.

        The automaton's state is the row of edit distances between the path
        walked so far and every beginning of ``word``; paths without a distance
        of one or less are left.
        """
        stack = [(self.root, list(range(len(word) + 1)))]
        while stack:
            node, row = stack.pop()
            for letter, child in node.items():
                if letter == self.END:
                    if row[-1] <= 1:
                        return child
                    continue
                after = [row[0] + 1]
                for i, other in enumerate(word):
                    after.append(min(after[i] + 1, row[i + 1] + 1, row[i] + (letter != other)))
                if min(after) <= 1:
                    stack.append((child, after))
        return None


def quotations(text: str) -> list[tuple[int, int]]:
    """Begin and end of every quotation, its marks included; apostrophes inside words are none."""
    return sorted(m.span() for marks in QUOTATIONS for m in marks.finditer(text))


def _context(quoted: list[tuple[int, int]], spans: list[tuple[int, int]], words: list[str], i: int) -> float:
    """Weight of the find at word ``i``: cited terms count a quarter, reported ones half.

    A term is cited when both marks of a quotation around it are within the window.
    """
    start, end = spans[i]
    low, high = max(0, i - WINDOW), min(len(words), i + WINDOW + 1)
    earliest = spans[low - 1][1] if low else 0
    latest = spans[high][0] if high < len(words) else math.inf
    around = quoted[bisect.bisect_left(quoted, (earliest,)) : bisect.bisect_left(quoted, (start,))]
    if any(end < close <= latest for _, close in around):
        return 0.25
    return 0.5 if REPORTING.intersection(words[low:high]) else 1.0


def text_evidence(text: str | None, trie: LexiconTrie, seen: dict[str, float]) -> float:
    """Sum of the weights of all finds; ``seen`` remembers the weight of words between calls."""
    lowered = (text or "").lower()
    words = WORD.findall(lowered)
    found = set()
    for word in set(words):
        weight = seen.get(word)
        if weight is None:
            weight = seen[word] = trie.weight(word)
        if weight:
            found.add(word)
    if not found:
        return 0.0
    spans = [m.span() for m in WORD.finditer(lowered)]
    quoted = quotations(lowered)
    return sum(seen[w] * _context(quoted, spans, words, i) for i, w in enumerate(words) if w in found)


def text_score(text: str | None, trie: LexiconTrie, seen: dict[str, float]) -> float:
    """Toxicity from 0 to 1, 0 without a find; ``seen`` as in :func:`text_evidence`."""
    evidence = text_evidence(text, trie, seen)
    return 1.0 / (1.0 + math.exp(trie.even - min(evidence, 100.0))) if evidence else 0.0


def _uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every word with the word before it, every word beginning with its word: term, stem, beside, toxic.

    A use can come more than once.
    """
    columns = ["term", "stem", "beside", "toxic"]
    uses = set()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            before = 0
            for word in WORD.findall((text or "").lower()):
                own = zlib.crc32(word.encode()) & 0xFFFF
                uses.add((word, False, before, toxic))
                for n in STEM_LETTERS:
                    if len(word) > n:
                        uses.add((word[:n], True, own, toxic))
                before = own
            if len(uses) >= USES_AT_ONCE:
                yield pd.DataFrame(list(uses), columns=columns)
                uses = set()
    if uses:
        yield pd.DataFrame(list(uses), columns=columns)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", size: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``size`` different texts with their label, those with the lowest hashes: text, toxic.

    A text counts once, so a large group of copies takes one place; its label is
    that of the copy with the smallest id.  Only ids and hashes are shuffled.
    """
    texts = docs.select(F.col(id_column).alias("id"), "text", F.xxhash64("text").alias("digest"))
    marks = labels.where("toxic is not null").select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    picked = texts.select("id", "digest").join(marks, "id").groupBy("digest").agg(F.min(F.struct("id", "toxic")).alias("first"))
    picked = written_copy(picked.orderBy("digest").limit(size).select("digest", "first.*"))
    return texts.join(F.broadcast(picked), ["id", "digest"]).select("text", "toxic").distinct()


def _evidence(trie: LexiconTrie):
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, float] = {}
        for batch in batches:
            yield pd.DataFrame({"evidence": [float(text_evidence(t, trie, seen)) for t in batch["text"]], "toxic": batch["toxic"]})

    return weigh


def fitted_even(rows: list[tuple[float, int]]) -> float:
    """``even`` of a lexicon for which TOXIC_FROM best parts toxic from harmless texts; rows are (evidence, toxic).

    The share of toxic texts missed and that of harmless texts rejected weigh
    alike; the limit lies halfway between neighbouring texts, as low as it can.
    It is never above EVEN_EVIDENCE, which also holds where no toxic text has
    evidence or no harmless one is given.
    """
    toxic = np.sort([e for e, t in rows if t])
    harmless = np.sort([e for e, t in rows if not t])
    if not len(harmless) or not len(toxic) or not toxic[-1]:
        return EVEN_EVIDENCE
    steps = np.unique([0.0, *toxic, *harmless])
    limits = (steps[1:] + steps[:-1]) / 2
    errors = np.searchsorted(toxic, limits) / len(toxic) + 1 - np.searchsorted(harmless, limits) / len(harmless)
    return min(EVEN_EVIDENCE, float(limits[np.argmin(errors)]) - math.log(TOXIC_FROM / (1 - TOXIC_FROM)))


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> LexiconTrie:
    """Learn abusive terms from documents whose id has a ``toxic`` label of 0 or 1.

    A word counts once per word that stands before it, so copies of a document
    add nothing; a word beginning counts once per word that has it, so that
    "path" is no term for the sake of "pathetic" alone.  A term enters the lexicon
    when most of its uses are in toxic documents, so many that chance would
    hardly produce one such term.  Its weight is the logarithm of how much
    likelier a toxic document uses it, as far as the number of uses proves it:
    one well-proven term can decide alone.  Labelled texts that the lexicon is
    not learned from tell how much evidence makes a document toxic.  Without
    labels the lexicon is empty and every score is 0.

    Uses a sample of SAMPLE_DOCUMENTS different texts; rows with a null label are
    left out.
    """
    sample = written_copy(labelled_sample(docs, labels, id_column))
    fits = F.crc32("text") % FIT_EVERY == 0
    uses = sample.where(~F.coalesce(fits, F.lit(False))).mapInPandas(_uses, "term string, stem boolean, beside int, toxic int").distinct()
    counts = uses.groupBy("term", "stem").agg(F.sum("toxic").alias("abusive"), F.sum(1 - F.col("toxic")).alias("harmless"))
    counts = counts.persist()
    try:
        totals = counts.agg(F.sum("abusive"), F.sum("harmless"), F.count("*")).first()
        if not totals[0] or not totals[1]:
            return LexiconTrie([])
        base = totals[0] / (totals[0] + totals[1])
        least = max(3, math.ceil(math.log(totals[2] / 0.05) / -math.log(base)))
        # What the counts prove at least: toxic uses less their chance error, and three harmless uses that the sample may have missed.
        proven = F.greatest(F.col("abusive") - 1.64 * F.sqrt("abusive"), F.lit(0.5)) / (F.col("harmless") + 3)
        odds = F.greatest(F.log(proven) + math.log(totals[1] / totals[0]), F.lit(0.1))
        picked = counts.where(F.col("abusive") >= least + F.col("harmless"))
        picked = picked.select("term", "stem", odds.alias("weight"), "abusive").orderBy(F.desc("abusive"), "term").limit(LEXICON_ENTRIES)
        terms = [(r["term"], r["stem"], r["weight"]) for r in picked.collect()]
        trie = LexiconTrie(terms)
        harmless = counts.where("not stem and harmless > 0").select("term")

        def alike(batches):
            for batch in batches:
                yield batch[[trie.weight(w) > 0 for w in batch["term"]]]

        known = harmless.mapInPandas(alike, "term string").limit(LEXICON_ENTRIES).collect()
        trie = LexiconTrie(terms, frozenset(r["term"] for r in known))
        trie.even = fitted_even([tuple(r) for r in sample.where(fits).mapInPandas(_evidence(trie), "evidence double, toxic int").collect()])
        return trie
    finally:
        counts.unpersist()


def with_toxicity(docs: DataFrame, trie: LexiconTrie, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of every row (all by default) and ``toxicity``, its score from 0 to 1.

    Null and empty texts score 0.  A column called toxicity is replaced.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() != "toxicity"]

    @F.pandas_udf(T.DoubleType())
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen: dict[str, float] = {}
        for batch in texts:
            scores = []
            for text in batch:
                if len(seen) > WORDS_REMEMBERED:
                    seen.clear()
                scores.append(text_score(text, trie, seen))
            yield pd.Series(scores, dtype="float64")

    return docs.select(*names, score(F.col(text_column)).alias("toxicity"))


def held_out(id_column: str = "doc_id"):
    """True for the third of the documents that no lexicon is learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; the lexicon comes from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    trie = learn_lexicon(docs.where(~held_out()), labels)
    return with_toxicity(docs, trie, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")
    )
