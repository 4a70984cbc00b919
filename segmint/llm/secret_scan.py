"""Find credentials in texts by pattern and by entropy, with column expressions only.

Known forms (assignments to password-like names, access keys, long hexadecimal
strings) are found by pattern.  Other candidate strings are slid over with a
window whose Shannon entropy is updated from the counts of the letter that
enters and the letter that leaves; what is random enough for its class of
characters is reported unless an allow-list explains it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NAME = r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
VALUE = r"[A-Za-z0-9+/_.=-]"
ASSIGN = NAME + f"({VALUE}+)"
#: A text without this has no assignment with a value of six characters.
ASSIGN_HINT = NAME + f"{VALUE}{{6}}"
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"

WINDOW = 20
#: Least entropy in bits per character, by class: pattern of the whole candidate and threshold.
CLASSES = ((r"^[0-9a-fA-F]+$", 2.8), (r"^[A-Za-z0-9]+$", 3.5), (r"", 3.7))
#: Random-looking strings that are no secrets: plain words and paths of words, numbers, UUIDs, samples.
ALLOWED = (
    r"^[A-Za-z/_-]+$",
    r"^[0-9/_-]+$",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"(?i)example|sample|dummy|placeholder",
)
KINDS = ("assign", "access", "hex", "entropy")


def _matches(text: Column, pattern: str, hint: str, kind: str, value: int = 0) -> Column:
    """All leftmost non-overlapping matches as an array of (start, order, end, kind, value), in code points.

    ``value`` is the group whose text is kept.  Texts without ``hint`` are not searched further.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value)) if value else found
    parts = F.arrays_zip(between.alias("gap"), found.alias("found"), values.alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["found"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value")
        )
        return F.struct(end.alias("at"), F.when(part["found"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(hint), spans).otherwise(empty)


def window_entropy(text: Column, width: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``width`` characters in a row.

    The sum of n * log2(n) over the counts n of the window changes only by the
    character that enters and the one that leaves.
    """

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def count(letters: Column, letter: Column) -> Column:
        return F.size(F.filter(letters, lambda x: x == letter))

    def step(state: Column, letter: Column) -> Column:
        """``letter`` enters; once the window is full, its oldest letter leaves."""
        last, full = state["last"], F.size(state["last"]) == width
        kept = F.when(full, F.slice(last, 2, width)).otherwise(last)
        gone, entering = count(last, F.get(last, F.lit(0))), count(kept, letter)
        total = state["sum"] + F.when(full, weight(gone - 1) - weight(gone)).otherwise(0.0) + weight(entering + 1) - weight(entering)
        entropy = F.when(F.size(kept) == width - 1, F.lit(math.log2(width)) - total / width).otherwise(0.0)
        return F.struct(F.concat(kept, F.array(letter)).alias("last"), total.alias("sum"), F.greatest(state["best"], entropy).alias("best"))

    start = F.struct(F.array().cast("array<string>").alias("last"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.aggregate(F.split(text, ""), start, step, lambda s: s["best"])


def _random(value: Column) -> Column:
    """True for strings that are random enough for their characters and not on the allow-list."""
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(value.rlike(pattern), bits).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when(allowed, False).otherwise(window_entropy(value) >= least)


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def with_secrets(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of every row (all by default) and ``secrets``, its sorted array of spans.

    A span has start and end (code points, end exclusive), kind and value.
    Strings found by entropy are reported where no known form overlaps them.
    Null and empty texts have no spans.  A column called secrets is replaced.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() != "secrets"]
    text = F.coalesce(F.col(text_column), F.lit(""))
    assign = F.filter(_matches(text, ASSIGN, ASSIGN_HINT, "assign", 2), lambda s: F.char_length(s["value"]) >= 6)
    known = F.concat(assign, _matches(text, ACCESS, ACCESS, "access"), _matches(text, HEX, HEX, "hex"))
    found = docs.select(*names, known.alias("_known"), _matches(text, CANDIDATE, CANDIDATE, "entropy").alias("_more"))
    more = F.filter(
        "_more", lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & _random(s["value"])
    )
    return found.select(*names, F.sort_array(F.concat("_known", more)).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    found = with_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans")
    )
