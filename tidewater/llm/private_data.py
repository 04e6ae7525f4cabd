"""Personal data by patterns, checksums and context, in DataFrame functions only.

Patterns propose spans, validators confirm them (digit counts, number ranges,
the Luhn sum of card numbers, the mod-97 sum of bank account numbers), and words
near a span raise its score.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import count_kind, span_list, table

#: Kinds every caller can rely on, in the order of a digest. No match can start
#: inside a run of its first character class, so the look-behinds only save
#: repeated attempts; ``\G`` is the end of the match before.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
}
BASE_KINDS = ["email", "ip", "card", "phone"]
#: A cheap sign that a text may hold the kind at all.
SIGNS = {"email": r"@[A-Za-z0-9-]+\.", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}",
         "phone": r"\+[0-9]", "account": r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]"}
#: Score of a confirmed span, and of one that a word of its context supports.
SCORES = {"email": (0.9, 1.0), "ip": (0.6, 0.9), "card": (0.8, 1.0), "phone": (0.6, 0.9), "account": (0.9, 1.0)}
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|client)\b",
    "card": r"(?i)\b(?:card|credit|debit|visa|payment|pay)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|reach)\b",
    "account": r"(?i)\b(?:iban|account|bank|transfer)\b",
}
CONTEXT_CHARS = 40
#: Matches whose places are summed together.
BLOCK = 256


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(number), "(?<=.)(?=.)"), lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                         .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number (two letters, two check digits, the rest) has remainder 1."""
    plain = F.regexp_replace(account, "\\x20", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(a: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55  # A is 10
        return F.when(F.ascii(c) >= 65, (a * 100 + letter) % 97).otherwise((a * 10 + F.ascii(c) - 48) % 97)

    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), step) == 1


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, "\\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
    "card": lambda m: F.length(digits(m)).between(16, 19) & luhn(digits(m)),
    "phone": lambda m: F.length(digits(m)).between(8, 15),
    "account": lambda m: F.length(F.regexp_replace(m, "\\x20", "")).between(15, 34) & mod97(m),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sums_before(lengths: Column) -> Column:
    """For each of ``lengths``, the sum of those before it.

    They are summed in blocks, so that no long array is copied once for each entry.
    """
    def add(a: Column, n: Column) -> Column:
        return F.struct((a["sum"] + n).alias("sum"), F.concat(a["before"], F.array(a["sum"])).alias("before"))

    none = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before"))
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / BLOCK).cast("int")),
                         lambda b: F.aggregate(F.slice(lengths, b * BLOCK + 1, BLOCK), none, add))
    return let(blocks, lambda s: F.flatten(F.zip_with(
        s, F.aggregate(F.transform(s, lambda b: b["sum"]), none, add)["before"], lambda b, at: F.transform(b["before"], lambda x: x + at))))


def spans_of(kind: str, text: Column) -> Column:
    """All confirmed spans of one kind: array of kind, start, end (code points) and score.

    The text between the matches gives their places, and the words next to each.
    """
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    gaps = F.split(text, PATTERNS[kind], -1)
    matches = let(gaps, lambda g: F.arrays_zip(found.alias("text"), g.alias("before"), F.slice(g, F.lit(2), F.size(g)).alias("after")))
    matches = F.filter(matches, lambda m: m["text"].isNotNull())  # there is one gap more
    plain, supported = SCORES[kind]

    def span(m: Column, at: Column) -> Column:
        start = at + F.length(m["before"])
        near = F.concat_ws(" ", F.right(m["before"], F.lit(CONTEXT_CHARS)), F.left(m["after"], F.lit(CONTEXT_CHARS)))
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(m["text"])).alias("end"),
                        F.when(near.rlike(CONTEXT[kind]), supported).otherwise(plain).alias("score"), VALID[kind](m["text"]).alias("valid"))

    spans = let(matches, lambda ms: F.zip_with(ms, sums_before(F.transform(ms, lambda m: F.length(m["before"]) + F.length(m["text"]))), span))
    confirmed = F.transform(F.filter(spans, lambda s: s["valid"]), lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "score"))))
    return F.when(text.rlike(SIGNS[kind]), confirmed).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: kind, start, end and score of all personal data in ``text``.

    Null texts are empty; repeated rows and other columns stay, but for one named ``spans``.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("spans", F.concat(*(spans_of(kind, text) for kind in PATTERNS)))


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base kinds, all spans as text, and their scores."""
    found = find_private_data(table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "spans")
    return found.select(
        "doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(span_list(F.col("spans"), BASE_KINDS, kind_first=True), 256).alias("base_sha256"),
        span_list(F.col("spans"), list(PATTERNS), kind_first=True).alias("spans"),
        # The kinds follow each other in this order, and the spans of each are in order of their start.
        F.transform("spans", lambda s: s["score"]).alias("scores"))
