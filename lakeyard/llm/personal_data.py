"""Personal data in texts, plain or disguised, with exact source positions.

Plain e-mail addresses, IPv4 addresses, payment cards and phone numbers are
found in the text as it stands. Disguised ones ("jo (at) example dot org",
look-alike letters, spelled-out digits) are found in a rewritten copy: rewriting
keeps a table of where each piece came from, so a find in the copy is reported
at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from lakeyard.llm.columns import in_slices

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅοαιυνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhlABEKMHOPCTXIJSoaiuvABEZHIKMNOPTYX"))
# Styled forms of ASCII letters, digits and marks (full width, bold, circled).
LOOKALIKES |= {c: plain for c in map(chr, (*range(0x2070, 0x2500), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)))
               if len(plain := unicodedata.normalize("NFKC", c)) == 1 and "!" <= plain <= "~"}
DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789"))
# In either case, letter by letter: ignoring case would also take letters such as the long s.
DIGIT_WORD = "(?:" + "|".join("".join(f"[{c}{c.upper()}]" for c in word) for word in DIGIT_WORDS) + ")"
DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
# A run of spaces is only entered at its start, else long runs would take quadratic time.
DISGUISES = re.compile(
    rf"(?P<lookalike>[{re.escape(''.join(LOOKALIKES))}])"
    rf"|(?P<digit>\b{DIGIT_WORD}\b(?=[\s-]+(?:{DIGIT_WORD}\b|[0-9]))|(?<=[0-9A-Za-z][ -]){DIGIT_WORD}\b)"
    rf"|(?P<plus>\b[Pp][Ll][Uu][Ss]\s+(?={DIGIT_WORD}\b|[0-9]))"
    rf"|(?P<at>(?i:(?:(?<!\s)\s+)?[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|(?<!\s)\s+at\s+(?=[a-z0-9-]+{DOT}[a-z])))"
    rf"|(?P<dot>(?i:(?<=[a-z0-9]){DOT}(?=[a-z0-9])))")

# Whether a text can hold any find at all, and any disguise. Arrow matches these
# over a whole batch in one pass, so most texts never reach the detectors. Arrow's
# \s holds ASCII spaces only, hence SPACE. Whatever is found by a digit word has
# another digit next to it, with at most marks of numbers between.
SPACE = "[" + "".join(c for c in map(chr, range(0x3001)) if c.isspace()) + "]"
MAYBE_PLAIN = r"@|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[ ().-]*[0-9]){8}"
MAYBE_DISGUISED = (rf"[{re.escape(''.join(LOOKALIKES))}]|(?i:[\[({{<]{SPACE}*(?:at|dot|@|\.){SPACE}*[\])}}>]|{SPACE}dot{SPACE})"
                   rf"|\b{DIGIT_WORD}\b[ ().-]*(?:{DIGIT_WORD}\b|[0-9])|[0-9][ ().-]*\b{DIGIT_WORD}\b")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind as an index into KINDS, end) of undisguised personal data.

    Per kind the leftmost finds that do not overlap; a find that breaks its
    kind's check (parts up to 255, digit count, check digit) is dropped."""
    spans = []
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")):
            spans.append((found.start(), 1, found.end()))
    for found in CARD.finditer(text):
        if found.end() - found.start() >= 12 and _is_card(re.sub("[ -]", "", found[0])):
            spans.append((found.start(), 2, found.end()))
    for found in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, found[0])) <= 15:
            spans.append((found.start(), 3, found.end()))
    return spans


def _is_card(digits: str) -> bool:
    """12 to 19 digits whose last one is the right Luhn check digit."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _plain_form(found: re.Match) -> str:
    if found.lastgroup == "lookalike":
        return LOOKALIKES[found[0]]
    if found.lastgroup == "digit":
        return DIGIT_WORDS[found[0].lower()]
    return {"plus": "+", "at": "@", "dot": "."}[found.lastgroup]


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Like ``plain_spans``, for what shows only once disguises are undone."""
    pieces, at, copied, source, rewritten = [], [0], 0, [(0, 0, False)], 0
    for found in DISGUISES.finditer(text):
        kept, plain = text[copied:found.start()], _plain_form(found)
        pieces += [kept, plain]
        rewritten += len(kept)
        at += [rewritten, rewritten + len(plain)]
        source += [(found.start(), found.end(), True), (found.end(), 0, False)]
        rewritten += len(plain)
        copied = found.end()
    if not pieces:
        return []

    def place(position: int, end: bool) -> int:
        """Where the rewritten character at ``position`` starts or ends in the source."""
        k = bisect_right(at, position) - 1
        start, stop, replaced = source[k]
        return (stop if end else start) if replaced else start + position - at[k] + end

    return [(place(start, False), kind, place(end - 1, True))
            for start, kind, end in plain_spans("".join(pieces) + text[copied:])]


def personal_spans(text: str | None) -> list[dict]:
    """All finds in order of start, then kind. A disguised find counts only
    where it overlaps no plain one. Null and empty texts have none."""
    if not text:
        return []
    plain = plain_spans(text)
    hidden = [(s, k, e) for s, k, e in disguised_spans(text) if all(e <= p or s >= q for p, _, q in plain)]
    return [{"kind": KINDS[k], "start": s, "end": e, "disguised": d}
            for s, k, e, d in sorted([(*x, False) for x in plain] + [(*x, True) for x in hidden])]


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType()), StructField("disguised", BooleanType())]))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                  ("disguised", pa.bool_())]))


@F.arrow_udf(SPANS)
def find_personal_data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Spans (kind, start, end, disguised) in code points, end exclusive."""
    for texts in in_slices(batches):
        yield pa.array([personal_spans(t.as_py()) if maybe else [] for t, maybe in _screened(texts)], ARROW_SPANS)


def redacted(text: str | None) -> str | None:
    """The text with each find replaced by its kind, as in ``<email>``."""
    pieces, done = [], 0
    for span in personal_spans(text):
        if span["start"] >= done:
            pieces += [text[done:span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join(pieces) + text[done:] if pieces else text


@F.arrow_udf(StringType())
def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in in_slices(batches):
        yield pa.array([redacted(t.as_py()) if maybe else t.as_py() for t, maybe in _screened(texts)], pa.string())


def _screened(texts: pa.Array):
    """Each text with whether it needs a closer look."""
    maybe = pc.or_(pc.match_substring_regex(texts, MAYBE_PLAIN), pc.match_substring_regex(texts, MAYBE_DISGUISED))
    return zip(texts, pc.fill_null(maybe, False).to_pylist())


def redact_documents(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text``; ``n_chars``, if there, follows the new text."""
    clean = docs.withColumn("text", redact("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind))


def find_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: plain finds counted by kind and listed
    as a digest, and all finds listed as kind:start:end."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", find_personal_data("text").alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    return docs.select(
        "doc_id",
        *(_count(plain, kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
