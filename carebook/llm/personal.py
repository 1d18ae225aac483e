"""Personal data in texts: known formats, and identifiers learnt from their contexts.

Matches of the known formats (e-mail, IP address, card and phone number) are the seeds.  The word
before a seed is a pattern, and whatever identifier-like string stands after the same word is an
instance of it; a number written in groups with spaces between them is one string.  Spark scores the graph of patterns and instances in rounds: a pattern is as
good as its instances, an unknown instance as good as its patterns.  Instances of patterns with a
high score are personal data of the pattern's kind, though no format matches them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.llm.columns import pick
from carebook.llm.spans import SPANS, Span
from carebook.operators.joins import salted_join
from carebook.session import fresh_path

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: Least score and number of different seeds of a pattern that is believed.
LEAST_SCORE, LEAST_SEEDS = 0.8, 5
LONGEST_WORD = 4096
#: Tasks that the copies of one text are spread over.
SALTS = 8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: A string between white space with an at sign or a digit.
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
#: Digit groups joined by brackets, dots or hyphens.
_GROUPS = re.compile(r"\(?[0-9]++(?:[().-]++[0-9]++)*+\)?")
_EDGES = "()[]{}<>.,;:!?\"'"

_SCAN = (f"struct<base: {SPANS}, seen: array<struct<pattern: string, instance: long, kind: string, "
         "start: int, end: int>>>")


def _emails(text: str) -> list[Span]:
    """The local part is the run before an at sign, cut where the last match ended."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append(("email", start, last))
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_personal(text: str) -> list[Span]:
    """Matches of the known formats by kind, then start.

    Matches of a kind do not overlap; one that fails its check is dropped, not tried again.
    """
    found = _emails(text) if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    for match in _CARD.finditer(text):
        if 13 <= match.end() - match.start():
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def _before(text: str, start: int) -> str:
    """The word before a position in lower case, without punctuation at its ends.

    Brackets and quotes that open right at the position are passed over.  Nothing longer than
    ``LONGEST_WORD`` counts as a word.
    """
    size = 64
    while size <= LONGEST_WORD:
        part = text[max(0, start - size) : start].rstrip(_EDGES)
        words = part.split()
        # a word that reaches the start of the part may begin before it
        if size >= start or len(words) > 1 or (words and part[0].isspace()):
            return words[-1].strip(_EDGES).lower() if words else ""
        size *= 4
    return ""


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation at its ends; a bracket whose partner is inside stays."""
    whole = text[start:end]
    start += len(whole) - len(whole.lstrip(_EDGES))
    end = max(start, end - len(whole) + len(whole.rstrip(_EDGES)))
    opened, closed = text.count("(", start, end), text.count(")", start, end)
    if closed > opened and text[start - 1 : start] == "(":
        start -= 1
    elif opened > closed and text[end : end + 1] == ")":
        end += 1
    return start, end


def _identifiers(text: str, begin: int, stop: int) -> Iterator[tuple[int, int]]:
    """Strings with an at sign or at least four digits in a part of the text.

    White space ends a string, but a single space between two digit groups does not.
    """
    runs: list[list[int]] = []
    goes_on = False
    for match in _WORD.finditer(text, begin, stop):
        start, end = match.span()
        if end == stop < len(text):  # it touches what follows the part
            break
        if goes_on and start == runs[-1][1] + 1 and text[start - 1] == " " and _GROUPS.fullmatch(match[0].rstrip(_EDGES)):
            runs[-1][1] = end
        else:
            runs.append([start, end])
        goes_on = _GROUPS.fullmatch(match[0].lstrip(_EDGES + "+")) is not None
    for start, end in runs:
        if "@" in text[start:end] or len(_DIGIT.findall(text, start, end)) >= 4:
            yield _trimmed(text, start, end)


def _seen(text: str, base: list[Span]) -> list[tuple]:
    """Seeds and other identifier-like strings with their pattern."""
    found = [(kind, start, end) for kind, start, end in base]
    if base or _DIGIT.search(text) or "@" in text:
        last = 0
        for start, end in [*sorted((start, end) for _, start, end in base), (len(text), len(text))]:
            found += [(None, *span) for span in _identifiers(text, last, start) if span[0] < span[1]]
            last = max(last, end)
    rows = []
    for kind, start, end in found:
        if pattern := _before(text, start):
            instance = xxhash.xxh64_intdigest(text[start:end].lower().encode("utf-8", "surrogatepass")) >> 1
            rows.append((pattern, instance, kind, start, end))
    return rows


def _scan(texts: pa.Array) -> pa.Array:
    base, seen = [], []
    for value in texts:
        text = value.as_py() or ""
        spans = find_personal(text)
        base.append([dict(zip(("kind", "start", "end"), x)) for x in spans])
        seen.append([dict(zip(("pattern", "instance", "kind", "start", "end"), x)) for x in _seen(text, spans)])
    span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    return pa.StructArray.from_arrays(
        [pa.array(base, pa.list_(pa.struct(span))),
         pa.array(seen, pa.list_(pa.struct([("pattern", pa.string()), ("instance", pa.int64()), *span])))],
        ["base", "seen"])


def _believed(seen: DataFrame) -> DataFrame:
    """Patterns with a high score, and their kind."""
    edges = seen.select("pattern", "instance", "kind").distinct()
    kinds = edges.where("kind is not null").groupBy("pattern", F.col("kind").alias("of")).agg(
        F.count("*").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
    known = F.when(F.col("kind").isNotNull(), (F.col("kind") == F.col("of")).cast("double"))
    graph = edges.join(kinds, "pattern").select("pattern", "of", "instance", known.alias("known"))
    score = F.sum(F.coalesce("known", "score")) / (F.count("*") + 1)
    rated = graph.withColumn("score", F.lit(0.0))
    for _ in range(ROUNDS - 1):
        patterns = rated.groupBy("pattern", "of").agg(score.alias("pattern_score"))
        instances = graph.where("known is null").join(patterns, ["pattern", "of"]).groupBy("instance", "of").agg(
            F.avg("pattern_score").alias("score"))
        rated = graph.join(instances, ["instance", "of"], "left").select(*graph.columns, F.coalesce("score", F.lit(0.0)).alias("score"))
    return rated.groupBy("pattern", "of").agg(score.alias("score")).where(F.col("score") >= LEAST_SCORE)


def _scanned(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Each row's matches of known formats, and the learnt spans of each text that has any.

    Texts are known by their hash, so that repeated or null ids do no harm.
    """
    plain = pick(docs, id_col, text_col).toDF("doc_id", "text")
    path = fresh_path(docs.sparkSession, "personal-data")
    plain.select("doc_id", F.xxhash64("text").alias("text_id"), F.arrow_udf(_scan, _SCAN)("text").alias("scan")).select(
        "doc_id", "text_id", "scan.*").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    seen = rows.select("text_id", F.explode("seen").alias("seen")).select("text_id", "seen.*")
    learnt = seen.where("kind is null").join(_believed(seen), "pattern")
    span = F.struct(F.col("of").alias("kind"), "start", "end")
    return rows.select("doc_id", "text_id", "base"), learnt.groupBy("text_id").agg(
        F.collect_set(span).cast(SPANS).alias("learnt"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of each row: ``doc_id``, ``base`` (known formats) and ``spans`` (learnt ones too).

    Both are ordered by kind, then start.  Null and empty texts have none.  Repeated rows and ids
    stay as they are.
    """
    rows, learnt = _scanned(docs, id_col, text_col)
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    together = F.concat("base", F.coalesce("learnt", F.array().cast(SPANS)))
    ranked = F.array_sort(F.transform(together, lambda x: F.struct(
        order[x["kind"]].alias("place"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return salted_join(rows, learnt, ["text_id"], SALTS, "left").select("doc_id", "base", F.transform(ranked, lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("spans"))


def masked(text: str, learnt: list[Span]) -> str:
    """The text with each piece of personal data replaced by its kind in brackets."""
    out, last = [], 0
    for kind, start, end in sorted([*find_personal(text), *learnt], key=lambda x: (x[1], -x[2])):
        if start >= last:
            out += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked in the text column; null texts stay null."""
    _, learnt = _scanned(docs, id_col, text_col)

    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([None if (text := x.as_py()) is None else
                         masked(text, [(s["kind"], s["start"], s["end"]) for s in y.as_py() or ()])
                         for x, y in zip(texts, spans)], pa.string())

    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    text = f"c{names.index(text_col)}"
    held = salted_join(plain.withColumn("text_id", F.xxhash64(text)), learnt, ["text_id"], SALTS, "left")
    return held.withColumn(text, F.arrow_udf(mask, "string")(text, "learnt")).select(*plain.columns).toDF(*names)
