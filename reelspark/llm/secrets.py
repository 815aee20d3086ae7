"""Secrets in texts: known patterns, plus strings that look random to two Markov models.

One character model is trained on random strings and one on ordinary
identifiers. A long token whose transitions are much likelier under the first
is reported too. Training, scanning and redaction use built-in Spark functions
only; the trained model is one array of log-likelihood ratios.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spans of each kind: pattern, the group that holds the secret and its least length.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGN, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}+", 0, 20),
    "hex": (r"[0-9a-f]{24,}+", 0, 24),
}
KINDS = [*PATTERNS, "random"]

# Tokens that the models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}+"
# Characters that join the parts of paths and names as well as those of keys, so they tell nothing.
JOINTS = "+/_=-"
CODES = 128
# Share of each model that is spread evenly, so that a few rare pairs of letters do not make a name look random.
EVEN = 0.1
SPAN = "struct<start:int,rank:int,end:int>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each element, all elements before it folded by ``step``, from 0; ``step`` must be associative.

    The array is folded in blocks of about the square root of its size, so long arrays cost little more an element.
    """
    fold = lambda part, start: F.aggregate(part, start, step)

    def by_blocks(blocks: Column) -> Column:
        firsts = _with(F.transform(blocks, lambda b: fold(b, F.lit(0))), lambda totals: F.transform(
            totals, lambda _, i: fold(F.slice(totals, F.lit(1), i), F.lit(0))))
        return _with(firsts, lambda first: F.flatten(F.transform(blocks, lambda block, b: F.transform(
            block, lambda _, i: fold(F.slice(block, F.lit(1), i), F.get(first, b))))))

    def of_some(some: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(some))).cast("int")
        return _with(F.transform(F.sequence(F.lit(1), F.size(some), width), lambda at: F.slice(some, at, width)), by_blocks)

    return F.when(F.size(values) > 0, _with(values, of_some)).otherwise(F.array().cast("array<int>"))


def _steps(text: Column, pattern: str, group: int) -> Column:
    """The text cut at every match: what lies before it, the match and its group; the last step has no match."""
    found = lambda of: F.regexp_extract_all(text, F.lit(pattern), F.lit(of))
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found(0).alias("match"), found(group).alias("value"))


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as spans of code points; matches below the least length are dropped."""
    def place(steps: Column) -> Column:
        size = F.transform(steps, lambda s: F.length(s["gap"]) + F.coalesce(F.length(s["match"]), F.lit(0)))
        return _with(running(size, lambda a, b: a + b), lambda before: F.transform(steps, lambda s, i: F.when(
            F.length(s["value"]) >= least, F.struct(
                (F.get(before, i) + F.length(s["gap"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                (F.get(before, i) + F.length(s["gap"]) + F.length(s["match"])).alias("end"), s["match"].alias("match")))))

    none = F.array().cast(f"array<{SPAN[:-1]},match:string>>")
    return F.when(text.rlike(pattern), F.array_compact(_with(_steps(text, pattern, group), place))).otherwise(none)


def _blank_out(whole: Column, pattern: str, group: int, least: int) -> Column:
    """The text with spaces in place of its matches."""
    piece = lambda s: F.concat(s["gap"], F.coalesce(F.when(
        F.length(s["value"]) >= least, F.repeat(F.lit(" "), F.length(s["match"]))).otherwise(s["match"]), F.lit("")))
    return _with(whole, lambda text: F.when(
        text.rlike(pattern), F.array_join(F.transform(_steps(text, pattern, group), piece), "")).otherwise(text))


def _cells(value: Column) -> Column:
    """The table cell of every transition between two characters of an ASCII string."""
    code = lambda data, i: F.ascii(F.substring(data, i, F.lit(1)).cast("string"))
    # The place of a byte is found at once, that of a character only by counting.
    return _with(value.cast("binary"), lambda data: F.when(F.length(data) > 1, F.transform(
        F.sequence(F.lit(1), F.length(data) - 1), lambda i: code(data, i) * CODES + code(data, i + 1))).otherwise(F.array().cast("array<int>")))


def labelled_samples(docs: DataFrame, documents: int = 5_000) -> DataFrame:
    """``(value, random)``: secrets that the patterns find, and ordinary long words, from a bounded sample.

    Ordinary are words of token characters in which no pattern finds a secret,
    each as it stands and in capitals, as constants are written. The sample is the
    ``documents`` rows whose ids hash lowest, so reruns agree.
    """
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).distinct()
    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").where("text IS NOT NULL")
    found = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g, _ in PATTERNS.values()])
    rest = F.regexp_replace("text", "|".join(p for p, _, _ in PATTERNS.values()), "#")
    names = F.regexp_extract_all(rest, F.lit(r"(?<![^\x20\n])[A-Za-z0-9+/_=-]{8,}(?![^\x20\n.,])"), F.lit(0))
    plain = F.concat(names, F.transform(names, F.upper))
    random = texts.select(F.explode(found).alias("value")).where(F.length("value") >= 12).withColumn("random", F.lit(True))
    return random.unionByName(texts.select(F.explode(plain).alias("value")).withColumn("random", F.lit(False)))


def train_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios, random against ordinary, of all transitions between ASCII characters.

    ``samples`` has a string ``value`` and a boolean ``random``; nulls and
    characters beyond ASCII are left out. Add-one smoothing over the 64 or so
    characters of tokens covers unseen transitions, so an empty class is uniform.
    The share ``EVEN`` of each class is uniform in any case, which bounds the weight
    of a single transition. Transitions from or to a joint count zero.
    """
    cells = samples.where("random IS NOT NULL AND value IS NOT NULL").select("random", F.explode(_cells(F.regexp_replace("value", r"[^\x00-\x7F]+", ""))).alias("cell"))
    joints = set(map(ord, JOINTS))
    counts = {
        (row["random"], row["cell"]): row["count"] for row in cells.groupBy("random", "cell").count().collect()
        if joints.isdisjoint(divmod(row["cell"], CODES))}
    model = []
    for first in range(CODES):
        total = {kind: 64 + sum(counts.get((kind, first * CODES + c), 0) for c in range(CODES)) for kind in (True, False)}
        for cell in range(first * CODES, (first + 1) * CODES):
            chance = [(1 - EVEN) * (counts.get((kind, cell), 0) + 1) / total[kind] + EVEN / 64 for kind in (True, False)]
            known = joints.isdisjoint(divmod(cell, CODES))
            model.append(round(math.log(chance[0] / chance[1]), 4) if known else 0.0)
    return model


def score_value(value: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a string; above zero it is likelier random than ordinary."""
    table = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")
    return F.aggregate(_cells(value), F.lit(0.0), lambda total, cell: total + F.get(table, cell))


def find_secrets(docs: DataFrame, model: list[float], threshold: float = 10.0) -> DataFrame:
    """Add ``spans``: all secrets of a whole text as ``(kind, start, end)``, in order of start, then kind.

    Positions are code points, the end is exclusive. ``model`` comes from
    ``train_model``; a token outside of what the patterns find is reported as
    ``random`` when its ratio exceeds ``threshold``. A null or empty text has no
    spans. All rows and columns stay; a column named ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    text = F.coalesce("text", F.lit(""))
    known, rest = F.concat(*[_spans(text, kind, *rule) for kind, rule in PATTERNS.items()]), text
    for rule in PATTERNS.values():
        rest = _blank_out(rest, *rule)
    step = docs.select(own, known.alias("known"), _with(rest, lambda left: _spans(left, "random", TOKEN, 0, 1)).alias("tokens"))
    odd = F.filter("tokens", lambda t: score_value(t["match"], model) > threshold)
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.sort_array(F.concat("known", odd)), lambda s: F.struct(
        F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return step.select("doc", F.inline(F.array(F.struct(spans.alias("spans"))))).select("doc.*", "spans")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans share one mark."""
    # Four bytes a character, so that a place is found without counting characters.
    cut = lambda data, start, end: F.decode(F.substring(data, start * 4 + 1, (end - start) * 4), "UTF-32")

    def pieces(data: Column) -> Column:
        before = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        kept = _with(before, lambda reached: F.transform(spans, lambda s, i: F.when(
            (s["start"] >= F.get(reached, i)) | (F.get(reached, i) == 0), F.concat(cut(data, F.get(reached, i), s["start"]), F.lit(mark)))))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(kept, ""), cut(data, last, (F.length(data) / 4).cast("int")))

    return F.when(F.size(spans) > 0, _with(F.encode(text, "UTF-32"), pieces)).otherwise(text)
