"""Personal data in texts: checked formats, and more found by the words before them.

Formats that can be checked (e-mail and IP addresses, card and phone numbers)
are matched first.  They then serve as seeds: the two words in front of a seed
form a lexical pattern, and everything that a looser format finds behind the
same words is an instance of that pattern.  Patterns and instances are a graph that
is scored in turns: a pattern is trusted if enough of its instances are confirmed,
by their format or by another trusted pattern.  Each turn thus learns from what
the one before discovered.  What stands behind a trusted pattern is personal data
too, though its format alone would not tell (a phone number without country
code, an address at a bare host).

Only built-in column functions are used.  Quantifiers are possessive and
matches begin at the start of a run, so long runs take linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.llm.storage import read_documents, stored, texts_of

KINDS = ("email", "ip", "card", "phone")
#: Turns in which patterns are scored with what earlier ones discovered.
TURNS = 3
#: A trusted pattern has this many different confirmed instances, and this share of all that it has.
MIN_CONFIRMED = 5
MIN_CONFIDENCE = 0.5

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Format:
    """A regular expression, the character a text must hold to match it, and a check of each match."""

    kind: str
    pattern: str
    needs: str
    check: object


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count(value: Column, least: int, most: int) -> Column:
    return F.length(_digits(value)).between(least, most)


FORMATS = (
    Format(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    Format(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        ".",
        lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    ),
    Format(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "",
        lambda value: F.when(_digit_count(value, 14, 19), F.call_function("luhn_check", _digits(value))).otherwise(False),
    ),
    Format("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda value: _digit_count(value, 10, 15)),
)
#: Formats of possible instances; they count only behind a pattern of their kind.
LOOSE_FORMATS = (
    Format("email", rf"(?<![^{_SPACE}])[^@{_SPACE}]++@[^@{_SPACE}]++", "@", lambda value: F.lit(True)),
    Format("card", r"[0-9](?:[\x20-]?[0-9])++", "", lambda value: _digit_count(value, 13, 19)),
    Format("phone", r"[(0-9](?:[\x20().-]{0,2}[0-9])++", "", lambda value: _digit_count(value, 7, 15)),
)


def _matches(form: Format, has_digit: Column) -> Column:
    """All matches of a format in ``text``, searched for only where they are possible."""
    possible = F.col("text").contains(form.needs) if form.needs else has_digit
    found = F.regexp_extract_all("text", F.lit(f"({form.pattern})"), F.lit(1))
    return F.when(possible, found).otherwise(F.array().cast("array<string>"))


def _evaluated_once(value: Column, body) -> Column:
    """``body(value)``, where ``value`` is worked out once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(parts: Column, start: Column, length, item, empty: Column) -> Column:
    """An array of ``item(part, place)``, where the place is ``start`` plus the lengths of the parts before."""

    def add(done: Column, part: Column) -> Column:
        entry = F.array(item(part, done["at"]))
        return F.struct((done["at"] + length(part)).alias("at"), F.concat(done["list"], entry).alias("list"))

    return F.aggregate(parts, F.struct(start.cast("long").alias("at"), empty.alias("list")), add, lambda done: done["list"])


def _spans(form: Format, matches: Column) -> Column:
    """Checked matches with their places: the texts between matches tell where each begins.

    Appending to an array copies it, so the matches are placed in groups of
    about the square root of their number, and the groups one after the other.
    """
    none = F.array().cast("array<struct<start:long,end:long,value:string,before:string>>")
    parts = F.arrays_zip(matches.alias("value"), F.slice(F.split("text", form.pattern, -1), 1, F.size(matches)).alias("gap"))

    def length(part: Column) -> Column:
        return F.length(part["gap"]) + F.length(part["value"])

    def span(part: Column, at: Column) -> Column:
        start = at + F.length(part["gap"])
        before = F.lower(F.regexp_extract(F.right(part["gap"], F.lit(80)), rf"([^{_SPACE}]+[{_SPACE}]+[^{_SPACE}]+)[{_SPACE}]*$", 1))
        end = start + F.length(part["value"])
        return F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), before.alias("before"))

    def place(parts: Column) -> Column:
        width = F.greatest(F.lit(32), F.ceil(F.sqrt(F.size(parts)))).cast("int")
        firsts = F.sequence(F.lit(1), F.size(parts), width)
        return _evaluated_once(F.transform(firsts, lambda first: F.slice(parts, first, width)), place_groups)

    def place_groups(groups: Column) -> Column:
        lengths = F.transform(groups, lambda group: F.aggregate(group, F.lit(0), lambda n, part: n + length(part)))
        places = _running(lengths, F.lit(0), lambda n: n, lambda n, at: at, F.array().cast("array<long>"))
        return F.flatten(F.zip_with(groups, places, lambda group, at: _running(group, at, length, span, none)))

    checked = F.filter(_evaluated_once(parts, place), lambda span: form.check(span["value"]))
    return F.when(F.size(matches) > 0, checked).otherwise(none)


def _tagged(kind: str, spans: Column) -> Column:
    """Spans as (start, place of the kind in KINDS, end), which sort in reading order."""
    rank = F.lit(KINDS.index(kind))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank.alias("kind"), s["end"].alias("end")))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def trusted_patterns(edges: DataFrame, turns: int = TURNS) -> DataFrame:
    """The (kind, before) patterns that are trusted after some turns.

    ``edges`` has one row per different ``kind``, ``before``, ``value`` and
    ``seed``: the pattern, its instance, and whether a checked format confirms
    it.  A pattern does not count its own instances as confirmed by itself.
    """
    pattern, confirmed = ["kind", "before"], F.col("seed")
    judged = edges
    for turn in range(turns):
        scores = judged.groupBy(pattern).agg(F.count_if(confirmed).alias("confirmed"), F.count("*").alias("instances"))
        enough = (F.col("confirmed") >= MIN_CONFIRMED) & (F.col("confirmed") >= MIN_CONFIDENCE * F.col("instances"))
        trusted = stored(scores.where(enough).select(*pattern, F.lit(1).alias("own")), "trusted-patterns")
        if turn < turns - 1:
            judged = edges.join(trusted, pattern, "left")
            vouchers = judged.groupBy("kind", "value").agg(F.count("own").alias("vouchers")).where("vouchers > 0")
            judged = judged.join(vouchers, ["kind", "value"], "left")
            others = F.coalesce("vouchers", F.lit(0)) - F.coalesce("own", F.lit(0))
            confirmed = F.col("seed") | (others > 0)
    return trusted.select(pattern)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    Returns one row per row of ``docs``: ``doc_id``; ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, the matches of the checked formats;
    ``base_sha256``, the SHA-256 of their list ``kind:start:end,...``; and
    ``spans``, the same list with the spans that patterns added.  Places count
    code points and ends are exclusive.  A null text is empty; ids may be null
    or repeat; other columns are ignored; an empty table gives no rows.
    """
    rows = texts_of(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("has_digit", F.col("text").rlike("[0-9]"))
    forms = {**{f.kind: f for f in FORMATS}, **{f"loose_{f.kind}": f for f in LOOSE_FORMATS}}
    matched = rows.select("doc_id", "text", *(_matches(f, F.col("has_digit")).alias(name) for name, f in forms.items()))
    spans = matched.select("doc_id", *(_spans(f, F.col(name)).alias(name) for name, f in forms.items()))
    spans = stored(spans.withColumn("row", F.monotonically_increasing_id()), "spans")

    base = F.concat(*(_tagged(kind, F.col(kind)) for kind in KINDS))
    found = spans.withColumn("base", base)

    def apart(span: Column) -> Column:
        return ~F.exists("base", lambda b: (span["start"] < b["end"]) & (b["start"] < span["end"]))

    mentions = None
    for name, form in forms.items():
        seed = not name.startswith("loose_")
        listed = F.col(name) if seed else F.filter(name, apart)
        part = found.select("row", F.lit(form.kind).alias("kind"), F.lit(seed).alias("seed"), F.explode(listed).alias("span"))
        mentions = part if mentions is None else mentions.unionByName(part)
    mentions = mentions.select("row", "kind", "seed", "span.*").where("before <> ''")
    trusted = trusted_patterns(stored(mentions.select("kind", "before", "value", "seed").distinct(), "pattern-graph"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    added = (
        mentions.where("not seed")
        .join(trusted, ["kind", "before"], "left_semi")
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", rank.alias("kind"), "end")).alias("added"))
    )
    none = F.array().cast("array<struct<start:long,kind:int,end:long>>")
    return found.join(added, "row", "left").select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", F.coalesce("added", none))).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(read_documents(spark, tables_dir))
