r"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Strict patterns with checks (octets up to 255, Luhn, number of digits) give spans that
always count.  In the rest of the text, looser generators propose further candidates with
a high recall, such as numbers without a country code or "name (at) host (dot) org".
Those that fail a format check (octets, Luhn, number of digits, dates and amounts) are
never added.  Gradient-boosted trees learn from a bounded sample of these and of the strict
finds, drawn for each kind on its own, without seeing the mark that the strict pattern asks for, and judge the others by
format and by digits nearby.  On all labelled candidates held out from training, a threshold is set for
each kind at which ``PRECISION`` of those accepted are strict finds.  A kind without strict
finds there has nothing to learn from: all that passes the format check counts.  Of overlapping spans, strict ones win, then earlier
ones.

Offsets count code points, the end is exclusive.  Null and empty texts have no spans.
Rows with a null id take part and repeated rows are treated alike.  An empty table gives
an empty result.  Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.text import saved
from tabclass.sources.tables import read_table

#: The order in which kinds are reported.
KINDS = ("email", "ip", "card", "phone")
#: Runs start where the character before can't belong to them, or where the last match
#: ended; possessive repeats keep long runs linear.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this can't match, which is much cheaper to see.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
_AT, _DOT = r"(?:@|[(\[](?i:at)[)\]])", r"(?:\.|\[\.\]|\x20\.\x20|\x20?[(\[](?i:dot)[)\]]\x20?)"
LOOSE = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+\x20?{_AT}\x20?[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{1,63}}+)+",
    "ip": rf"(?<![0-9.])[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ./-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9]{3}\)?[ ./-]\x20?[0-9]{3}[ ./-][0-9]{4}(?![0-9])",
}
#: Any 7 to 19 digits with the usual separators may be a phone or card number.  The patterns
#: above find such numbers also where other digits stand next to them.
_GAP = r"(?:[\x20\xA0./-]|\)[\x20./-]?|[\x20./-]?\(|\x20[/-]\x20)?"
NUMBER = rf"(?<![0-9]{_GAP})\(?[0-9](?:{_GAP}[0-9]){{6,18}}+(?!{_GAP}[0-9])"
_LOOSE_NEEDED = {"email": _AT, "ip": rf"[0-9]{_DOT}[0-9]", "card": r"[0-9]{4}[ ./-]?[0-9]{4}", "phone": r"[0-9]{3}[ ./-][0-9]{4}"}
SAMPLE = 20_000
PRECISION = 0.98
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Dates and times, spans of years, amounts and fractions, which have as many digits as phone numbers.
_NO_PHONE = "|".join([
    r"(?:19|20)[0-9]{2}([-./\x20]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])(?:[^0-9].*|[0-9]{4}|[0-9]{6})?",
    r"[0-9]{1,2}([-./\x20])[0-9]{1,2}\2(?:19|20)[0-9]{2}(?:[^0-9].*)?",
    r"(?:1[0-9]|20)[0-9]{2}[^0-9]+(?:1[0-9]|20)[0-9]{2}",
    r"[0-9]{1,2}(?:\.[0-9]{3})+", r"[0-9]+\.[0-9]+", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
])
#: Cards of fewer than 16 digits, by issuer.
_SHORT_CARD = "3[47][0-9]{13}|(?:2131|1800)[0-9]{11}|3(?:0[0-5]|[689][0-9])[0-9]{11}|4[0-9]{12}"
_FEATURES = ["kind_at", "fits", "grouped", "digit_before", "digit_after"]


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches as structs (kind, start, end, value)."""
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("value")), lambda p: p["value"].isNotNull())
    return F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add, lambda s: s["spans"])


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def strict_spans(text: Column) -> Column:
    """The spans that always count, by kind, then start."""
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>")

    def valid(kind: str) -> Column:
        return F.filter(_matches(text, STRICT[kind], kind), lambda m: _valid(kind, m["value"]))

    return F.concat(*[F.when(text.rlike(NEEDED[k]), valid(k)).otherwise(none) for k in KINDS])


def _candidates(strict: Column, rest: Column) -> Column:
    """Strict finds, and loose matches in ``rest`` (the text without them), with what is around them."""
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>")
    loose = [F.when(rest.rlike(_LOOSE_NEEDED[k]), _matches(rest, LOOSE[k], k)).otherwise(none) for k in KINDS]
    numbers = F.when(rest.rlike(rf"[0-9](?:{_GAP}[0-9]){{6}}"), _matches(rest, NUMBER, "phone")).otherwise(none)
    both = F.flatten(F.transform(numbers, lambda m: F.array(m, m.withField("kind", F.lit("card")))))
    loose.append(F.filter(both, lambda m: F.when(m["kind"] == "card", F.length(_digits(m["value"])) >= 12).otherwise(F.length(_digits(m["value"])) <= 15)))

    def around(m: Column, found: bool) -> Column:
        return F.struct(
            m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), F.lit(found).alias("found"),
            F.substring(rest, F.greatest(m["start"] - 11, F.lit(1)).cast("int"), F.least(m["start"], F.lit(12)).cast("int")).alias("before"),
            F.substring(rest, (m["end"] + 1).cast("int"), F.lit(12)).alias("after"),
        )

    return F.concat(F.transform(strict, lambda m: around(m, True)), F.transform(F.array_distinct(F.concat(*loose)), lambda m: around(m, False)))


def _described(candidates: DataFrame) -> DataFrame:
    """Format and context of every candidate as numbers, and its label: 1 for strict finds, 0 if a format check fails, else null."""
    # Without the marks of the strict patterns, both ways to write an address or number look the same.
    plain = F.regexp_replace(F.regexp_replace(F.col("value"), rf"\x20?{_AT}\x20?", "@"), _DOT, ".")
    plain = F.when(F.col("kind").isin("email", "ip"), plain).otherwise(F.regexp_replace("value", r"^\+", ""))
    rows = candidates.withColumn("plain", plain).withColumn("only", _digits(F.col("plain")))
    digits, octets = F.length("only"), F.col("plain").rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    grouped = F.col("plain").rlike("[0-9][^0-9]+[0-9]")
    luhn = F.when(digits.between(12, 19), _luhn(F.col("only"))).otherwise(False)
    # Digits may follow a word directly, but not stand within a code of letters and digits.
    within = F.col("after").rlike(r"^\p{L}") | F.col("before").rlike(r"[0-9]\p{L}+$")
    fits = (
        F.when(F.col("kind") == "email", F.col("plain").rlike(r"^[A-Za-z0-9][^@]*@.*\.[A-Za-z]{2,24}$") & ~F.col("value").rlike(r"[^\x20]@\x20|\x20@[^\x20]"))
        .when(F.col("kind") == "ip", octets)
        .when(F.col("kind") == "card", luhn & ((digits >= 16) | F.col("only").rlike(f"^(?:{_SHORT_CARD})$")) & ~within)
        # Digits in one run that don't start with 0 may as well be an order number or a time.
        .otherwise(digits.between(8, 15) & (grouped | F.col("only").startswith("0")) & ~F.col("plain").rlike(f"^(?:{_NO_PHONE})$") & ~within)
    )
    return rows.select(
        "row_key", "kind", "start", "end",
        F.when(F.col("found"), 1).when(~fits, 0).alias("label"),
        F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("double").alias("kind_at"),
        fits.cast("double").alias("fits"),
        grouped.cast("double").alias("grouped"),
        F.col("before").rlike("[0-9]").cast("double").alias("digit_before"),
        F.col("after").rlike("[0-9]").cast("double").alias("digit_after"),
    )


def _accepted(rows: DataFrame) -> DataFrame:
    """(row_key, kind, start, end) of the candidates to add to the strict finds."""
    described = saved(_described(rows.select("row_key", F.explode("candidates").alias("c")).select("row_key", "c.*")))
    labelled = described.filter("label is not null").withColumn("half", F.pmod(F.xxhash64("row_key"), F.lit(2)))
    sizes = {(r["kind"], r["label"]): r["count"] for r in labelled.groupBy("kind", "label").count().collect()}
    # Each kind's finds and failures are drawn on their own and weigh the same, however rare they are.
    share, weight = F.lit(0.0), F.lit(0.0)
    for (kind, label), size in sizes.items():
        drawn, this = min(size, SAMPLE / len(sizes)), (F.col("kind") == kind) & (F.col("label") == label)
        share, weight = F.when(this, drawn / size).otherwise(share), F.when(this, SAMPLE / len(sizes) / drawn).otherwise(weight)
    draw = F.pmod(F.xxhash64("row_key", "start", "kind"), F.lit(1_000_000)) / 1_000_000
    features = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    training = saved(features.transform(labelled.filter((F.col("half") == 0) & (draw < share))).select("label", "features", weight.alias("weight")))
    open_rows = described.filter("label is null")
    if training.select("label").distinct().count() < 2:
        return open_rows.select("row_key", "kind", "start", "end")
    model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=10, maxDepth=4, seed=5).fit(training)
    chance = vector_to_array("probability")[1]
    # Chances in hundredths: at most 101 rows a kind, whatever their number.
    steps = model.transform(features.transform(labelled.filter("half = 1"))).groupBy("kind", F.floor(chance * 100).alias("step")).agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).collect()
    accepted = F.lit(False)
    for kind in KINDS:
        held = {r["step"]: r for r in steps if r["kind"] == kind}
        if not any(r["right"] for r in held.values()):
            accepted = accepted | (F.col("kind") == kind)
            continue
        right = total = 0
        least = None
        for step in range(100, 49, -1):
            if step in held:
                right, total = right + held[step]["right"], total + held[step]["all"]
            if right and right >= PRECISION * total:
                least = step / 100
        if least is not None:
            accepted = accepted | ((F.col("kind") == kind) & (chance >= least))
    return model.transform(features.transform(open_rows)).filter(accepted).select("row_key", "kind", "start", "end")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, strict and spans (arrays of kind, start, end; strict ones are in both), and the columns ``keep``."""
    body = F.coalesce(docs[text].cast("string"), F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row_key"), docs[doc_id].alias("doc_id"), *[docs[c].alias(f"kept_{c}") for c in keep],
        body.alias("body"), strict_spans(body).alias("strict"),
    )
    # Same length, so that offsets stay right.
    hidden = _replaced(F.col("body"), F.col("strict"), lambda s, at: F.repeat(F.lit("#"), F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0)).cast("int")))
    rows = saved(found.withColumn("rest", hidden).withColumn("candidates", _candidates(F.col("strict"), F.col("rest"))).drop("body", "rest"))
    plain = lambda c: F.transform(c, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    others = [F.col(f"kept_{c}").alias(c) for c in keep]
    found = _accepted(rows).groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("start", "end", "kind"))).alias("more"))
    # Candidates of several kinds may overlap: a later one goes if it begins before the last ends.
    apart = F.aggregate(
        F.coalesce("more", F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")),
        F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>"),
        lambda kept, s: F.when(F.exists(kept, lambda k: k["end"] > s["start"]), kept).otherwise(
            F.concat(kept, F.array(F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
        ),
    )
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = F.transform(
        F.array_sort(F.transform(F.concat(plain("strict"), apart), lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return rows.join(found, "row_key", "left").select("doc_id", plain("strict").alias("strict"), ordered.alias("spans"), *others)


def _replaced(text: Column, spans: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``mark(span, end of the spans before)`` in place of every span."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(s["start"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["parts"], F.array(F.concat(gap, mark(s, state["at"])))).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    finish = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, cut, finish)).otherwise(text)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans are merged into the first."""
    return _replaced(text, spans, lambda s, at: F.when(s["start"] >= at, F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(""))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a checksum of the strict ones."""
    found = find_personal_data(read_table(spark, root, "documents"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("strict")).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
