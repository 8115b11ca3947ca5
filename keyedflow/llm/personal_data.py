"""Find personal data in texts: fixed patterns, and a learned choice among loose candidates.

Strict patterns find e-mail and IP addresses, card and phone numbers.  Loose patterns
propose many more spans: spelled-out addresses, card numbers side by side, phone numbers
without a country code.  Boosted trees judge each by its form and the words before it.  They
learn which candidates are valid once written in the usual way, and accept valid ones above a
threshold that is set on rows kept out of training.

Offsets count code points, with the end exclusive.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.session import new_run_folder

KINDS = ["email", "ip", "card", "phone"]

# The patterns repeat without giving back, and start only where a run of their first characters
# starts or the last match ended, so their time grows with the text alone.
_LOCAL = "A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9](?:[0-9](?=[\x20().-]*+[0-9])|[\x20().-]++(?=[0-9]))(?:[\x20().-]*+[0-9])++",
}
_AT = r"(?:@|\x20@\x20|\x20?[(\[](?i:at)[)\]]\x20?)"
_DOT = r"(?:\.|\x20\.\x20|\x20?[(\[](?:(?i:dot)|\.)[)\]]\x20?)"
_GAP = r"[\x20\xA0._/-]{0,3}+"
# Loose candidates and the kind that each would be.
LOOSE = {
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{1,63}}+){{1,8}}+",
    "ip": rf"(?<![0-9.])[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}+(?!\.?[0-9])",
    "card": rf"(?<![0-9])(?:[0-9]{{4}}{_GAP}[0-9]{{4}}{_GAP}[0-9]{{4}}{_GAP}[0-9]{{4}}|[0-9]{{4}}{_GAP}[0-9]{{6}}{_GAP}[0-9]{{4,5}}|[0-9]{{14,19}})(?![0-9])",
    "phone": r"(?<![0-9A-Za-z.+-])[+(]?+[0-9](?:[\x20().-]{0,3}+[0-9]){7,24}+(?![0-9A-Za-z])",
}
# What a text must hold to be searched for them.
_SIGNS = {"email": r"@|[(\[](?i:at)[)\]]", "ip": r"[0-9]\x20?[.(\[]", "card": "[0-9]{4}", "phone": "[0-9]"}
# Phone numbers without "+" start with 0 or a bracket, or have three, three and four digits; dates do not count.
_PHONE = r"^(?![0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})(?:[+(0]|(?:1[\x20.-]{1,2})?\(?[2-9][0-9]{2}[\x20).-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$)"
CONTEXT = 24
FEATURES = ["length", "digits", "letters", "separators", "dots", "groups", "largest", "checksum", "phone_like", "ending", "kind", "after_word", "named"]


def _spans(text: Column, pattern: str) -> Column:
    """All matches as an array of (start, end, found), in order."""
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.slice(F.transform(F.split(text, pattern, -1), F.char_length), 1, F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))).alias("gap"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.char_length(x["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(found, start, add, lambda state: state["spans"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether digits satisfy the checksum of card numbers."""
    places = F.sequence(F.lit(1), F.char_length(number))
    digit = lambda i: F.substring(F.reverse(number), i, F.lit(1)).cast("int")
    value = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    """The checks that a match of a strict pattern must pass."""
    size = F.char_length(_digits(found))
    if kind == "ip":
        part = lambda x: F.regexp_replace(x, "^0+(?=[0-9])", "")
        return F.forall(F.split(found, r"\."), lambda x: (F.char_length(part(x)) <= 3) & (part(x).cast("int") <= 255))
    if kind == "card":
        return size.between(14, 19) & passes_luhn(_digits(found))
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def _strict(text: Column, kind: str) -> Column:
    """Valid spans of one kind; texts without its telling character are not searched."""
    sign = {"email": "@", "phone": "+", "ip": "."}.get(kind)
    worth = F.contains(text, F.lit(sign)) if sign else F.rlike(text, F.lit("[0-9]"))
    spans = F.filter(_spans(text, STRICT[kind]), lambda x: _valid(kind, x["found"]))
    named = F.transform(spans, lambda x: F.struct(x["start"], F.lit(KINDS.index(kind)).alias("kind"), x["end"]))
    return F.when(worth, named).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def _loose(text: Column, kind: str) -> Column:
    """Candidates of one kind with the text before them."""
    sign = F.rlike(text, F.lit(_SIGNS[kind]))

    def described(x: Column) -> Column:
        begin = F.greatest(x["start"] - CONTEXT, F.lit(0))
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["found"].alias("found"),
            F.substring(text, begin + 1, x["start"] - begin).alias("before"),
        )

    return F.when(sign, F.transform(_spans(text, LOOSE[kind]), described))


def _confirmed() -> Column:
    """Whether ``found``, with spelled-out signs resolved, is valid for its ``kind``."""
    found = F.col("found")
    resolved = F.regexp_replace(F.regexp_replace(found, _AT, "@"), _DOT, ".")
    valid = {
        "email": F.rlike(resolved, F.lit(rf"^[{_LOCAL}]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{{2,}}$")),
        "ip": _valid("ip", resolved),
        "card": _valid("card", found),
        "phone": _valid("phone", found) & F.rlike(found, F.lit(_PHONE)),
    }
    return F.coalesce(*[F.when(F.col("kind") == KINDS.index(kind), check) for kind, check in valid.items()])


def _features(candidates: DataFrame) -> DataFrame:
    """Form and context of ``found``."""
    found, before = F.col("found"), F.lower("before")
    count = lambda pattern: F.char_length(found) - F.char_length(F.regexp_replace(found, pattern, ""))
    columns = {
        "length": F.char_length(found), "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "separators": count(r"[\x20()-]"),
        "dots": count(r"\."), "groups": F.size(F.split(found, "[^A-Za-z0-9]+")),
        "largest": F.coalesce(F.array_max(F.transform(F.regexp_extract_all(found, F.lit("[0-9]+"), F.lit(0)), lambda x: x.cast("double"))), F.lit(0)),
        "checksum": ((count("[0-9]") > 0) & passes_luhn(F.concat(F.lit("0"), _digits(found)))).cast("int"),
        "phone_like": F.rlike(found, F.lit(_PHONE)).cast("int"),
        "ending": F.char_length(F.regexp_extract(found, "[A-Za-z]*$", 0)),
        "kind": F.col("kind"),
        "after_word": F.rlike(before, F.lit(r"[a-z][:,]?\s*$")).cast("int"),
        "named": F.rlike(before, F.lit(r"mail|phone|tel|call|mobile|fax|contact|card|iban|account|address")).cast("int"),
    }
    counted = candidates.withColumns({name: value.cast("double") for name, value in columns.items()})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(counted)


def _apart(spans: Column) -> Column:
    """Sorted spans without those that overlap an earlier one."""
    none = F.slice(spans, 1, 0)
    free = lambda kept, x: F.coalesce(F.element_at(kept, -1)["end"] <= x["start"], F.lit(True))
    return F.aggregate(spans, none, lambda kept, x: F.when((F.size(kept) == 0) | free(kept, x), F.concat(kept, F.array(x))).otherwise(kept))


def train_judge(candidates: DataFrame, precision: float) -> tuple[GBTClassificationModel | None, float]:
    """Boosted trees and the least score at which ``precision`` of held-out candidates are confirmed.

    Learns from three quarters of all candidates, dealt by a hash of their text, and sets the score on the others.
    """
    spark = candidates.sparkSession
    folder = new_run_folder(spark, "candidate-features")
    kept_out = F.pmod(F.xxhash64("found"), F.lit(4)) == 0
    described = _features(candidates.withColumn("label", F.col("confirmed").cast("double")))
    described.select("label", "features", kept_out.alias("kept_out")).write.parquet(folder)
    described, kept_out = spark.read.parquet(folder), F.col("kept_out")
    if described.groupBy(kept_out).agg(F.countDistinct("label").alias("n")).where("n = 2").count() < 2:
        return None, 1.0
    judge = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, seed=0, cacheNodeIds=False).fit(described.where(~kept_out).select("features", "label"))
    score = F.floor(vector_to_array("probability")[1] * 50) / 50
    levels = judge.transform(described.where(kept_out)).groupBy(score.alias("score")).agg(F.sum("label").alias("right"), F.count("label").alias("all")).collect()
    right = seen = 0
    threshold = 1.0
    for level in sorted(levels, key=lambda x: -x["score"]):
        right, seen = right + level["right"], seen + level["all"]
        if right >= precision * seen:
            threshold = level["score"]
    return judge, threshold


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", precision: float = 0.95) -> DataFrame:
    """One row per document: ``key``, ``base`` and ``spans``, arrays of (start, kind, end).

    ``base`` holds the matches of the strict patterns, ``spans`` these and the accepted
    candidates that overlap neither these nor each other; both are sorted, and ``kind`` counts in ``KINDS``.

    NULL and empty texts have no spans.  Repeated rows are returned once each.  Where nothing
    can be learned (too few candidates, or all valid or none), the valid ones are accepted.  An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "personal-data")
    body = F.coalesce(F.col("text"), F.lit(""))
    docs.select(F.col(key).alias("key"), F.col(text).alias("text")).select(
        F.monotonically_increasing_id().alias("row"),
        "key",
        F.array_sort(F.concat(*[_strict(body, kind) for kind in KINDS])).alias("base"),
        F.concat(*[F.coalesce(_loose(body, kind), F.array().cast("array<struct<kind:int,start:int,end:int,found:string,before:string>>")) for kind in LOOSE]).alias("loose"),
    ).write.parquet(folder)
    searched = spark.read.parquet(folder)

    overlaps = lambda x: (x["start"] < F.col("end")) & (x["end"] > F.col("start"))
    other = F.exists("base", lambda x: overlaps(x) & (x["kind"] != F.col("kind")))
    candidates = searched.select("row", "base", F.inline("loose")).withColumns(
        {"confirmed": _confirmed() & ~other, "known": F.exists("base", overlaps)}
    ).drop("base")
    judge, threshold = train_judge(candidates.drop("row", "known"), precision)
    chosen = candidates.where(F.col("confirmed") & ~F.col("known"))
    if judge is not None:
        judged = judge.transform(_features(chosen.withColumn("of", F.col("kind"))))
        chosen = judged.where(vector_to_array("probability")[1] >= threshold).withColumn("kind", F.col("of"))
    accepted = chosen.groupBy("row").agg(_apart(F.array_sort(F.collect_list(F.struct("start", "kind", "end")))).alias("more"))
    joined = searched.join(accepted, "row", "left")
    return joined.select(F.col("key").alias(key), "base", F.array_sort(F.concat("base", F.coalesce("more", F.slice("base", 1, 0)))).alias("spans"))


def spans_as_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
