"""Personal data in texts: exact patterns, and more spans chosen by boosted trees.

Four kinds have an exact form (email, ip, card, phone) and are always found.
Wider generators then propose anything that looks like an address or a longer
number, overlapping or not.  Boosted trees score the proposals by their format
and the words around them.  What they learn does not depend on which proposals
the exact patterns reach: exact finds written in other usual ways, such as a phone
number without its country code or an address with "(at)", are examples of
personal data; dates, amounts, parts of identifiers and the like are examples of
other text.  A few written examples of both stand in where a corpus has none.  A
threshold per generator is set on held-out examples.  Only DataFrame functions are
used.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.common import checkpointed
from marginlens.llm.fingerprints import bind

# A find starts where the last one ended or where no earlier start could have reached it.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
EXACT = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

# "name (at) host (dot) org" as well as the plain form; 7 digits or more with common separators
WIDE = {
    "address": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:@|[(\[] ?at ?[)\]]) ?[A-Za-z0-9-]++"
    r"(?:(?: ?\.(?: (?![A-Z]))?| ?[(\[] ?dot ?[)\]] ?)[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
}
KINDS = [*EXACT, *WIDE]

CONTACT = r"(?i)\b(e?mail|contact|kontakt|correo|tel|phone|fon|call|mobil|fax|card|karte|carte|tarjeta|visa|account|konto)"
FEATURES = {
    "address": lambda found, before, after: F.col("kind") == "address",
    "length": lambda found, before, after: F.char_length(found),
    "digits": lambda found, before, after: F.char_length(F.regexp_replace(found, "[^0-9]", "")),
    "groups": lambda found, before, after: F.regexp_count(found, F.lit("[A-Za-z0-9]+")),
    "longest": lambda found, before, after: F.array_max(F.transform(F.split(found, "[^A-Za-z0-9]+"), F.char_length)),
    "ending": lambda found, before, after: F.char_length(F.regexp_extract(found, "[A-Za-z0-9]*$", 0)),
    "spaces": lambda found, before, after: F.regexp_count(found, F.lit(" ")),
    "dots": lambda found, before, after: F.regexp_count(found, F.lit("[.]")),
    "hyphens": lambda found, before, after: F.regexp_count(found, F.lit("-")),
    "brackets": lambda found, before, after: F.regexp_count(found, F.lit(r"[()\[\]]")),
    "year": lambda found, before, after: F.rlike(found, F.lit(r"\b(19|20)[0-9]{2}\b")),
    "word_last": lambda found, before, after: F.rlike(found, F.lit("[A-Za-z]{2}$")),
    "contact": lambda found, before, after: F.rlike(before, F.lit(CONTACT)),
    "glued_before": lambda found, before, after: F.rlike(before, F.lit(r"[A-Za-z0-9_=/.,-]$")),
    "glued_after": lambda found, before, after: F.rlike(after, F.lit(r"^[A-Za-z0-9_=/-]")),
}

# What a proposal is if it is no personal data; a long number here has failed the checksum of cards.
OTHER = {
    "address": r"\. |[0-9]$",
    "number": r"^(?:19|20)[0-9]{2}([-/. ]?)(?:0[1-9]|1[0-2])\1(?:[0-2][0-9]|3[01])(?![0-9])"  # 2024-05-31
    r"|^[0-3]?[0-9]([-/. ])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])"  # 31.5.2024
    r"|^(?:19|20)[0-9]{2}[-/ ](?:19|20)[0-9]{2}$"  # 1998-2004
    r"|^[0-9]{1,3}\.[0-9]{5,}$"  # 3.14159265
    r"|^[1-9][0-9]?([. ])[0-9]{3}(?:\3[0-9]{3})+$"  # 1.250.000
    r"|^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"  # 1.22.333.4 with a part over 255
    r"|^[0-9]{16,}$|^[0-9]{4}(?:[ -][0-9]{4}){3}$",
}
# Kind, text before, and made-up finds: the first list is personal data, the second is not.
EXAMPLES = [
    ("number", "at ", ["(555) 010-4477", "555-010-4477", "555 010 4477", "555.010.4477", "030 5550104", "0555/010447"], []),
    ("number", "at ", ["05 55 01 04 47", "05.55.01.04.47", "05550 104477", "1 (555) 010-4477", "1-555-010-4477"], []),
    ("number", "call ", ["5550104477", "05550104477", "555-0104", "555 0104"], []),
    ("number", "order ", [], ["5550104477", "05550104477", "55501044", "5550104477123", "4000123412341234", "4000 1234 1234 1234"]),
    ("number", "on ", [], ["2024-05-31", "2024-05-31 12", "20240531", "31.05.2024", "5/31/2024", "1998-2004", "2024/05/31"]),
    ("number", "of ", [], ["3.14159265", "1.250.000", "12 500 000", "1 250 000", "300.12.45.67"]),
    ("number", "key=a", [], ["5550104477", "3105535", "555-0104-4477"]),
    ("address", "to ", ["jo.doe (at) example (dot) org", "jo[at]mail[dot]example[dot]org", "jo (at) example.org", "jo @ example.org"], []),
    ("address", "was ", [], ["open (at) 9.30", "sold @ 12.50", "left (at) noon. then", "look [at] this. it"]),
]


def text_key(text: Column) -> list[Column]:
    """Two hashes that stand for a whole text (null: empty) in joins."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("key"), F.hash(text).alias("key2")]


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All finds of a pattern in a text, with the length of the gap before each and the text around it."""

    def of(gaps: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda found, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("i"),
                found.alias("found"),
                F.char_length(gaps[i]).alias("gap"),
                F.right(gaps[i], F.lit(24)).alias("before"),
                F.left(gaps[i + 1], F.lit(2)).alias("after"),
            ),
        )

    return bind(F.split(text, pattern, -1), of)


def valid(kind: Column, found: Column) -> Column:
    """Whether a find of an exact pattern is one of its kind; nothing else is tried in its place."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.char_length(digits)
    # parts without leading zeros, compared as text of equal length
    parts = F.transform(F.split(found, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    octets = F.forall(parts, lambda part: (F.char_length(part) <= 3) & (F.lpad(part, 3, "0") <= "255"))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", octets)
        .when(kind == "card", n.between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", n.between(10, 15))
        .otherwise(False)
    )


def candidates(documents: DataFrame) -> DataFrame:
    """Every proposed span once per different text: key, kind, start, end, what it holds, and its surroundings.

    ``exact`` marks valid finds of the exact kinds; ``covers`` marks proposals
    that overlap one of those.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select(text.alias("text")).where(F.rlike("text", F.lit(r"[0-9@]|[(\[] ?at ?[)\]]")))
    has_digit, has_at = F.rlike("text", F.lit("[0-9]")), F.rlike("text", F.lit(r"@|[(\[] ?at ?[)\]]"))

    def when(needed: Column, kinds: dict[str, str]) -> Column:
        found = F.concat(*[matches(F.col("text"), kind, pattern) for kind, pattern in kinds.items()])
        return F.when(needed, found)

    by_at = {"email": EMAIL, "address": WIDE["address"]}
    by_digit = {"ip": IP, "card": CARD, "phone": PHONE, "number": WIDE["number"]}
    keys = text_key(F.col("text"))
    found = texts.select(*keys, F.explode(when(has_at, by_at)).alias("m"))
    found = found.union(texts.select(*keys, F.explode(when(has_digit, by_digit)).alias("m")))
    found = found.select("key", "key2", "m.*").dropDuplicates(["key", "key2", "kind", "i"])
    length = F.char_length("found")
    so_far = Window.partitionBy("key", "key2", "kind").orderBy("i")
    spans = found.withColumn("end", F.sum(F.col("gap") + length).over(so_far)).withColumn("start", F.col("end") - length)
    spans = spans.withColumn("exact", valid(F.col("kind"), F.col("found")))
    spans = spans.where(F.col("exact") | F.col("kind").isin(*WIDE))
    order = Window.partitionBy("key", "key2").orderBy("start", "end", "kind")
    earlier = F.max(F.when(F.col("exact"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(F.col("exact"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    covers = F.coalesce(earlier > F.col("start"), F.lit(False)) | F.coalesce(later < F.col("end"), F.lit(False))
    return spans.withColumn("covers", covers).drop("i", "gap")


def rewritten(kind: Column, found: Column) -> Column:
    """A phone number or email in other usual ways that no exact pattern covers."""
    local = F.regexp_replace(found, r"^\+(?:[0-9]{1,3}[\x20.-]+)?", "")
    groups = F.regexp_extract_all(local, F.lit("[0-9]+"), F.lit(0))
    numbers = [local, F.substring(found, 2, 99), *[F.array_join(groups, by) for by in (" ", "-", ".", "")]]
    numbers.append(F.concat(F.lit("0"), F.array_join(groups, " ")))
    name, host = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    signs = [(" (at) ", " (dot) "), ("[at]", "[dot]"), (" (at) ", "."), (" @ ", ".")]
    addresses = [F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot))) for at, dot in signs]
    return F.when(kind == "phone", F.array(*numbers)).otherwise(F.array(*addresses))


def examples(spans: DataFrame) -> DataFrame:
    """Labelled proposals: ``kind``, ``found``, ``before``, ``after``, ``label`` and ``part`` (0 to 4).

    All that the corpus holds are taken.  A plain run of digits counts as a phone
    number only after a word for contacts.
    """
    part = F.pmod(F.xxhash64("key", "kind", "start"), F.lit(5)).cast("int").alias("part")
    contact, plain = F.rlike("before", F.lit(CONTACT)), F.rlike("found", F.lit("^[0-9]+$"))
    exact = spans.where(F.col("exact") & F.col("kind").isin("phone", "email"))
    wide = F.when(F.col("kind") == "phone", "number").otherwise("address").alias("kind")
    forms_of = F.explode(F.array_distinct(rewritten(F.col("kind"), F.col("found")))).alias("found")
    right = exact.select(wide, forms_of, "before", "after", F.lit(1.0).alias("label"), part)
    enough = F.char_length(F.regexp_replace("found", "[^0-9]", "")) >= 7
    right = right.where((F.col("kind") == "address") | (enough & (contact | ~plain)))
    glued = F.rlike("before", F.lit("[A-Za-z_]$")) | F.rlike("after", F.lit("^[A-Za-z_]"))
    number = F.rlike("found", F.lit(OTHER["number"])) | glued | (plain & ~contact)
    other = F.when(F.col("kind") == "number", number).otherwise(F.rlike("found", F.lit(OTHER["address"])))
    wrong = spans.where(F.col("kind").isin(*WIDE) & ~F.col("covers")).where(other)
    wrong = wrong.select("kind", "found", "before", "after", F.lit(0.0).alias("label"), part)
    written = [
        (kind, found, before, " ", label)
        for kind, before, *both in EXAMPLES
        for label, listed in zip((1.0, 0.0), both, strict=True)
        for found in listed
    ]
    made = spans.sparkSession.createDataFrame(written, "kind string, found string, before string, after string, label double")
    made = made.select("*", F.explode(F.sequence(F.lit(0), F.lit(99))).alias("i"))  # each in every part
    return right.union(wrong).union(made.select("kind", "found", "before", "after", "label", F.expr("i % 5").alias("part")))


def chosen(spans: DataFrame, precision: float = 0.98) -> DataFrame:
    """Proposals that the boosted trees take for personal data and that no exact find covers.

    The trees are fitted on four fifths of ``examples``.  The others set for each
    generator the lowest score from which at least ``precision`` of them are
    personal data.  A generator that never gets there adds nothing.
    """
    features = [f(F.col("found"), F.col("before"), F.col("after")).cast("double").alias(n) for n, f in FEATURES.items()]
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    # examples that look the same to the trees are one row with a weight
    alike = examples(spans).select("kind", "label", "part", *features).groupBy("kind", "label", "part", *FEATURES)
    learned = assembler.transform(checkpointed(alike.agg(F.count(F.lit(1)).cast("double").alias("weight"))))
    trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=0, weightCol="weight").fit(learned.where("part > 0"))
    share = vector_to_array("probability")[1]
    levels = (
        trees.transform(learned.where("part = 0"))
        .groupBy("kind", F.floor(share * 50).alias("level"))
        .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
        .collect()
    )  # at most 51 rows per generator
    limit = F.lit(2.0)
    for kind in WIDE:
        right = total = 0.0
        lowest = 2.0
        for row in sorted((r for r in levels if r["kind"] == kind and r["level"] >= 25), key=lambda r: -r["level"]):
            right, total = right + row["right"], total + row["all"]
            if right >= precision * total:
                lowest = row["level"] / 50
        limit = F.when(F.col("kind") == kind, lowest).otherwise(limit)
    proposed = spans.where(F.col("kind").isin(*WIDE) & ~F.col("covers"))
    scored = trees.transform(assembler.transform(proposed.select("key", "key2", "kind", "start", "end", *features)))
    return scored.where(share >= limit).select("key", "key2", "kind", "start", "end")


def find(documents: DataFrame) -> DataFrame:
    """All personal data by text: ``key``, ``key2`` (see ``text_key``) and two arrays.

    ``spans`` lists (start, kind, end, exact) by start and then by kind, in code
    points, the end exclusive.  ``cuts`` lists (start, end, kind) of the stretches
    they cover together, none touching another, for redaction.  A text without
    finds has no row, an empty table none at all; repeated texts are read as one.
    """
    every = checkpointed(candidates(documents))
    exact = every.where("exact").select("key", "key2", "kind", "start", "end")
    spans = exact.withColumn("exact", F.lit(True)).union(chosen(every).withColumn("exact", F.lit(False)))
    spans = spans.withColumn("rank", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")))
    order = Window.partitionBy("key", "key2").orderBy("start", "rank", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("fresh", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
    spans = spans.withColumn("stretch", F.sum("fresh").over(order))
    cuts = spans.groupBy("key", "key2", "stretch").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min_by("kind", F.struct("start", "rank")).alias("kind"),
        F.collect_list(F.struct("start", "rank", "kind", "end", "exact")).alias("spans"),
    )
    return cuts.groupBy("key", "key2").agg(
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("cuts"),
    )


def redacted(text: Column, cuts: Column) -> Column:
    """The text with each stretch of ``cuts`` replaced by its kind in angle brackets."""

    def upto(cut: Column, i: Column) -> Column:
        begin = F.when(i > 0, F.get(cuts, i - 1)["end"]).otherwise(F.lit(0))
        kept = F.substring(text, (begin + 1).cast("int"), (cut["start"] - begin).cast("int"))
        return F.concat(kept, F.lit("<"), cut["kind"], F.lit(">"))

    rest = F.substring(text, (F.element_at(cuts, -1)["end"] + 1).cast("int"), F.lit(2**31 - 1))
    return F.when(F.size(cuts) > 0, F.concat(F.array_join(F.transform(cuts, upto), ""), rest)).otherwise(text)
