"""Personal data: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns with checks (Luhn, digit counts, octets) give the base spans,
which are always reported. High-recall generators then propose looser and
overlapping spans; gradient-boosted trees score each proposal from its format
and the words before it, and the ones above a calibrated threshold are added.
The trees learn from the base spans and from looser spellings derived from them:
phone numbers without plus sign or country code, addresses with [at] for @.
Counterexamples are proposals that fail the checks of a kind or are data of
another kind. What passes the checks without having the strict form is left
undecided in training, and is what the trees may add. The threshold is the lowest
score that keeps ``PRECISION`` on derived spellings and counterexamples of
documents kept out of training.

Spans are code-point positions, end exclusive. NULL text counts as empty.
Repeated texts get the same spans; a table without any proposal, or with
proposals of one class only, gets the base spans alone.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the edge checks keep long runs linear; they match what the plain
# patterns match, leftmost first and without overlap.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
DIGITS = r"[^0-9]+"
PROPOSALS = {
    "email": r"(?i)(?<!\S)[^\s@]{1,64}(?:@|\x20?[\[(]at[\])]\x20?)[^\s@]{2,254}[\p{L}\p{N}]",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9][0-9\x20().-]{5,24}[0-9](?![0-9A-Za-z])",
}
DOMAIN = r"(?i)(?:@|[\[(]at[\])]\x20?)[a-z0-9-]+(?:\.[a-z0-9-]+)+"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])"
CONTEXT = {
    "email": "mail|contact|write", "ip": r"\bip\b|host|server|address",
    "card": "card|visa|payment|account", "phone": "phone|tel|call|fax|mobile",
}
FEATURES = ("kind_no", "n_chars", "n_digits", "n_groups", "longest_group", "has_plus",
            "has_parens", "n_dots", "n_breaks", "has_at", "context")
TRAINING_ROWS = 50_000
PRECISION = 0.98


def locate(text: str, pattern: str) -> Column:
    """All matches in the text column as an array of (start, end, value).

    Positions come from the lengths of the matches and of the pieces between them.
    """
    literal = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr(f"""
        aggregate(
          zip_with(split({text}, {literal}, -1), regexp_extract_all({text}, {literal}, 0),
                   (gap, value) -> named_struct('gap', length(gap), 'value', value)),
          named_struct('at', 0, 'found',
                       cast(array() as array<struct<start:int,end:int,value:string>>)),
          (done, x) -> if(x.value is null, done, named_struct(
            'at', done.at + x.gap + length(x.value),
            'found', concat(done.found, array(named_struct(
               'start', done.at + x.gap, 'end', done.at + x.gap + length(x.value),
               'value', x.value)))))).found""")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, DIGITS, "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _checked(kind: str) -> Column:
    return F.filter(locate("text", PATTERNS[kind]), lambda s: _valid(kind, s["value"]))


def _numbered(kind_no: int) -> Column:
    return F.transform(f"_{KINDS[kind_no]}", lambda s: F.struct(
        F.lit(kind_no).alias("kind_no"), s["start"].alias("start"), s["end"].alias("end")))


def _proposed(generator: str) -> Column:
    def before(s: Column) -> Column:
        return F.lower(F.substring(F.col("text"), F.greatest(s["start"] - 23, F.lit(1)),
                                   F.least(s["start"], F.lit(24))))

    return F.transform(locate("text", PROPOSALS[generator]), lambda s: F.struct(
        F.lit(generator).alias("generator"), s["start"].alias("start"), s["end"].alias("end"),
        s["value"].alias("value"), before(s).alias("before")))


def _count_kind(kind_no: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind_no"] == kind_no)).cast("long")


def _hint(kind: str) -> Column:
    """Cheap test without which the kind's pattern cannot match."""
    text = F.col("text")
    return {"email": text.contains("@"), "phone": text.contains("+"),
            "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9]")}[kind]


def find_spans(docs: DataFrame) -> DataFrame:
    """Per document the base spans ``base`` and the looser ``proposals``, each with its context."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind in KINDS:
        texts = texts.withColumn(f"_{kind}", F.when(_hint(kind), _checked(kind)).otherwise(none))
    hints = {"email": r"(?i)@|[\[(]at[\])]", "number": "[0-9]"}
    loose = [F.when(F.col("text").rlike(hint), _proposed(name)) for name, hint in hints.items()]
    empty = F.array().cast("array<struct<generator:string,start:int,end:int,value:string,"
                           "before:string>>")
    base = F.flatten(F.array(*[_numbered(i) for i in range(len(KINDS))]))
    return texts.select("doc_id", base.alias("base"), F.concat(
        *[F.coalesce(x, empty) for x in loose]).alias("proposals"))


def _passes(kind: str) -> Column:
    """Whether a proposal, whatever its form, meets the checks of a kind."""
    value = F.col("value")
    if kind == "email":
        return value.rlike(DOMAIN)
    if kind == "card":
        return _valid(kind, value) & F.length(F.regexp_replace(value, DIGITS, "")).between(13, 19)
    return _valid(kind, value) & ~value.rlike(DATE)


def _spellings() -> Column:
    """The proposal's text first, then looser spellings if it is a strict address or number."""
    value = F.col("value")
    loose = {"email": [F.regexp_replace(value, "@", " [at] "), F.regexp_replace(value, "@", "(at)")],
             "phone": [F.regexp_replace(value, r"^\+", ""),
                       F.regexp_replace(value, r"^\+(?:[0-9]{1,3}[\x20.-]+)?", "")]}
    out = F.array(value)
    for kind, others in loose.items():
        out = F.when(F.col("same") & (F.col("kind_no") == KINDS.index(kind)),
                     F.array(value, *others)).otherwise(out)
    return out


def _candidates(found: DataFrame) -> DataFrame:
    """One row per proposal, kind it may be and spelling, with features.

    ``label`` is NULL where neither the base spans nor the checks decide.
    """
    rows = found.where(F.size("proposals") > 0).select("doc_id", "base", F.inline("proposals"))
    kinds = F.when(F.col("generator") == "email", F.array(F.lit(0))).otherwise(
        F.array(F.lit(1), F.lit(2), F.lit(3)))
    groups = F.filter(F.split("value", DIGITS, -1), lambda g: g != "")

    def count(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern))

    context = F.lit(False)
    for i, kind in enumerate(KINDS):
        context = F.when(F.col("kind_no") == i, F.col("before").rlike(CONTEXT[kind])) \
            .otherwise(context)
    same = F.exists("base", lambda b: (b["kind_no"] == F.col("kind_no"))
                    & (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    known = F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    passes = F.lit(False)
    for i, kind in enumerate(KINDS):
        passes = F.when(F.col("kind_no") == i, _passes(kind)).otherwise(passes)
    label = F.when(F.col("same"), 1.0).when(F.col("known") | ~passes, 0.0)
    spelled = (rows.withColumn("kind_no", F.explode(kinds)).withColumn("same", same)
               .withColumn("known", known).withColumn("label", label)
               .select("doc_id", "start", "end", "kind_no", "before", "known", "label",
                       F.posexplode(_spellings()).alias("spelling", "value")))
    features = spelled.select(
        "doc_id", "start", "end", "kind_no", F.length("value").alias("n_chars"),
        count("[0-9]").alias("n_digits"), F.size(groups).alias("n_groups"),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).alias("longest_group"),
        F.col("value").contains("+").alias("has_plus"), F.col("value").contains("(")
        .alias("has_parens"), count(r"\.").alias("n_dots"), count(r"[\x20-]").alias("n_breaks"),
        F.col("value").contains("@").alias("has_at"), context.alias("context"),
        "label", "known", (F.col("spelling") > 0).alias("derived"))
    return features.select("doc_id", "start", "end", "label", "known", "derived",
                           *[F.col(c).cast("double").alias(c) for c in FEATURES])


def accepted_proposals(candidates: DataFrame, precision: float = PRECISION,
                       training_rows: int = TRAINING_ROWS) -> DataFrame | None:
    """Undecided proposals outside the base spans that the calibrated trees accept, or None.

    The trees are fitted on at most ``training_rows`` distinct feature vectors,
    each weighted by how often it occurs.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    vectors = (candidates.where(~held_out & F.col("label").isNotNull()).groupBy(*FEATURES, "label")
               .agg(F.count(F.lit(1)).cast("double").alias("weight"))
               .orderBy(F.desc("weight"), *FEATURES, "label").limit(training_rows))
    vectors = stored(vectors, "pii-vectors")
    if vectors.select("label").distinct().count() < 2:
        return None
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=12, maxDepth=4, weightCol="weight", seed=7).fit(
        assemble.transform(vectors))
    scored = (trees.transform(assemble.transform(candidates))
              .withColumn("score", F.round(vector_to_array("probability")[1], 3)))
    curve = (scored.where(held_out & (F.col("derived") | (F.col("label") == 0))).groupBy("score")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("right"))
             .orderBy(F.desc("score")).collect())  # at most 1001 rows
    threshold, seen, right = None, 0, 0.0
    for row in curve:
        seen, right = seen + row["n"], right + row["right"]
        if right >= precision * seen and row["score"] > 0.5:
            threshold = row["score"]
    if threshold is None:
        return None
    return (scored.where((F.col("score") >= threshold) & F.col("label").isNull())
            .select("doc_id", F.col("kind_no").cast("int").alias("kind_no"), "start", "end"))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: spans of personal data and how many of each kind are certain."""
    found = stored(find_spans(docs), "pii-spans")
    extra = accepted_proposals(stored(_candidates(found), "pii-candidates"))
    if extra is None:
        per_doc = found.withColumn("extra", F.slice("base", 1, 0))
    else:
        added = extra.groupBy("doc_id").agg(
            F.collect_set(F.struct("kind_no", "start", "end")).alias("extra"))
        per_doc = found.join(added, "doc_id", "left")
    names = F.array(*[F.lit(k) for k in KINDS])

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")

    every = F.array_sort(F.concat("base", F.coalesce("extra", F.slice("base", 1, 0))))
    return per_doc.select(
        "doc_id",
        *[_count_kind(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(text(F.array_sort("base")).cast("binary"), 256).alias("base_sha256"),
        text(every).alias("spans"))


def redact(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Replace every span of ``report`` by its kind in brackets; other columns stay as they are."""
    spans = report.select(F.col("doc_id").alias("_doc"), F.expr("""
        array_sort(transform(filter(split(spans, ','), s -> s != ''), s -> named_struct(
          'start', cast(split(s, ':')[1] as int), 'end', cast(split(s, ':')[2] as int),
          'kind', split(s, ':')[0])))""").alias("_spans"))
    cleaned = F.expr("""
        aggregate(_spans, named_struct('at', 0, 'out', ''), (a, s) ->
          if(s.start < a.at, a, named_struct('at', s.end, 'out', concat(
             a.out, substring(text, a.at + 1, s.start - a.at), '[', s.kind, ']'))),
          a -> concat(a.out, substring(text, a.at + 1)))""")
    return (docs.join(spans, docs["doc_id"] == spans["_doc"], "left")
            .withColumn("text", F.when(F.size("_spans") > 0, cleaned).otherwise(F.col("text")))
            .select(*docs.columns))
