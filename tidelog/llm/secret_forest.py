"""Find secrets in texts; a random forest drops the false ones.

Candidates are values of any length that are assigned to a credential's name,
and long runs of letters and digits. A forest judges each by its
length, its changes between kinds of characters, how much of it common words
cover, whether it looks like part of a path, and the words next to it. It is
trained on labelled findings. Without any, findings label themselves by what is
assigned to names such as ``token`` or ``password`` and by issuers' prefixes; and
for each true finding the forest also sees the same place holding a placeholder,
so that it learns to drop ``password: required``. All work is done by Spark's own functions and its machine-learning library.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import read_documents, written
from tidelog.llm.divergence_rules import let, split_words

# Shortest candidate that no credential's name is given for, findings the forest is fitted on at most, and the probability that makes a secret.
SHORTEST = 12
SAMPLE_SIZE = 20_000
TREES = 20
SECRET_FROM = 0.5

# Names that secrets are assigned to.
CREDENTIAL = r"(?i)(token|secret|passw|pwd|api_?key|access_?key|private|auth|credential|bearer)"

# Keys that their issuers mark by a prefix: cloud access keys, repository, payment and chat tokens, signed web tokens.
ISSUED = r"^(eyJ[\w-]+\.eyJ[\w-]+\.[\w-]*|(AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{30,}|sk_live_[0-9A-Za-z]{16,}|xox[abprs]-[0-9A-Za-z-]{10,})$"

# Common parts of names and prose; a value made of them is no random secret.
DICTIONARY = ("the", "and", "ing", "ion", "ent", "for", "with", "that", "data", "file", "image", "index", "user", "name",
              "test", "example", "sample", "version", "http", "www", "page", "item", "list", "table", "order", "event",
              "report", "config", "default", "value", "number", "time", "date", "code", "class", "node",
              "required", "optional", "placeholder", "password", "passwd", "secret", "token", "credential", "private",
              "access", "change", "insert", "enter", "your", "here", "string", "dummy", "hidden", "redacted", "api", "key", "my", "me")

# What stands in place of a secret in manuals and templates. Repeated signs, as in xxxx, do too.
PLACEHOLDERS = ("required", "example", "changeme", "YOUR_API_KEY_HERE", "your-token", "xxxxxxxxxxxx", "placeholder", "optional",
                "string", "<your-password>", "********", "my_secret_key", "test", "insert-your-access-token-here")
_WORDLIKE = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True)) + r"|(.)\1{2,}|[-_.<>]"
# From this share of common words on, an assigned value is taken for a placeholder.
WORDLIKE_FROM = 0.75

# The end of a credential's name, and the sign that assigns a value. Their length is bounded, as they are looked for
# behind a position. Quotes may be escaped.
_NAME = r"(?i:token|secret|password|passwd|passphrase|passwort|pwd|credentials?|" \
        r"(?:api|access|secret|private|account|auth|signing|encryption)[_-]?key)[_-]?[0-9]{0,2}"
_QUOTES = r"""[\\"'`]{0,4}"""
_SIGN = rf"{_QUOTES} ?[:=]{{1,2}}>?"

# An assigned value is all that its quotes hold. Without quotes it is no constant, and no call or subscript in code.
_ENDS = r"""\s"'`\\,;&<>(){}\[\]"""
_ASSIGNED = rf"""(?<=[:=>"'`])(?:(?<={_NAME}{_SIGN}[\\]{{0,2}}["'`])[^\s"'`\\]+|""" \
            rf"""(?<={_NAME}{_SIGN})(?!(?i:null|none|nil|true|false|undefined)(?:[{_ENDS}]|$))[^{_ENDS}:=][^{_ENDS}]*+(?![(\[{{]))"""

# Other candidates: signed web tokens, and whole runs of letters and digits with a digit.
_RUN = "A-Za-z0-9+/_-"
_LONG = rf"(?<![{_RUN}])(?:eyJ[\w-]+\.eyJ[\w-]+\.[\w-]*|" \
        rf"(?=[A-Za-z+/_-]*+[0-9])[{_RUN}]{{{SHORTEST},}}+(?:={{1,2}}(?![{_RUN}]))?)"

# What stands between the match before and this one, and the value.
_NEXT = rf"(?s)\G(.*?)({_ASSIGNED}|{_LONG})"

FEATURES = ("length", "digits", "capitals", "switches", "case_switches", "vowels", "covered", "hex", "slashes", "dots",
            "assigned", "named")


def value_features(value: Column) -> dict[str, Column]:
    """The features that depend on a finding's value alone."""
    size = F.length(value)
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    return {
        "length": size, "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "switches": share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"), "case_switches": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "vowels": share("[aeiouAEIOU]"), "covered": 1 - F.length(F.regexp_replace(value, _WORDLIKE, "")) / size,
        "hex": value.rlike("^[0-9a-fA-F]+$")}


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, position (its word's, from 0), value and the forest's features.

    A word may hold many candidates, as JSON without blanks does. Values
    assigned to a credential's name count at any length, all others from
    ``SHORTEST`` characters on and with a digit.
    """
    def likely(words):
        near = lambda i: F.coalesce(F.get(words, i), F.lit(""))
        before = lambda i: F.concat_ws(" ", near(i - 2), near(i - 1))
        # A name in the words before is put in front of the word, so that name = value reads like name=value.
        name = lambda w, i: F.when(near(i - 1).rlike("[:=]>?$") & before(i).rlike(f"{_NAME}{_SIGN}$"), "token=") \
            .when(w.rlike("^[:=]") & near(i - 1).rlike(f"{_NAME}{_QUOTES}$"), "token").otherwise("")
        found = F.transform(words, lambda w, i: F.when(
            (F.length(w) >= SHORTEST) & w.rlike("[0-9]") & w.rlike(_LONG) | w.rlike("[:=].") & w.rlike(_ASSIGNED) | (name(w, i) != ""),
            F.struct(i.alias("position"), F.concat(name(w, i), w).alias("word"), before(i).alias("before"))))
        return F.filter(found, lambda x: x.isNotNull())

    def matches(values, gaps):
        return F.transform(values, lambda v, i: F.struct(i.alias("at"), v.alias("value"), F.right(F.concat(
            F.coalesce(F.get(values, i - 1), F.lit("")), F.get(gaps, i)), F.lit(80)).alias("gap")))

    # Words and matches are bound by ``let``: the optimizer would else compute them again for each element.
    in_words = docs.select("doc_id", F.explode(let(split_words(F.col("text")), likely)).alias("x")).select("doc_id", "x.*")
    parts = lambda group: F.regexp_extract_all("word", F.lit(_NEXT), F.lit(group))
    # A long word is not copied to each of its candidates, only the end of what stands before the value.
    found = in_words.select(
        "doc_id", "position", "before", F.regexp_count("word", F.lit("[/\\\\]")).alias("in_path"),
        F.regexp_count("word", F.lit("[.@]")).alias("in_host"),
        let(parts(2), lambda values: let(parts(1), lambda gaps: matches(values, gaps))).alias("matches")) \
        .select("doc_id", "position", "before", "in_path", "in_host", F.explode("matches").alias("x")) \
        .select("doc_id", "position", "before", "in_path", "in_host", "x.*")
    # The name may stand before the value in the same word, as in name=value; other fields of the word do not count.
    gap = F.regexp_replace("gap", "^.*[,;&{}]", "")
    lead = F.when(F.col("at") == 0, F.concat_ws(" ", "before", gap)).otherwise(gap)
    features = {
        **value_features(F.col("value")), "slashes": F.col("in_path"), "dots": F.col("in_host"),
        "assigned": lead.rlike(r"""[=:]>?[\\"'` ]*$"""), "named": lead.rlike(CREDENTIAL)}
    return found.select("doc_id", "position", "value", *[features[f].cast("double").alias(f) for f in FEATURES])


def self_labelled(found: DataFrame) -> DataFrame:
    """Findings with a ``label``: 1 if an issuer marked the value or it is assigned to a credential's name, 0 if neither.

    Values made of common words are 0 wherever they stand. Each finding with
    label 1 that is assigned adds one with label 0: the same place, but with a
    placeholder as its value.
    """
    assigned = (F.col("assigned") > 0) & (F.col("named") > 0)
    label = F.when(F.col("value").rlike(ISSUED), 1.0).when(F.col("covered") >= WORDLIKE_FROM, 0.0) \
        .when(assigned, 1.0).when(F.col("assigned") + F.col("named") == 0, 0.0)
    labelled = found.withColumn("label", label).filter("label is not null")
    stand_in = F.element_at(F.array(*map(F.lit, PLACEHOLDERS)), (F.pmod(F.xxhash64("value"), F.lit(len(PLACEHOLDERS))) + 1).cast("int"))
    templates = labelled.filter((F.col("label") == 1) & assigned).withColumn("value", stand_in).withColumn("label", F.lit(0.0))
    return labelled.unionByName(templates.withColumns({f: c.cast("double") for f, c in value_features(F.col("value")).items()}))


def train(findings: DataFrame, sample_size: int = SAMPLE_SIZE) -> PipelineModel | None:
    """A forest fitted on at most ``sample_size`` labelled findings, half of each label; None if a label is missing."""
    half = lambda label: findings.filter(F.col("label") == label) \
        .orderBy(F.xxhash64("value", "position"), "value", "position", *FEATURES).limit(sample_size // 2)
    sample = written(half(1.0).union(half(0.0)).select("label", *FEATURES), "labelled-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=6, seed=1).fit(assembler.transform(sample))
    return PipelineModel([assembler, forest])


def secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Every candidate with its ``probability`` and whether it is a ``secret``.

    ``findings`` are labelled rows as :func:`candidates` gives them. Where both
    labels do not occur, a candidate is a secret if it is assigned to the name
    of a credential and not made of common words. Null and empty texts have no candidates.
    """
    found = written(candidates(docs), "secret-candidates")
    model = train(self_labelled(found) if findings is None else findings)
    judged = found.withColumn("probability", F.when(F.col("covered") < WORDLIKE_FROM, F.col("assigned") * F.col("named")).otherwise(0.0)) if model is None else \
        model.transform(found) \
        .withColumn("chance", vector_to_array("probability")[1]).drop("probability").withColumnRenamed("chance", "probability")
    return judged.select("doc_id", "position", "value", "probability", (F.col("probability") >= SECRET_FROM).alias("secret"))


def redact(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in their texts replaced by ``mask``; all rows and columns stay.

    Findings are matched to id and text together, so rows without an id, or
    with the same one, are masked like all others. Short values and plain words
    are masked only where they are assigned to a credential's name.
    """
    row = F.xxhash64("doc_id", "text")
    found = secrets(docs.select(row.alias("doc_id"), "text")).filter("secret") \
        .groupBy(F.col("doc_id").alias("row_id")).agg(F.collect_set("value").alias("values"))
    # Longer values first, as one may hold another.
    by_size = F.reverse(F.sort_array(F.transform("values", lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    anywhere = lambda v: (F.length(v) >= SHORTEST) & v.rlike("[0-9]")
    quoted = lambda v: F.concat(F.lit(rf"({_NAME}{_QUOTES}\s*[:=]{{1,2}}>?\s*{_QUOTES})\Q"), F.replace(v, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                                F.lit(rf"\E(?=[{_ENDS}]|$)"))
    shown = "$1" + mask.replace("\\", r"\\").replace("$", r"\$")
    clean = F.aggregate(by_size, F.col("text"), lambda t, s: F.when(anywhere(s["v"]), F.replace(t, s["v"], F.lit(mask)))
                        .otherwise(F.regexp_replace(t, quoted(s["v"]), F.lit(shown))))
    # The row travels as one value, so its columns may have any names.
    rows = docs.select(F.struct("*").alias("row"), row.alias("row_id"), "text")
    return rows.join(found, "row_id", "left").select(F.col("row").withField(
        "text", F.when(F.col("values").isNull(), F.col("text")).otherwise(clean)).alias("row")).select("row.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret candidates of all documents with the forest's verdict; values appear as digests only."""
    return secrets(read_documents(spark, folder)).select(
        "doc_id", "position", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
        "probability", "secret")
