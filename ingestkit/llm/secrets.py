"""Secrets in texts, with a random forest that removes false positives.

A pattern finds strings that could be keys or tokens, and whatever is assigned to
a name such as password.  A forest then judges each
from its length, its character transitions, how much of it ordinary words cover,
whether it is part of a path, and the words around it.  All steps are DataFrame
and ML pipeline operations in the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.session import materialize

#: Words before a string that tell what it is, also within names such as
#: DB_PASSWORD or clientSecret, but not in longer words such as secretary.
KEY_WORDS = r"(?i:token|secret|password|passwd|passphrase|pwd|(?:api|access|private|secret|auth)[_-]?key|auth|bearer|credential)(?i:s)?(?![a-z]|[A-Z]{2})"
#: A value assigned to such a name: up to the closing quote, or else to the next
#: space.  The first look-behind is short, to pass over prose quickly.
_NAMED = rf"(?<=[=:>]\s{{0,3}}[\"']?)(?<={KEY_WORDS}[\"']?\s{{0,3}}[=:]{{1,2}}>?\s{{0,3}}[\"']?)"
_VALUE = r"""(?:(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|[^\s"'=:>](?:\S*[^\s,;.)\]}>"'])?)"""
#: Any other candidate: 16 or more characters of keys, with a digit among them.  The
#: look-behind makes every run of such characters start once.
_RUN = r"[A-Za-z0-9+/_.\-]"
CANDIDATE = rf"{_NAMED}{_VALUE}|(?<!{_RUN})(?=[A-Za-z+/_.\-]*+[0-9]|[A-Z]{{16}}){_RUN}{{16,}}+={{0,2}}"
_CONTEXT = 48
#: How keys of widespread services begin.
KEY_STARTS = r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{30,}$|^(sk|rk|pk)_(live|test)_|^xox[abprs]-|^AIza|^eyJ"
PLAIN_WORDS = r"(?i)\b(commit|sha1|sha256|md5|checksum|digest|hash|version|uuid|id|page|url|isbn|phone|card)\b"
TRAINING_ROWS = 20_000
FEATURES = [
    "length", "digits", "upper", "lower", "marks", "changes", "distinct", "longest_word", "hex", "slashes", "dots", "key_start", "assigned", "quoted", "key_word", "plain_word",
]


def candidates(documents: DataFrame) -> DataFrame:
    """doc_id, start (from 1), value, before and after of every candidate in
    every whole text.  A null text has none."""
    values = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    found = documents.select("doc_id", "text", values.alias("values")).where(F.size("values") > 0)
    # The text between candidates gives each one's place, also when it repeats.
    found = found.select("doc_id", "values", F.split("text", CANDIDATE, -1).alias("gaps"))
    steps = "transform(values, (v, i) -> length(gaps[i]) + if(i = 0, 0, length(values[greatest(i - 1, 0)])))"
    parts = f"transform(values, (v, i) -> struct(v as value, right(concat(if(i = 0, '', values[greatest(i - 1, 0)]), gaps[i]), {_CONTEXT}) as before, left(gaps[i + 1], {_CONTEXT}) as after))"
    return (
        found.select("doc_id", F.expr(steps).alias("steps"), F.expr(parts).alias("parts"))
        .select("doc_id", "steps", F.posexplode("parts").alias("n", "part"))
        .select("doc_id", F.expr("aggregate(slice(steps, 1, n + 1), 1L, (a, s) -> a + s)").alias("start"), "part.*")
    )


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's features to candidates."""
    value, before = F.col("value"), F.col("before")
    size = F.length(value)
    share = lambda of: F.regexp_count(value, F.lit(of)) / size
    yes = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    # Letters in long runs of one case are what dictionary words look like.
    runs = F.regexp_extract_all(value, F.lit("[A-Z]?[a-z]+|[A-Z]+"), F.lit(0))
    return found.withColumns(
        {
            "length": size.cast("double"),
            "digits": share("[0-9]"),
            "upper": share("[A-Z]"),
            "lower": share("[a-z]"),
            "marks": share("[^A-Za-z0-9]"),
            "changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
            "distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
            "longest_word": F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)) / size,
            "hex": yes(value.rlike("^[0-9a-fA-F]+$")),
            "slashes": share("/"),
            "dots": share("[.]"),
            "key_start": yes(value.rlike(KEY_STARTS)),
            "assigned": yes(before.rlike("[=:]\\s*[\"']?$")),
            "quoted": yes(before.rlike("[\"']$")),
            "key_word": yes(before.rlike(KEY_WORDS)),
            "plain_word": yes(before.rlike(PLAIN_WORDS)),
        }
    )


def label_findings(found: DataFrame) -> DataFrame:
    """Label findings that need no review: those assigned to a name such as
    token or password, if quoted or more than a plain word, or that begin like a
    known service's keys, are secrets (1); plain numbers, addresses, versions and
    paths, and what follows a word such as commit or checksum, are not (0).
    Other findings are left out."""
    more = F.col("value").rlike("[^A-Za-z]") | F.col("before").rlike("[\"']$")
    named = F.col("before").rlike(KEY_WORDS + "[\"']?\\s*[=:]{1,2}>?\\s*[\"']?$") & F.col("value").rlike("[A-Za-z]") & more
    secret = named | F.col("value").rlike(KEY_STARTS)
    plain = F.col("value").rlike("^[0-9.\\-]+$|^[./]|//|[.][a-z]{2,4}(/|$)") | F.col("before").rlike(PLAIN_WORDS + "\\W*$")
    return found.withColumn("label", F.when(secret, 1.0).when(plain, 0.0)).where("label is not null")


def train(findings: DataFrame, rows: int = TRAINING_ROWS, trees: int = 20) -> PipelineModel | None:
    """Fit the forest on about ``rows`` labelled findings (columns of
    ``candidates`` and label), chosen by hash.  None if one label is missing."""
    share = min(1.0, rows / max(findings.count(), 1))
    by_hash = F.pmod(F.xxhash64("value", "before"), F.lit(1 << 30)) < int(share * (1 << 30))
    chosen = materialize(with_features(findings.where(by_hash)).select(*FEATURES, "label"), "labelled-findings")
    if chosen.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=6, seed=1, featureSubsetStrategy="sqrt")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return PipelineModel([assembler, forest.fit(assembler.transform(chosen))])


def judge(found: DataFrame, forest: PipelineModel | None) -> DataFrame:
    """Add ``score``, the forest's chance that a candidate is a secret.  Without
    a forest, a name such as token before the candidate decides."""
    rated = with_features(found)
    if forest is None:
        return rated.withColumn("score", F.greatest(F.col("key_word") * F.col("assigned"), "key_start")).select(*found.columns, "score")
    return forest.transform(rated).select(*found.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id, start, value, before, after, score and is_secret of every candidate
    in the whole texts; the forest learns from the findings that label
    themselves.  Needs doc_id and text; other columns are ignored."""
    found = materialize(candidates(documents), "secret-candidates")
    return judge(found, train(label_findings(found))).withColumn("is_secret", F.col("score") >= threshold)


def redact(documents: DataFrame, secrets: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Put ``mask`` in place of every secret of a text; all else stays.  Secrets of
    16 or more characters are masked wherever they occur in the text, shorter ones,
    which could be part of any word, only where they were found.  Rows that repeat
    a doc_id must repeat its text."""
    values = secrets.where("is_secret").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "value")), asc=False).alias("found"))
    # Stored first: with its size known, Spark can send it to the texts.
    values = materialize(values, "secrets-by-document").alias("secrets")
    # From the last to the first, so that the places before stay right.
    cut = lambda text, x: F.concat(F.substring(text, F.lit(1), (x.start - 1).cast("int")), F.lit(mask), F.substring(text, (x.start + F.length(x.value)).cast("int"), F.length(text)))
    long = F.array_sort(F.array_distinct(F.filter("secrets.found.value", lambda v: F.length(v) >= 16)), lambda a, b: F.length(b) - F.length(a))
    clean: Column = F.aggregate(long, F.aggregate("secrets.found", F.col("documents.text"), cut), lambda text, value: F.replace(text, value, F.lit(mask)))
    text = F.when(F.col("secrets.found").isNull(), F.col("documents.text")).otherwise(clean).alias("text")
    joined = documents.alias("documents").join(values, F.col("documents.doc_id") == F.col("secrets.doc_id"), "left")
    return joined.select(*[text if c == "text" else F.col(f"documents.`{c}`") for c in documents.columns])


def secrets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Judged findings in all documents of a tables folder, with values masked."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    masked = F.concat(F.expr("left(value, 4)"), F.lit("..."))
    return found.select("doc_id", "start", F.length("value").alias("length"), masked.alias("masked"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")
