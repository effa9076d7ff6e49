"""Credentials in texts: candidates by pattern, false alarms removed by a random forest.

Everything runs as DataFrame functions and Spark ML. A candidate is a long unbroken run of letters,
digits and a few signs, with the word before it, or any value of four or more characters that is assigned
to a name; in quotes, this may have all signs. The forest looks at its length, at how often kinds of
characters change in it, at how much of it dictionary words cover, at the path of its text, and at the
neighbouring word. It is trained on labelled findings: texts of which each holds one candidate that is
or is not a credential.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.stored import stored

#: A word, then perhaps an assignment and a quote, then the candidate: possessive, so it never backtracks far.
NEIGHBOUR = r"""(?:\b([A-Za-z][\w-]{0,40}+)(?=["' \t:=])(["']?[ \t]{0,3}+(?:=>|:=|[=:])?[ \t]{0,3}+["'`]?))?"""
SECRET_WORDS = "token|secret|passw|pwd|credential|api[_-]?key|access[_-]?key|private[_-]?key|auth|bearer"
SECRET_NAMES = f"(?i)({SECRET_WORDS})"
#: A name and the value assigned to it, unless that holds an assignment to a telling name, which is then found itself.
INNER = rf"(?i:{SECRET_WORDS})[\w-]{{0,40}}+[ \t]{{0,3}}+[=:]"
VALUE = rf"(?=[A-Za-z0-9+/_=.~-]{{16}})(?![\w-]{{0,40}}?{INNER})([A-Za-z0-9+/_=.~-]{{16,}}+)"
ASSIGNED = (
    r"""\b([A-Za-z][\w-]{0,40}+)["']?[ \t]{0,3}+(?:=>|:=|[=:])[ \t]{0,3}+(?:"""
    rf""""(?![^"\r\n]*?{INNER})([^"\r\n]{{4,}}+)"|'(?![^'\r\n]*?{INNER})([^'\r\n]{{4,}}+)'|"""
    rf"""(?!//|[^\s"'`<>&,;?(){{}}\[\]]*?{INNER})([^\s"'`<>&,;?(){{}}\[\]]{{3,}}[^\s"'`<>&,;?(){{}}\[\].:]))"""
)
CANDIDATE = f"{ASSIGNED}|{NEIGHBOUR}{VALUE}"
HARMLESS_NAMES = r"(?i)^(commit|revision|rev|sha\d*|md5|checksum|digest|hash|etag|uuid|guid|id|version|build|integrity|image|tree|parent|url|path|file)$"
EXAMPLE_PATHS = r"(?i)(^|[/_.-])(tests?|examples?|samples?|fixtures?|mocks?|docs?|demo)([/_.-]|$)"
PLACEHOLDERS = r"(?i)(example|your[_-]|changeme|placeholder|dummy|(.)\2{5,}|1234567)"
#: Words that this many documents' worth of text repeats are taken as dictionary words.
DICTIONARY_COUNT = 5
DICTIONARY_LETTERS = "[a-z]{4,20}"
TREES, DEPTH = 30, 6
REDACTED = "[redacted]"

FEATURES = ["length", "digits", "signs", "kind_changes", "case_changes", "vowel_changes", "variety", "covered", "placeholder",
            "example_path", "assigned", "secret_name", "harmless_name"]


def find_candidates(texts: DataFrame) -> DataFrame:
    """Candidates (id, path, name, assigned, value) of the rows (id, path, text), one for each place."""
    found = F.explode(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
    rows = texts.select("*", found.alias("found")).drop("text")

    def part(*groups: int) -> Column:
        return F.concat(*(F.regexp_extract("found", CANDIDATE, group) for group in groups))

    return rows.select(
        *rows.drop("found").columns, part(1, 5).alias("name"), ((part(1) != "") | part(6).rlike("[=:]")).alias("assigned"),
        part(2, 3, 4, 7).alias("value"))


def dictionary(texts: DataFrame) -> DataFrame:
    """Words (lower case) that the texts repeat, counted over all of them."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(DICTIONARY_LETTERS), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= DICTIONARY_COUNT).select("word")


def with_coverage(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """Add `covered`: the share of each value's characters that stand in dictionary words."""
    values = candidates.select("value").distinct()
    pieces = values.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(DICTIONARY_LETTERS), F.lit(0))).alias("word"))
    covered = pieces.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known"))
    return candidates.join(covered, "value", "left").withColumn("covered", F.coalesce("known", F.lit(0)) / F.length("value")).drop("known")


def with_features(candidates: DataFrame) -> DataFrame:
    """Add the numbers that the forest looks at, as one vector."""
    def share(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / F.length("value")

    numbers = {
        "length": F.length("value"),
        "digits": share("[0-9]"),
        "signs": share("[^A-Za-z0-9]"),
        "kind_changes": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"),
        "case_changes": share("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "vowel_changes": share("(?i)(?<=[aeiou])(?=[b-df-hj-np-tv-z])|(?<=[b-df-hj-np-tv-z])(?=[aeiou])"),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / F.least(F.length("value"), F.lit(64)),
        "covered": F.col("covered"),
        "placeholder": F.col("value").rlike(PLACEHOLDERS),
        "example_path": F.coalesce(F.col("path").rlike(EXAMPLE_PATHS), F.lit(False)),
        "assigned": F.col("assigned"),
        "secret_name": F.col("name").rlike(SECRET_NAMES),
        "harmless_name": F.col("name").rlike(HARMLESS_NAMES),
    }
    rows = candidates.select("*", *(numbers[n].cast("double").alias(f"_{n}") for n in FEATURES))
    return VectorAssembler(inputCols=[f"_{n}" for n in FEATURES], outputCol="features").transform(rows).drop(*(f"_{n}" for n in FEATURES))


def example_findings(spark: SparkSession, n: int = 4000) -> DataFrame:
    """Labelled findings to start from: `path`, `text` and `is_secret`.

    All of them are made up: hashes of row numbers stand for random credentials. Credentials are keys in
    hexadecimal or base64 that are assigned to a telling or to any other name, access keys that stand
    bare in a sentence, and passwords. False alarms are what scans commonly stumble over: revisions,
    checksums, identifiers, numbers, dates, file names, titles, settings, long words and placeholders.
    """
    number = F.col("id").cast("string")
    hexadecimal, short_hex = F.sha1(number), F.md5(number)
    base64 = F.regexp_replace(F.base64(F.unhex(F.sha2(number, 256))), "=+$", "")
    words = ["server", "report", "window", "station", "number", "people", "system", "general", "picture", "morning"]

    def pick(choices: list[str], salt: int) -> Column:
        return F.element_at(F.array(*map(F.lit, choices)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(choices))) + 1).cast("int"))

    name = pick(["token", "secret", "password", "api_key", "ACCESS_KEY", "client_secret", "auth_token", "private-key"], 1)
    sign = pick([" = \"", ": \"", "='", "=", ": "], 2)
    long_word = F.concat(pick(words, 3), pick(words, 4), pick(words, 5))
    secrets = [F.concat(name, sign, v) for v in (hexadecimal, short_hex, base64, F.substring(base64, 1, 24))]
    other_name = pick(["salt", "webhook", "signing", "stripe", "db_conn", "license", "session", "mailer", "key", "cookie"], 16)
    letters = F.regexp_replace(base64, "[+/]", "")
    before = pick(["use ", "with ", "the key ", "is ", "and ", "try ", ""], 17)
    password = F.concat(F.initcap(pick(words, 18)), F.pmod("id", F.lit(9000)) + 1000, pick(["!", "#", "$", "?", ""], 19))
    signs = F.concat(F.substring(letters, 1, 4), pick(["!", "#x", "%", "&", "@"], 20), F.substring(letters, 5, 5), pick(["*", "$", "^", ""], 21))
    quoted_name = F.concat(name, pick([" = \"", ": \"", "=\""], 22))
    secrets += [
        F.concat(other_name, sign, F.when(F.col("id") % 3 == 0, hexadecimal).otherwise(F.substring(base64, 1, 40))),
        F.concat(before, pick(["AKIA", "ASIA"], 23), F.upper(F.substring(letters, 1, 16))),
        F.concat(before, pick(["ghp_", "sk_live_", "", "xoxb-"], 24), F.substring(letters, 1, 36)),
        F.concat(quoted_name, password, F.lit("\"")),
        F.concat(quoted_name, signs, F.lit("\"")),
        F.concat(name, pick(["=", ": "], 25), password),
    ]
    setting = pick(["title", "color", "label", "name", "note", "lang", "class", "type", "answer", "mode"], 26)
    alarms = [
        F.concat(setting, pick([" = \"", ": \"", "=\""], 27), pick(words, 28), F.lit(" "), pick(words, 29), F.lit("\"")),
        F.concat(setting, pick([" = \"", ": \"", "=\""], 38), F.initcap(pick(words, 39)), pick([" at ", " of the ", " and "], 40), pick(words, 41), F.lit("\"")),
        F.concat(setting, pick([": ", "="], 30), pick(words, 31)),
        F.concat(pick(["at ", "from ", "see ", "and ", ""], 42), pick(["mail", "www", "ftp", "news"], 43), F.pmod(F.xxhash64("id"), F.lit(10)),
                 pick([".example.com", ".example.org", ".station.com", ".people.net", ".morning.example.com"], 44)),
        F.concat(pick(["write to ", "from ", "by ", ""], 48), pick(words, 49), F.lit("@"), pick(["mail", "post", "mx"], 50),
                 F.pmod(F.xxhash64("id"), F.lit(10)), pick([".example.com", ".example.org", ".station.com"], 45)),
        F.concat(pick(["and ", "the ", "of ", ""], 46), pick(["T", "s", "B", "m"], 47),
                 F.substring(F.translate(short_hex, "0123456789", "ihourstlny"), 1, 18)),
        F.concat(pick(["date", "version", "time", "price", "size", "phone"], 32), pick([": ", "=", " = "], 33),
                 pick(["2024-", "10.", "12-", "555-"], 34), F.pmod("id", F.lit(90)) + 10, pick(["-01", ".3", "-4711"], 35)),
        F.concat(name, pick([": ", " = ", "="], 36), pick(["string", "None", "null", "undefined", "required", "self.value", "true"], 37)),
        F.concat(pick(["commit ", "revision ", "sha1: ", "checksum = \"", "etag: \"", "parent "], 6), hexadecimal),
        F.concat(pick(["md5: ", "digest = ", "the ", "uuid: ", "id=\""], 7), short_hex),
        F.concat(pick(["integrity: sha256-", "image ", "hash="], 8), base64),
        F.concat(pick(["number ", "call ", "the ", "id: "], 9), F.lpad(F.abs(F.xxhash64("id")).cast("string"), 16, "7").substr(1, 16)),
        F.concat(pick(["in ", "the ", "see ", "path = \""], 10), pick(words, 11), F.lit("/"), long_word, F.lit(".txt")),
        F.concat(pick(["and ", "the ", "of "], 12), long_word),
        F.concat(name, sign, pick(["your_token_goes_here", "xxxxxxxxxxxxxxxxxxxx", "changeme-changeme", "example-secret-value"], 13)),
        F.concat(name, sign, pick(words, 14), F.lit("."), long_word),
    ]
    kinds = [*secrets, *alarms]
    kind = F.pmod("id", F.lit(len(kinds)))
    text = reduce(lambda rest, i: F.when(kind == i, kinds[i]).otherwise(rest), range(len(kinds)), F.lit(""))
    path = F.concat(pick(["src", "config", "tests", "docs", "web"], 15), F.lit("/"), pick(words, 16))
    return spark.range(n).select(path.alias("path"), text.alias("text"), (kind < len(secrets)).cast("double").alias("is_secret"))


def fit_forest(labelled: DataFrame, words: DataFrame) -> RandomForestClassificationModel:
    """Train the forest on labelled findings (`path`, `text`, `is_secret`); rows without a candidate do not count."""
    # Training reads its rows several times; each time, the driver would plan and compile all that makes them.
    found = find_candidates(labelled.where("is_secret is not null")).persist()
    rows = with_features(with_coverage(found, words))
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=TREES, maxDepth=DEPTH, seed=7)
    try:
        return forest.fit(rows.select("features", F.col("is_secret").cast("double")))
    finally:
        found.unpersist()


def scan_secrets(
    documents: DataFrame, labelled: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Every candidate in the texts, with the probability that it is a credential.

    Returns `id`, `path`, `name` (the word before it, or empty), `value`, `probability` and `is_secret`
    (0.5 or more), a row for each place where a candidate stands. `labelled` are findings to train on, by
    default those of `example_findings`. Null and empty texts have no candidates; rows without an id or
    with equal ids are scanned all the same.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(path_column).cast("string").alias("path"), F.col(text_column).alias("text"))
    words = stored(dictionary(texts), "dictionary")
    forest = fit_forest(example_findings(documents.sparkSession) if labelled is None else labelled, words)
    candidates = stored(find_candidates(texts), "secret_candidates")
    scored = forest.transform(with_features(with_coverage(candidates, words)))
    probability = vector_to_array("probability")[1]
    return scored.select("id", "path", "name", "value", probability.alias("probability"), (probability >= 0.5).alias("is_secret"))


def redact_secrets(documents: DataFrame, findings: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, with the credentials among the findings (`id`, `value`, `is_secret`) replaced in their texts.

    All rows and columns stay. Rows that share an id, or have none, lose what was found in any of them.
    """
    values = findings.where("is_secret").groupBy(F.col("id").alias("_id")).agg(
        F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a)).alias("_values"))
    joined = documents.join(values, F.col(id_column).cast("long").eqNullSafe(F.col("_id")), "left")

    def hide(text: Column, value: Column) -> Column:
        """Replace a long value anywhere, a short one only where it is no part of a longer word."""
        exactly = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
        return F.when(F.length(value) >= 16, F.replace(text, value, F.lit(REDACTED))).otherwise(F.regexp_replace(text, exactly, F.lit(REDACTED)))

    clean = F.aggregate("_values", F.col(text_column), hide)
    return joined.withColumn(text_column, F.when(F.col("_values").isNull(), F.col(text_column)).otherwise(clean)).select(documents.columns)
