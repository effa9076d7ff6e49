"""Person-level jobs: identity resolution, audit sampling and exit-risk scoring."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import conform_code, trim_label
from rollbook.operators.keys import stable_key
from rollbook.operators.linking import connected_components
from rollbook.operators.sampling import stratified_sample
from rollbook.plans.inputs import HeadcountSources
from rollbook.plans.star import TEACHER_DUTIES, school_year_dim
from rollbook.sources.warehouse import run_dir


def staff_identities(personnel: DataFrame) -> DataFrame:
    """Distinct (last_name, first_name, cert, codist): names conformed, codes trimmed."""
    return personnel.select(conform_code("LastName").alias("last_name"),
                            conform_code("FirstName").alias("first_name"),
                            F.trim("cert").alias("cert"),
                            F.trim("codist").alias("codist")).distinct()


def link_identities(identities: DataFrame) -> DataFrame:
    """Identities with ``person_id``: identities sharing a non-empty cert, or a non-empty
    last and first name within one district code, are one person (transitively)."""
    node = stable_key("last_name", "first_name", "cert", "codist")
    ids = identities.withColumn("node", node)
    by_cert = F.when(F.col("cert").isNotNull() & (F.col("cert") != ""),
                     stable_key(F.lit("cert").alias("kind"), F.col("cert")))
    by_name = F.when((F.coalesce(F.col("last_name"), F.lit("")) != "")
                     & (F.coalesce(F.col("first_name"), F.lit("")) != "")
                     & (F.coalesce(F.col("codist"), F.lit("")) != ""),
                     stable_key(F.lit("name").alias("kind"), F.col("last_name"),
                                F.col("first_name"), F.col("codist")))
    memberships = ids.select("node", F.explode(F.array(by_cert, by_name)).alias("key"))
    components = connected_components(memberships, "node", "key")
    return (ids.join(components, "node")
               .select("last_name", "first_name", "cert", "codist",
                       F.col("component").alias("person_id")))


def teacher_identity_resolution(spark: SparkSession, source_dir: str,
                                output: str | None = None) -> DataFrame:
    """Link staff identities into persons and store the identity-to-person map."""
    src = HeadcountSources(spark, source_dir)
    linked = link_identities(staff_identities(src.raw("personnel")))
    path = output or run_dir(spark, "people/identity_map")
    linked.write.parquet(path)
    return spark.read.parquet(path)


def staff_audit_sample(spark: SparkSession, source_dir: str, k: int = 20,
                       seed: int = 42) -> DataFrame:
    """A stratified random sample of k staff rows per (school year, district code)."""
    raw = HeadcountSources(spark, source_dir).raw("personnel")
    return stratified_sample(raw, [F.trim("SchoolYear"), F.col("codist")], k, seed)


# ---------------------------------------------------------------- exit risk

EXIT_FEATURES = ["assignments", "buildings", "duties", "fte", "experience", "is_male",
                 "is_hispanic", "race_letters", "unknown_experience"]


def teacher_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (school year, teacher with a certificate) with features and, where the
    following year has staff data, whether the teacher taught anywhere that year."""
    src = HeadcountSources(spark, source_dir)
    years = school_year_dim(src.school_years)
    lo, hi = TEACHER_DUTIES
    raw = src.raw("personnel")
    t = (raw.filter(F.col("droot").between(lo, hi))
         .select(trim_label("SchoolYear").alias("school_year"),
                 conform_code("LastName").alias("last_name"), conform_code("cert").alias("cert"),
                 "bldgn", "droot", "asspct", "exp", conform_code("sex").alias("sex"),
                 conform_code("hispanic").alias("hispanic"), conform_code("race").alias("race"))
         .filter(F.col("cert").isNotNull())
         .join(years.select(F.col("name").alias("school_year"), "year_start"), "school_year"))
    person = ["year_start", "school_year", "last_name", "cert"]
    feats = t.groupBy(*person).agg(
        F.count(F.lit(1)).cast("double").alias("assignments"),
        F.count_distinct("bldgn").cast("double").alias("buildings"),
        F.count_distinct("droot").cast("double").alias("duties"),
        (F.sum(F.coalesce("asspct", F.lit(0.0))) / 100.0).alias("fte"),
        F.coalesce(F.max("exp"), F.lit(0.0)).alias("experience"),
        F.max(F.col("exp").isNull().cast("double")).alias("unknown_experience"),
        F.max((F.col("sex") == "M").cast("double")).alias("is_male"),
        F.max((F.col("hispanic") == "Y").cast("double")).alias("is_hispanic"),
        F.max(F.size(F.array_distinct(F.split(F.coalesce("race", F.lit("")), ""))))
        .cast("double").alias("race_letters"))
    feats = feats.na.fill(0.0, ["is_male", "is_hispanic"])
    observed = t.select("year_start").distinct()
    next_people = t.select((F.col("year_start") - 1).alias("year_start"), "last_name", "cert",
                           F.lit(0.0).alias("_stays")).distinct()
    has_next = observed.select((F.col("year_start") - 1).alias("year_start"),
                               F.lit(True).alias("_labelled"))
    same = ((F.col("f.year_start") == F.col("n.year_start"))
            & F.col("f.last_name").eqNullSafe(F.col("n.last_name"))
            & (F.col("f.cert") == F.col("n.cert")))
    labelled = (feats.alias("f").join(next_people.alias("n"), same, "left")
                .select("f.*", "n._stays")
                .join(has_next, "year_start", "left")
                .withColumn("exited", F.when(F.col("_labelled"),
                                             F.coalesce("_stays", F.lit(1.0))))
                .drop("_stays", "_labelled"))
    return labelled


def teacher_exit_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a teacher teaches nowhere the following school year.

    A logistic regression is trained on every labelled year-to-year transition
    except the latest, which is held out to measure accuracy; every teacher
    year is then scored.  Columns: school_year, last_name, cert, exit_risk,
    exited (NULL where the next year is not yet known) and split.  Without a
    transition to train on, exit_risk is NULL.
    """
    data = teacher_years(spark, source_dir).cache()
    labelled_years = data.filter(F.col("exited").isNotNull()).agg(
        F.max("year_start").alias("m")).collect()[0]["m"]
    split = (F.when(F.col("exited").isNull(), F.lit("score"))
              .when(F.col("year_start") == F.lit(labelled_years), F.lit("holdout"))
              .otherwise(F.lit("train")))
    data = data.withColumn("split", split)
    train = data.filter(F.col("split") == "train")
    if train.isEmpty():
        return data.select("school_year", "last_name", "cert",
                           F.lit(None).cast("double").alias("exit_risk"), "exited", "split")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=EXIT_FEATURES, outputCol="features"),
        LogisticRegression(labelCol="exited", featuresCol="features", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(data)
    return scored.select("school_year", "last_name", "cert",
                         vector_to_array("probability")[1].alias("exit_risk"),
                         "exited", "split")
