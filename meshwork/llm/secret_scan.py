"""Secret scan over every version of every file, each content scanned once.

A version's text is addressed by its SHA-256. A ledger table holds, for each
address and rule set, the secrets found. A run scans only contents that the
ledger lacks, appends them, and joins the ledger back to all versions, so the
copies of a text and the versions of earlier runs cost no further scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.batches import broadcast_if_small
from meshwork.session import new_work_dir
from meshwork.sources.tables import table_path

# Kind, pattern, group whose length counts, least length. Order breaks ties.
RULES = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
#: Taken for one content's secrets in a broadcast.
FOUND_BYTES = 256
SPAN = "struct<start:int,rule:int,end:int>"
LEDGER = f"blob string, rules string, spans array<{SPAN}>"


def rule_spans(text: Column, rule: int) -> Column:
    """Spans of one rule's matches, in code points, the end exclusive.

    The pattern cuts the text into the pieces between its matches; lengths of
    pieces and matches add up to the positions.
    """
    _, pattern, group, least = RULES[rule]
    # Runs that are too short can't hide a longer match of the two plain
    # classes, so the length goes into their patterns and few matches remain.
    if group == 0:
        head = pattern[: pattern.index("[")]
        pattern = f"{pattern[:-1]}{{{least - len(head)},}}"
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(
        F.slice(gaps, 1, F.size(whole)),
        F.arrays_zip(whole.alias("whole"), values.alias("value")),
        lambda gap, m: F.struct(
            F.length(gap).alias("gap"),
            F.length(m["whole"]).alias("size"),
            (F.length(m["value"]) >= least).alias("keep"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    found = F.aggregate(
        steps,
        start,
        lambda done, m: F.struct(
            (done["at"] + m["gap"] + m["size"]).alias("at"),
            F.when(
                m["keep"],
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + m["gap"]).alias("start"),
                            F.lit(rule).alias("rule"),
                            (done["at"] + m["gap"] + m["size"]).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
    )["spans"]
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def secret_spans(text: Column) -> Column:
    """All rules' spans by start, then by the rules' order."""
    return F.array_sort(F.concat(*(rule_spans(text, k) for k in range(len(RULES)))))


def scan_versions(versions: DataFrame, ledger: str, key: str = "doc_id") -> DataFrame:
    """``blob`` and ``spans`` added to every row of ``versions`` (which has a
    ``text``; a null counts as empty).

    ``ledger`` is the folder of the ledger table; a missing one is started.
    Each content that it lacks under these rules is scanned for the first of
    its versions by ``key``, whose text is the only one that a scan reads.
    Repeated rows and null keys are fine: a content scanned twice in a run is
    entered once. Columns named ``blob`` and ``spans`` are replaced.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    addressed = versions.drop("blob", "spans").withColumn("blob", F.sha2(text, 256))
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    known = spark.createDataFrame([], LEDGER)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        known = spark.read.schema(LEDGER).parquet(ledger)
    known = known.where(F.col("rules") == RULES_VERSION)
    place = F.xxhash64(key)
    unseen = (
        addressed.groupBy("blob")
        .agg(F.min(place).alias("_place"))
        .join(known.select("blob"), "blob", "left_anti")
        .select(F.col("blob").alias("_blob"), "_place")
    )
    sources = addressed.select("blob", text.alias("text"), place.alias("place"))
    (
        sources.join(
            unseen, (sources["blob"] == unseen["_blob"]) & (sources["place"] == unseen["_place"])
        )
        .select("blob", F.lit(RULES_VERSION).alias("rules"), secret_spans(F.col("text")).alias("spans"))
        .dropDuplicates(["blob"])
        .write.mode("append")
        .parquet(ledger)
    )
    found = (
        spark.read.schema(LEDGER)
        .parquet(ledger)
        .where((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0))
        .select("blob", "spans")
        .dropDuplicates(["blob"])
    )
    # Secrets are rare, so that texts seldom move for them, nor copies of one to one task.
    return addressed.join(broadcast_if_small(found, FOUND_BYTES), "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span replaced by ``mark``; overlapping spans leave one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(
        spans,
        start,
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= done["at"],
                F.concat(done["out"], F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)),
            )
            .otherwise(done["out"])
            .alias("out"),
        ),
    )
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["out"], F.substr(text, done["at"] + 1, F.length(text)))
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all ``kind:start:end``."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = scan_versions(docs, f"{new_work_dir(spark, 'secrets')}/ledger").select("doc_id", "spans")
    kinds = F.array(*(F.lit(kind) for kind, *_ in RULES))
    listed = F.array_join(
        F.transform(
            "spans", lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])
        ),
        ",",
    )

    def number(rule: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rule"] == rule)).cast("bigint")

    counts = [number(k).alias(f"n_{kind}") for k, (kind, *_) in enumerate(RULES)]
    return found.select(
        "doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans")
    )
