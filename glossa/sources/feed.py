"""Landed JSON Lines: reading raw files with line numbers, parsing and validating records.

Every line gets exactly one outcome, the first that applies: blank, unparsable,
not_object, no_label, bad_label, else ok. Parsing is done once per line into a VARIANT
value inside the JVM; no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glossa.functions.text import WHITESPACE
from glossa.session import join_checked

LINE_KEY = ["file_name", "line_no"]
CORPUS_COLUMNS = ["file_name", "line_no", "split", "label", "y", "title", "description"]
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def landed_split(file_name: str = "file_name") -> Column:
    """The path segment after 'landing/'."""
    return F.regexp_extract(F.col(file_name), r"landing/([^/]+)/", 1)


def read_landed_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, line_no, payload, landed_at) from landed .jsonl / .jsonl.gz files, those in subfolders included.

    Spark reads gzip by extension. A line ends at a line feed, and nowhere else. Line numbers are exact however files are split: rows
    are counted per (file, block start), running offsets over that small table give each
    block's first line number, and rows are numbered within their block.
    """
    raw = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("payload"),
    )
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    numbered = join_checked(raw, blocks, ["file_name", "_block"])
    line_no = F.col("_before") + (F.col("_mid") - F.col("_first")) + 1
    return numbered.select("file_name", line_no.cast("long").alias("line_no"), "payload", "landed_at")


def relative_name(spark: SparkSession, folder: str, file_name: str = "file_name") -> Column:
    """The name of a file below `folder`, from the file's full and escaped address."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    decoded = F.url_decode(F.replace(F.col(file_name), F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), len(root.rstrip("/")) + 2, 1 << 30)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the earliest landing of a re-landed line."""
    first = F.min_by(F.struct("payload", "landed_at"), "landed_at")
    return lines.groupBy(*LINE_KEY).agg(first.alias("r")).select(*LINE_KEY, "r.payload", "r.landed_at")


def _label_value(v: Column) -> tuple[Column, Column, Column]:
    """(is_missing_or_null, is_integer_1_to_4, label int) for the record's label."""
    raw = F.expr("variant_get(_v, '$.label')")
    kind = F.expr("schema_of_variant(variant_get(_v, '$.label'))")
    text = F.expr("try_variant_get(_v, '$.label', 'string')")
    missing = raw.isNull() | F.expr("is_variant_null(variant_get(_v, '$.label'))")
    as_int = (
        F.when(kind.isin(*_INTEGER_TYPES), F.expr("try_variant_get(_v, '$.label', 'bigint')"))
        .when((kind == "STRING") & text.rlike(r"\A[1-4]\z"), text.cast("bigint"))
    )
    ok = F.coalesce(as_int.between(1, 4), F.lit(False))
    return missing, ok, as_int.cast("int")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds split, reason, label, y, title, description and had_text_key to each line."""
    # The parser ignores what follows the first value, so the payload must also parse inside an
    # array, as its only element, and inside an object.
    alone = F.expr("""
        variant_get(try_parse_json(concat('[', payload, ']')), '$[1]') is null
        and try_parse_json(concat('[', payload, ']')) is not null
        and try_parse_json(concat('{"v":', payload, '}')) is not null""")
    v = F.when(alone, F.expr("try_parse_json(payload)"))
    keys = F.expr("json_object_keys(payload)")
    parsed = lines.withColumn("_v", v).withColumn("_keys", keys)
    missing, ok, label = _label_value(F.col("_v"))
    blank = F.coalesce(F.col("payload"), F.lit("")).rlike(f"^[{WHITESPACE}]*$")
    reason = (
        F.when(blank, "blank")
        .when(F.col("_v").isNull(), "unparsable")
        .when(F.col("_keys").isNull(), "not_object")
        .when(missing, "no_label")
        .when(~ok, "bad_label")
        .otherwise("ok")
    )
    has_desc = F.array_contains(F.col("_keys"), "description")
    has_text = F.array_contains(F.col("_keys"), "text")
    text = F.when(has_desc, F.expr("try_variant_get(_v, '$.description', 'string')")).otherwise(
        F.when(has_text, F.expr("try_variant_get(_v, '$.text', 'string')"))
    )
    return parsed.select(
        *lines.columns,
        landed_split("file_name").alias("split"),
        reason.alias("reason"),
        F.when(ok, label).alias("label"),
        F.when(ok, label - 1).cast("int").alias("y"),
        F.expr("try_variant_get(_v, '$.title', 'string')").alias("title"),
        text.alias("description"),
        F.coalesce(has_text & ~has_desc, F.lit(False)).alias("had_text_key"),
    )


def corpus_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason") == "ok").select(*CORPUS_COLUMNS)


def is_object() -> Column:
    """Whether a parsed line is one JSON object, with or without a usable label."""
    return ~F.col("reason").isin("blank", "unparsable", "not_object")


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason") != "ok").select("file_name", "line_no", "split", "reason")


def normalized_records(parsed: DataFrame) -> DataFrame:
    """Lines that parse as JSON objects, with their text under `description`."""
    return parsed.where(is_object()).select("file_name", "line_no", "description", "had_text_key")


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """JSON Lines writers may repeat a key; the last value wins, as in common readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
