"""Detect licenses by the digest of their canonical form, using only built-in Spark functions.

The canonical form follows the SPDX matching guidelines. It ignores case, whitespace, punctuation, comment
markers, list numbers, copyright lines and the copyright holder's name within the standard clauses, and it
normalizes equivalent spellings.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from racelake.llm.frames import document_key, with_join_hint
from racelake.llm.license_texts import LONG_LICENSE_DIGESTS, get_standard_license_texts
from racelake.runtime import materialize

# Maps word prefixes with a variant spelling to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "modell": "model",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_BREAK_PATTERN = r"\r\n?|[\x0B\f\x85\u2028\u2029]"
_NON_ALNUM_PATTERN = r"[^\p{L}\p{N}\n]"
# A wrapped line of the license terms can also start with "copyright". If one of these words follows, keep the line.
_COPYRIGHT_TERMS_PATTERN = (
    "notice|holder|owner|law|licen[cs]e|statement|interest|and|or|in"
)
_COPYRIGHT_PATTERN = rf"©|\(c\) *(?:[0-9]{{4}}|copyright)|copyright(?:[ :]*(?:©|\(c\))|[ :]++(?!(?:{_COPYRIGHT_TERMS_PATTERN})s?\b)[^\n])"
_COPYRIGHT_LINE_PATTERN = (
    rf"\n{_NON_ALNUM_PATTERN}{{0,80}}?(?:{_COPYRIGHT_PATTERN})[^\n]*"
)
_LIST_NUMBER_PATTERN = rf"\n{_NON_ALNUM_PATTERN}*+(?:[0-9]{{1,2}}[.)]|[a-z]\)|[ivx]{{2,4}}[.)]) +(?=\p{{L}})"
_ALL_RIGHTS_RESERVED = "allrightsreserved"
# The phrases before and after each placeholder for the copyright holder's name.
_HOLDER_DELIMITERS = {
    "neither the names? of": "may be used to endorse",
    "software is provided by": "as is",
    "in no event shall": "be liable",
}
_HOLDER_PATTERN = "|".join(
    rf"({before}) (?s:.{{1,160}}?)(?= {after})"
    for before, after in _HOLDER_DELIMITERS.items()
)
_HOLDER_CLAUSE_PATTERN = " (?:" + _HOLDER_PATTERN.replace(" ", r"\s{1,8}") + ")"


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return one row per built-in ``license`` and ``text`` variant. Union with your own rows to extend it."""
    return _create_license_table(spark, "text", get_standard_license_texts())


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``license`` and ``text`` from files named ``<license>.txt`` or ``<license>``, as in the SPDX list."""
    license_name = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        license_name.alias("license"), col("value").alias("text")
    )


def compute_license_digests(known_licenses: DataFrame) -> DataFrame:
    """Return ``license`` and ``digest`` for each ``text``, skipping null names and empty canonical forms."""
    normalized = _with_normalised_words(
        known_licenses.select("license", "text").filter("license IS NOT NULL")
    )
    return normalized.select("license", _digest(col("words")).alias("digest")).filter(
        "digest != sha2('', 256)"
    )


def scan_licenses(
    docs: DataFrame,
    known_licenses: DataFrame | None = None,
    known_digests: Mapping[str, Sequence[str]] = LONG_LICENSE_DIGESTS,
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against the known licenses.

    The reference set is the texts in ``known_licenses`` plus ``known_digests``, which maps license names to digests
    precomputed by ``compute_license_digests``. If several share a canonical form, the name that sorts first is used.

    Returns ``doc_id``, the ``digest`` of the full text, the ``license`` matching the full text, if any, and the
    sorted ``licenses`` matched at any of the three levels. Rows are deduplicated by id and text. A text that is
    null or empty after normalization has the digest of the empty string and matches nothing. Empty input gives
    empty output, and other columns are not read.
    """
    spark = docs.sparkSession
    precomputed = _create_license_table(
        spark,
        "digest",
        (
            (name, digest)
            for name, variants in known_digests.items()
            for digest in variants
        ),
    )
    digests = compute_license_digests(
        load_builtin_licenses(spark) if known_licenses is None else known_licenses
    ).union(precomputed)
    digests = materialize(
        digests.groupBy("digest").agg(F.min("license").alias("license"))
    )

    normalized = _with_normalised_words(docs.select(document_key(), "text"))
    passage_array = array_distinct(
        concat(array("words"), split("words", r"\n *\n"), split("words", "\n"))
    )
    passages = normalized.select(
        "key", posexplode_outer(passage_array).alias("place", "passage")
    )
    joined = passages.select(
        "key", "place", _digest(col("passage")).alias("digest")
    ).join(with_join_hint(digests, digests.count()), "digest", "left")
    is_full_text = col("place") == 0
    return (
        joined.filter(is_full_text | col("license").isNotNull())
        .groupBy("key")
        .agg(
            F.min(when(is_full_text, col("digest"))).alias("digest"),
            F.min(when(is_full_text, col("license"))).alias("license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
        .select("key.doc_id", "digest", "license", "licenses")
    )


def _create_license_table(
    spark: SparkSession, value_col: str, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame of ``license`` and ``value_col`` in the JVM from a JSON literal."""
    entries = from_json(lit(json.dumps(list(pairs))), "ARRAY<ARRAY<STRING>>")
    return (
        spark.range(1)
        .select(explode(entries))
        .selectExpr("col[0] AS license", f"col[1] AS {value_col}")
    )


def _with_normalised_words(df: DataFrame) -> DataFrame:
    """Add ``words``: ``text`` without copyright lines, as space-prefixed lowercase words in canonical spelling."""
    text = concat(
        lit("\n"),
        regexp_replace(lower(coalesce("text", lit(""))), _LINE_BREAK_PATTERN, "\n"),
    )
    text = regexp_replace(
        text, f"{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN}|\n", "\n "
    )
    text = regexp_replace(
        replace(text, lit("&"), lit(" and ")), f"{_NON_ALNUM_PATTERN}+", " "
    )

    words = canonical_words = col("words")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        canonical_words = replace(
            canonical_words, lit(f" {variant}"), lit(f" {canonical}")
        )
    # A single regex check lets most texts skip the per-spelling replacements.
    has_variant = words.rlike(f" (?:{'|'.join(EQUIVALENT_SPELLINGS)})")
    without_holder = regexp_replace(
        when(has_variant, canonical_words).otherwise(words),
        _HOLDER_CLAUSE_PATTERN,
        " $1$2$3",
    )
    return df.withColumn("words", text).withColumn("words", without_holder)


def _digest(words: Column) -> Column:
    """Hash ``words`` without whitespace, so that line wrapping is ignored and "sub-license" equals "sublicense"."""
    stripped = replace(replace(words, lit(" ")), lit("\n"))
    stripped = replace(stripped, lit("copyrightowner"), lit("copyrightholder"))
    # Drop "all rights reserved" as part of the copyright line, unless it is the entire passage.
    return sha2(
        regexp_replace(
            stripped,
            f"{_ALL_RIGHTS_RESERVED}(?:(?!$)|(?<=.{_ALL_RIGHTS_RESERVED}))",
            "",
        ),
        256,
    )
